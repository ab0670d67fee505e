"""JSON outputs: a metrics record and JSON-lines tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_record(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write a one-row table as a JSON object (one file) and return it read back.

    The table is a single aggregate row, so gathering it into one partition
    moves one row.
    """
    df.coalesce(1).write.json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(schema).json(path)


def write_json_lines(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write one JSON object per row, in parallel, and return the rows read back."""
    df.write.json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(schema).json(path)
