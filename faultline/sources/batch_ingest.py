"""Restartable collection of raw records from many source files.

Files are taken in name order (the names sort chronologically), and each line
is numbered after all lines of the files before it, so the final table equals a
one-shot stack exactly. One pass over the input takes as many whole files as
make up ``lines_per_commit`` lines, writes their rows into a new folder and then
records the files. A run that stops at any point resumes after the last recorded
file, rows without a record are never read, and a finished run changes nothing
when started again. A file that has other lines than when it was recorded is
redone, and so are those after it, whose lines then have other numbers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from faultline import presets as P
from faultline.sources.workspace import stored_copy

RECORD_SCHEMA = f"{P.SOURCE_FILE} string, n_lines long, first_row long, attempt string, seq long"


def recorded_files(spark: SparkSession, root: str) -> DataFrame:
    """One row for each file of each pass that was recorded below ``root``; later passes have a higher ``seq``."""
    try:
        return spark.read.schema(RECORD_SCHEMA).parquet(f"{root}/_files/*")
    except AnalysisException:  # nothing recorded yet
        return spark.createDataFrame([], RECORD_SCHEMA)


def collected_lines(spark: SparkSession, root: str) -> DataFrame | None:
    """Every line of the recorded files, or None before the first record."""
    passes = recorded_files(spark, root).groupBy("seq", "attempt").agg(F.min(P.SOURCE_FILE).alias("first")).orderBy(F.desc("seq")).collect()
    parts, redone_from = [], None
    for done in passes:  # a pass holds until the first file of those after it
        if redone_from is None or done["first"] < redone_from:
            rows = spark.read.parquet(f"{root}/data/{done['attempt']}")
            parts.append(rows if redone_from is None else rows.where(F.col(P.SOURCE_FILE) < redone_from))
            redone_from = done["first"]
    return reduce(DataFrame.unionByName, reversed(parts)) if parts else None


def collect_in_batches(
    raw: DataFrame,
    root: str,
    stack_batch: Callable[[DataFrame, int], DataFrame],
    max_files: int | None = None,
    lines_per_commit: int = 1_000_000_000,
) -> DataFrame | None:
    """Process the files of ``raw`` that aren't recorded yet; return every recorded line.

    ``stack_batch(lines, offset)`` turns the lines of consecutive files into
    numbered rows starting at ``offset``. ``max_files`` stops after that many files
    (a planned stop). Returns None if nothing is recorded yet. Fails if a recorded
    file is gone from ``raw``, as the lines after it would no longer fit.
    """
    spark, root = raw.sparkSession, root.rstrip("/")
    by_name = Window.orderBy(P.SOURCE_FILE)
    before = by_name.rowsBetween(Window.unboundedPreceding, -1)
    sizes = raw.where(F.col(P.SOURCE_FILE).isNotNull()).groupBy(P.SOURCE_FILE).agg(F.count(F.lit(1)).alias("n_lines"))
    # Windows over all rows are for this table only, which has one short row per file.
    files = stored_copy(sizes.withColumn("first_row", F.coalesce(F.sum("n_lines").over(before), F.lit(0)).cast("long")))

    known = recorded_files(spark, root).groupBy(P.SOURCE_FILE).agg(F.max_by(F.struct("n_lines", "first_row"), "seq").alias("known"), F.max("seq").alias("seq"))
    now = files.select(P.SOURCE_FILE, F.struct("n_lines", "first_row").alias("now"))
    gone, start, last_seq = (
        now.join(known, P.SOURCE_FILE, "full")
        .agg(F.min(F.when(F.col("now").isNull(), F.col(P.SOURCE_FILE))), F.min(F.when(~F.col("now").eqNullSafe(F.col("known")), F.col(P.SOURCE_FILE))), F.max("seq"))
        .first()
    )
    if gone is not None:
        raise ValueError(f"{gone} was collected before but is gone; collect into a new folder")
    if start is not None:
        left = files.where(F.col(P.SOURCE_FILE) >= start).withColumn("place", F.row_number().over(by_name))
        left = left if max_files is None else left.where(F.col("place") <= max_files)
        passes = left.withColumn("pass", F.floor((F.col("first_row") - F.min("first_row").over(Window.partitionBy())) / lines_per_commit))
        bounds = passes.groupBy("pass").agg(F.min(P.SOURCE_FILE), F.max(P.SOURCE_FILE), F.min("first_row")).orderBy("pass").collect()
        for seq, (_, first, last, offset) in enumerate(bounds, (last_seq or 0) + 1):
            attempt, own = uuid.uuid4().hex, F.col(P.SOURCE_FILE).between(first, last)
            stack_batch(raw.where(own), offset).write.parquet(f"{root}/data/{attempt}")
            # One file, which appears at once or not at all.
            record = files.where(own).select(P.SOURCE_FILE, "n_lines", "first_row", F.lit(attempt).alias("attempt"), F.lit(seq).cast("long").alias("seq"))
            record.coalesce(1).write.parquet(f"{root}/_files/{attempt}")
    return collected_lines(spark, root)
