"""Position of every row in a total order, without gathering the rows in one task.

A ranking window with no partition columns sorts the whole input in a single
task. ``rank_in_order`` uses it only when a size check proves the input small.
Beyond that bound the rows are range-partitioned and sorted by Spark
(``orderBy``), the sorted table is stored once in the checkpoint directory so
that partition numbers and positions stay fixed if a task is recomputed, and a
table with one row per partition gives each partition its offset. The input
itself is stored first, so the size check and the ranking do not each
recompute it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.sources.workspace import stored_copy

# Rows up to which one task may rank the whole input with a window.
SINGLE_TASK_MAX_ROWS = 1_000_000

# monotonically_increasing_id() puts the partition number above bit 33 and the
# position within the partition below it.
_PART_SHIFT = 33
_LOCAL_MASK = (1 << _PART_SHIFT) - 1


def rank_in_order(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "rank",
    single_task_max_rows: int = SINGLE_TASK_MAX_ROWS,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``name`` (long): the 1-based position of each row sorted by ``order``.

    ``order`` must be a total order over the rows (end it with a unique
    column); rows are then numbered without gaps or repeats. ``n_rows`` saves
    counting them where their number is known.
    """
    if n_rows is not None and n_rows <= single_task_max_rows:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    # The size check and the ranking both read the input: store it once so
    # whatever produced it (a scan and an aggregate, say) runs a single time.
    rows = stored_copy(df)
    n = rows.limit(single_task_max_rows + 1).count()
    if n <= single_task_max_rows:
        return rows.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))

    # The id is computed after the sort, so it follows the sorted order within
    # each range partition; storing the table fixes both numbers.
    stored = stored_copy(rows.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_pos"), _PART_SHIFT)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted table: a bounded table.
    offsets = sizes.select(
        "_part",
        (
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
            - F.col("_n")
        ).alias("_offset"),
    )
    local = F.col("_pos").bitwiseAND(F.lit(_LOCAL_MASK))
    return (
        stored.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("long"))
        .drop("_part", "_offset", "_pos")
    )
