"""Stacking tables and numbering their rows in input order.

``union_by_name`` aligns columns by name. ``add_row_ordinal`` gives every row
its 0-based position in a total order without a global window: rows are cut
into blocks of at most ``block_rows`` positions, a small table of block sizes
gives each block its offset, and rows are ranked only within their block. No
task ever holds more than one block, however large a file is.

``number_lines`` gives the same numbers. Where the lines of every file are already
counted without gaps, a line's number follows from its position, so no line moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.operators.sizing import bounded_values

# Rows that one task sorts at a time; wide ones have about a kilobyte each.
DEFAULT_BLOCK_ROWS = 1 << 16


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; absent columns are NULL.

    The output has the union of all columns, in order of first appearance.
    """
    if not frames:
        raise ValueError("union_by_name needs at least one table")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def add_row_ordinal(
    df: DataFrame,
    group_col: str,
    position_col: str,
    tiebreak_cols: tuple[str, ...] = (),
    name: str = "row_ord",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``name``: the 0-based rank of each row ordered by (group, position, tiebreak).

    ``group_col`` orders blocks of input (a source file, say) and
    ``position_col`` is a non-negative position within the group. The result
    has no gaps and no repeats and does not depend on partitioning.
    """
    block = F.floor(F.col(position_col) / F.lit(block_rows)).cast("long")
    with_block = df.withColumn("_blk", block)

    sizes = with_block.groupBy(group_col, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    # The block table has one row per (group, block): far smaller than the data.
    # Its running total is a single-partition window over that small table only.
    offsets = sizes.select(
        group_col,
        "_blk",
        (
            F.sum("_n").over(
                Window.orderBy(group_col, "_blk").rowsBetween(
                    Window.unboundedPreceding, Window.currentRow
                )
            )
            - F.col("_n")
        ).alias("_offset"),
    )
    within = F.row_number().over(
        Window.partitionBy(group_col, "_blk").orderBy(position_col, *tiebreak_cols)
    )
    ranked = with_block.withColumn("_rank", within)
    # The wide side is already hash-partitioned on (group, block) by the window,
    # so this join moves only the small offsets table; AQE may broadcast it.
    joined = ranked.join(offsets, [group_col, "_blk"], "inner")
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_rank") - 1).cast("long")
    ).drop("_blk", "_rank", "_offset")


def _shifts(df: DataFrame, group_col: str, position_col: str) -> list | None:
    """(group, what to add to its positions to get row numbers), or None if positions repeat, are missing or have gaps.

    Bitmaps of 32,768 positions count the distinct ones exactly, so only these are shuffled.
    """
    position = F.col(position_col).cast("long")
    maps = df.groupBy(group_col, F.bitmap_bucket_number(position).alias("_map")).agg(
        F.count(F.lit(1)).alias("n"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(position))).alias("distinct"),
        F.min(position).alias("low"), F.max(position).alias("high"),
    )
    groups = maps.groupBy(group_col).agg(F.sum("n").alias("n"), F.sum("distinct").alias("distinct"), F.min("low").alias("low"), F.max("high").alias("high"))
    # One row for each group.
    before = F.sum("n").over(Window.orderBy(group_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    counted = F.col(group_col).isNotNull() & (F.col("n") == F.col("distinct")) & (F.col("n") == F.col("high") - F.col("low") + 1)
    found = bounded_values(groups.select(F.struct(F.col(group_col), before - F.col("low"), F.coalesce(counted, F.lit(False))).alias("group")), "group")
    return [(group, shift) for group, shift, _ in found] if found is not None and all(ok for _, _, ok in found) else None


def number_lines(df: DataFrame, group_col: str, position_col: str, tiebreak_cols: tuple[str, ...] = (), name: str = "row_ord") -> DataFrame:
    """``add_row_ordinal`` that moves no row if the positions of every group are whole: none repeated, missing or left out."""
    shifts = _shifts(df, group_col, position_col)
    if shifts is None:
        return add_row_ordinal(df, group_col, position_col, tiebreak_cols, name)
    fields = [T.StructField(group_col, df.schema[group_col].dataType), T.StructField("_shift", T.LongType())]
    table = df.sparkSession.createDataFrame(shifts, T.StructType(fields))
    return df.join(F.broadcast(table), group_col).withColumn(name, F.col(position_col).cast("long") + F.col("_shift")).drop("_shift")
