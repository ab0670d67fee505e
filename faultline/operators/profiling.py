"""Table profiles: distinct values, value counts, missing values, shapes, lengths.

Each profile is one aggregate (partial on the map side, final after a small
shuffle) whose output has one row per column, value, group or quantile, never
one row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.text import char_length, word_count
from faultline.operators.ranking import SINGLE_TASK_MAX_ROWS, rank_in_order


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` as ``value``, NULL included once if present."""
    return df.select(F.col(column).alias("value")).distinct()


def value_counts(df: DataFrame, column: str, single_task_max_rows: int = SINGLE_TASK_MAX_ROWS) -> DataFrame:
    """``(value, n, rank)``: rows per non-null value, ranked by n descending then value.

    The rank is taken over the aggregated counts, one row per distinct value;
    a column with many distinct values (report numbers, say) is ranked by a
    distributed sort rather than in one task.
    """
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = rank_in_order(counts, [F.col("n").desc(), F.col("value").asc()], "rank", single_task_max_rows)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def null_counts(df: DataFrame) -> DataFrame:
    """``(column, n_null)`` for every column; NaN counts as missing in float columns."""
    aggs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count(F.when(missing, 1)).cast("long").alias(field.name))
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f.name).alias("n_null")) for f in df.schema.fields])
    return wide.select(F.inline(pairs))


def head(df: DataFrame, n: int = 5, order_col: str = "row_ord") -> DataFrame:
    """The ``n`` rows with the smallest ``order_col``: a top-n, never a full sort."""
    return df.orderBy(F.col(order_col).asc()).limit(n)


def columns_carried(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """``(group, n_rows, n_columns)``: lines per group and how many of ``columns`` are non-null on any line."""
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.max(F.col(c).isNotNull().cast("int")).alias(f"_has_{i}") for i, c in enumerate(columns)
    ]
    per = df.groupBy(group_col).agg(*aggs)
    carried = sum((F.col(f"_has_{i}") for i in range(len(columns))), F.lit(0))
    return per.select(group_col, "n_rows", carried.cast("int").alias("n_columns"))


def duplicate_keys(
    df: DataFrame, key: str, order_col, version_cols: Sequence[str], file_col: str, first_name: str = "first_row_ord"
) -> DataFrame:
    """Keys on two or more rows: lines, first position, distinct versions and files.

    ``order_col`` is a column name or expression; the smallest value per key
    is returned as ``first_name``.

    Distinct counts are rewritten by Spark into a two-level aggregate, so a key
    with many rows is counted in parts before the final merge. A version is
    compared by the SHA-256 digest of its JSON form: equal rows give equal
    digests, and the shuffle carries 64 characters per line instead of every
    text column.
    """
    version = F.sha2(F.to_json(F.struct(*[F.col(c) for c in version_cols])), 256)
    per = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(order_col).alias(first_name),
        F.countDistinct(version).alias("n_versions"),
        F.countDistinct(file_col).alias("n_files"),
    )
    return per.where(F.col("n_lines") >= 2).select(
        key,
        F.col("n_lines").cast("long"),
        F.col(first_name),
        F.col("n_versions").cast("long"),
        F.col("n_files").cast("long"),
    )


def text_length_profile(df: DataFrame, text_col: str = "text", label_col: str = "label", word_limit: int = 510) -> DataFrame:
    """Per label: rows, min / max / mean words, max characters, rows over ``word_limit`` words."""
    words = word_count(F.col(text_col))
    chars = char_length(F.col(text_col))
    measured = df.select(label_col, words.alias("_w"), chars.alias("_c"))
    return measured.groupBy(label_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_w").cast("long").alias("min_words"),
        F.max("_w").cast("long").alias("max_words"),
        F.avg("_w").alias("avg_words"),
        F.max("_c").cast("long").alias("max_chars"),
        F.count(F.when(F.col("_w") > word_limit, 1)).cast("long").alias(f"n_over_{word_limit}"),
    )


def approx_distinct_by(df: DataFrame, group_col: str, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``column`` values per group."""
    return df.groupBy(group_col).agg(F.approx_count_distinct(column, rsd).cast("long").alias("approx_distinct"))


def length_quantiles(df: DataFrame, text_col: str, quantiles: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """``(q, chars)``: approximate quantiles of text length; each value is an actual length.

    Rank error is at most n / accuracy.
    """
    lengths = df.select(char_length(F.col(text_col)).alias("_len"))
    qs = [float(q) for q in quantiles]
    est = lengths.agg(F.percentile_approx("_len", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("chars"))
    return est.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("chars").cast("long"))
