"""Record cleaning: de-duplication, blanks, code checks, projections and text filters.

Every operator is a ``DataFrame -> DataFrame`` function built from native
expressions. Comparisons are exact: no trimming or case folding happens unless
an operator says so.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.functions.text import (
    MISSING_TOKENS,
    is_numeric_only,
    null_if_blank,
    null_if_missing_token,
)
from faultline.operators.sizing import bounded_values, broadcast_if_small


def null_missing_tokens(
    df: DataFrame, columns: Iterable[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Turn values exactly equal to a missing-value token into NULL in ``columns``."""
    targets = set(columns)
    return df.select(
        *[
            null_if_missing_token(F.col(c), tokens).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order_col: str = "row_ord") -> DataFrame:
    """Keep, per key, the row with the lowest ``order_col``; NULL keys form one key.

    Planned as a ranking window with a per-partition group limit before the
    shuffle, so a key held by a third of all rows sends at most one row per
    map task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    return (
        df.withColumn("_first", F.row_number().over(w))
        .where(F.col("_first") == 1)
        .drop("_first")
    )


def blank_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Make empty and white-space-only strings NULL; other values stay untrimmed.

    ``columns`` defaults to every string column.
    """
    if columns is None:
        targets = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    else:
        targets = set(columns)
    return df.select(
        *[null_if_blank(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def semi_join_codes(df: DataFrame, codes: DataFrame, column: str, code_column: str = "code") -> DataFrame:
    """Keep rows whose ``column`` equals some non-null ``codes.code_column`` exactly.

    A code listed twice keeps a row once (semi join); NULL never matches. The
    dictionary is broadcast only after its size is checked.
    """
    return _join_codes(df, codes, column, code_column, "left_semi")


def anti_join_codes(df: DataFrame, codes: DataFrame, column: str, code_column: str = "code") -> DataFrame:
    """Keep the rows that ``semi_join_codes`` drops: ``column`` is NULL or no code of the dictionary."""
    return _join_codes(df, codes, column, code_column, "left_anti")


def _join_codes(df: DataFrame, codes: DataFrame, column: str, code_column: str, how: str) -> DataFrame:
    dictionary = (
        codes.where(F.col(code_column).isNotNull())
        .select(F.col(code_column).alias("_code"))
        .distinct()
    )
    return df.join(broadcast_if_small(dictionary), F.col(column) == F.col("_code"), how)


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``subset``; empty strings are values."""
    return df.na.drop(how="any", subset=list(subset))


def filter_codes(df: DataFrame, column: str, codes: Sequence[str]) -> DataFrame:
    """Keep rows whose ``column`` is exactly one of ``codes``; NULL is dropped."""
    return df.where(F.col(column).isin(list(codes)))


def keep_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the listed columns present in ``df``, in ``df``'s order; absent names are ignored."""
    wanted = set(columns)
    return df.select(*[c for c in df.columns if c in wanted])


def select_text_label(
    df: DataFrame, text_col: str, label_col: str, id_col: str = "row_ord"
) -> DataFrame:
    """Project to ``(id, text, label)``; a missing source column is an error."""
    missing = [c for c in (id_col, text_col, label_col) if c not in df.columns]
    if missing:
        raise ValueError(f"select_text_label: columns not found: {missing}")
    return df.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")
    )


def fill_nulls(df: DataFrame, value: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NULL with ``value`` in every string column (or in ``columns``).

    Non-string columns are cast to string first when named explicitly, since a
    fill value only applies to columns of its own type.
    """
    if columns is None:
        targets = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        targets = list(columns)
    return df.select(
        *[
            F.coalesce(F.col(c).cast("string"), F.lit(value)).alias(c) if c in targets else F.col(c)
            for c in df.columns
        ]
    )


def drop_sentinel_text(df: DataFrame, sentinel: str, text_col: str = "text") -> DataFrame:
    """Drop rows whose text equals ``sentinel`` exactly (NULL text is kept)."""
    c = F.col(text_col)
    return df.where(c.isNull() | (c != F.lit(sentinel)))


def drop_numeric_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop rows whose text is non-empty and made only of numeric characters."""
    c = F.col(text_col)
    return df.where(c.isNull() | ~is_numeric_only(c))


def label_counts(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per label: a map-side-combined aggregate, one row per label."""
    return df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))


def drop_rare_labels(
    df: DataFrame, label_col: str = "label", min_count: int = 2, label_bound: int | None = None
) -> DataFrame:
    """Keep rows whose label occurs at least ``min_count`` times in ``df``.

    Counts are a partial-then-final aggregate. When the caller knows the
    labels come from a list of at most ``label_bound`` values, the kept labels
    are broadcast into a semi join within the same plan. Otherwise the kept
    labels are listed first, after a size check, and become a literal filter;
    an unbounded list stays a shuffle semi join.
    """
    kept = label_counts(df, label_col).where(F.col("n") >= min_count).select(F.col(label_col).alias("_kept_label"))
    cond = F.col(label_col).eqNullSafe(F.col("_kept_label"))
    if label_bound is not None:
        return df.join(F.broadcast(kept), cond, "left_semi")
    values = bounded_values(kept, "_kept_label")
    if values is not None:
        c = F.col(label_col)
        keep_null = any(v is None for v in values)
        lit_cond = c.isin([v for v in values if v is not None])
        if keep_null:
            lit_cond = lit_cond | c.isNull()
        return df.where(lit_cond)
    return df.join(kept, cond, "left_semi")
