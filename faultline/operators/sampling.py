"""Exact, repeatable, distributed train / validation / test splits and label encoding.

A split draws, per fold, exactly ``quota`` rows of each group (a class, or the
whole fold). Rows are ordered within a group by a seeded hash of
``(seed, purpose, fold, id)`` and the lowest ``quota`` are chosen, so the
choice depends only on ids and the seed: never on partitioning or row order.

Where no group has more rows than a task can rank, a ranking window chooses them.
Beyond that, no group is sorted in one task.
Rows fall into buckets by a hash prefix; a small table of bucket sizes and
their running totals locates the one bucket per group that holds the quota's
boundary, and only that bucket is ranked. The boundary row becomes a
per-group threshold (one row per group), and every row
compares itself with it in a plain map. Both ways choose the same rows.

Quotas and label ids come from a table with one row per label, which stays in
Spark, so there can be any number of labels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.ranking import SINGLE_TASK_MAX_ROWS, rank_in_order
from faultline.operators.sizing import BROADCAST_MAX_ROWS, bounded_values
from faultline.sources.workspace import stored_copy

MAX_GROUPS = 100_000


def ceil_fraction(n: int, fraction: float) -> int:
    """ceil(fraction * n) in exact arithmetic (0.2 * 15 is 3, not 4)."""
    f = Fraction(str(fraction))
    return -((-n * f.numerator) // f.denominator)


def counts_by(df: DataFrame, columns: Sequence[str]) -> dict:
    """Rows per combination of ``columns`` as a dict keyed by tuples.

    The aggregate is partial-then-final and is checked to be small before it
    reaches the driver.
    """
    agg = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    pairs = bounded_values(agg.select(F.struct(*columns, "_n").alias("p")), "p", MAX_GROUPS)
    if pairs is None:
        raise ValueError(f"more than {MAX_GROUPS} distinct groups of {list(columns)}")
    return {tuple(p[:-1]): int(p[-1]) for p in pairs}


def group_counts(df: DataFrame, column: str) -> dict:
    """Rows per value of ``column`` as a dict."""
    return {k[0]: v for k, v in counts_by(df, [column]).items()}


@dataclass
class Classes:
    """The labels of a table: a stored ``(label, n)`` row for each, and how many rows and labels there are."""

    table: DataFrame
    label_col: str
    n_rows: int
    n_classes: int
    smallest: int
    largest: int


def classes_of(df: DataFrame, label_col: str = "label") -> Classes:
    table = stored_copy(df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")))
    found = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.min("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    return Classes(table, label_col, *map(int, found))


def _proportional(n: F.Column, share: F.Column, total: F.Column) -> tuple[F.Column, F.Column]:
    """The whole part of n * share / total, and the remainder of the division, exactly."""
    product = n.cast("decimal(38,0)") * share.cast("decimal(19,0)")
    remainder = product % total.cast("decimal(19,0)")
    return ((product - remainder) / total.cast("decimal(19,0)")).cast("long"), remainder


def apportion(classes: Classes, share: int) -> DataFrame:
    """``(label, quota)``: ``share`` rows spread over the labels in proportion to their rows.

    Each label gets the whole part of its share; the spare places go to the largest
    remainders, ties to the label first in code-point order.
    """
    label = classes.label_col
    base, remainder = _proportional(F.col("n"), F.lit(share), F.lit(max(classes.n_rows, 1)))
    parts = classes.table.select(label, base.alias("base"), remainder.alias("remainder"))
    spare = share - int(parts.agg(F.sum("base")).first()[0] or 0)
    ranked = rank_in_order(parts, [F.col("remainder").desc(), F.col(label).asc()], "place", n_rows=classes.n_classes)
    return ranked.select(label, (F.col("base") + (F.col("place") <= spare).cast("long")).alias("quota"))


def stratified_quotas(classes: Classes, fraction: float) -> DataFrame:
    """Per-class test quotas: ceil(fraction * n) rows in class proportion.

    Raises when a class has under two rows or a side has fewer rows than classes.
    """
    if classes.n_classes and classes.smallest < 2:
        rare = sorted(str(r[0]) for r in classes.table.where("n < 2").select(classes.label_col).limit(20).collect())
        raise ValueError(f"classes with fewer than two rows cannot be split: {rare}")
    n_test, k = ceil_fraction(classes.n_rows, fraction), classes.n_classes
    if n_test < k or classes.n_rows - n_test < k:
        raise ValueError(
            f"test size {n_test} and train size {classes.n_rows - n_test} must each be at least the number of classes {k}"
        )
    return apportion(classes, n_test)


def seeded_hash(seed: int, purpose: str, fold: F.Column, id_col: F.Column) -> F.Column:
    """Hex md5 of ``seed:purpose:fold:id``: the repeatable order of rows within a group."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), fold.cast("string"), id_col.cast("string")))


def bucket_chars_for(max_group_rows: int, target_rows: int = 1 << 18) -> int:
    """Hash-prefix length giving about ``target_rows`` rows per bucket in the largest group."""
    if max_group_rows <= target_rows:
        return 1
    return max(1, min(8, math.ceil(math.log(max_group_rows / target_rows, 16))))


def select_lowest(
    rows: DataFrame,
    group_cols: Sequence[str],
    quotas: DataFrame | int,
    hash_col: str = "_h",
    id_col: str = "id",
    selected_col: str = "selected",
    bucket_chars: int = 3,
    largest: int | None = None,
    n_quotas: int = 0,
) -> DataFrame:
    """Mark, per group, the ``quota`` rows with the smallest ``(hash, id)``.

    ``quotas`` is one number for all groups, or has ``quota`` and some of ``group_cols``;
    groups missing from it select nothing. Exactly ``min(quota, group size)`` rows are marked per group. ``largest`` is
    the size of the largest group where it is known, ``n_quotas`` the number of quotas.
    """
    keys = list(group_cols)
    small = lambda table: F.broadcast(table) if n_quotas <= BROADCAST_MAX_ROWS else table

    def with_quota(df: DataFrame) -> DataFrame:
        if isinstance(quotas, int):
            return df.withColumn("quota", F.lit(quotas))
        return df.join(small(quotas), [k for k in keys if k in quotas.columns], "left")

    if largest is not None and largest <= SINGLE_TASK_MAX_ROWS:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(hash_col, id_col))
        marked = with_quota(rows.withColumn("_place", place))
        return marked.withColumn(selected_col, F.coalesce(F.col("_place") <= F.col("quota"), F.lit(False))).drop("_place", "quota")
    rows = stored_copy(rows)  # read three times
    bucketed = rows.withColumn("_b", F.substring(F.col(hash_col), 1, bucket_chars))
    sizes = bucketed.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = (
        with_quota(
            sizes.withColumn("_before", F.sum("_n").over(running) - F.col("_n")).withColumn("_all", F.sum("_n").over(Window.partitionBy(*keys)))
        )
        .where(F.col("quota").isNotNull())
        .withColumn("quota", F.least("quota", "_all"))
        .where((F.col("_before") < F.col("quota")) & (F.col("_before") + F.col("_n") >= F.col("quota")))
        .select(*keys, "_b", (F.col("quota") - F.col("_before")).alias("_need"))
    )
    # One bucket per group straddles its quota; only its rows are ranked.
    in_straddle = bucketed.join(small(located), [*keys, "_b"], "inner")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(hash_col, id_col))
    thresholds = (
        in_straddle.withColumn("_r", rank)
        .where(F.col("_r") == F.col("_need"))
        .select(*keys, F.col(hash_col).alias("_thr_h"), F.col(id_col).alias("_thr_id"))
    )
    h, i = F.col(hash_col), F.col(id_col)
    below = (h < F.col("_thr_h")) | ((h == F.col("_thr_h")) & (i <= F.col("_thr_id")))
    return (
        rows.join(small(thresholds), keys, "left")
        .withColumn(selected_col, F.coalesce(below, F.lit(False)))
        .drop("_thr_h", "_thr_id")
    )


def fold_numbers(folds: int | Sequence[int]) -> F.Column:
    """The folds to draw, as an array: the first ``folds``, or those listed."""
    return F.array(*[F.lit(int(f)) for f in (range(folds) if isinstance(folds, int) else folds)])


def expand_folds(corpus: DataFrame, folds: int | Sequence[int]) -> DataFrame:
    """One row per (fold, corpus row): a narrow map, no shuffle."""
    return corpus.withColumn("fold", F.explode(fold_numbers(folds)))


def stratified_shuffle_split(
    corpus: DataFrame,
    folds: int | Sequence[int] = 10,
    fraction: float = 0.2,
    seed: int = 0,
    label_col: str = "label",
    classes: Classes | None = None,
) -> DataFrame:
    """``(fold, id, label, in_test)``: per fold, a class-proportional test set.

    Folds are independent draws, so test sets may overlap across folds, and a
    fold has the same rows whether it is drawn alone or with others.
    ``classes`` is worked out when not given.
    """
    classes = classes or classes_of(corpus, label_col)
    expanded = expand_folds(corpus.select("id", label_col), folds).withColumn(
        "_h", seeded_hash(seed, "test", F.col("fold"), F.col("id"))
    )
    picked = select_lowest(
        expanded, ["fold", label_col], stratified_quotas(classes, fraction), selected_col="in_test",
        bucket_chars=bucket_chars_for(classes.largest), largest=classes.largest, n_quotas=classes.n_classes,
    )
    return picked.select("fold", "id", label_col, "in_test")


# Sorts after every hash, so rows that bear it are chosen last.
NEVER = "~"


def holdout_split(
    assigned: DataFrame,
    fraction: float = 0.2,
    seed: int = 0,
    stratify: bool = False,
    label_col: str = "label",
    with_tests: bool = False,
    n_rest: int | None = None,
) -> DataFrame:
    """``(fold, id, label, split)`` for the non-test rows: ``val`` or ``train``.

    Per fold, exactly ceil(fraction * m) of the m non-test rows become ``val``;
    unstratified by default, so a class can be missing from ``val``. With
    ``stratify`` the class quotas follow the test-set rule. ``with_tests`` keeps the
    test rows too, as ``test``. ``n_rest`` is m where it is known and the same for every fold;
    it doesn't go with ``stratify``.
    """
    keys = ["fold", label_col] if stratify else ["fold"]
    share = Fraction(str(fraction))
    if n_rest is None:
        counts = stored_copy(assigned.where(~F.col("in_test")).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
        found = counts.agg(F.max("n"), F.count(F.lit(1))).first()
        largest, n_quotas = int(found[0] or 0), int(found[1])
        total = F.sum("n").over(Window.partitionBy("fold"))
        wanted = F.expr(f"(total * {share.numerator} + {share.denominator - 1}) div {share.denominator}")
        counts = counts.withColumn("total", total).withColumn("wanted", wanted)
        base, remainder = _proportional(F.col("n"), F.col("wanted"), F.col("total"))
        # One row for each label of a fold.
        place = F.row_number().over(Window.partitionBy("fold").orderBy(F.col("remainder").desc(), *keys))
        spare = F.col("wanted") - F.sum("base").over(Window.partitionBy("fold"))
        quotas = counts.withColumns({"base": base, "remainder": remainder}).select(*keys, (F.col("base") + (place <= spare).cast("long")).alias("quota"))
    else:
        largest, n_quotas, quotas = n_rest, 1, ceil_fraction(n_rest, fraction)
    hashed = assigned.withColumn("_h", F.when(F.col("in_test"), F.lit(NEVER)).otherwise(seeded_hash(seed, "val", F.col("fold"), F.col("id"))))
    picked = select_lowest(hashed, keys, quotas, selected_col="_val", bucket_chars=bucket_chars_for(largest), largest=largest, n_quotas=n_quotas)
    split = F.when(F.col("in_test"), "test").when(F.col("_val"), "val").otherwise("train")
    return (picked if with_tests else picked.where(~F.col("in_test"))).select("fold", "id", label_col, split.alias("split"))


def label_dictionary(labels: Sequence[str]) -> list[tuple[str, int]]:
    """Sorted distinct labels (code-point order) with ids 0..k-1."""
    return [(lab, i) for i, lab in enumerate(sorted(set(labels)))]


def encode_labels(df: DataFrame, classes: Classes, out_col: str = "label_id") -> DataFrame:
    """Add ``label_id``: the label's place among all, from 0, in code-point order."""
    label = classes.label_col
    ids = rank_in_order(classes.table.select(label), [F.col(label).asc()], out_col, n_rows=classes.n_classes)
    ids = ids.withColumn(out_col, (F.col(out_col) - 1).cast("int"))
    return df.join(F.broadcast(ids) if classes.n_classes <= BROADCAST_MAX_ROWS else ids, label, "left")


def encode_labels_per_group(df: DataFrame, group_cols: Sequence[str], label_col: str = "label", out_col: str = "split_label_id") -> DataFrame:
    """Encode labels separately within each group: a class absent there shifts later ids."""
    present = df.select(*group_cols, label_col).distinct()
    ranked = present.withColumn(
        out_col, (F.dense_rank().over(Window.partitionBy(*group_cols).orderBy(label_col)) - 1).cast("int")
    )
    return df.join(F.broadcast(ranked), [*group_cols, label_col], "left")
