"""Classifier metrics over scored rows: predictions, accuracy, loss, confusion tables.

Row-level work is a native map (array functions); every table then reduces to
at most ``k * k`` rows by one partial-then-final aggregate, so the metrics of a
scored set of any size cost one pass and a tiny shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.scores import argmax, cross_entropy, is_usable, softmax


def with_predictions(
    df: DataFrame,
    scores_col: str = "logits",
    n_classes: int | None = None,
    predicted_col: str = "predicted",
) -> DataFrame:
    """Add ``predicted`` (first argmax) and, when ``n_classes`` is given, ``usable``."""
    out = df.withColumn(predicted_col, argmax(F.col(scores_col)))
    if n_classes is not None:
        out = out.withColumn("usable", is_usable(F.col(scores_col), n_classes))
    return out


def accuracy(df: DataFrame, actual_col: str = "actual", predicted_col: str = "predicted") -> DataFrame:
    """One row: ``n``, ``n_correct`` and ``accuracy`` (NULL for no rows)."""
    correct = (F.col(predicted_col) == F.col(actual_col)).cast("long")
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(correct), F.lit(0)).cast("long").alias("n_correct"),
    ).select(
        "n", "n_correct", F.try_divide(F.col("n_correct"), F.col("n")).cast("double").alias("accuracy")
    )


def class_grid(spark, n_classes: int) -> DataFrame:
    """Every (predicted, actual) pair of class ids 0..n_classes-1."""
    cells = spark.range(n_classes * n_classes)
    return cells.select(
        (F.col("id") / n_classes).cast("int").alias("predicted"),
        (F.col("id") % n_classes).cast("int").alias("actual"),
    )


def confusion_counts(
    df: DataFrame,
    n_classes: int,
    actual_col: str = "actual",
    predicted_col: str = "predicted",
) -> DataFrame:
    """Rows per (predicted, actual) pair for all ``n_classes**2`` pairs, zeros included.

    The grid is generated from ``n_classes`` (k^2 rows), never from the data.
    """
    counts = df.groupBy(
        F.col(predicted_col).cast("int").alias("predicted"), F.col(actual_col).cast("int").alias("actual")
    ).agg(F.count(F.lit(1)).alias("n"))
    grid = class_grid(df.sparkSession, n_classes)
    return (
        grid.join(F.broadcast(counts), ["predicted", "actual"], "left")
        .select("predicted", "actual", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def confusion_normalized(counts: DataFrame) -> DataFrame:
    """Each cell divided by its predicted class's total; NULL for a class never predicted."""
    total = F.sum("n").over(Window.partitionBy("predicted"))
    return counts.select(
        "predicted", "actual", "n", F.try_divide(F.col("n"), total).cast("double").alias("share")
    )


def confusion_wide(counts: DataFrame, classes: Sequence[tuple[int, str]]) -> DataFrame:
    """One row per predicted class code, one count column per actual class code."""
    codes = [code for _, code in sorted(classes)]
    names = counts.sparkSession.createDataFrame(list(classes), "class_id int, code string")
    decoded = (
        counts.join(F.broadcast(names.select(F.col("class_id").alias("predicted"), F.col("code").alias("predicted_code"))), "predicted")
        .join(F.broadcast(names.select(F.col("class_id").alias("actual"), F.col("code").alias("actual_code"))), "actual")
    )
    wide = decoded.groupBy("predicted_code").pivot("actual_code", codes).agg(F.sum("n"))
    return wide.select(
        "predicted_code", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in codes]
    )


def evaluate(
    df: DataFrame,
    group_cols: Sequence[str],
    n_classes: int,
    scores_col: str = "logits",
    actual_col: str = "actual",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Per group: usable rows ``n``, mean cross-entropy ``loss``, ``accuracy``, ``n_unusable``.

    ``extra`` adds aggregates of the caller's own, each with an alias.

    Loss is computed as logsumexp minus the true class's score, so scores in
    the thousands do not overflow. Unusable rows count only in ``n_unusable``.
    """
    scores = F.col(scores_col)
    usable = is_usable(scores, n_classes)
    loss = F.when(usable, cross_entropy(scores, F.col(actual_col)))
    correct = F.when(usable, (argmax(scores) == F.col(actual_col)).cast("double"))
    return df.groupBy(*group_cols).agg(
        F.count(F.when(usable, 1)).cast("long").alias("n"),
        F.avg(loss).alias("loss"),
        F.avg(correct).alias("accuracy"),
        F.count(F.when(~usable, 1)).cast("long").alias("n_unusable"),
        *extra,
    )


def ranking_metrics(n_classes: int, scores_col: str = "logits", actual_col: str = "actual") -> dict[str, Column]:
    """Aggregates for ``evaluate_metrics``: accuracy, its mean over the true classes, and whether the two best classes hold the true one.

    Of classes with equal scores, the one with the lower id ranks first.
    """
    scores, actual = F.col(scores_col), F.col(actual_col).cast("int")
    own = F.element_at(scores, actual + 1)
    ahead = F.size(F.filter(scores, lambda x, j: (x > own) | ((x == own) & (j < actual))))
    right = (ahead == 0).cast("double")
    recalls = F.array_compact(F.array(*[F.avg(F.when(actual == c, right)) for c in range(n_classes)]))
    mean_recall = F.aggregate(recalls, F.lit(0.0), lambda total, x: total + x) / F.size(recalls)
    return {"accuracy": F.avg(right), "balanced_accuracy": mean_recall, "top2_accuracy": F.avg((ahead <= 1).cast("double"))}


def evaluate_metrics(
    df: DataFrame, group_cols: Sequence[str], n_classes: int, metrics: Mapping[str, Column], scores_col: str = "logits"
) -> DataFrame:
    """One row per group and metric: the value of the caller's aggregate over the group's usable rows.

    ``metrics`` names aggregates over the columns of ``df``. Groups without a usable row have NULL values.
    """
    values = df.where(is_usable(F.col(scores_col), n_classes)).groupBy(*group_cols).agg(
        *[value.cast("double").alias(name) for name, value in metrics.items()]
    )
    groups = df.select(*group_cols).distinct()
    return groups.join(values, list(group_cols), "left").unpivot(list(group_cols), list(metrics), "metric", "value")


def select_best_checkpoint(
    evaluation: DataFrame,
    select_on: str = "test",
    group_col: str = "fold",
    epoch_col: str = "epoch",
) -> DataFrame:
    """Per fold, the epoch with the lowest loss on ``select_on``; the earliest on ties."""
    on_split = evaluation.where((F.col("split") == select_on) & F.col("loss").isNotNull())
    best = F.min(F.struct(F.col("loss"), F.col(epoch_col)))
    return on_split.groupBy(group_col).agg(best.alias("_best")).select(
        group_col,
        F.col("_best." + epoch_col).cast("int").alias("best_epoch"),
        F.col("_best.loss").alias("best_loss"),
    )


def class_report(counts: DataFrame, classes: Sequence[tuple[int, str]]) -> DataFrame:
    """Per class: support, precision, recall and F1 from confusion counts."""
    spark = counts.sparkSession
    names = spark.createDataFrame(list(classes), "class_id int, code string")
    diag = counts.where(F.col("predicted") == F.col("actual")).select(
        F.col("actual").alias("class_id"), F.col("n").alias("tp")
    )
    support = counts.groupBy(F.col("actual").alias("class_id")).agg(F.sum("n").alias("support"))
    predicted = counts.groupBy(F.col("predicted").alias("class_id")).agg(F.sum("n").alias("n_pred"))
    joined = names.join(diag, "class_id", "left").join(support, "class_id", "left").join(predicted, "class_id", "left")
    tp = F.coalesce(F.col("tp"), F.lit(0))
    precision = F.try_divide(tp, F.col("n_pred")).cast("double")
    recall = F.try_divide(tp, F.col("support")).cast("double")
    out = joined.select(
        "class_id", "code", F.coalesce(F.col("support"), F.lit(0)).cast("long").alias("support"),
        precision.alias("precision"), recall.alias("recall"),
    )
    p, r = F.col("precision"), F.col("recall")
    f1 = F.when(p.isNull() | r.isNull(), F.lit(None)).when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))
    return out.withColumn("f1", f1.cast("double"))


def class_probabilities(df: DataFrame, scores_col: str = "logits", id_col: str = "score_id") -> DataFrame:
    """Softmax of each row's scores and the largest probability; NULL for NULL/NaN scores."""
    scores = F.col(scores_col)
    bad = scores.isNull() | F.exists(scores, lambda x: x.isNull() | F.isnan(x))
    probs = F.when(~bad, softmax(scores))
    return df.select(id_col, probs.alias("probs")).withColumn("confidence", F.array_max("probs"))
