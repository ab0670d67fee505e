"""Jobs over stored checkpoint scores: predictions, accuracy, confusion, loss, selection.

``checkpoint_scores`` holds, per fold, checkpoint epoch and held-out split, the
class scores a model gave each row. The class dictionary (id to code) is read
from the table's own ``(actual, actual_code)`` pairs, never typed by hand.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import presets as P
from faultline.functions.scores import argmax, is_usable, softmax
from faultline.operators import metrics as M
from faultline.operators.sizing import bounded_values
from faultline.sources.json_records import write_json_lines, write_json_record
from faultline.sources.tables import read_table
from faultline.sources.workspace import run_dir

SCORES_TABLE = "checkpoint_scores"
N_CLASSES = P.SCORED_CLASSES
REPORT_FOLD = P.TRAIN_FOLD
REPORT_EPOCH = 2
REPORT_SPLIT = "val"


def checkpoint_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORES_TABLE)


def class_dictionary(scores: DataFrame) -> list[tuple[int, str]]:
    """The (class id, code) pairs found in the scores table, checked to be small."""
    pairs = scores.select(F.struct(F.col("actual").cast("int"), F.col("actual_code")).alias("p")).distinct()
    values = bounded_values(pairs, "p", max_rows=10_000)
    if values is None:
        raise ValueError("class dictionary is unexpectedly large")
    return sorted((int(v[0]), v[1]) for v in values)


def scored_set(spark: SparkSession, tables_dir: str, fold=REPORT_FOLD, epoch=REPORT_EPOCH, split=REPORT_SPLIT) -> DataFrame:
    """The rows of one fold, checkpoint and split (filters reach the Parquet scan)."""
    return checkpoint_scores(spark, tables_dir).where(
        (F.col("fold") == fold) & (F.col("epoch") == epoch) & (F.col("split") == split)
    )


def usable_predictions(df: DataFrame) -> DataFrame:
    """Usable rows only, with ``predicted``."""
    return df.where(is_usable(F.col("logits"), N_CLASSES)).withColumn("predicted", argmax(F.col("logits")))


# ---------------------------------------------------------------- per row


def predicted_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored row's predicted class: the first position of its highest score."""
    return checkpoint_scores(spark, tables_dir).select("score_id", argmax(F.col("logits")).alias("predicted"))


def class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored row's softmax probabilities and its top probability."""
    return M.class_probabilities(checkpoint_scores(spark, tables_dir))


# ---------------------------------------------------------------- one scored set


def scored_set_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of fold 5, checkpoint 2 on validation, over usable rows."""
    return M.accuracy(usable_predictions(scored_set(spark, tables_dir)))


def scored_set_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 7 x 7 confusion counts of fold 5, checkpoint 2 on validation."""
    return M.confusion_counts(usable_predictions(scored_set(spark, tables_dir)), N_CLASSES)


def scored_set_confusion_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts with each cell's share of its predicted class."""
    return M.confusion_normalized(scored_set_confusion_counts(spark, tables_dir))


def scored_set_confusion_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts with class codes on both axes: the table behind a heat map."""
    classes = class_dictionary(checkpoint_scores(spark, tables_dir))
    return M.confusion_wide(scored_set_confusion_counts(spark, tables_dir), classes)


def scored_set_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of fold 5, checkpoint 2 on validation."""
    classes = class_dictionary(checkpoint_scores(spark, tables_dir))
    return M.class_report(scored_set_confusion_counts(spark, tables_dir), classes)


# ---------------------------------------------------------------- all checkpoints


def checkpoint_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss, accuracy and row counts of every fold, checkpoint and split."""
    return M.evaluate(checkpoint_scores(spark, tables_dir), ["fold", "epoch", "split"], N_CLASSES)


def checkpoint_metrics(spark: SparkSession, tables_dir: str, metrics: Mapping[str, Column] | None = None) -> DataFrame:
    """Named metrics of every fold, checkpoint and split, one row each.

    ``metrics`` maps names to aggregates over ``logits`` and ``actual``; the
    default is accuracy, balanced accuracy and accuracy of the two best classes.
    """
    scores = checkpoint_scores(spark, tables_dir)
    return M.evaluate_metrics(scores, ["fold", "epoch", "split"], N_CLASSES, metrics or M.ranking_metrics(N_CLASSES))


def misclassified_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation rows that each fold's best checkpoint got wrong, with the report's narrative.

    ``secondary_match`` tells whether the predicted code is one of the report's
    secondary cause codes. Rows whose report is missing stay, without narrative.
    """
    best = best_checkpoints(spark, tables_dir).select("fold", F.col("best_epoch").alias("epoch"))
    scored = usable_predictions(checkpoint_scores(spark, tables_dir).where(F.col("split") == "val"))
    codes = F.array(*map(F.lit, P.SCORED_CODES))
    wrong = scored.where(F.col("predicted") != F.col("actual")).join(best, ["fold", "epoch"]).select(
        "score_id", "fold", "epoch", "line_ref", "actual_code", F.element_at(codes, F.col("predicted") + 1).alias("predicted_code"),
        F.array_max(softmax(F.col("logits"))).alias("confidence"),
    )
    reports = read_table(spark, tables_dir, "incident_reports").select(
        F.col(P.LINE_ID).alias("line_ref"), P.REPORT_NUMBER, F.col(P.NARRATIVE).alias("narrative"), *P.SECONDARY_CODES
    )
    secondary = [F.col("predicted_code").eqNullSafe(F.col(c)) for c in P.SECONDARY_CODES]
    return wrong.join(reports, "line_ref", "left").select(
        *wrong.columns, P.REPORT_NUMBER, "narrative", (secondary[0] | secondary[1]).alias("secondary_match")
    )


def best_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold, the checkpoint with the lowest test loss."""
    return M.select_best_checkpoint(checkpoint_evaluation(spark, tables_dir), select_on="test")


def evaluation_report_frame(evaluation: DataFrame, select_on: str = "test", report_on: str = "val") -> DataFrame:
    best = M.select_best_checkpoint(evaluation, select_on=select_on)
    reported = evaluation.where(F.col("split") == report_on).select(
        "fold",
        F.col("epoch").alias("best_epoch"),
        F.col("n").alias("n_val"),
        F.col("loss").alias("val_loss"),
        F.col("accuracy").alias("val_accuracy"),
        F.col("n_unusable"),
    )
    return best.join(reported, ["fold", "best_epoch"], "left").select(
        F.col("fold").cast("int").alias("fold"),
        "best_epoch",
        "val_accuracy",
        "val_loss",
        F.coalesce(F.col("n_val"), F.lit(0)).cast("long").alias("n_val"),
        F.coalesce(F.col("n_unusable"), F.lit(0)).cast("long").alias("n_unusable"),
    )


def evaluation_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per fold: the checkpoint of lowest test loss and its validation accuracy and loss.

    Writes one JSON metrics record per fold under ``metrics/fold=<n>``.
    """
    out = out_dir or run_dir(spark, "evaluation_report")
    report = evaluation_report_frame(checkpoint_evaluation(spark, tables_dir))
    report.write.partitionBy("fold").json(f"{out}/metrics", ignoreNullFields=False)
    back = spark.read.schema(
        "best_epoch int, val_accuracy double, val_loss double, n_val long, n_unusable long, fold int"
    ).json(f"{out}/metrics")
    return back.select("fold", "best_epoch", "val_accuracy", "val_loss", "n_val", "n_unusable")


# ---------------------------------------------------------------- sinks


def metrics_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy of fold 5, checkpoint 2 on validation, written as a JSON metrics record."""
    out = out_dir or run_dir(spark, "metrics_sink")
    acc = scored_set_accuracy(spark, tables_dir).select("accuracy")
    return write_json_record(acc, f"{out}/metrics.json", "accuracy double")


def prediction_pairs_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One (actual, predicted) JSON line per row of fold 5, checkpoint 2 on validation."""
    out = out_dir or run_dir(spark, "prediction_pairs_sink")
    pairs = scored_set(spark, tables_dir).select(
        "score_id", F.col("actual").cast("int").alias("actual"), argmax(F.col("logits")).alias("predicted")
    )
    return write_json_lines(pairs, f"{out}/pairs", "score_id long, actual int, predicted int")
