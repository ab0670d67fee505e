"""Split folders: one folder per fold and split, and per-fold validation labels.

Layout under a root: ``fold=<f>/split=<s>/`` holding ``(id, text, label)`` with
the encoded label, and ``fold=<f>/`` under the actual-labels root holding
``(id, label)`` with the label as text. Reading one fold and split prunes every
other folder; nothing else is listed or read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.sources.tables import COMPRESSION

SPLIT_NAMES = ("train", "test", "val")
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
SPLIT_SCHEMA = "id long, text string, label int"


def write_splits(prepared: DataFrame, root: str, folds: int = 10, fmt: str = "parquet", gather: bool = True) -> None:
    """Write ``(id, text, label_id as label)`` per fold and split, one folder each.

    Partition folders appear for every non-empty set; a set with no rows gets
    an empty folder of the same schema, so all ``folds x 3`` folders exist.
    Every task writes a file to each set. With ``gather`` the rows of a set first
    meet in as many tasks as their size asks for; leave it out where the tasks
    hold enough rows already, as that shuffles the text of all folds.
    """
    rows = prepared.select(
        F.col("fold").cast("int").alias("fold"),
        "split",
        "id",
        "text",
        F.col("label_id").cast("int").alias("label"),
    )
    rows = rows.hint("rebalance", F.col("fold"), F.col("split")) if gather else rows
    spark = prepared.sparkSession
    # A task writes its rows to the files of all sets at once; otherwise it would sort them by set first.
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(max(int(before), folds * len(SPLIT_NAMES))))
    try:
        _save(rows.write.partitionBy("fold", "split"), root, fmt)
    finally:
        spark.conf.set(OPEN_FILES, before)
    written = spark.read.format(fmt).schema(SPLIT_SCHEMA + ", fold int, split string").load(root)
    present = {(r.fold, r.split) for r in written.select("fold", "split").distinct().collect()}
    empty = spark.createDataFrame([], SPLIT_SCHEMA)
    for fold in range(folds):
        for split in SPLIT_NAMES:
            if (fold, split) not in present:
                _save(empty.write, f"{root}/fold={fold}/split={split}", fmt)


def _save(writer, path: str, fmt: str) -> None:
    if fmt == "parquet":
        writer.parquet(path, compression=COMPRESSION)
    elif fmt == "csv":
        writer.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    else:
        raise ValueError(f"unknown format {fmt}")


def _load(spark: SparkSession, path: str, schema: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.options(header=True, multiLine=True, escape='"').schema(schema).csv(path)


def read_all_splits(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every written row as ``(fold, split, id, text, label)``; fold and split from the folders."""
    df = _load(spark, root, SPLIT_SCHEMA + ", fold int, split string", fmt)
    return df.select(F.col("fold").cast("int").alias("fold"), "split", "id", "text", F.col("label").cast("int").alias("label"))


def read_split(spark: SparkSession, root: str, fold: int, split: str, fmt: str = "parquet") -> DataFrame:
    """One fold's named set as ``(id, text, label)``; an unknown name is an error."""
    if split not in SPLIT_NAMES:
        raise ValueError(f"unknown split {split!r}; expected one of {SPLIT_NAMES}")
    df = _load(spark, root, SPLIT_SCHEMA + ", fold int, split string", fmt)
    return df.where((F.col("fold") == fold) & (F.col("split") == split)).select(
        "id", "text", F.col("label").cast("int").alias("label")
    )


def write_actual_labels(prepared: DataFrame, root: str) -> None:
    """Each fold's validation rows as ``(id, label)`` with the label code, one folder per fold."""
    prepared.where(F.col("split") == "val").select(
        F.col("fold").cast("int").alias("fold"), "id", "label"
    ).write.partitionBy("fold").parquet(root)


def read_actual_labels(spark: SparkSession, root: str) -> DataFrame:
    df = spark.read.parquet(root)
    return df.select(F.col("fold").cast("int").alias("fold"), "id", "label")
