"""Splitting the labelled corpus: ten seeded draws of test, validation and train rows.

Per fold, the test set holds ceil(0.2 n) rows in class proportion; of the
other rows, ceil(0.2 m) become validation without regard to class, and the
rest train. Labels are encoded once, by sorted code, for all splits. The
assignment is a pure function of row ids and the seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import presets as P
from faultline.operators import sampling as S
from faultline.plans import records as R
from faultline.sources import split_folders as SF
from faultline.sources.csv_files import read_csv_lines
from faultline.sources.tables import write_table
from faultline.sources.workspace import run_dir, stored_copy

SPLIT_COLUMNS = 3  # id, text, label as written per fold and split


# ---------------------------------------------------------------- frames


def make_splits_frame(
    corpus: DataFrame,
    folds: int | Sequence[int] = P.N_FOLDS,
    test_fraction: float = P.TEST_FRACTION,
    val_fraction: float = P.VAL_FRACTION,
    seed: int = P.SEED,
    stratify_val: bool = False,
) -> DataFrame:
    """``(fold, id, split, label, label_id)``: one role per fold and corpus row.

    ``folds`` is a number of folds or a list of those to draw. ``corpus`` is read
    twice, so it should be stored.
    """
    classes = S.classes_of(corpus)
    tests = S.stratified_shuffle_split(corpus, folds, test_fraction, seed, classes=classes)
    n_rest = None if stratify_val else classes.n_rows - S.ceil_fraction(classes.n_rows, test_fraction)
    roles = S.holdout_split(tests, val_fraction, seed, stratify=stratify_val, with_tests=True, n_rest=n_rest)
    return S.encode_labels(roles, classes).select("fold", "id", "split", "label", "label_id")


# ---------------------------------------------------------------- jobs


def corpus_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, label) of the labelled corpus; no text is stored for the passes that follow."""
    return R.labelled_corpus(spark, tables_dir, columns=("id", "label"))


def stratified_shuffle_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten independent class-proportional test draws over the labelled corpus."""
    return S.stratified_shuffle_split(corpus_ids(spark, tables_dir), P.N_FOLDS, P.TEST_FRACTION, P.SEED)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold, a fifth of the non-test rows as validation, regardless of class."""
    tests = stored_copy(stratified_shuffle_split(spark, tables_dir))
    return S.holdout_split(tests, P.VAL_FRACTION, P.SEED, stratify=False)


def stratified_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold, a class-proportional fifth of the non-test rows as validation."""
    tests = stored_copy(stratified_shuffle_split(spark, tables_dir))
    return S.holdout_split(tests, P.VAL_FRACTION, P.SEED, stratify=True)


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus labels mapped to 0..k-1 in code-point order."""
    ids = corpus_ids(spark, tables_dir)
    return S.encode_labels(ids, S.classes_of(ids)).select("id", "label", "label_id")


def make_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus row's role in each of ten folds, with its encoded label."""
    return make_splits_frame(corpus_ids(spark, tables_dir))


def label_encode_per_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels encoded separately within each fold and split; a missing class shifts ids."""
    splits = make_splits(spark, tables_dir)
    out = S.encode_labels_per_group(splits, ["fold", "split"])
    return out.select("fold", "id", "split", "label", "split_label_id")


def split_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per fold, split and label."""
    return make_splits(spark, tables_dir).groupBy("fold", "split", "label").agg(F.count(F.lit(1)).alias("n"))


def validation_class_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels missing from a fold's validation set, with their train rows there."""
    counts = split_label_counts(spark, tables_dir)
    val = counts.where(F.col("split") == "val").select("fold", "label")
    train = counts.where(F.col("split") == "train").select("fold", "label", F.col("n").alias("n_train"))
    # Every corpus row appears in every fold, so a fold's (fold, label) pairs
    # across its splits are all corpus labels: at most folds x k rows.
    grid = counts.select("fold", "label").distinct()
    missing = grid.join(val, ["fold", "label"], "left_anti")
    return missing.join(train, ["fold", "label"], "left").select(
        "fold", "label", F.coalesce(F.col("n_train"), F.lit(0)).cast("long").alias("n_train")
    )


def test_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many corpus rows fall in the test set 0, 1, ... 10 times across the folds."""
    splits = make_splits(spark, tables_dir)
    per_id = splits.groupBy("id").agg(F.count(F.when(F.col("split") == "test", 1)).cast("int").alias("t"))
    hist = per_id.groupBy("t").agg(F.count(F.lit(1)).alias("n_ids"))
    values = spark.range(P.N_FOLDS + 1).select(F.col("id").cast("int").alias("t"))
    return values.join(F.broadcast(hist), "t", "left").select(
        F.col("t").alias("times_in_test"), F.coalesce(F.col("n_ids"), F.lit(0)).cast("long").alias("n_ids")
    )


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per fold and split as written, and the written column count."""
    splits = make_splits(spark, tables_dir)
    return splits.groupBy("fold", "split").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(SPLIT_COLUMNS)
    )


# ---------------------------------------------------------------- the full preparation


def prepare_corpus_frame(corpus: DataFrame, **split_args) -> DataFrame:
    """Split roles joined with the corpus text: (fold, id, split, text, label, label_id)."""
    return with_text(make_splits_frame(corpus, **split_args), corpus)


def with_text(roles: DataFrame, corpus: DataFrame) -> DataFrame:
    """``roles`` with the text of each id, one row per fold.

    An id's roles meet its text as one array, and are spread out after that: no shuffle carries a text more than once.
    """
    packed = roles.groupBy("id", "label", "label_id").agg(F.collect_list(F.struct("fold", "split")).alias("roles"))
    joined = packed.join(corpus.select("id", "text"), "id")
    return joined.select("id", "text", "label", "label_id", F.inline("roles")).select("fold", "id", "split", "text", "label", "label_id")


def prepare_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw files to ten stratified splits of encoded maintenance narratives.

    Writes the stacked, cleaned and extract tables, the corpus, one folder per
    fold and split of (id, text, label_id), and each fold's validation labels
    unencoded. Returns the assignments with text.
    """
    out = out_dir or run_dir(spark, "prepare_corpus")
    return write_prepared(R.build_labelled_corpus(spark, tables_dir, out), out)


def write_prepared(corpus: DataFrame, out: str) -> DataFrame:
    """Write the split folders and validation labels of a stored corpus; returns the assignments with text."""
    roles = write_table(make_splits_frame(corpus), f"{out}/roles")
    SF.write_splits(with_text(roles, corpus), f"{out}/splits", gather=False)
    SF.write_actual_labels(roles, f"{out}/actual")
    # The text of every fold is stored once, in the split folders; codes come from one row per label.
    names = write_table(roles.select("label_id", "label").distinct(), f"{out}/labels")
    written = SF.read_all_splits(corpus.sparkSession, f"{out}/splits").withColumnRenamed("label", "label_id")
    return written.join(F.broadcast(names), "label_id").select("fold", "id", "split", "text", "label", "label_id")


def csv_files_to_splits(spark: SparkSession, paths: Sequence[str], codes_path: str, out_dir: str | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Headed CSV files of records, in the order of ``paths``, to ten written splits.

    ``codes_path`` is a CSV file that lists the valid cause codes in ``code``. Writes what
    ``prepare_corpus`` writes, and returns the same columns.
    """
    out = out_dir or run_dir(spark, "csv_files_to_splits")
    codes = write_table(read_csv_lines(spark, codes_path, encoding).select("code"), f"{out}/codes")
    extract = write_table(R.extract_maintenance_frame(R.clean_csv_files(spark, paths, codes, out, encoding)), f"{out}/extract")
    return write_prepared(write_table(R.labelled_corpus_frame(extract), f"{out}/corpus"), out)


def split_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every fold's splits as folders and read all of them back."""
    out = out_dir or run_dir(spark, "split_sink")
    corpus = write_table(R.labelled_corpus(spark, tables_dir), f"{out}/corpus")
    prepared = prepare_corpus_frame(corpus)
    SF.write_splits(prepared, f"{out}/splits", gather=False)
    return SF.read_all_splits(spark, f"{out}/splits")


def split_scan(spark: SparkSession, tables_dir: str, fold: int = P.TRAIN_FOLD, split: str = "train") -> DataFrame:
    """Write the split folders, then load one fold's named set from them."""
    out = run_dir(spark, "split_scan")
    corpus = write_table(R.labelled_corpus(spark, tables_dir), f"{out}/corpus")
    SF.write_splits(prepare_corpus_frame(corpus), f"{out}/splits", gather=False)
    return SF.read_split(spark, f"{out}/splits", fold, split)


def actual_labels_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each fold's validation labels unencoded and read them back."""
    out = out_dir or run_dir(spark, "actual_labels_sink")
    SF.write_actual_labels(make_splits(spark, tables_dir), f"{out}/actual")
    return SF.read_actual_labels(spark, f"{out}/actual")


def compare_assignments(first: DataFrame, second: DataFrame) -> DataFrame:
    """``(fold, n_rows, n_same, n_differ)`` for two split assignments of one corpus.

    Rows are matched by (fold, id); a row differs when its split or encoded
    label differs or when only one assignment has it. The match is a shuffle
    join on (fold, id), a key that is unique per side, so no key is hot.
    """
    a = first.select("fold", "id", F.col("split").alias("_split_a"), F.col("label_id").alias("_label_a"))
    b = second.select("fold", "id", F.col("split").alias("_split_b"), F.col("label_id").alias("_label_b"))
    same = F.col("_split_a").eqNullSafe(F.col("_split_b")) & F.col("_label_a").eqNullSafe(F.col("_label_b"))
    both = F.col("_split_a").isNotNull() & F.col("_split_b").isNotNull()
    matched = a.join(b, ["fold", "id"], "full_outer").withColumn("_same", both & same)
    return matched.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_same"), 1)).alias("n_same"),
        F.count(F.when(~F.col("_same"), 1)).alias("n_differ"),
    )


def split_reproducibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs of the split with the same seed over differently laid-out input.

    The second run reads the corpus hashed into another number of partitions
    with rows in reverse id order, so any dependence of the assignment on
    partitioning or row order shows up as differing rows (expected: none).
    """
    corpus = corpus_ids(spark, tables_dir)
    n_parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions")) + 3
    shuffled = corpus.repartition(n_parts, F.xxhash64(F.lit(P.SEED + 1), F.col("id"))).sortWithinPartitions(
        F.col("id").desc()
    )
    return compare_assignments(make_splits_frame(corpus), make_splits_frame(shuffled))
