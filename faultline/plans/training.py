"""Training, checkpoint selection, scoring and evaluation of narrative classifiers.

Two model forms:

- ``train_classifier``: an MLlib pipeline (word tokens, hashed term
  frequencies, IDF, multinomial logistic regression) fitted by distributed
  L-BFGS on one fold's training rows.
- The epoch trainer used by ``train_and_evaluate`` and its relatives: a
  softmax-linear head over WordPiece ids that starts from naive-Bayes
  statistics of the training rows (the pretrained starting point) and is
  fine-tuned by mini-batch AdamW with the given training parameters (learning
  rate, batch size, epochs, weight decay, linear decay). A checkpoint is written after every epoch and scored
  on the fold's test rows; the checkpoint of lowest test loss is kept and
  reported on the validation rows.

All folds of a run train together: each Spark pass moves every fold's shards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline import presets as P
from faultline.functions.scores import argmax, softmax
from faultline.operators import cleaning as C
from faultline.operators import linear_model as LM
from faultline.operators import metrics as M
from faultline.operators import sampling as S
from faultline.operators import tokenization as T
from faultline.operators.sampling import counts_by
from faultline.plans import encoding as E
from faultline.plans import records as R
from faultline.plans import splitting as J
from faultline.sources.json_records import write_json_lines, write_json_record
from faultline.sources.model_store import SavedModel, load_model, save_model
from faultline.sources.tables import read_table, write_table
from faultline.sources.workspace import run_dir

# Shards of a fold, each trained by one task whose rows stream in Arrow batches.
# The number is part of the model, like the batch size: it never follows the
# cluster or the data.
SHARDS = 8

# Gradients are added up in this many levels, so that few reach the driver however many tasks work them out.
AGGREGATION_DEPTH = 4

# Documents are learned at a rate at which two epochs move the weights.
DOCUMENTS_LEARNING_RATE = 0.01


@dataclass
class TrainingRun:
    """What a run of the epoch trainer leaves behind."""

    out_dir: str
    labels: list[tuple[int, str]]
    vocab: dict[str, int]
    evaluation: list[tuple[int, int, float, float]]  # fold, epoch, test loss, test accuracy
    best_epoch: dict[int, int]
    encoded: DataFrame
    measured: list[tuple[int, int, int, dict[str, float]]]  # fold, epoch, held-out rows, the caller's metrics

    def checkpoint_path(self, epoch: int) -> str:
        return f"{self.out_dir}/checkpoints/epoch={epoch}"

    def best_params(self, spark: SparkSession) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Each fold's weights from its best checkpoint, read back from storage."""
        params = {}
        for fold, epoch in self.best_epoch.items():
            stored = spark.read.parquet(self.checkpoint_path(epoch)).where(F.col("fold") == fold)
            params[fold] = LM.read_model_frame(stored)
        return params

    def model(self, spark: SparkSession, fold: int) -> SavedModel:
        w, b = self.best_params(spark)[fold]
        return SavedModel(w, b, self.labels, self.vocab)


def special_ids(vocab: dict[str, int]) -> tuple[int, ...]:
    return tuple(vocab[t] for t in (T.PAD, T.CLS, T.SEP) if t in vocab)


def encode_prepared(
    prepared: DataFrame, vocab: dict[str, int], path: str, corpus: DataFrame | None = None, max_length: int | None = P.MAX_LENGTH
) -> DataFrame:
    """Token ids of every split row, cut at ``max_length`` unless it is None, stored per fold and split.

    With ``corpus`` (one row per id), each text is tokenized once and its ids
    joined to its roles in all folds, instead of once per fold.
    """
    if corpus is None:
        tokens = T.tokenize(prepared, vocab, keep=("fold", "id", "split", "label_id"))
    else:
        ids = T.tokenize(corpus.select("id", "text"), vocab, keep=("id",)).select("id", "ids")
        tokens = prepared.select("fold", "id", "split", "label_id").join(ids, "id")
    cut = tokens if max_length is None else tokens.withColumn("ids", T.truncate_ids(F.col("ids"), max_length, vocab[T.SEP]))
    cut.select("fold", "split", "id", "label_id", "ids").write.partitionBy("fold", "split").parquet(path)
    return prepared.sparkSession.read.parquet(path)


def train_epochs_on(
    spark: SparkSession,
    prepared: DataFrame,
    labels: list[tuple[int, str]],
    vocab: dict[str, int],
    out_dir: str,
    learning_rate: float = P.LEARNING_RATE,
    batch_size: int = P.BATCH_SIZE,
    epochs: int = P.EPOCHS,
    weight_decay: float = P.WEIGHT_DECAY,
    **how,
) -> TrainingRun:
    """Train every fold in ``prepared`` with one setting; ``how`` is as in ``train_settings_on``."""
    setting = LM.Setting(learning_rate, batch_size, epochs, weight_decay)
    return train_settings_on(spark, prepared, labels, vocab, {out_dir: setting}, **how)[0]


def train_settings_on(
    spark: SparkSession,
    prepared: DataFrame,
    labels: list[tuple[int, str]],
    vocab: dict[str, int],
    settings: Mapping[str, LM.Setting],
    seed: int = P.SEED,
    select_on: str = "test",
    corpus: DataFrame | None = None,
    n_shards: int = SHARDS,
    warm_start: bool = True,
    encoded: DataFrame | None = None,
    max_length: int | None = P.MAX_LENGTH,
    metrics: Mapping[str, Column] | None = None,
) -> list[TrainingRun]:
    """Train every fold in ``prepared`` with checkpoints and a held-out evaluation per epoch.

    ``settings`` maps a folder for the checkpoints to how they are trained. All
    settings and folds train in the same passes over the rows, each as if alone.
    With ``warm_start`` training begins from naive-Bayes weights, else from zero.
    ``encoded`` passes the token ids that an earlier run over the same rows stored.
    Texts are cut at ``max_length`` tokens, or learned and scored whole if it is None.
    ``metrics`` names aggregates over ``scores`` and ``actual`` that are worked out with
    each evaluation; training does not depend on them.
    """
    folders, settings = list(settings), tuple(settings.values())
    if encoded is None:
        encoded = encode_prepared(prepared, vocab, f"{folders[0]}/encoded", corpus, max_length)
    k, count = len(labels), len(settings)
    train = encoded.where(F.col("split") == "train").select(
        "id", F.col("fold").alias("grp"), "ids", F.col("label_id").alias("label")
    )
    held = encoded.where(F.col("split") == select_on)
    cfg = LM.TrainConfig(n_classes=k, vocab_size=max(vocab.values()) + 1, skip_ids=special_ids(vocab), settings=settings, seed=seed, n_shards=n_shards)
    shard_sizes = counts_by(train.withColumn("_shard", LM.shard_of(cfg)), ["grp", "_shard"])
    total_steps = [s.epochs * max((-(-n // s.batch_size) for n in shard_sizes.values()), default=0) for s in settings]
    starts = LM.naive_bayes_start(train, cfg) if warm_start else {}
    folds = sorted({int(grp) for grp, _ in shard_sizes})
    models = {f * count + i: starts.get(f) or LM.LinearModel.zeros(k, cfg.vocab_size) for f in folds for i in range(count)}
    runs = [TrainingRun(folder, labels, vocab, [], {}, encoded, []) for folder in folders]
    for epoch in range(1, max(s.epochs for s in settings) + 1):
        trained = LM.train_epoch(train, models, cfg, epoch, total_steps)
        models |= trained
        active = [i for i in range(count) if settings[i].epochs >= epoch]
        for i in active:
            frames = [LM.model_frame(spark, models[f * count + i].w, models[f * count + i].b).withColumn("fold", F.lit(f)) for f in folds]
            reduce(DataFrame.unionByName, frames).write.partitionBy("fold").parquet(runs[i].checkpoint_path(epoch))
        # Each held-out row meets the models of all settings in the task that reads it.
        asked = held.withColumn("setting", F.explode(F.array(*map(F.lit, active)))).withColumn("model", F.col("fold") * count + F.col("setting"))
        scored = LM.score_rows(asked, {g: (m.w, m.b) for g, m in trained.items()}, cfg.skip_ids, group_col="model", keep=("fold", "setting", "label_id"))
        own = [value.cast("double").alias(name) for name, value in (metrics or {}).items()]
        ev = M.evaluate(scored.withColumnRenamed("label_id", "actual"), ["fold", "setting"], k, scores_col="scores", extra=own)
        for r in ev.orderBy("fold").collect():
            runs[r.setting].evaluation.append((int(r.fold), epoch, r.loss, r.accuracy))
            runs[r.setting].measured.append((int(r.fold), epoch, r.n, {name: r[name] for name in metrics or {}}))
    for run in runs:
        losses = [(loss, epoch, fold) for fold, epoch, loss, _ in run.evaluation if loss is not None]
        run.best_epoch.update({fold: epoch for _, epoch, fold in sorted(losses, reverse=True)})  # the lowest loss comes last
    return runs


def score_split(spark: SparkSession, run: TrainingRun, split: str = "val") -> DataFrame:
    """``(fold, id, actual, predicted, scores)`` for a split, each fold with its best checkpoint."""
    rows = run.encoded.where(F.col("split") == split)
    scored = LM.score_rows(
        rows, run.best_params(spark), special_ids(run.vocab), group_col="fold", keep=("fold", "id", "label_id")
    )
    return scored.select(
        F.col("fold").cast("int").alias("fold"),
        "id",
        F.col("label_id").cast("int").alias("actual"),
        argmax(F.col("scores")).alias("predicted"),
        "scores",
    )


def report(spark: SparkSession, predictions: DataFrame, labels: list[tuple[int, str]], out_dir: str) -> None:
    """Write accuracy as JSON, confusion counts with predicted-class shares, and (actual, predicted) lines."""
    k = len(labels)
    write_json_record(M.accuracy(predictions).select("accuracy"), f"{out_dir}/metrics.json", "accuracy double")
    counts = M.confusion_counts(predictions, k)
    M.confusion_normalized(counts).write.parquet(f"{out_dir}/confusion")
    M.confusion_wide(counts, labels).write.parquet(f"{out_dir}/confusion_wide")
    write_json_lines(predictions.select("id", "actual", "predicted"), f"{out_dir}/pairs", "id long, actual int, predicted int")


# ---------------------------------------------------------------- corpus preparation


def incident_fold(spark: SparkSession, tables_dir: str, out: str, folds: tuple[int, ...] | None, reports: str = R.RAW_TABLE) -> tuple[DataFrame, list]:
    """Prepared incident rows (optionally of some folds) and the label dictionary."""
    corpus = write_table(R.labelled_corpus(spark, tables_dir, reports), f"{out}/corpus")
    prepared = J.prepare_corpus_frame(corpus, folds=P.N_FOLDS if folds is None else folds)
    labels = [(i, lab) for lab, i in S.label_dictionary(list(S.group_counts(corpus, "label")))]
    return write_table(prepared, f"{out}/prepared"), labels


def narrative_corpus_frame(narratives: DataFrame) -> DataFrame:
    """Ready narratives as a corpus: one row per id, missing values filled, sentinel and numeric-only text dropped.

    A missing label becomes the class ``Null``; no rare-label drop happens here.
    """
    one = narratives.dropDuplicates(["narr_id"]).select(F.col("narr_id").alias("id"), "text", "label")
    filled = C.fill_nulls(one, P.FILL_SENTINEL, ["text", "label"])
    return C.drop_numeric_text(C.drop_sentinel_text(filled, P.FILL_SENTINEL))


# ---------------------------------------------------------------- jobs


def fit_classifier(train: DataFrame, max_iterations: int = 100, tolerance: float = 1e-6, n_features: int = 1 << 18) -> PipelineModel:
    """Words, hashed term frequencies, IDF and multinomial logistic regression, fitted on ``text`` and ``label``.

    A word that no text has, or every text equally often, has variance 0 and tells nothing. It is left
    out, as each iteration sends a gradient over all features to the driver.
    """
    weights = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)\w+", gaps=False, toLowercase=False),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=n_features),
            IDF(inputCol="tf", outputCol="weighted"),
        ]
    ).fit(train)
    varying = VarianceThresholdSelector(featuresCol="weighted", outputCol="features").fit(weights.transform(train))
    stages = [weights, varying] if varying.selectedFeatures else [weights]
    regression = LogisticRegression(
        featuresCol="features" if varying.selectedFeatures else "weighted", family="multinomial", regParam=0.01, maxIter=max_iterations,
        tol=tolerance, standardization=True, aggregationDepth=AGGREGATION_DEPTH,
    )
    return PipelineModel([*stages, regression.fit(PipelineModel(stages).transform(train))])


def train_classifier(
    spark: SparkSession, tables_dir: str, fold: int = P.TRAIN_FOLD, reports: str = R.CODED_TABLE, max_iterations: int = 100,
    tolerance: float = 1e-6, n_features: int = 1 << 18,
) -> DataFrame:
    """Fit an MLlib pipeline on one fold's train rows and score its test rows."""
    out = run_dir(spark, "train_classifier")
    prepared, labels = incident_fold(spark, tables_dir, out, (fold,), reports)
    k = len(labels)
    label = F.col("label_id").cast("double").alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": k}})
    train = prepared.where(F.col("split") == "train").select("id", "text", label)
    test = prepared.where(F.col("split") == "test").select("id", "text", F.col("label_id").alias("actual"))
    model = fit_classifier(train, max_iterations, tolerance, n_features)
    model.write().save(f"{out}/pipeline")
    scored = model.transform(test).select("id", F.col("actual").cast("int"), vector_to_array("rawPrediction").alias("scores"))
    return scored.select("id", "actual", argmax(F.col("scores")).alias("predicted"), "scores")


def train_epochs(spark: SparkSession, tables_dir: str, fold: int = P.TRAIN_FOLD) -> DataFrame:
    """Per epoch: mean cross-entropy and accuracy of that epoch's checkpoint on the test rows."""
    out = run_dir(spark, "train_epochs")
    prepared, labels = incident_fold(spark, tables_dir, out, (fold,))
    run = train_epochs_on(spark, prepared, labels, E.vocabulary(spark, tables_dir), out)
    return spark.createDataFrame(
        [(e, loss, acc) for f, e, loss, acc in run.evaluation if f == fold],
        "epoch int, test_loss double, test_accuracy double",
    )


def _train_and_report(spark: SparkSession, prepared: DataFrame, labels, vocab, out: str, fold: int, **settings) -> tuple[TrainingRun, DataFrame]:
    run = train_epochs_on(spark, prepared, labels, vocab, out, **settings)
    predictions = write_table(score_split(spark, run, "val").where(F.col("fold") == fold), f"{out}/val_predictions")
    save_model(spark, f"{out}/model", run.model(spark, fold))
    report(spark, predictions, labels, f"{out}/report")
    return run, predictions


def train_and_evaluate(
    spark: SparkSession, tables_dir: str, fold: int = P.TRAIN_FOLD, reports: str = R.CODED_TABLE, out_dir: str | None = None, **settings
) -> DataFrame:
    """Train on one fold, keep the checkpoint of lowest test loss, report on validation rows.

    Writes the model with its vocabulary and label dictionary, the accuracy as
    JSON, confusion counts with predicted-class shares, and one (actual,
    predicted) JSON line per validation row. ``settings`` are those of
    ``train_epochs_on``: learning_rate, batch_size, epochs, weight_decay, seed, select_on, n_shards.
    """
    out = out_dir or run_dir(spark, "train_and_evaluate")
    prepared, labels = incident_fold(spark, tables_dir, out, (fold,), reports)
    _, predictions = _train_and_report(spark, prepared, labels, E.vocabulary(spark, tables_dir), out, fold, **settings)
    return predictions.select("id", "actual", "predicted", "scores")


def train_with_metrics(
    spark: SparkSession, tables_dir: str, metrics: Mapping[str, Column] | None = None, fold: int = P.TRAIN_FOLD, reports: str = R.CODED_TABLE
) -> DataFrame:
    """``(epoch, metric, value, n)``: the caller's metrics and the loss over the ``n`` test rows after each epoch.

    ``metrics`` names aggregates over ``scores`` and ``actual``; the default is accuracy,
    balanced accuracy and accuracy of the two best classes.
    """
    out = run_dir(spark, "train_with_metrics")
    prepared, labels = incident_fold(spark, tables_dir, out, (fold,), reports)
    metrics = M.ranking_metrics(len(labels), "scores") if metrics is None else metrics
    named = {f"metric_{i}": value for i, value in enumerate(metrics.values())}  # so that no name meets one of the evaluation's own
    run = train_epochs_on(spark, prepared, labels, E.vocabulary(spark, tables_dir), out, metrics=named)
    rows = [(epoch, "loss", loss, n) for (_, epoch, loss, _), (_, _, n, _) in zip(run.evaluation, run.measured)]
    rows += [(epoch, name, value, n) for _, epoch, n, values in run.measured for name, value in zip(metrics, values.values())]
    return spark.createDataFrame(rows, "epoch int, metric string, value double, n long")


def compare_training_settings(
    spark: SparkSession, tables_dir: str, settings: Sequence[tuple[float, int, int]] = P.COMPARED_SETTINGS,
    fold: int = P.TRAIN_FOLD, reports: str = R.CODED_TABLE, seed: int = P.SEED,
) -> DataFrame:
    """Train anew under each (learning_rate, batch_size, epochs), and save the model of lowest test loss.

    The texts are split and encoded once, and all settings train side by side. Each setting leaves its checkpoints
    and a metrics record under ``setting=<n>``; the selected model lies in ``model``.
    """
    out = run_dir(spark, "compare_training_settings")
    prepared, labels = incident_fold(spark, tables_dir, out, (fold,), reports)
    vocab = E.vocabulary(spark, tables_dir)
    encoded = encode_prepared(prepared, vocab, f"{out}/encoded")
    tried = {f"{out}/setting={number}": LM.Setting(rate, batch, epochs) for number, (rate, batch, epochs) in enumerate(settings, 1)}
    runs, rows = train_settings_on(spark, prepared, labels, vocab, tried, seed=seed, encoded=encoded), []
    for number, (run, (rate, batch, epochs)) in enumerate(zip(runs, settings), 1):
        best = run.best_epoch[fold]
        loss = next(loss for f, epoch, loss, _ in run.evaluation if (f, epoch) == (fold, best))
        accuracy = write_json_record(M.accuracy(score_split(spark, run)).select("accuracy"), f"{run.out_dir}/metrics.json", "accuracy double")
        rows.append((number, float(rate), batch, epochs, best, loss, accuracy.first()[0]))
    selected = min(range(len(rows)), key=lambda i: (rows[i][5], i))
    save_model(spark, f"{out}/model", runs[selected].model(spark, fold))
    return spark.createDataFrame(
        [(*row, i == selected) for i, row in enumerate(rows)],
        "setting int, learning_rate double, batch_size int, epochs int, best_epoch int, test_loss double, val_accuracy double, selected boolean",
    )


def suggest_cause_codes(spark: SparkSession, tables_dir: str, fold: int = P.TRAIN_FOLD, reports: str = R.CODED_TABLE, **settings) -> DataFrame:
    """A maintenance code for every report whose cause code is missing or not in the dictionary, from its narrative.

    Trains as ``train_and_evaluate`` does, then scores with the stored model. Reports without a narrative get none.
    """
    out = run_dir(spark, "suggest_cause_codes")
    prepared, labels = incident_fold(spark, tables_dir, out, (fold,), reports)
    _train_and_report(spark, prepared, labels, E.vocabulary(spark, tables_dir), out, fold, **settings)
    first = C.dedupe_keep_first(R.stack_records_frame(read_table(spark, tables_dir, reports)), [P.REPORT_NUMBER], P.ROW_ORD)
    narrow = C.blank_to_null(first.select(P.ROW_ORD, P.REPORT_NUMBER, P.CAUSE_CODE, P.NARRATIVE))
    uncoded = C.anti_join_codes(narrow, R.code_dictionary(spark, tables_dir), P.CAUSE_CODE)
    texts = C.drop_sentinel_text(C.drop_null_rows(uncoded, [P.NARRATIVE]), P.FILL_SENTINEL, P.NARRATIVE)
    rows = write_table(texts, f"{out}/uncoded")
    scored = predict_texts(spark, rows.select(F.col(P.ROW_ORD).alias("id"), F.col(P.NARRATIVE).alias("text")), load_model(spark, f"{out}/model"))
    suggested = scored.select(
        F.col("id").alias(P.ROW_ORD), F.col("predicted_code").alias("suggested_code"), F.array_max(softmax(F.col("scores"))).alias("confidence")
    )
    return rows.join(suggested, P.ROW_ORD).select(
        P.ROW_ORD, P.REPORT_NUMBER, F.col(P.CAUSE_CODE).alias("given_code"), "suggested_code", "confidence"
    )


def text_experiment(spark: SparkSession, tables_dir: str, fold: int = P.EXPERIMENT_FOLD, narratives: str = "coded_narratives", **settings) -> DataFrame:
    """Ready labelled narratives to splits, a trained classifier and validation metrics in one job."""
    out = run_dir(spark, "text_experiment")
    corpus = write_table(narrative_corpus_frame(read_table(spark, tables_dir, narratives)), f"{out}/corpus")
    prepared = write_table(J.prepare_corpus_frame(corpus, folds=[fold]), f"{out}/prepared")
    labels = [(i, lab) for lab, i in S.label_dictionary(list(S.group_counts(corpus, "label")))]
    _, predictions = _train_and_report(spark, prepared, labels, E.vocabulary(spark, tables_dir), out, fold, **settings)
    return predictions.select("id", "actual", "predicted", "scores")


def train_all_folds(spark: SparkSession, tables_dir: str, reports: str = R.CODED_TABLE) -> DataFrame:
    """Train and validate all ten folds in one run; accuracy per fold; a model and metrics per fold."""
    out = run_dir(spark, "train_all_folds")
    prepared, labels = incident_fold(spark, tables_dir, out, None, reports)
    vocab = E.vocabulary(spark, tables_dir)
    corpus = spark.read.parquet(f"{out}/corpus")
    run = train_epochs_on(spark, prepared, labels, vocab, out, corpus=corpus)
    predictions = write_table(score_split(spark, run, "val"), f"{out}/val_predictions")
    for fold in sorted(run.best_epoch):
        save_model(spark, f"{out}/models/fold={fold}", run.model(spark, fold))
    per_fold = predictions.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_val"),
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("val_accuracy"),
    )
    per_fold.write.partitionBy("fold").json(f"{out}/metrics")
    return per_fold.select("fold", F.col("n_val").cast("long"), "val_accuracy")


def documents_language_classifier(spark: SparkSession, tables_dir: str, fold: int = P.TRAIN_FOLD) -> DataFrame:
    """The epoch trainer on a corpus whose labels the text does carry: documents by language.

    Documents with a text and a language are split, trained, checkpointed and
    reported as the narratives are, but whole, whatever their length; the result sets validation
    accuracy beside the share of the most common language, the accuracy of
    always guessing it, so the trainer's own quality can be read off.
    """
    out = run_dir(spark, "documents_language_classifier")
    docs = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long").alias("id"), "text", F.col("lang").alias("label")
    )
    corpus = write_table(C.drop_null_rows(docs, ["text", "label"]), f"{out}/corpus")
    prepared = write_table(J.prepare_corpus_frame(corpus, folds=[fold]), f"{out}/prepared")
    labels = [(i, lab) for lab, i in S.label_dictionary(list(S.group_counts(corpus, "label")))]
    _, predictions = _train_and_report(
        spark, prepared, labels, E.vocabulary(spark, tables_dir), out, fold, learning_rate=DOCUMENTS_LEARNING_RATE, max_length=None
    )
    # One row per class, then one row: rows, correct rows and the largest class.
    per_class = predictions.groupBy("actual").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("predicted") == F.col("actual"), 1)).alias("hits")
    )
    return per_class.agg(
        F.sum("n").cast("long").alias("n_val"),
        (F.sum("hits") / F.sum("n")).alias("val_accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_share"),
    ).select(F.lit(fold).cast("int").alias("fold"), "n_val", "val_accuracy", "majority_share")


def predict_texts(spark: SparkSession, texts: DataFrame, model: SavedModel) -> DataFrame:
    """``(id, scores, predicted, predicted_code)`` for ``(id, text)`` rows, encoded as in training."""
    tokens = T.tokenize(texts, model.vocab, keep=("id",))
    cut = tokens.withColumn("ids", T.truncate_ids(F.col("ids"), P.MAX_LENGTH, model.vocab[T.SEP]))
    scored = LM.score_rows(cut, {0: (model.w, model.b)}, special_ids(model.vocab), keep=("id",))
    pairs = []
    for i, lab in model.labels:
        pairs += [F.lit(int(i)), F.lit(lab)]
    decode = F.create_map(*pairs)
    predicted = argmax(F.col("scores"))
    return scored.select("id", "scores", predicted.alias("predicted"), F.element_at(decode, predicted).alias("predicted_code"))


def predict(spark: SparkSession, tables_dir: str, fold: int = P.TRAIN_FOLD) -> DataFrame:
    """Score every corpus narrative with the model of a fold-5 training run."""
    out = run_dir(spark, "predict")
    prepared, labels = incident_fold(spark, tables_dir, out, (fold,))
    vocab = E.vocabulary(spark, tables_dir)
    run = train_epochs_on(spark, prepared, labels, vocab, out)
    save_model(spark, f"{out}/model", run.model(spark, fold))
    model = load_model(spark, f"{out}/model")
    corpus = spark.read.parquet(f"{out}/corpus").select("id", "text")
    return predict_texts(spark, corpus, model)


def model_roundtrip(spark: SparkSession, tables_dir: str, fold: int = P.TRAIN_FOLD) -> DataFrame:
    """Validation predictions of a trained model before saving and after loading it back."""
    out = run_dir(spark, "model_roundtrip")
    prepared, labels = incident_fold(spark, tables_dir, out, (fold,))
    vocab = E.vocabulary(spark, tables_dir)
    run = train_epochs_on(spark, prepared, labels, vocab, out)
    in_memory = run.model(spark, fold)
    val = spark.read.parquet(f"{out}/prepared").where((F.col("fold") == fold) & (F.col("split") == "val")).select("id", "text")
    before = predict_texts(spark, val, in_memory).select("id", F.col("predicted"))
    save_model(spark, f"{out}/model", in_memory)
    # The scores come from what was stored: a new session shares no tables or settings with this one.
    loaded = load_model(spark.newSession(), f"{out}/model")
    after = predict_texts(spark, val, loaded).select("id", F.col("predicted").alias("predicted_reloaded"))
    return write_table(before.join(after, "id"), f"{out}/compared")


def score_saved_model(spark: SparkSession, model_dir: str, texts: DataFrame) -> DataFrame:
    """``(id, scores, predicted, predicted_code)`` of ``(id, text)`` rows by the model that an earlier run saved in ``model_dir``.

    Nothing is trained. A null text has null results; empty ones are scored.
    """
    known = F.col("text").isNotNull()
    scored = predict_texts(spark, texts.where(known), load_model(spark, model_dir))
    return scored.unionByName(texts.where(~known).select("id"), allowMissingColumns=True)


def score_with_saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every ready narrative scored by the model in ``model_dir``, or else by one that ``train_and_evaluate`` leaves there first."""
    if model_dir is None:
        out = run_dir(spark, "score_with_saved_model")
        train_and_evaluate(spark, tables_dir, out_dir=out)
        model_dir = f"{out}/model"
    narratives = read_table(spark, tables_dir, "coded_narratives").dropDuplicates(["narr_id"])
    return score_saved_model(spark, model_dir, narratives.select(F.col("narr_id").alias("id"), "text")).withColumnRenamed("id", "narr_id")
