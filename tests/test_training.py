"""The epoch trainer, the MLlib classifier and the model folder."""

from __future__ import annotations

import collections

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultline.operators import linear_model as LM
from faultline.operators import sampling as S
from faultline.plans import encoding as E
from faultline.plans import splitting as J
from faultline.plans import training as TR
from faultline.sources.model_store import load_model, save_model
from faultline.sources.tables import read_table, write_table
from faultline.sources.workspace import run_dir


def _language_run(spark, tables_dir, out):
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label"))
    prepared = write_table(J.prepare_corpus_frame(docs).where("fold = 5"), f"{out}/prepared")
    labels = [(i, lab) for lab, i in S.label_dictionary(list(S.group_counts(docs, "label")))]
    return TR.train_epochs_on(spark, prepared, labels, E.vocabulary(spark, tables_dir), out)


def test_language_classifier_beats_majority(spark, sf001):
    run = _language_run(spark, sf001, run_dir(spark, "test-language"))
    preds = TR.score_split(spark, run).collect()
    acc = sum(r.actual == r.predicted for r in preds) / len(preds)
    majority = max(collections.Counter(r.actual for r in preds).values()) / len(preds)
    assert acc > majority + 0.2
    assert [e for f, e, _, _ in run.evaluation] == [1, 2]
    assert all(loss >= 0 for _, _, loss, _ in run.evaluation)


def test_same_seed_repeats_every_value(spark, sf0001):
    a = _language_run(spark, sf0001, run_dir(spark, "test-repeat"))
    b = _language_run(spark, sf0001, run_dir(spark, "test-repeat"))
    assert a.evaluation == b.evaluation


def _dense_step(m, x, y, rate, decay):
    """AdamW on every weight, as its definition says."""
    g = LM.softmax_rows(x @ m.w.T + m.b)
    g[np.arange(len(y)), y] -= 1.0
    gradients = {"w": (g / len(y)).T @ x, "b": g.mean(axis=0)}
    m.step += 1
    m.w *= 1.0 - rate * decay
    for name, gradient in gradients.items():
        first, second = f"m{name}", f"v{name}"
        setattr(m, first, 0.9 * getattr(m, first) + 0.1 * gradient)
        setattr(m, second, 0.999 * getattr(m, second) + 0.001 * gradient**2)
        move = getattr(m, first) / (1 - 0.9**m.step) / (np.sqrt(getattr(m, second) / (1 - 0.999**m.step)) + 1e-8)
        setattr(m, name, getattr(m, name) - rate * move)


def test_sparse_steps_equal_dense_ones():
    """Also for tokens that are absent for longer than their direction takes to fade, and over two passes."""
    rng = np.random.default_rng(0)
    n, v, k, size = 4800, 700, 4, 8
    labels = rng.integers(0, k, n)
    bags = LM.Bags(pa.array([(rng.zipf(1.3, 12) % v).tolist() for _ in range(n)], pa.list_(pa.int32())), v, np.array([1]))
    setting, total = LM.Setting(0.01, size, 2, 0.1), 2 * n // size
    dense = LM.LinearModel.zeros(k, v)
    dense.w = rng.normal(size=(k, v))
    sparse = LM.LinearModel(dense.w.copy(), dense.b, dense.mw, dense.vw, dense.mb, dense.vb)
    for _ in range(2):
        trainer = LM.Trainer(sparse, setting, total)
        for first in range(0, n, size):
            trainer.step(bags, labels, first, first + size)
            x, span = np.zeros((size, v)), slice(bags.ends[first], bags.ends[first + size])
            x[bags.row[span] - first, bags.token[span]] = bags.value[span]
            _dense_step(dense, x, labels[first : first + size], 0.01 * (1 - dense.step / total), 0.1)
        sparse = trainer.model()
    assert sparse.step == dense.step == total
    for name in ("w", "b", "mw", "vw", "mb", "vb"):
        assert np.allclose(getattr(sparse, name), getattr(dense, name), atol=1e-3)


def test_scores_equal_row_by_row_ones(spark):
    rng = np.random.default_rng(1)
    params = {g: (rng.normal(size=(3, 9)), rng.normal(size=3)) for g in (2, 5)}
    rows = [(i, (2, 5)[i % 2], rng.integers(-1, 11, i % 6).tolist()) for i in range(60)]
    found = LM.score_rows(spark.createDataFrame(rows, "id long, fold int, ids array<int>"), params, (0,), group_col="fold").collect()
    for r in found:
        _, group, ids = rows[r.id]
        counts = collections.Counter(t for t in ids if 0 < t < 9)
        bag = {t: 1 + np.log(n) for t, n in counts.items()}
        length = np.sqrt(sum(x * x for x in bag.values()))
        w, b = params[group]
        assert np.allclose(r.scores, b + sum((w[:, t] * x / length for t, x in bag.items()), np.zeros(3)))
    assert len(found) == len(rows)


def test_memory_is_bounded_by_token_ids(spark, monkeypatch):
    """Training, its start and scoring take few token ids at a time, with the same results."""
    bags = LM.Bags

    def small(ids, *args):
        assert len(ids.flatten()) <= 80 or len(ids) == 1
        return bags(ids, *args)

    rows = spark.range(300).selectExpr("id", "0 AS grp", "transform(sequence(0, id % 9), x -> int((x * 7 + id) % 30)) AS ids", "int(id % 2) AS label")
    cfg = LM.TrainConfig(n_classes=2, vocab_size=30, settings=(LM.Setting(0.01, 4, 1),), n_shards=2)

    def results():
        start = LM.naive_bayes_start(rows, cfg)
        model = LM.train_epoch(rows, start, cfg, 1, [40])[0]
        return start[0].w, model.w, [r.scores for r in LM.score_rows(rows, {0: (model.w, model.b)}).orderBy("id").collect()]

    whole = results()
    monkeypatch.setattr(LM, "IDS_AT_ONCE", 40)
    monkeypatch.setattr(LM, "Bags", small)
    for a, b in zip(whole, results()):
        np.testing.assert_array_equal(a, b)


def test_arrays_are_added_in_a_tree(spark, monkeypatch):
    monkeypatch.setattr(LM, "ADDED_AT_ONCE", 3)
    rows = [(0, c, part, part + 1, [part, c, 1]) for part in range(20) for c in range(2)]
    found = LM.add_in_tree(spark.createDataFrame(rows, "grp int, label int, part int, n long, s array<long>")).collect()
    assert sorted((r.label, r.n, r.s) for r in found) == [(0, 210, [190, 0, 20]), (1, 210, [190, 20, 20])]


def test_model_folder_round_trip(spark, sf0001, scratch_dir):
    run = _language_run(spark, sf0001, run_dir(spark, "test-model"))
    model = run.model(spark, 5)
    save_model(spark, f"{scratch_dir}/model", model)
    loaded = load_model(spark, f"{scratch_dir}/model")
    assert np.array_equal(model.w, loaded.w) and np.array_equal(model.b, loaded.b)
    assert loaded.labels == model.labels and loaded.vocab == model.vocab
    texts = spark.createDataFrame([(1, "The pump failed."), (2, "La pompe est en panne.")], "id long, text string")
    a = {r.id: (r.predicted, r.predicted_code) for r in TR.predict_texts(spark, texts, model).collect()}
    b = {r.id: (r.predicted, r.predicted_code) for r in TR.predict_texts(spark, texts, loaded).collect()}
    assert a == b


def test_model_roundtrip_job(spark, sf0001):
    rows = TR.model_roundtrip(spark, sf0001).collect()
    assert rows and all(r.predicted == r.predicted_reloaded for r in rows)


def test_train_classifier_scores_test_rows(spark, sf0001):
    rows = TR.train_classifier(spark, sf0001).collect()
    assert rows
    for r in rows:
        assert r.predicted == int(np.argmax(r.scores))


def test_classifier_learns_from_words_that_vary_only(spark):
    texts = ["oil leak found", "oil tyre found", "oil leak leak found", "oil tyre worn found"]
    model = TR.fit_classifier(spark.createDataFrame([(t, float("tyre" in t)) for t in texts], "text string, label double"))
    assert model.stages[-1].numFeatures == 3
    rows = model.transform(spark.createDataFrame([("a tyre",), ("a leak",)], "text string")).collect()
    assert [r.prediction for r in rows] == [1.0, 0.0]
    alike = spark.createDataFrame([("oil", float(i % 3 == 0)) for i in range(9)], "text string, label double")
    assert TR.fit_classifier(alike).transform(alike).first().prediction == 0.0


def test_documents_language_classifier_job(spark, data_root):
    for tables in ("sf0.01", "odd"):
        rows = TR.documents_language_classifier(spark, f"{data_root}/{tables}").collect()
        assert len(rows) == 1
        r = rows[0]
        assert r.n_val > 0 and 0.0 < r.majority_share <= 1.0
        if tables == "sf0.01":
            assert r.val_accuracy > r.majority_share + 0.2


def test_epochs_lower_the_loss_from_zero(spark, sf001, scratch_dir):
    """Without the naive-Bayes start, three epochs must themselves learn the language of documents."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id AS id", "text", "lang AS label").dropna()
    prepared = J.prepare_corpus_frame(docs).where("fold = 5")
    labels = [(i, lab) for lab, i in S.label_dictionary(list(S.group_counts(docs, "label")))]
    run = TR.train_epochs_on(spark, prepared, labels, E.vocabulary(spark, sf001), scratch_dir, learning_rate=0.01, epochs=3, warm_start=False)
    losses = [loss for _, _, loss, _ in run.evaluation]
    assert len(losses) == 3 and losses == sorted(losses, reverse=True) and losses[-1] < 0.8 * np.log(len(labels))


def test_start_does_not_depend_on_partitioning(spark):
    rows = spark.createDataFrame([(i, 0, [i % 7, i % 5, 3], i % 2) for i in range(200)], "id long, grp int, ids array<int>, label int")
    cfg = LM.TrainConfig(n_classes=2, vocab_size=8)
    one, many = (LM.naive_bayes_start(rows.repartition(n), cfg)[0] for n in (1, 7))
    assert np.array_equal(one.w, many.w) and np.array_equal(one.b, many.b)


@pytest.mark.parametrize("job", [TR.train_classifier, TR.train_and_evaluate, TR.text_experiment])
def test_classifiers_beat_the_majority(spark, sf001, job):
    rows = job(spark, sf001).collect()
    majority = max(collections.Counter(r.actual for r in rows).values())
    assert sum(r.predicted == r.actual for r in rows) > 1.5 * majority
    assert all(r.predicted == int(np.argmax(r.scores)) for r in rows)


def test_settings_are_compared_and_the_best_is_selected(spark, sf0001):
    rows = TR.compare_training_settings(spark, sf0001, settings=((5e-05, 8, 1), (0.01, 8, 3))).collect()
    assert [(r.setting, r.epochs) for r in rows] == [(1, 1), (2, 3)]
    assert all(1 <= r.best_epoch <= r.epochs for r in rows)
    assert [r.test_loss for r in rows if r.selected] == [min(r.test_loss for r in rows)]


def test_settings_side_by_side_train_as_if_alone(spark, sf0001):
    settings = ((0.01, 8, 2), (0.001, 12, 1))
    both = TR.compare_training_settings(spark, sf0001, settings=settings).collect()
    alone = [TR.compare_training_settings(spark, sf0001, settings=[s]).first() for s in settings]
    assert [(r.best_epoch, r.test_loss, r.val_accuracy) for r in both] == [(r.best_epoch, r.test_loss, r.val_accuracy) for r in alone]


def test_metrics_after_each_epoch(spark, sf0001):
    rows = {(r.epoch, r.metric): r for r in TR.train_with_metrics(spark, sf0001).collect()}
    assert {e for e, _ in rows} == {1, 2} and {m for _, m in rows} == {"loss", "accuracy", "balanced_accuracy", "top2_accuracy"}
    for epoch in (1, 2):
        hits = rows[epoch, "accuracy"].value * rows[epoch, "accuracy"].n
        assert abs(hits - round(hits)) < 1e-6 and rows[epoch, "top2_accuracy"].value >= rows[epoch, "accuracy"].value and rows[epoch, "loss"].value > 0
    share = TR.train_with_metrics(spark, sf0001, {"loss_of_none": F.avg(F.lit(0.0))}).where("metric = 'loss'").collect()
    assert [r.value for r in share] == [rows[e, "loss"].value for e in (1, 2)]


def test_saved_model_scores_texts(spark, sf0001):
    rows = TR.score_with_saved_model(spark, sf0001).collect()
    narratives = {r.narr_id: r for r in read_table(spark, sf0001, "coded_narratives").collect()}
    assert sorted(r.narr_id for r in rows) == sorted(narratives)
    by_text = {}
    for r in rows:
        text = narratives[r.narr_id].text
        assert (r.scores is None) == (r.predicted is None) == (r.predicted_code is None) == (text is None)
        assert by_text.setdefault(text, r.scores) == r.scores
    labelled = [(narratives[r.narr_id].label, r.predicted_code) for r in rows if r.scores and narratives[r.narr_id].label]
    assert sum(a == b for a, b in labelled) > max(collections.Counter(a for a, _ in labelled).values())


def test_suggested_codes_follow_the_given_ones(spark, sf001):
    """Codes that only differ in case or padding from a label tell what the suggestion should be."""
    rows = TR.suggest_cause_codes(spark, sf001).collect()
    assert rows and all(0 < r.confidence <= 1 for r in rows)
    codes = {r.code for r in read_table(spark, sf001, "code_dictionary").collect()}
    assert not codes & {r.given_code for r in rows if r.given_code}
    labels = {r.suggested_code for r in rows}
    told = [(r.given_code.strip().upper(), r.suggested_code) for r in rows if r.given_code and r.given_code.strip().upper() in labels]
    most = max(collections.Counter(given for given, _ in told).values())
    assert sum(given == suggested for given, suggested in told) > most


def test_documents_are_learned_whole(spark, sf0001, monkeypatch):
    runs, train = [], TR.train_epochs_on
    monkeypatch.setattr(TR, "train_epochs_on", lambda *args, **settings: runs.append(train(*args, **settings)) or runs[-1])
    TR.documents_language_classifier(spark, sf0001)
    whole = TR.T.tokenize(spark.read.parquet(f"{sf0001}/documents.parquet").select(F.col("doc_id").alias("id"), "text"), runs[0].vocab)
    lengths = runs[0].encoded.select("id", F.size("ids").alias("size")).join(whole, "id").agg(F.max("size"), F.count_if(F.col("size") != F.col("n_tokens"))).first()
    assert lengths[0] > 512 and lengths[1] == 0
