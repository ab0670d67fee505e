"""Jobs that write files, encode a fold or train, checked against values worked out from their input."""

from __future__ import annotations

from pyspark.sql import functions as F

from faultline import presets as P
from faultline.operators import tokenization as T
from faultline.plans import encoding as E
from faultline.plans import records as R
from faultline.plans import records_sql as S
from faultline.plans import training
from tests.oracle import assert_same


def token_ids(vocab: dict[str, int], text: str) -> list[int]:
    """The text's ids, of which the last is always the closing token."""
    ids = T.build_tokenizer(vocab).encode(text).ids
    return ids if len(ids) <= P.MAX_LENGTH else [*ids[: P.MAX_LENGTH - 1], vocab[T.SEP]]


def test_cleaned_records_survive_csv(spark, sf0001, scratch_dir):
    assert_same(R.csv_sink(spark, sf0001, scratch_dir), sf0001, S.CLEANED_RECORDS_SQL)


def test_batches_are_padded_to_their_longest_row(spark, sf0001):
    vocab = E.vocabulary(spark, sf0001)
    train = sorted((r.id, r.text) for r in E.fold_rows(spark, sf0001).where(F.col("split") == "train").collect())
    found = {r.id: r for r in E.batches_padded_to_longest(spark, sf0001, batch_size=8).collect()}
    assert sorted(found) == [i for i, _ in train]
    for k in range(0, len(train), 8):
        ids = {i: token_ids(vocab, text) for i, text in train[k : k + 8]}
        longest = max(map(len, ids.values()))
        for i, own in ids.items():
            missing = longest - len(own)
            assert found[i].batch_id == k // 8
            assert found[i].input_ids == own + [vocab[T.PAD]] * missing
            assert found[i].attention_mask == [1] * len(own) + [0] * missing


def test_encoded_fold_holds_every_row_once(spark, sf0001, scratch_dir):
    vocab = E.vocabulary(spark, sf0001)
    rows = {(r.id, r.split): r for r in E.fold_rows(spark, sf0001).collect()}
    found = E.encode_corpus(spark, sf0001, scratch_dir).collect()
    assert sorted((r.id, r.split) for r in found) == sorted(rows)
    for r in found:
        given, own = rows[r.id, r.split], token_ids(vocab, r.text)
        assert (r.text, r.label) == (given.text, given.label_id)
        assert r.input_ids == own + [vocab[T.PAD]] * (P.MAX_LENGTH - len(own)) and sum(r.attention_mask) == len(own)


def test_epochs_are_evaluated_on_the_test_rows(spark, sf0001):
    tested = E.fold_rows(spark, sf0001).where(F.col("split") == "test").count()
    found = sorted(training.train_epochs(spark, sf0001).collect())
    assert len(found) > 1 and [r.epoch - found[0].epoch for r in found] == [*range(len(found))]
    for r in found:
        right = r.test_accuracy * tested
        assert abs(right - round(right)) < 1e-6 and 0 <= right <= tested and 0 < r.test_loss < 20


def test_every_narrative_is_scored(spark, sf0001):
    corpus = {r.id: r.label for r in R.labelled_corpus(spark, sf0001).collect()}
    found = training.predict(spark, sf0001).collect()
    assert sorted(r.id for r in found) == sorted(corpus)
    assert all(r.predicted == r.scores.index(max(r.scores)) for r in found)
    codes = {(r.predicted, r.predicted_code) for r in found}
    assert len(codes) == len({number for number, _ in codes}) and {code for _, code in codes} <= set(corpus.values())
