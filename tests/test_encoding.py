"""WordPiece encoding, truncation and padding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from faultline.operators import tokenization as T
from faultline.plans import encoding as E
from faultline.plans import records as R

TOY = {t: i for i, t in enumerate(["[PAD]", "[UNK]", "[CLS]", "[SEP]", "pump", "fail", "##ed", "##s", ".", "Pump"])}


def test_toy_vocabulary_cases(spark):
    texts = [(1, "Pump failed."), (2, "pumps"), (3, "pumps failed."), (4, "PUMP"), (5, "pumpx"), (6, ""), (7, None)]
    df = spark.createDataFrame(texts, "id long, text string")
    padded = T.pad_truncate(T.tokenize(df, TOY), 6, TOY)
    got = {r.id: (r.ids, r.input_ids, r.attention_mask, r.token_type_ids) for r in padded.collect()}
    assert got[1][0] == [2, 9, 5, 6, 8, 3]
    assert got[2][1] == [2, 4, 7, 3, 0, 0] and got[2][2] == [1, 1, 1, 1, 0, 0]
    assert got[3][0] == [2, 4, 7, 5, 6, 8, 3] and got[3][1] == [2, 4, 7, 5, 6, 3]
    assert got[4][0] == [2, 1, 3]
    assert got[5][0] == [2, 1, 3]
    assert got[6][0] == [2, 3] and got[7][0] == [2, 3]
    assert all(len(v[1]) == 6 and v[3] == [0] * 6 for v in got.values())


def test_control_characters_dropped_and_long_word_unknown(spark):
    vocab = dict(TOY)
    df = spark.createDataFrame([(1, "pump\x00� fail"), (2, "pump" * 30)], "id long, text string")
    got = {r.id: r.ids for r in T.tokenize(df, vocab).collect()}
    assert got[1] == [2, 4, 5, 3]
    assert got[2] == [2, 1, 3]


def test_words_are_encoded_once_and_texts_as_a_whole():
    tokenizer, seen = T.build_tokenizer(TOY), []

    class Counting:
        def encode_batch(self, texts, add_special_tokens):
            seen.extend(texts)
            return tokenizer.encode_batch(texts, add_special_tokens=add_special_tokens)

    texts = ["pump fails", "  pumps\tfail.\x0bpump  ", "", " ", "fails \x00 fails", "pump\u3000fail \u0301pump"] * 20
    ids, ends = T.encode_texts(Counting(), pa.array(texts), TOY[T.CLS], TOY[T.SEP])
    assert [i.tolist() for i in np.split(ids, ends[:-1])] == [tokenizer.encode(t.replace("\x0b", " ")).ids for t in texts]
    assert len(seen) == len(set(seen)) == 7


def test_pad_to_longest_per_batch(spark):
    df = spark.createDataFrame([(1, 0, [2, 3]), (2, 0, [2, 5, 6, 3]), (3, 1, [2, 4, 3])], "id long, batch_id int, ids array<int>")
    got = {r.id: len(r.input_ids) for r in T.pad_to_longest(df).collect()}
    assert got == {1: 4, 2: 4, 3: 3}


def test_corpus_tokens_match_direct_encoding(spark, sf0001):
    vocab = E.vocabulary(spark, sf0001)
    tokens = {r.id: list(r.ids) for r in E.tokenized_corpus(spark, sf0001).collect()}
    corpus = R.labelled_corpus(spark, sf0001).collect()
    tokenizer = T.build_tokenizer(vocab)
    assert len(tokens) == len(corpus)
    for row in corpus:
        assert tokens[row.id] == tokenizer.encode(row.text).ids


def test_padded_corpus_fixed_length(spark, sf0001):
    rows = E.padded_corpus(spark, sf0001).select(
        F.size("input_ids").alias("a"), F.size("attention_mask").alias("b"), F.size("token_type_ids").alias("c"),
        F.element_at("input_ids", 1).alias("first"),
    ).distinct().collect()
    assert {(r.a, r.b, r.c, r.first) for r in rows} == {(512, 512, 512, 2)}
