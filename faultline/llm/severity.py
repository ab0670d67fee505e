"""Toxicity as an expected severity, by cumulative-link ordinal regression.

One set of word weights is shared by the thresholds between severity grades:
P(grade > k) = sigmoid(score - threshold k). Features are hashed words and
beginnings of long words, which inflected and compounded forms share, with damped
counts. Labels may be grades from 0 up. Those that only say toxic or not
are first turned into grades by how many telling words a toxic text holds, words
that occur mostly in toxic labelled texts.

A null text has no words, like an empty one. Rows come back one for one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from faultline.llm.arrow_text import chunks, id_and_text, utf8
from faultline.llm.fitting import fit_ordinal, labelled_sample, sigmoid
from faultline.llm.phrase_index import word_terms

# Labelled rows that the regression is fitted on at most.
TRAINING_ROWS = 10_000
BUCKET_BITS = 18

# Bytes of a word's beginning.
BEGINNING = 6

# A word is learned from if that many labelled texts have it.
MIN_TEXTS = 5

# Shrinkage of the word weights; telling words are few, so it can be weak.
PENALTY = 1e-5

# Telling words from which a toxic text has grade 2 and 3.
GRADE_FROM = (2, 4)


def word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket, count) of the words in each text; a word longer than ``BEGINNING`` counts as its beginning too."""
    terms, before = word_terms(*utf8(texts))
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    beginnings, _ = word_terms(*utf8(texts), BEGINNING)
    longer = beginnings != terms
    terms, text = np.concatenate([terms, beginnings[longer]]), np.concatenate([text, text[longer]])
    cells, count = np.unique((text << BUCKET_BITS) | (terms >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), return_counts=True)
    return cells >> BUCKET_BITS, cells & ((1 << BUCKET_BITS) - 1), count


@dataclass
class SeverityModel:
    """Weight of each bucket, mostly zero, and the thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, texts: pa.Array) -> np.ndarray:
        """For each text the probability of a grade above 0, above 1, ..."""
        text, bucket, count = word_counts(texts)
        score = np.bincount(text, self.weights[bucket] * np.log1p(count), len(texts))
        return sigmoid(score[:, None] - self.thresholds)


def grades_of(toxic: np.ndarray, text: np.ndarray, bucket: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Grade 0 for texts that aren't toxic, else 1 to 3 by their number of telling words."""
    width = 1 << BUCKET_BITS
    held, among = np.bincount(bucket, minlength=width), np.bincount(bucket, toxic[text], width)
    telling = (held >= MIN_TEXTS) & (among > 0.8 * held)
    number = np.bincount(text, count * telling[bucket], len(toxic))
    return np.where(toxic > 0, 1 + np.searchsorted(GRADE_FROM, number, side="right"), 0)


def fit_severity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", most: int = TRAINING_ROWS) -> SeverityModel:
    """Fit on grades 0 (not toxic), 1, 2 and so on, or on labels 1 (toxic) and 0. Without labelled rows no text counts as toxic."""
    sample = labelled_sample(docs, labels, label_col, most, word_counts)
    text, bucket, count, toxic = sample.rows, sample.columns, sample.values, sample.labels
    width = 1 << BUCKET_BITS
    if not toxic.any():
        return SeverityModel(np.zeros(width), np.full(len(GRADE_FROM) + 1, 40.0))
    known = np.flatnonzero(np.bincount(bucket, minlength=width) >= MIN_TEXTS)
    kept = np.isin(bucket, known)
    column = np.searchsorted(known, bucket[kept])
    grades = toxic.astype(int) if toxic.max() > 1 else grades_of(toxic, text, bucket, count)
    fitted, thresholds = fit_ordinal(text[kept], column, np.log1p(count[kept]), grades, len(known), PENALTY)
    weights = np.zeros(width)
    weights[known] = fitted
    return SeverityModel(weights, thresholds)


def grade(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Expected ``severity``, likeliest ``grade`` and ``toxic`` (a grade above 0 is likelier than not) of every row."""
    source = id_and_text(docs, id_col, text_col)
    schema = T.StructType([source.schema[0]]).add("severity", "double").add("grade", "integer").add("toxic", "boolean")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            above = shared.value.exceeds(batch.column(1))
            each = -np.diff(np.column_stack([np.ones(len(above)), above, np.zeros(len(above))]))
            columns = above.sum(axis=1), each.argmax(axis=1).astype(np.int32), above[:, 0] >= 0.5
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=schema.names)

    return source.mapInArrow(score, schema)
