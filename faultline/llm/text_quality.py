"""Quality rules: fixed limits on countable properties, and a learned probability of good text.

The learned part is a logistic regression over hashed words, pairs of words
and character n-grams as shares of a text, fitted on a bounded sample of labelled rows and
calibrated on rows kept apart. Shares make it linear in the occurrences, so a
text's score is a mean of weights, taken for whole Arrow batches.

A null text has no words and fails the rules. Rows come back one for one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from faultline.llm.arrow_text import chunks, id_and_text, utf8
from faultline.llm.fitting import fit_ordinal, labelled_sample, sigmoid
from faultline.llm.phrase_index import word_terms

# Labelled rows that the regression is fitted on at most, a fifth of them for calibration.
TRAINING_ROWS = 4000
KIND_BITS = 12
BUCKETS = 3 << KIND_BITS  # for character n-grams, words and pairs of words
NGRAM = 3

# The least probability of good text that is kept.
KEEP_FROM = 0.5

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = b"#*$%&|<>"
_WHITE = b" \t\n\r\x0b\x0c"


def counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines equal to an earlier one, and words in repeated 3-word windows."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    characters = len(text.translate(None, _WHITE).decode("utf-8"))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    repeated, windows = 0, list(zip(words, words[1:], words[2:]))
    if len(seen := Counter(windows)) < len(windows):
        upto = 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, upto)
                upto = i + 3
    return len(words), characters, symbols, len(lines) - len(set(lines)), repeated


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket, value) of every character n-gram, word and pair of words; each kind's values sum to one in a text."""
    codes = data.astype(np.uint64)
    wide = len(codes) - NGRAM + 1
    if wide <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    grams = sum(codes[k : k + wide] << np.uint64(8 * k) for k in range(NGRAM))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:wide] == text[NGRAM - 1 :]
    words, before = word_terms(data, offsets)
    of_word = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    paired = of_word[:-1] == of_word[1:]
    pairs = (words[:-1] * np.uint64(3) + words[1:])[paired]
    parts = []
    for kind, (row, code) in enumerate(((text[:wide][whole], grams[whole]), (of_word, words), (of_word[:-1][paired], pairs))):
        bucket = (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - KIND_BITS)).astype(np.int64) + (kind << KIND_BITS)
        parts.append((row, bucket, 1 / np.bincount(row, minlength=len(offsets) - 1)[row]))
    return tuple(np.concatenate(x) for x in zip(*parts))


def shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``features`` with the occurrences in one bucket of a text added up."""
    row, bucket, value = features(*utf8(texts))
    cell, at = np.unique(row * BUCKETS + bucket, return_inverse=True)
    return cell // BUCKETS, cell % BUCKETS, np.bincount(at, value)


@dataclass
class QualityModel:
    """Weights of the buckets, and slope and offset from their mean to the log-odds of good text."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        data, offsets = utf8(texts)
        row, bucket, value = features(data, offsets)
        return sigmoid(self.slope * np.bincount(row, value * self.weights[bucket], len(texts)) + self.offset)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", most: int = TRAINING_ROWS) -> QualityModel:
    """Fit on labels 1 (good) and 0; without labelled rows every text is as likely good as not."""
    sample = labelled_sample(docs, labels, label_col, most, shares)
    row, bucket, value, good = sample.rows, sample.columns, sample.values, sample.labels
    if not len(good):
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0)
    scale = 1 / np.sqrt(np.bincount(bucket, value**2, BUCKETS) / len(good) + 1e-6)  # frequent n-grams don't drown the rest
    apart = np.arange(len(good)) % 5 == 0
    fitted = ~apart[row]
    number = np.cumsum(~apart) - 1
    weights, _ = fit_ordinal(number[row[fitted]], bucket[fitted], (value * scale[bucket])[fitted], good[~apart], BUCKETS, penalty=0.01)
    weights *= scale
    score, held = np.bincount(row, value * weights[bucket], len(good))[apart], np.arange(apart.sum())
    slope, threshold = fit_ordinal(held, np.zeros(len(held), int), score, good[apart], 1, penalty=1e-4)
    return QualityModel(weights, float(slope[0]), -float(threshold[0]))


def judge(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, ``base_failed`` (by the fixed limits), ``probability`` of good text and ``kept`` of every row."""
    source = id_and_text(docs, id_col, text_col)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = T.StructType([source.schema[0], *[T.StructField(n, T.LongType()) for n in names]])
    schema = schema.add("base_failed", "boolean").add("probability", "double").add("kept", "boolean")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = np.array([counts(x.as_py() or b"") for x in batch.column(1).cast(pa.large_binary())], np.int64).reshape(-1, 5).T
            failed = (found[0] < MIN_WORDS) | (100 * found[4] > MAX_REPEATED_PERCENT * found[0])
            likely = shared.value.probability(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (*found, failed, likely, ~failed & (likely >= keep_from)))], names=schema.names)

    return source.mapInArrow(score, schema)
