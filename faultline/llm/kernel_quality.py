"""A quality score from document statistics, by kernel ridge regression and isotonic calibration.

Random Fourier features stand in for a Gaussian kernel over a dozen statistics
of a text. Each task adds up its share of the normal equations, so all labelled
rows are learned from while only small matrices reach the driver. The ridge
scores are then mapped to probabilities by the closest non-decreasing function,
found on scores that each labelled row has from a model fitted without its share
of the rows.

An empty or null text has all statistics zero and is scored like any other.
Rows come back one for one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.llm.arrow_text import chunks, id_and_text, utf8
from faultline.llm.fitting import isotonic, summed
from faultline.llm.text_quality import counts

FEATURES = 256
PENALTY = 1e-3
SEED = 7

# Shares of the labelled rows that are left out in turn for calibration.
SHARES = 4

# Steps of the score within which rows are calibrated together.
STEPS = 500

STATISTICS = (
    "log words", "word length", "symbols a word", "repeated lines a word", "repeated words", "distinct words",
    "upper case", "digits", "punctuation", "beyond ASCII", "lines a word", "longest word",
)

_CODES = np.arange(256)
_CLASSES = [(_CODES >= 65) & (_CODES <= 90), (_CODES >= 48) & (_CODES <= 57), (_CODES > 32) & (_CODES < 127) & ~np.array([chr(c).isalnum() for c in _CODES]), _CODES >= 128, _CODES == 10]


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text."""
    data, offsets = utf8(texts)
    shares = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) for kind in _CLASSES]
    rows = []
    for text in (data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])):
        n, characters, symbols, lines, repeated = counts(text)
        words = text.split()
        rows.append((n, characters, symbols, lines, repeated, len(set(words)), max(map(len, words), default=0)))
    n, characters, symbols, lines, repeated, distinct, longest = np.array(rows, float).reshape(-1, 7).T
    words, size = np.maximum(n, 1), np.maximum(np.diff(offsets), 1)
    upper, digits, punctuation, wide, breaks = shares
    return np.column_stack([
        np.log1p(n), characters / words, symbols / words, lines / words, repeated / words, distinct / words,
        upper / size, digits / size, punctuation / size, wide / size, breaks / words, np.log1p(longest),
    ])


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``statistics`` of every row."""
    source = id_and_text(docs, id_col, text_col)
    schema = T.StructType([source.schema[0], T.StructField("statistics", T.ArrayType(T.DoubleType(), False), False)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            flat = pa.array(statistics(batch.column(1)).ravel())
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, flat)], names=schema.names)

    return source.mapInArrow(measure, schema)


@dataclass
class KernelModel:
    """Scaling of the statistics, ridge weights, and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of a Gaussian kernel as wide as the statistics are many, and a constant."""
        random = np.random.default_rng(SEED)
        directions = random.standard_normal((len(STATISTICS), FEATURES)) / np.sqrt(len(STATISTICS))
        turned = np.clip((rows - self.mean) * self.scale, -8, 8) @ directions + random.uniform(0, 2 * np.pi, FEATURES)
        return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(turned), np.ones(len(rows))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.features(rows) @ self.weights, 0, 1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), *self.curve)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def fit_kernel(described: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id") -> KernelModel:
    """Fit on labels 1 and 0 of the rows of ``described``; without any, every score is one half."""
    label = labels.select(id_col, F.col(label_col).cast("double").alias("label")).dropna()
    share = F.pmod(F.xxhash64(F.col(id_col)), F.lit(SHARES)).cast("int").alias("share")
    rows = described.join(label, id_col).select("statistics", "label", share)
    each = [F.col("statistics")[k] for k in range(len(STATISTICS))]
    moments = rows.agg(F.count("*"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    size = FEATURES + 1
    if not moments[0]:
        return KernelModel(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), np.eye(size)[-1] / 2)
    mean, spread = np.array(moments[1:], float).reshape(2, -1)
    model = KernelModel(mean, 1 / np.maximum(spread, 1e-6), np.zeros(size))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SHARES, size, size + 1))
        for batch in batches:
            z, (label, share) = model.features(_matrix(batch.column(0))), (c.to_numpy() for c in batch.columns[1:])
            for k in range(SHARES):
                own = z[share == k]
                total[k] += own.T @ np.column_stack([own, label[share == k]])
        yield pa.RecordBatch.from_arrays([pa.array(map(str, range(SHARES))), pa.array([x.tobytes() for x in total])], names=["key", "sums"])

    def solved(total: np.ndarray) -> KernelModel:
        ridge = PENALTY * total[-1, -2] * np.diag([*[1.0] * FEATURES, 0.0]) / FEATURES  # the constant's square adds up to the number of rows
        return replace(model, weights=np.linalg.solve(total[:, :-1] + ridge + 1e-9 * np.eye(size), total[:, -1]))

    sums = summed(rows.mapInArrow(equations, "key string, sums binary"))
    each_share = [sums[str(k)].reshape(size, size + 1) for k in range(SHARES)]
    total = sum(each_share)
    without = [solved(total - own) for own in each_share]

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share = batch.column(2).to_numpy()
            scores = np.column_stack([m.raw(_matrix(batch.column(0))) for m in without])[np.arange(len(share)), share]
            step = np.round(scores * STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column(1)], names=["step", "label"])

    steps = rows.mapInArrow(raw, "step int, label double").groupBy("step").agg(F.sum("label"), F.count("*")).orderBy("step").collect()
    step, good, weights = np.array(steps, float).T
    return replace(solved(total), curve=(step / STEPS, isotonic(step, good, weights)))


def score(described: DataFrame, model: KernelModel) -> DataFrame:
    """The id and ``score``, the probability of label 1, of every row of ``described``."""
    schema = T.StructType([described.schema[0]]).add("score", "double")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], names=schema.names)

    return described.mapInArrow(apply, schema)
