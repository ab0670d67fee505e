"""What the trained operators share: labelled samples, sums over partitions, and small solvers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.arrow_text import chunks

# Partitions in which partial sums are added before they reach the driver.
SUMMING_TASKS = 16


@dataclass
class Sample:
    """Sparse features (row, column, value) of labelled texts, and the label of each row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    labels: np.ndarray


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, most: int, features: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]],
    id_col: str = "doc_id", text_col: str = "text",
) -> Sample:
    """``features`` of at most ``most`` labelled rows, chosen by a hash of their id.

    Only the chosen ids meet the texts, so no text is shuffled, and only features reach
    the driver. Rows without a label or text are skipped.
    """
    chosen = labels.select(id_col, F.col(label_col).cast("double").alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64(F.col(id_col)), id_col, "label").limit(most)
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).dropna()
    chosen_texts = texts.join(F.broadcast(chosen), id_col).select("text", "label", F.xxhash64("text").alias("place"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, 0):
            row, column, value = features(batch.column(0))
            order = np.argsort(row, kind="stable")
            ends = pa.array(np.searchsorted(row[order], np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x[order], t)) for x, t in ((column, pa.int64()), (value.astype(float), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), *lists], names=["label", "place", "columns", "values"])

    found = chosen_texts.mapInArrow(describe, "label double, place long, columns array<long>, values array<double>").limit(most).toArrow()
    found = found.sort_by([("label", "ascending"), ("place", "ascending")]).combine_chunks()  # the same order, and so the same model, on every run
    if not found.num_rows:
        return Sample(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    columns, values = (found[name].chunk(0) for name in ("columns", "values"))
    rows = np.repeat(np.arange(found.num_rows), columns.value_lengths().to_numpy())
    return Sample(rows, columns.flatten().to_numpy(), values.flatten().to_numpy(), found["label"].to_numpy())


def summed(parts: DataFrame) -> dict[str, np.ndarray]:
    """The sum of the float64 arrays in ``sums`` (binary) for each ``key``, added up in Spark first.

    ``parts`` has few rows a task. Only some rows a key reach the driver, however many tasks there were.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for key, sums in zip(*(c.to_pylist() for c in batch.columns)):
                total[key] = total.get(key, 0) + np.frombuffer(sums)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["key", "sums"])

    total: dict[str, np.ndarray] = {}
    rows = parts.select("key", "sums").repartition(SUMMING_TASKS).mapInArrow(add, "key string, sums binary").collect()
    for key, sums in sorted((r.key, bytes(r.sums)) for r in rows):
        total[key] = total.get(key, 0) + np.frombuffer(sums)
    return total


def minimize(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, rounds: int = 80, kept: int = 8) -> np.ndarray:
    """A minimum of a smooth convex function by limited-memory BFGS; ``loss`` gives value and gradient."""
    x, (value, gradient) = start, loss(start)
    steps: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(rounds):
        direction, scales = gradient.copy(), []
        for s, y, r in reversed(steps):
            scales.append(r * (s @ direction))
            direction -= scales[-1] * y
        if steps:
            s, y, r = steps[-1]
            direction /= r * (y @ y)
        for (s, y, r), a in zip(steps, reversed(scales)):
            direction += (a - r * (y @ direction)) * s
        slope, length = gradient @ direction, 1.0 if steps else 1 / max(1.0, np.abs(gradient).sum())
        for _ in range(30):
            moved = x - length * direction
            new_value, new_gradient = loss(moved)
            if new_value <= value - 1e-4 * length * slope:
                break
            length /= 2
        else:
            break
        s, y = moved - x, new_gradient - gradient
        if s @ y > 1e-12:
            steps = [*steps[1 - kept :], (s, y, 1 / (s @ y))]
        done = value - new_value <= 1e-7 * max(1.0, abs(value))
        x, value, gradient = moved, new_value, new_gradient
        if done:
            break
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a cumulative-link model: P(grade > k) = sigmoid(x @ weights - thresholds[k]).

    Features are sparse (row, column, value). With grades 0 and 1 this is logistic regression.
    Each threshold is an own task of telling higher grades from the rest; weights are shared.
    """
    n, cuts = len(grades), int(grades.max(initial=1))
    above = grades[:, None] > np.arange(cuts)

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = x[:width], x[width:]
        score = np.bincount(rows, values * weights[columns], n)[:, None] - thresholds
        error = sigmoid(score) - above
        value = (np.logaddexp(0, score) - above * score).sum() / n + penalty * (weights @ weights) / 2
        gradient = np.bincount(columns, values * error.sum(axis=1)[rows], width) / n + penalty * weights
        return value, np.concatenate([gradient, -error.sum(axis=0) / n])

    share = (above.sum(axis=0) + 1) / (n + 2)
    found = minimize(loss, np.concatenate([np.zeros(width), np.log(1 / share - 1)])) if n else np.zeros(width + cuts)
    return found[:width], np.maximum.accumulate(found[width:])


def isotonic(scores: np.ndarray, sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing means closest to ``sums / weights``, for ascending distinct ``scores``."""
    pools: list[list[float]] = []
    for s, w in zip(sums.tolist(), weights.tolist()):
        pools.append([s, w, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            s, w, n = pools.pop()
            pools[-1] = [pools[-1][0] + s, pools[-1][1] + w, pools[-1][2] + n]
    return np.repeat([s / w for s, w, _ in pools], [int(n) for _, _, n in pools])
