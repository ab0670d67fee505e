"""A softmax-linear text classifier over subword ids, trained with mini-batch AdamW on Spark.

Features: each row's token ids (padding and the [CLS]/[SEP] markers left out)
as a bag with sublinear counts ``1 + ln(count)``, scaled to unit length.
Model: ``scores = W x + b`` for ``k`` classes.

Training is data parallel by iterative parameter mixing (McDonald, Hall and
Mann, 2010). Rows are hash-partitioned into shards by a seeded hash of their
id; per epoch every shard starts from the broadcast model, runs mini-batch
AdamW (decoupled weight decay, learning rate falling linearly to zero over
training) over its rows in a seeded order, and emits its parameters; the
parameters are averaged by a distributed aggregate. Shards stream their rows
in Arrow batches, so no shard is ever held in memory, and only model-sized
arrays reach the driver. The same seed and shard count repeat every value.

Steps, scores and sums work on the tokens that rows have, in flat arrays for a
whole batch; a token that is absent costs nothing. Several settings train side
by side on the same pass over the rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.sources.workspace import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BETA1, BETA2, EPS = 0.9, 0.999, 1e-8
MAX_PARAMETERS = 50_000_000

# Feature sums are counted in these fractions.
SUM_UNITS = 2.0**32

# Token ids worked on at once, which takes about a hundred bytes for each.
IDS_AT_ONCE = 1 << 18

# Arrays of vocabulary size that one task adds up.
ADDED_AT_ONCE = 32

# How the direction of a token that is absent fades from step to step, until it is nothing in a double.
FADING = (BETA1 / BETA2**0.5) ** np.arange(400, 0, -1)


@dataclass
class LinearModel:
    """Weights ``w`` (k x V), bias ``b`` (k) and the AdamW moments and step count."""

    w: np.ndarray
    b: np.ndarray
    mw: np.ndarray
    vw: np.ndarray
    mb: np.ndarray
    vb: np.ndarray
    step: int = 0

    @classmethod
    def zeros(cls, k: int, v: int) -> LinearModel:
        z = np.zeros((k, v))
        zb = np.zeros(k)
        return cls(z.copy(), zb.copy(), z.copy(), z.copy(), zb.copy(), zb.copy(), 0)


class Bags:
    """The distinct tokens of every row with their weights: flat arrays, in the order of rows and tokens."""

    def __init__(self, ids: pa.ListArray, vocab_size: int, skip: np.ndarray):
        row, token = pc.list_parent_indices(ids).to_numpy(zero_copy_only=False), pc.list_flatten(ids).to_numpy(zero_copy_only=False)
        kept = (token >= 0) & (token < vocab_size) & ~np.isin(token, skip)
        keys, counts = np.unique(row[kept].astype(np.int64) * vocab_size + token[kept].astype(np.int64), return_counts=True)
        self.row, self.token = np.divmod(keys, vocab_size)
        value = 1.0 + np.log(counts)
        self.value = value / np.sqrt(np.bincount(self.row, value**2, minlength=len(ids)))[self.row]
        self.ends = np.searchsorted(self.row, np.arange(len(ids) + 1))


def pieces(batches: Iterator[pa.RecordBatch], ids_index: int, max_ids: int | None = None) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into runs of rows with at most ``max_ids`` token ids, a longer row alone."""
    max_ids = max_ids or IDS_AT_ONCE
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(ids_index)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_ids, side="right")))
            yield batch.slice(start, end - start)
            start = end


def softmax_rows(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Setting:
    """How to train: the rate falls linearly to zero over ``epochs``."""

    learning_rate: float = 5e-05
    batch_size: int = 8
    epochs: int = 2
    weight_decay: float = 0.01


class Trainer:
    """AdamW from a starting model, in steps that touch only the tokens of their rows.

    In AdamW an absent token still moves: its moments fade, and its weights decay
    and follow them. How far depends only on the step at which it was last met,
    as a multiple of its own direction. These multiples are kept for each step,
    and a token's arrays catch up when it is met again.
    """

    def __init__(self, model: LinearModel, setting: Setting, total_steps: int):
        self.w, self.m, self.v = (np.ascontiguousarray(x.T) for x in (model.w, model.mw, model.vw))
        self.b, self.mb, self.vb = model.b.copy(), model.mb.copy(), model.vb.copy()
        self.setting, self.total, self.first, self.done, self.rows = setting, total_steps, model.step, 0, 0
        self.met = np.zeros(len(self.w), np.int64)
        self.kept = np.ones(1024)  # the share of a weight that decay leaves after each step
        self.moved = np.zeros(1024)  # since each step, in the direction then, before later decay

    def _catch_up(self, tokens: np.ndarray | slice) -> None:
        since = self.met[tokens]
        gap, left = (self.done - since)[:, None], self.kept[self.done]
        direction = self.m[tokens] / (np.sqrt(self.v[tokens]) + EPS)
        self.w[tokens] = self.w[tokens] * (left / self.kept[since])[:, None] - direction * (self.moved[since] * left)[:, None]
        self.m[tokens] *= BETA1**gap
        self.v[tokens] *= BETA2**gap
        self.met[tokens] = self.done

    def step(self, bags: Bags, labels: np.ndarray, first: int, end: int) -> None:
        """One step on the rows from ``first`` to ``end``; the bias is not decayed."""
        span = slice(bags.ends[first], bags.ends[end])
        tokens, place = np.unique(bags.token[span], return_inverse=True)
        self._catch_up(tokens)
        x = np.zeros((end - first, len(tokens)))
        x[bags.row[span] - first, place] = bags.value[span]
        g = softmax_rows(x @ self.w[tokens] + self.b)
        g[np.arange(end - first), labels[first:end]] -= 1.0
        g /= end - first
        gw, gb = x.T @ g, g.sum(axis=0)

        number = self.first + self.done + 1
        rate = self.setting.learning_rate * max(0.0, 1.0 - (number - 1) / max(self.total, 1))
        c1, c2, left = 1.0 - BETA1**number, 1.0 - BETA2**number, 1.0 - rate * self.setting.weight_decay
        self.m[tokens] = BETA1 * self.m[tokens] + (1 - BETA1) * gw
        self.v[tokens] = BETA2 * self.v[tokens] + (1 - BETA2) * gw * gw
        self.w[tokens] = self.w[tokens] * left - rate * (self.m[tokens] / c1) / (np.sqrt(self.v[tokens] / c2) + EPS)
        self.mb = BETA1 * self.mb + (1 - BETA1) * gb
        self.vb = BETA2 * self.vb + (1 - BETA2) * gb * gb
        self.b -= rate * (self.mb / c1) / (np.sqrt(self.vb / c2) + EPS)

        self.done += 1
        self.rows += end - first
        self.met[tokens] = self.done
        if self.done == len(self.kept):
            self.kept, self.moved = np.concatenate([self.kept, self.kept]), np.concatenate([self.moved, np.zeros(self.done)])
        self.kept[self.done] = self.kept[self.done - 1] * left
        recent = min(self.done, len(FADING))
        self.moved[self.done - recent : self.done] += rate * math.sqrt(c2) / c1 / self.kept[self.done] * FADING[-recent:]
        self.moved[self.done] = 0.0

    def model(self) -> LinearModel:
        self._catch_up(np.arange(len(self.w)))
        return LinearModel(self.w.T, self.b, self.m.T, self.v.T, self.mb, self.vb, self.first + self.done)


@dataclass
class TrainConfig:
    """``settings`` train side by side: number s of group g has the model g * len(settings) + s."""

    n_classes: int
    vocab_size: int
    skip_ids: tuple[int, ...] = ()
    settings: tuple[Setting, ...] = (Setting(),)
    seed: int = 0
    n_shards: int = 8


STATE_SCHEMA = (
    "grp int, shard int, n long, w array<double>, b array<double>, mw array<double>, "
    "vw array<double>, mb array<double>, vb array<double>, step long"
)


def _flat(model: LinearModel) -> dict:
    return {
        "w": model.w.ravel(), "b": model.b, "mw": model.mw.ravel(), "vw": model.vw.ravel(),
        "mb": model.mb, "vb": model.vb, "step": model.step,
    }


def _unflat(s: dict, k: int, v: int) -> LinearModel:
    return LinearModel(
        np.asarray(s["w"], dtype=float).reshape(k, v).copy(), np.asarray(s["b"], dtype=float).copy(),
        np.asarray(s["mw"], dtype=float).reshape(k, v).copy(), np.asarray(s["vw"], dtype=float).reshape(k, v).copy(),
        np.asarray(s["mb"], dtype=float).copy(), np.asarray(s["vb"], dtype=float).copy(), int(s["step"]),
    )


def shard_of(cfg: TrainConfig) -> F.Column:
    """A row's shard: a seeded hash of its id, so shards do not depend on partitioning."""
    return F.pmod(F.xxhash64(F.lit(cfg.seed), F.col("id")), F.lit(cfg.n_shards)).cast("int")


def train_epoch(
    rows: DataFrame,
    models: dict[int, LinearModel],
    cfg: TrainConfig,
    epoch: int,
    total_steps: Sequence[int],
    group_col: str = "grp",
    ids_col: str = "ids",
    label_col: str = "label",
) -> dict[int, LinearModel]:
    """One pass of every shard of every group over its rows, then each model's average.

    ``rows`` has ``id``, ``group_col`` (a fold, say), token ids and an integer
    label. Every (group, shard) is one partition; all groups and all settings with
    this many epochs train in the same Spark stage. ``total_steps`` has each setting's
    steps over all epochs. Models that no longer train are not in the result.
    """
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast({g: _flat(m) for g, m in models.items()})  # plain values, which workers read without this package
    v, count = cfg.vocab_size, len(cfg.settings)
    skip = np.asarray(cfg.skip_ids, dtype=np.int64)
    active = [s for s, setting in enumerate(cfg.settings) if setting.epochs >= epoch]
    # All settings' batches end together after so many rows.
    together = math.lcm(*[cfg.settings[s].batch_size for s in active])

    def state(key: tuple[int, int], number: int, trainer: Trainer) -> pa.RecordBatch:
        model = trainer.model()
        values = {"grp": key[0] * count + number, "shard": key[1], "n": trainer.rows, **_flat(model), "step": trainer.done}
        return pa.RecordBatch.from_arrays([pa.array([values[f.name]], f.type) for f in arrow], schema=arrow)

    arrow = pa.schema([(f.name, {"int": pa.int32(), "bigint": pa.int64()}.get(f.dataType.simpleString(), pa.list_(pa.float64()))) for f in T.StructType.fromDDL(STATE_SCHEMA)])

    def run_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted by (group, shard, seeded order). Each (group, shard)
        # runs its own optimizers from its group's broadcast models, so results do
        # not depend on how shards are laid out over partitions.
        key, trainers, held = None, {}, None

        def learn(rows: pa.RecordBatch, last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal key, trainers, held
            groups, shards, labels = (rows.column(i).to_numpy() for i in (0, 1, 3))
            bags = Bags(rows.column(2), v, skip)
            changes = np.flatnonzero((np.diff(groups) != 0) | (np.diff(shards) != 0)) + 1
            for first, end in zip([0, *changes], [*changes, len(rows)]):
                if (own := (int(groups[first]), int(shards[first]))) != key:
                    yield from (state(key, s, trainer) for s, trainer in trainers.items())
                    key, trainers = own, {s: Trainer(_unflat(shared.value[own[0] * count + s], cfg.n_classes, v), cfg.settings[s], total_steps[s]) for s in active}
                stop = end if last or end < len(rows) else end - (end - first) % together
                for s, trainer in trainers.items():
                    size = cfg.settings[s].batch_size
                    for at in range(first, stop, size):
                        trainer.step(bags, labels, at, min(at + size, stop))
            held = rows.slice(stop) if stop < len(rows) else None

        for batch in pieces(batches, 2):
            yield from learn(pa.concat_batches([held, batch]) if held else batch, False)
        if held:
            yield from learn(held, True)
        yield from (state(key, s, trainer) for s, trainer in trainers.items())

    order_key = F.xxhash64(F.lit(cfg.seed), F.lit(epoch), F.col("id"))
    n_parts = cfg.n_shards * max(1, len(models) // count)
    # One partition per (group, shard): a partition's rows stream through one
    # set of optimizers in a seeded order; a partition never mixes groups.
    part_key = (F.col("_grp") * cfg.n_shards + F.col("_shard")).cast("int")
    states = (
        rows.select("id", F.col(group_col).cast("int").alias("_grp"), F.col(ids_col).alias("_ids"), F.col(label_col).cast("int").alias("_label"))
        .withColumn("_shard", shard_of(cfg))
        .repartitionById(n_parts, part_key)
        .sortWithinPartitions("_grp", "_shard", order_key, "id")
        .select("_grp", "_shard", "_ids", "_label")
        .mapInArrow(run_shards, STATE_SCHEMA)
    )
    merged = average_states(states, cfg.n_classes, v)
    shared.unpersist()
    return {g: LinearModel(*merged[g][:6], models[g].step + merged[g][6]) for g in merged}


def average_states(states: DataFrame, k: int, v: int) -> dict:
    """Average each group's shard parameters, added in the order of the shards.

    A group has as many rows as shards, a fixed number, so one task averages a
    group and the driver gets one row of model size for each.
    """
    checkpoint_dir(states.sparkSession)
    stored = states.checkpoint(eager=True)  # the shards do not train twice

    def average(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("shard")
        means = {name: [sum(np.asarray(x, float) for x in pdf[name]) / len(pdf)] for name in ("w", "b", "mw", "vw", "mb", "vb")}
        return pd.DataFrame({"grp": pdf["grp"].iloc[:1].tolist(), "shard": [0], "n": [pdf["n"].sum()], **means, "step": [pdf["step"].max()]})

    result = {}
    for r in stored.groupBy("grp").applyInPandas(average, STATE_SCHEMA).collect():
        m = _unflat(r.asDict(), k, v)
        result[r.grp] = (m.w, m.b, m.mw, m.vw, m.mb, m.vb, m.step)
    return result


def score_rows(
    rows: DataFrame,
    params: dict[int, tuple[np.ndarray, np.ndarray]],
    skip_ids: Sequence[int] = (),
    group_col: str | None = None,
    ids_col: str = "ids",
    keep: Sequence[str] = ("id",),
) -> DataFrame:
    """Add ``scores`` (k doubles) with each row's group model: a map over Arrow batches.

    ``params`` maps a group to ``(w, b)``; without ``group_col`` the single
    entry scores every row. The models are broadcast once.
    """
    names = sorted(params)
    k, v = params[names[0]][0].shape
    shared = rows.sparkSession.sparkContext.broadcast((np.hstack([params[g][0] for g in names]), np.stack([params[g][1] for g in names])))
    skip, known = np.asarray(skip_ids, dtype=np.int64), np.asarray(names)
    group = F.lit(names[0]) if group_col is None else F.col(group_col).cast("int")
    source = rows.select(*keep, F.col(ids_col).alias("_ids"), group.alias("_group"))
    schema = T.StructType([*source.schema.fields[: len(keep)], T.StructField("scores", T.ArrayType(T.DoubleType()))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, b = shared.value
        for batch in pieces(batches, len(keep)):
            groups = batch.column(len(keep) + 1).to_numpy()
            which = np.minimum(np.searchsorted(known, groups), len(known) - 1)
            if (known[which] != groups).any():
                raise KeyError("a group of rows has no model")
            bags = Bags(batch.column(len(keep)), v, skip)
            at = which[bags.row] * v + bags.token
            scores = np.column_stack([np.bincount(bags.row, bags.value * own[at], minlength=len(groups)) for own in w]) + b[which]
            lists = pa.ListArray.from_arrays(np.arange(len(groups) + 1, dtype=np.int32) * k, pa.array(scores.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], lists], names=schema.names)

    return source.mapInArrow(score, schema)


def model_frame(spark: SparkSession, w: np.ndarray, b: np.ndarray) -> DataFrame:
    """The parameters as a table: one row per class with its weight vector and bias."""
    return spark.createDataFrame(
        [(int(c), [float(x) for x in w[c]], float(b[c])) for c in range(w.shape[0])],
        "class_id int, weights array<double>, bias double",
    )


def read_model_frame(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias from a parameter table (k rows, model-sized)."""
    rows = df.orderBy("class_id").collect()
    if len(rows) * (len(rows[0].weights) if rows else 0) > MAX_PARAMETERS:
        raise ValueError("model too large")
    w = np.array([r.weights for r in rows], dtype=float)
    b = np.array([r.bias for r in rows], dtype=float)
    return w, b


def add_in_tree(parts: DataFrame) -> DataFrame:
    """``parts`` (grp, label, part, n, s), stored, with one row for each group and label: ``n`` and the arrays ``s`` added up.

    A task adds at most ``ADDED_AT_ONCE`` arrays, however many parts there are.
    """
    width = 1 + (parts.agg(F.max("part")).first()[0] or 0)

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.iloc[:1].assign(n=pdf["n"].sum(), s=[np.sum(np.stack(pdf["s"].tolist()), axis=0)])

    while width > 1:
        width = -(-width // ADDED_AT_ONCE)
        parts = parts.withColumn("part", F.col("part") % width).groupBy("grp", "label", "part").applyInPandas(add, parts.schema)
    return parts


def naive_bayes_start(
    rows: DataFrame,
    cfg: TrainConfig,
    group_col: str = "grp",
    ids_col: str = "ids",
    label_col: str = "label",
    alpha: float = 1.0,
) -> dict[int, LinearModel]:
    """Per group, a starting model from class-conditional feature statistics.

    Feature values are added as whole multiples of 2**-32, so the sums are the
    same however the rows are partitioned.

    One pass sums each class's feature vectors per partition (map side), and the
    partial sums are added in a tree; only k x V sums per group
    reach the driver. Weights are multinomial naive-Bayes log-probabilities
    with add-``alpha`` smoothing, centred per token (softmax is unchanged by
    a per-token shift), and the bias is the log class prior. Fine-tuning then
    starts from a model that already ranks classes.
    """
    k, v = cfg.n_classes, cfg.vocab_size
    skip = np.asarray(cfg.skip_ids, dtype=np.int64)

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        counts: dict[tuple[int, int], int] = {}
        for batch in pieces(batches, 1):
            bags = Bags(batch.column(1), v, skip)
            units = np.rint(bags.value * SUM_UNITS)
            keys, which = np.unique(np.column_stack([batch.column(i).to_numpy() for i in (0, 2)]), axis=0, return_inverse=True)
            for i, key in enumerate(map(tuple, keys.tolist())):
                own = which[bags.row] == i  # whole numbers below 2**53, which doubles add exactly
                sums[key] = sums.get(key, 0) + np.bincount(bags.token[own], units[own], minlength=v).astype(np.int64)
                counts[key] = counts.get(key, 0) + int((which == i).sum())
        if sums:
            numbers = [pa.array(column, pa.int32()) for column in zip(*sums)]
            part = pa.array([TaskContext.get().partitionId()] * len(sums), pa.int32())
            yield pa.RecordBatch.from_arrays([*numbers, part, pa.array(list(counts.values())), pa.array(list(sums.values()), pa.list_(pa.int64()))], names=["grp", "label", "part", "n", "s"])

    columns = [F.col(group_col).cast("int"), F.col(ids_col), F.col(label_col).cast("int")]
    partials = rows.select(*columns).mapInArrow(partial_sums, "grp int, label int, part int, n long, s array<long>")
    checkpoint_dir(rows.sparkSession)
    sums: dict = {}
    class_rows: dict = {}
    for r in add_in_tree(partials.checkpoint(eager=True)).collect():
        sums.setdefault(r.grp, np.zeros((k, v)))[r.label] = np.array(r.s, float) / SUM_UNITS
        class_rows.setdefault(r.grp, np.zeros(k))[r.label] = r.n
    models = {}
    for g, s in sums.items():
        logp = np.log((s + alpha) / (s.sum(axis=1, keepdims=True) + alpha * v))
        w = logp - logp.mean(axis=0, keepdims=True)
        n = class_rows[g]
        b = np.log((n + 1.0) / (n.sum() + k))
        start = LinearModel.zeros(k, v)
        start.w, start.b = w, b
        models[g] = start
    return models
