"""Near-duplicate documents by 64-bit SimHash and a binary trie self-join.

Fingerprints: the XXH64 hashes of a text's word shingles vote on each bit.
Equal fingerprints are one class from the start, so copies never multiply.

Links: two fingerprints within ``max_bits`` differing bits agree in at least
one of ``max_bits + 1`` blocks of bits, in two of ``max_bits + 2`` and so on. For
each choice of blocks, a trie is built over the fingerprints with those blocks
first, and Spark deals out its subtrees by the blocks' value, in which no bit may
differ. The more fingerprints there are, the more blocks are chosen, so subtrees
stay small. Below, a task walks pairs of nodes
together, adds up the bits in which their paths differ, and drops a pair as
soon as the budget is exceeded, or when both nodes already hang together.
A subtree with very many fingerprints is cut into parts, and every two parts
meet in some task. Tasks return a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.llm.arrow_text import chunks, id_and_text
from faultline.llm.components import components
from faultline.sources.workspace import stored_copy

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# Fingerprints of one subtree that a task takes whole.
SUBTREE_ROWS = 50_000

# Pairs of nodes compared leaf by leaf instead of being split, and pairs worked on at once.
LEAVES = 32
PAIRS_AT_ONCE = 1 << 17


def shingle_hashes(text: bytes, width: int) -> list[int]:
    """XXH64 of every run of ``width`` words, A-Z lower-cased; of all words if there are fewer."""
    words = text.lower().split()
    if len(words) <= width:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-width] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist())]


def simhash(hashes: list[int]) -> int:
    """A bit is set if it is set in over half the ``hashes``; zero for none."""
    if not hashes:
        return 0
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``bits`` (the fingerprint as a signed long) of every row; null texts have no words."""
    source = id_and_text(docs, id_col, text_col)
    schema = T.StructType([source.schema[0], T.StructField("bits", T.LongType(), False)])

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = batch.column(1).cast(pa.large_binary())
            bits = np.array([simhash(shingle_hashes(x.as_py() or b"", width)) for x in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=schema.names)

    return source.mapInArrow(fingerprint, schema)


class Forest:
    """Components of the first ``n`` numbers, joined a batch of pairs at a time."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(self.root, up := self.root[self.root]):
                self.root = up

    def changes(self) -> np.ndarray:
        """Running number of changes of component along the order: equal at both ends of a uniform range."""
        return np.concatenate([[0], np.cumsum(self.root[1:] != self.root[:-1])])


def link_within(values: np.ndarray, exact_bits: int, max_bits: int) -> np.ndarray:
    """The component of each of ``values`` (sorted, distinct uint64), as an index of one of them.

    Linked are those that agree in the first ``exact_bits`` and differ in at most ``max_bits`` others.
    """
    forest = Forest(len(values))
    whole = np.array([[0], [len(values)], [0], [len(values)], [0]])
    stack = [(0, whole)]  # depth; pairs of nodes as ranges a0:a1 and b0:b1 and the bits they differ in
    while stack:
        depth, nodes = stack.pop()
        changes = forest.changes()
        a0, a1, b0, b1, _ = nodes
        joined = (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1]) & (forest.root[a0] == forest.root[b0])
        nodes = nodes[:, ~joined]
        a0, a1, b0, b1, cost = nodes
        few = ((a1 - a0) * (b1 - b0) <= LEAVES) & (depth >= exact_bits)
        if depth == 64:
            few[:] = True
        for i, j in _leaf_pairs(nodes[:, few]):
            near = np.bitwise_count(values[i] ^ values[j]) <= max_bits
            forest.join(i[near], j[near])
        a0, a1, b0, b1, cost = nodes[:, ~few]
        if not len(a0):
            continue
        bit = np.uint64(1 << (63 - depth))
        middle = lambda first, last: np.clip(np.searchsorted(values, (values[first] & ~(bit - np.uint64(1))) | bit), first, last)
        am, bm, same = middle(a0, a1), middle(b0, b1), a0 == b0
        halves = [(a0, am, b0, bm, cost), (am, a1, bm, b1, cost)]
        if depth >= exact_bits:
            halves += [(a0, am, bm, b1, cost + 1), np.array((am, a1, b0, bm, cost + 1))[:, ~same]]
        below = np.concatenate([np.array(h) for h in halves], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)]
        below = below[:, (below[0] != below[2]) | (below[1] - below[0] > 1)]
        stack += [(depth + 1, below[:, k : k + PAIRS_AT_ONCE]) for k in range(0, below.shape[1], PAIRS_AT_ONCE)]
    return forest.root


def _leaf_pairs(nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of leaves below each pair of nodes."""
    a0, a1, b0, b1, _ = nodes
    sizes = (a1 - a0) * (b1 - b0)
    if not len(sizes):
        return
    which = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    width = (b1 - b0)[which]
    yield a0[which] + at // width, b0[which] + at % width


# Order of the bits in a trie: the first bit and width of each block, those without differing bits first.
Layout = list[tuple[int, int]]


def layouts(max_bits: int, exact_blocks: int) -> list[Layout]:
    """An order of the bits for every choice of ``exact_blocks`` out of ``max_bits + exact_blocks`` blocks."""
    n = max_bits + exact_blocks
    bounds = [64 * k // n for k in range(n + 1)]
    blocks = [(a, b - a) for a, b in zip(bounds, bounds[1:])]
    return [[*chosen, *(b for b in blocks if b not in chosen)] for chosen in combinations(blocks, exact_blocks)]


def fewest_copies(rows: int, max_bits: int, subtree_rows: int) -> int:
    """The number of exact blocks for which ``rows`` evenly spread fingerprints are sent to the fewest places."""
    copies = {n: comb(max_bits + n, n) * max(1.0, rows / subtree_rows / 2 ** (64 * n // (max_bits + n))) for n in (1, 2, 3)}
    return min(copies, key=copies.get)


def _arranged(layout: Layout) -> Column:
    """``bits`` in the order of ``layout``."""
    moved, at = F.lit(0).cast("long"), 0
    for first, width in layout:
        moved = moved.bitwiseOR(F.shiftleft(F.shiftrightunsigned(F.shiftleft("bits", first), 64 - width), 64 - width - at))
        at += width
    return moved


def _restored(values: np.ndarray, layout: Layout) -> np.ndarray:
    """The fingerprints whose bits ``_arranged`` put in the order of ``layout``, as signed numbers."""
    found, at = np.zeros_like(values), 0
    for first, width in layout:
        found |= values << np.uint64(at) >> np.uint64(64 - width) << np.uint64(64 - width - first)
        at += width
    return found.view(np.int64)


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, subtree_rows: int = SUBTREE_ROWS, exact_blocks: int | None = None) -> DataFrame:
    """Edges (u, v) that join the distinct fingerprints ``bits`` within ``max_bits`` of each other.

    ``exact_blocks`` follows from the number of fingerprints unless given; the components are the same for any.
    """
    exact_blocks = exact_blocks or fewest_copies(distinct.count(), max_bits, subtree_rows)
    orders = layouts(max_bits, exact_blocks)
    exact_bits = [sum(width for _, width in order[:exact_blocks]) for order in orders]
    turned = distinct.select(F.posexplode(F.array(*map(_arranged, orders))).alias("layout", "turned"))
    below = F.element_at(F.array(*[F.lit(64 - n) for n in exact_bits]), F.col("layout") + 1)
    turned = turned.withColumn("below", below).select("layout", "turned", F.expr("shiftrightunsigned(turned, below)").alias("subtree"))
    crowded = stored_copy(
        turned.groupBy("layout", "subtree").count().filter(F.col("count") > subtree_rows)
        .select("layout", "subtree", F.ceil(F.col("count") / subtree_rows).cast("int").alias("parts"))
    )
    if crowded.isEmpty():
        placed = turned.withColumn("part", F.lit(0))
    else:  # a fingerprint of part p goes to every pair of parts with p
        own = F.expr("int(pmod(xxhash64(turned), parts))")
        pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.least(k, own) * F.col("parts") + F.greatest(k, own))
        placed = turned.join(crowded, ["layout", "subtree"], "left").withColumn("part", F.explode(F.when(F.col("parts") > 1, pairs).otherwise(F.array(F.lit(0)))))
    dealt = placed.repartition("layout", "subtree", "part").select("layout", "part", "turned")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[c.to_numpy(zero_copy_only=False) for c in batch.columns] for batch in batches]
        if not columns:
            return
        layout, part, values = (np.concatenate(c) for c in zip(*columns))
        for k, p in {*zip(layout.tolist(), part.tolist())}:
            own = np.unique(values[(layout == k) & (part == p)].view(np.uint64))
            root = link_within(own, exact_bits[k], max_bits)
            linked = np.flatnonzero(root != np.arange(len(own)))
            ends = [_restored(own[x], orders[k]) for x in (linked, root[linked])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["u", "v"])

    return dealt.mapInArrow(link, "u long, v long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``bits`` and ``component_id``, the smallest id of the documents reachable by links.

    One row for each row of ``docs``. Texts without words link to each other. Rows whose id is
    null take part; ``component_id`` is null where a whole component has no id.
    """
    marked = stored_copy(fingerprints(docs, width, id_col, text_col))
    classes = stored_copy(marked.groupBy("bits").agg(F.min(id_col).alias("lowest")))
    linked = components(near_fingerprints(classes.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    grouped = classes.join(linked, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    # Stored, as Spark can't split a large component's rows in a join that shares its shuffle with an aggregate.
    lowest = stored_copy(grouped.groupBy("component").agg(F.min("lowest").alias("component_id")))
    by_class = stored_copy(grouped.select("bits", "component").join(lowest, "component").select("bits", "component_id"))
    return marked.join(by_class, "bits").select(id_col, "bits", "component_id")


def first_of_each_group(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest id.

    Of rows that repeat an id, one stays. Rows without an id all stay: nothing names them.
    """
    groups = near_duplicates(docs, width, max_bits, id_col, text_col).filter(F.col(id_col).isNotNull())
    ids = groups.groupBy(id_col).agg(F.max(F.col(id_col) == F.col("component_id")).alias("stays"), F.count("*").alias("rows"))
    ids = stored_copy(ids.filter("rows > 1 or not stays"))
    repeated = docs.join(ids.filter("rows > 1 and stays"), id_col, "left_semi").dropDuplicates([id_col])
    return docs.join(ids, id_col, "left_anti").unionByName(repeated)
