"""Benchmark passages inside training documents, found through a positional inverted index.

The index is split by documents: each segment holds the postings of a few MB of
text, as arrays sorted by term and position, and is written once. No term's
postings are ever gathered in one place, however common the word. A search
sends blocks of benchmark items to all segments. There each window of an item
starts from the positions of its rarest term, which are moved by the term's
offset and intersected with the postings of the other terms.

Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased;
null texts have none. Terms are 64-bit hashes of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.llm.arrow_text import bound_batches, chunks, id_and_text, list_array, ragged_ranges, utf8
from faultline.sources.workspace import run_dir

WINDOW_WORDS = 13

# Bytes of item texts that are sent to the executors at a time.
BLOCK_BYTES = 4 * 1024 * 1024

# Rows of the index are large, and a task holds a whole row group in memory.
ROW_GROUP_BYTES = 16 * 1024 * 1024

# Candidate positions intersected at a time.
CANDIDATES_AT_ONCE = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15


def word_terms(data: np.ndarray, offsets: np.ndarray, first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The term of every word, and the number of words before each offset (texts' ends separate words).

    With ``first_bytes``, a longer word has the term of its beginning.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    data = _LOWER[data]
    inside = _IN_WORD[data]
    before = np.concatenate([[False], inside[:-1]])
    before[offsets[:-1][offsets[:-1] < len(data)]] = False  # a text's first byte starts a word
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    if first_bytes:
        ends = np.minimum(ends, starts + first_bytes)
    # A polynomial of the word's bytes, the same wherever it stands: (sum of b * B^i) * B^-start.
    powers = np.cumprod(np.full(len(data), _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
    inverse = np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64))
    terms = (sums[ends] - sums[starts]) * inverse[starts]
    terms ^= terms >> np.uint64(32)
    return terms * np.uint64(0xD6E8FEB86659FD93), np.searchsorted(starts, offsets)


_INDEX = T.StructType([
    T.StructField("words", T.ArrayType(T.LongType(), False)),  # of each document of the segment
    T.StructField("terms", T.ArrayType(T.LongType(), False)),  # distinct, ascending as unsigned numbers
    T.StructField("ends", T.ArrayType(T.IntegerType(), False)),  # of each term's postings
    T.StructField("positions", T.ArrayType(T.IntegerType(), False)),  # one free position between documents
])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index of ``docs``: a row for each segment, with the ids of its documents in ``ids``."""
    source = id_and_text(docs, id_col, text_col)
    ids = T.StructField("ids", T.ArrayType(source.schema[0].dataType))
    schema = T.StructType([ids, *_INDEX.fields])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            terms, before = word_terms(*utf8(batch.column(1)))
            words = np.diff(before)
            positions = np.arange(len(terms)) + np.repeat(np.arange(len(words)), words)
            order = np.argsort(terms, kind="stable")
            terms = terms[order]
            lasts = np.flatnonzero(np.concatenate([terms[1:] != terms[:-1], [True]])) if len(terms) else np.zeros(0, np.int64)
            columns = [words, terms[lasts].view(np.int64), (lasts + 1).astype(np.int32), positions[order].astype(np.int32)]
            rows = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))]
            yield pa.RecordBatch.from_arrays(rows + [list_array(c, np.array([len(c)])) for c in columns], names=schema.names)

    segments = source.mapInArrow(index, schema).withColumn("segment", F.monotonically_increasing_id())
    path = f"{run_dir(docs.sparkSession, 'phrase_index')}/index"
    # The writer first looks at a row group's size after 100 rows unless told otherwise, which is hundreds of MB here.
    segments.write.options(**{"parquet.block.size": ROW_GROUP_BYTES, "parquet.page.size.row.check.min": 1}).parquet(path)
    return docs.sparkSession.read.parquet(path)


class Phrases:
    """The windows of a block of items: runs of consecutive words, or all words of a shorter item."""

    def __init__(self, texts: list[str | None], width: int):
        self.terms, before = word_terms(*utf8(pa.array(texts, pa.string())))
        words = np.diff(before)
        windows = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
        self.item = np.repeat(np.arange(len(texts)), windows)
        self.first = ragged_ranges(before[:-1], windows)
        self.length = np.minimum(words, width)[self.item]
        self.width = width


def find(phrases: Phrases, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows and the positions at which they start, and whether each is exact.

    With ``slop``, every other term may stand that many words away from its place beside the rarest.
    """
    if not len(terms) or not len(phrases.first):
        return
    span = np.int64(positions.max()) + 2 * slop + phrases.width + 2
    postings = np.repeat(np.arange(len(terms)), np.diff(ends, prepend=0)) * span + positions + slop  # ascending
    known = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    count = np.where(terms[known] == phrases.terms, np.diff(ends, prepend=0)[known], 0)
    place = np.arange(phrases.width)
    at = np.minimum(phrases.first[:, None] + place, len(phrases.terms) - 1)
    counts = np.where(place < phrases.length[:, None], count[at], np.iinfo(np.int64).max)
    rows = np.flatnonzero(counts.min(axis=1) > 0)  # windows all of whose terms occur here
    order = np.argsort(counts[rows], axis=1, kind="stable")  # of each window's places, the rarest first
    rare = counts[rows, order[:, 0]]
    cuts = np.searchsorted(np.cumsum(rare), np.arange(0, rare.sum() + 1, CANDIDATES_AT_ONCE))
    for a, b in zip(cuts, [*cuts[1:], len(rows)]):
        if a == b:
            continue
        window = np.repeat(np.arange(a, b), rare[a:b])
        term = known[at[rows[a:b], order[a:b, 0]]]
        start = positions[ragged_ranges((ends - np.diff(ends, prepend=0))[term], rare[a:b])] - np.repeat(order[a:b, 0], rare[a:b])
        exact = np.ones(len(window), bool)
        for k in range(1, phrases.width):
            place_k = order[window, k]
            asked = place_k < phrases.length[rows[window]]
            wanted = known[at[rows[window], place_k]] * span + start + place_k + slop
            low = np.searchsorted(postings, wanted - slop)
            near = postings[np.minimum(low, len(postings) - 1)]
            there = ~asked | ((near >= wanted - slop) & (near <= wanted + slop) & (low < len(postings)))
            if slop:
                precise = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
                exact &= ~asked | (postings[precise] == wanted)
            window, start, exact = window[there], start[there], exact[there]
        yield rows[window], start, exact


def search(index: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, slop: int = 0, item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(segment, document, item, exact, ranges): where windows of an item occur in a document.

    ``document`` is the place in the segment's ``ids``; ``ranges`` are merged runs of word
    numbers, the end exclusive. Exact and merely near matches have rows of their own.
    """
    bound_batches(index.sparkSession)
    id_type = items.schema[item_id].dataType
    ranges = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([
        T.StructField("segment", T.LongType()), T.StructField("document", T.LongType()), T.StructField("item", id_type),
        T.StructField("exact", T.BooleanType()), T.StructField("ranges", ranges),
    ])
    source = index.select("segment", "words", "terms", "ends", "positions")
    found = index.sparkSession.createDataFrame([], schema)
    for ids, texts in _blocks(items.select(item_id, item_text)):
        shared = index.sparkSession.sparkContext.broadcast((ids, texts))

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, phrases = shared.value[0], Phrases(shared.value[1], width)
            for batch in batches:
                for k in range(batch.num_rows):
                    segment, words, terms, ends, positions = (c.slice(k, 1) for c in batch.columns)
                    words, terms, ends, positions = (c.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (words, terms, ends, positions))
                    begins = np.concatenate([[0], np.cumsum(words + 1)])
                    rows = []
                    hits = list(find(phrases, terms.view(np.uint64), ends, positions, slop))
                    if hits:
                        rows = _ranges(phrases, begins, *(np.concatenate(x) for x in zip(*hits)))
                    yield pa.RecordBatch.from_pylist(
                        [{"segment": segment[0].as_py(), "document": d, "item": names[i], "exact": e, "ranges": r} for d, i, e, r in rows], _arrow(schema)
                    )

        found = found.union(source.mapInArrow(match, schema))
    return found


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _ranges(phrases: Phrases, begins: np.ndarray, window: np.ndarray, start: np.ndarray, exact: np.ndarray) -> list[tuple]:
    """(document, item, exact, merged ranges) of matched windows."""
    document = np.searchsorted(begins, start, side="right") - 1
    merged: dict[tuple, list] = {}
    order = np.lexsort((start, phrases.item[window], document))
    columns = (document, phrases.item[window], exact, start - begins[document], phrases.length[window])
    for d, i, e, first, length in zip(*(c[order].tolist() for c in columns)):
        own = merged.setdefault((d, i, e), [])
        if own and first <= own[-1]["end"]:
            own[-1]["end"] = max(own[-1]["end"], first + length)
        else:
            own.append({"first": first, "end": first + length})
    return [(*key, own) for key, own in merged.items()]


def _blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    """Ids and texts of the items, in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for name, text in items.toLocalIterator():
        ids.append(name)
        texts.append(text)
        size += len(text or "")
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, slop: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside an exact occurrence of a
    window), ``items`` (ids of the items with one) and ``near_items`` (those that only come near).

    Ids of items may repeat or be null; null ones count among the hits but are not listed.
    """
    index = build_index(docs, id_col, text_col)
    hits = search(index, items, width, slop).groupBy("segment", "document").agg(
        F.array_sort(F.flatten(F.collect_list(F.when(F.col("exact"), F.col("ranges"))))).alias("ranges"),
        F.collect_set(F.when(F.col("exact"), F.col("item"))).alias("items"),
        F.collect_set(F.when(~F.col("exact"), F.col("item"))).alias("near"),
    )
    # Sorted ranges: each adds what lies beyond the furthest end so far.
    covered = F.expr("""aggregate(ranges, struct(0L as n, 0L as upto),
        (s, r) -> struct(s.n + greatest(0L, r.end - greatest(r.first, s.upto)) as n, greatest(s.upto, r.end) as upto), s -> s.n)""")
    rows = index.select("segment", F.posexplode(F.arrays_zip("ids", "words")).alias("document", "row"))
    rows = rows.select("segment", F.col("document").cast("long"), F.col("row.ids").alias(id_col), F.col("row.words").alias("n_words"))
    hits = hits.select("segment", "document", covered.alias("n_hit"), "items", F.array_except("near", "items").alias("near"))
    none = F.array().cast(T.ArrayType(items.schema["item_id"].dataType))
    return rows.join(hits, ["segment", "document"], "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"), F.coalesce("near", none).alias("near_items")
    )
