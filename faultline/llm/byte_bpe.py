"""Byte-level BPE encoding to token ids and back.

A text is cut into pieces (``pieces``), and each piece into tokens by merging
the adjacent pair with the lowest rank until no pair is in the vocabulary. A
worker keeps the tokens of pieces that it has met, since most pieces of a
corpus repeat. Every token's end in the text's bytes is kept beside its id, so
any range of tokens can be decoded or traced back to the text.

A null text has no tokens, like an empty one. Rows come back one for one,
repeated rows and null ids included; other columns are not read.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from faultline.llm.arrow_text import bound_batches, chunks, id_and_text, list_array, ragged_ranges, utf8
from faultline.llm.pieces import class_table, piece_starts

# Pieces whose tokens a worker keeps; a vocabulary of common words fits many times over.
KEPT_PIECES = 400_000

# Tokens of kept pieces, so that long pieces do not add up.
KEPT_TOKENS = 4_000_000

# Beyond this many bytes a piece is merged with a heap, whose time stays near-linear.
SHORT_PIECE = 256


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: a base64 token and its rank a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


def merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of ``piece``: the lowest-ranked adjacent pair is merged first, the left one of equals."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    never = len(ranks) + 1
    rank = lambda i: ranks.get(parts[i] + parts[i + 1], never)
    pairs = [rank(i) for i in range(len(parts) - 1)]
    while pairs and (lowest := min(pairs)) < never:
        i = pairs.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = rank(i - 1)
        if i < len(pairs):
            pairs[i] = rank(i)
    return [ranks[p] for p in parts]


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As ``merge_short``, for pieces of any length: a heap of pairs over linked parts."""
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts at i
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    alive = [True] * n + [False]
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = after[i] if alive[i] else n
        if middle >= n or after[middle] != end:
            continue  # one of the two parts has changed since
        alive[middle], after[i] = False, end
        if end < n:
            before[end] = i
            if (r := ranks.get(piece[i : after[end]])) is not None:
                heapq.heappush(heap, (r, i, after[end]))
        if (left := before[i]) >= 0 and (r := ranks.get(piece[left:end])) is not None:
            heapq.heappush(heap, (r, left, end))
    return [ranks[piece[i : after[i]]] for i in range(n) if alive[i]]


class PieceTokens:
    """Tokens of the pieces met so far, in flat arrays that whole batches are looked up in."""

    def __init__(self, tokens_of: Callable[[list[bytes]], Iterable[list[int]]], kept: int = KEPT_PIECES):
        self.tokens_of, self.kept = tokens_of, kept
        self.clear()

    def clear(self) -> None:
        self.index: dict[bytes, int] = {}
        self.tokens = array("i")
        self.bounds = array("q", [0])  # piece k has the tokens from bounds[k] to bounds[k + 1]

    def look_up(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the pieces of ``data`` that start at ``starts``, flat, and their number by piece."""
        if len(self.index) > self.kept or len(self.tokens) > KEPT_TOKENS:
            self.clear()
        raw, cuts = data.tobytes(), [*starts.tolist(), len(data)]
        pieces = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
        found = list(map(self.index.get, pieces))
        if None in found:
            self._learn(list(dict.fromkeys(piece for piece, known in zip(pieces, found) if known is None)))
            found = list(map(self.index.get, pieces))
        which, bounds = np.array(found, np.int64), np.frombuffer(self.bounds, np.int64)
        lengths = bounds[which + 1] - bounds[which]
        return np.frombuffer(self.tokens, np.int32)[ragged_ranges(bounds[which], lengths)], lengths

    def _learn(self, pieces: list[bytes]) -> None:
        for piece, tokens in zip(pieces, self.tokens_of(pieces)):
            self.index[piece] = len(self.index)
            self.tokens.extend(tokens)
            self.bounds.append(len(self.tokens))


def _matches(pattern: str, text: str) -> str:
    """The characters of ``text`` that match, by the Unicode tables of the tiktoken library."""
    single = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    return bytes(single.encode_ordinary(text)).decode("utf-8")


class ByteEncoder:
    """Encodes and decodes by the ranks of one vocabulary file."""

    def __init__(self, vocabulary: bytes):
        ranks = read_ranks(vocabulary)
        self.token_bytes = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.token_lengths = np.array([len(t) for t in self.token_bytes], np.int64)
        self.classes = class_table(_matches)

        def tokens_of(piece: bytes) -> list[int]:
            if (whole := ranks.get(piece)) is not None:
                return [whole]
            return merge_short(piece, ranks) if len(piece) <= SHORT_PIECE else merge_long(piece, ranks)

        self.pieces = PieceTokens(lambda pieces: map(tokens_of, pieces))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flat token ids, each token's end within its text, and each text's end among the tokens."""
        starts = piece_starts(data, offsets, self.classes)
        tokens, lengths = self.pieces.look_up(data, starts) if len(starts) else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        ends = np.cumsum(self.token_lengths[tokens])
        text_ends = np.searchsorted(ends, offsets[1:], side="right")
        begins = np.repeat(offsets[:-1], np.diff(np.concatenate([[0], text_ends])))
        return tokens, (ends - begins).astype(np.int32), text_ends

    def decode(self, tokens: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each row's tokens."""
        ids = tokens.flatten().to_numpy(zero_copy_only=False).tolist()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)).tolist()
        texts = [b"".join(map(self.token_bytes.__getitem__, ids[a:b])) for a, b in zip([0, *ends], ends)]
        return pc.if_else(tokens.is_valid(), pa.array(texts, pa.binary()), None)


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> ByteEncoder:
    """One encoder a worker process and vocabulary, so its known pieces outlive a task."""
    return ByteEncoder(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``token_ids`` and ``token_ends`` (byte offsets in the text) of every row."""
    source = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    tokens = T.ArrayType(T.IntegerType(), False)
    schema = T.StructType([source.schema[0], T.StructField("token_ids", tokens), T.StructField("token_ends", tokens)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in chunks(batches):
            ids, ends, text_ends = own.encode(*utf8(batch.column(1)))
            columns = [batch.column(0), list_array(ids, text_ends), list_array(ends, text_ends)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, vocabulary: bytes, tokens_col: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its tokens stand for in column ``into``; null tokens give null."""
    bound_batches(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in encoded.columns if c != into]
    source = encoded.select(*kept)
    schema = T.StructType([*source.schema.fields, T.StructField(into, T.BinaryType())])
    at = kept.index(tokens_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, own.decode(part.column(at))], names=schema.names)

    return source.mapInArrow(decode, schema)
