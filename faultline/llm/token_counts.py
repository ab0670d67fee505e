"""Token counts of texts of any length, by a tokenizer file of the tokenizers library.

Huge texts are encoded as overlapping chunks. The split pattern has no memory:
what follows the start of a piece depends only on the text from there on. So
once two neighbouring chunks start a piece at the same byte, far enough from
the first one's end for its look-ahead, they agree from there on, and the
counts are spliced at that byte. Where no such byte lies in the overlap (a
long run without a break), the overlap is doubled. Special strings are cut out
first and count as one token each, the library's default.

Pieces are encoded by the library, each one once while a worker keeps it. The
file must hold a byte-level tokenizer without a normalizer, which splits and
merges within pieces. A null text counts like an empty one; rows come back one
for one, repeated rows and null ids included; other columns are not read.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, pre_tokenizers

from faultline.llm.arrow_text import chunks, id_and_text, utf8
from faultline.llm.byte_bpe import PieceTokens
from faultline.llm.pieces import class_table, piece_starts

CHUNK = 64 * 1024
OVERLAP = 512

# Bytes before a chunk's end whose piece starts may still depend on what follows it.
LOOK_AHEAD = 16


def _matches(pattern: str, text: str) -> str:
    """The characters of ``text`` that match, by the Unicode tables of the tokenizers library."""
    keep = pre_tokenizers.Split(Regex(pattern), behavior="removed", invert=True)
    return "".join(part for part, _ in keep.pre_tokenize_str(text))


class TokenCounter:
    """Counts tokens by one tokenizer file, given as its JSON text."""

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        layout = json.loads(definition)
        pattern_inside = (layout["pre_tokenizer"] or {}).get("type") == "ByteLevel" and layout["pre_tokenizer"]["use_regex"]
        if layout["normalizer"] or not pattern_inside or layout["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("the file must hold a byte-level tokenizer without normalizer and prefix space")
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        special = sorted((t["content"] for t in layout["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)).encode()) if special else None
        self.chunk, self.overlap = chunk, overlap
        self.classes = class_table(_matches)
        self.pieces = PieceTokens(lambda pieces: (self.library.encode(piece.decode("utf-8"), add_special_tokens=False).ids for piece in pieces))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces start in the texts between ``offsets``, and the number of tokens before each and in all."""
        starts = piece_starts(data, offsets, self.classes)
        lengths = self.pieces.look_up(data, starts)[1] if len(starts) else starts
        return starts, np.concatenate([[0], np.cumsum(lengths)])

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text; those that are huge or hold a special string one by one."""
        data, offsets = utf8(texts)
        alone = np.diff(offsets) > self.chunk
        if self.special and self.special.search(data.tobytes()):
            alone |= pc.fill_null(pc.match_substring_regex(texts, self.special.pattern.decode()), False).to_numpy(zero_copy_only=False)
        if alone.all():
            return np.array([self.count(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])], np.int64)
        starts, before = self.encode(data, offsets) if not alone.any() else self._without(data, offsets, alone)
        bounds = offsets if not alone.any() else np.concatenate([[0], np.cumsum(np.where(alone, 0, np.diff(offsets)))])
        counts = np.diff(before[np.searchsorted(starts, bounds)])
        for i in np.flatnonzero(alone):
            counts[i] = self.count(data[offsets[i] : offsets[i + 1]].tobytes())
        return counts

    def _without(self, data: np.ndarray, offsets: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.diff(offsets)
        return self.encode(data[np.repeat(~alone, lengths)], np.concatenate([[0], np.cumsum(np.where(alone, 0, lengths))]))

    def count(self, text: bytes) -> int:
        """Tokens of one text of any length."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(map(self._count_spliced, parts))

    def _count_chunk(self, text: bytes, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(text, np.uint8)[first:last]
        starts, before = self.encode(data, np.array([0, len(data)]))
        return starts + first, before

    def _count_spliced(self, text: bytes) -> int:
        total, first, overlap = 0, 0, self.overlap
        last = _character(text, self.chunk)
        starts, before = self._count_chunk(text, first, last)
        while last < len(text):
            begin, end = _character(text, last - overlap), _character(text, last + self.chunk)
            following, after = self._count_chunk(text, begin, end)
            common = np.intersect1d(starts[starts <= last - LOOK_AHEAD], following)
            common = common[common > first]
            if not len(common):  # no piece start in common: a wider overlap, with more text on both sides
                overlap *= 2
                last = _character(text, last + overlap)
                starts, before = self._count_chunk(text, first, last)
                continue
            splice = common[0]
            total += before[np.searchsorted(starts, splice)]
            kept = np.searchsorted(following, splice)
            starts, before = following[kept:], after[kept:] - after[kept]
            first, last, overlap = splice, end, self.overlap
        return int(total + before[-1])


def _character(text: bytes, at: int) -> int:
    """``at``, moved back to the start of a character and into the text."""
    at = max(0, min(at, len(text)))
    while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
        at -= 1
    return at


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    """One counter a worker process and tokenizer, so its known pieces outlive a task."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row."""
    source = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = T.StructType([source.schema[0], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(shared.value)
        for batch in chunks(batches):
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(own.count_all(batch.column(1)))], names=schema.names)

    return source.mapInArrow(count, schema)
