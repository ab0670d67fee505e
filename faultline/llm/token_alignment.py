"""Where the tokens of two tokenizers end together, and how often any two tokens do.

Both tokenizers read the same bytes, a space and the text: one is byte-level
BPE, the other BPE over pieces that start at spaces and adds the space itself.
Bytes at which a token of each ends cut a text into groups; the two tokens that
end a group are linked. One of two linked tokens is always the end of the other,
so there are never more kinds of pairs than bytes in both vocabularies, and
their counts fit any worker.

The work on tokens runs in Arrow on whole batches: tokens of all texts lie in one
array with their text's number, running byte sums restart at each text, and a
hash join on text and end finds the links. Batches count their pairs, and Spark
adds up the counts.

A text that is null or empty, or that a tokenizer doesn't give back byte for
byte, has no tokens. Rows come back one for one, repeated rows and null ids
included; other columns are not read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.llm.arrow_text import bound_batches, chunks, id_and_text, list_array, utf8
from faultline.llm.byte_bpe import PieceTokens
from faultline.llm.pieces import WHITE_SPACE, piece_starts
from faultline.llm.token_counts import TokenCounter

SPACE_MARK = "▁"

# Stands for a word whose tokens do not give back its bytes.
LOSSY = -1

# White space and the mark where they take two or three bytes, as numbers.
BREAKS = {n: [int.from_bytes(c.encode()) for c in [*map(chr, WHITE_SPACE), SPACE_MARK] if len(c.encode()) == n] for n in (2, 3)}

# Text bytes whose tokens are aligned at once.
ALIGNED_BYTES = 512 * 1024

# Links that are counted or weighed at once.
LINKS_AT_ONCE = 1 << 18

# Of a token's key, those for its end; the others number its text.
KEY_BITS = 40

# Kinds of pairs that a task holds uncombined.
HELD_PAIRS = 1 << 20


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary's entries stands for.

    Visible Latin-1 characters are themselves; the other bytes follow from U+0100 on.
    """
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}


class BytePieces:
    """Tokens of a byte-level tokenizer file; special strings in a text are plain text.

    Merging by the ranks of the joined tokens gives the file's merges, as long as every token encodes to itself.
    """

    def __init__(self, definition: str):
        layout, of = json.loads(definition), byte_of_character()
        special = {t["content"] for t in layout["added_tokens"]}
        ranks = {bytes(map(of.get, entry)): i for entry, i in layout["model"]["vocab"].items() if entry not in special}
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))
        library = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        # The words that they make up are kept already.
        self.pieces = PieceTokens(lambda pieces: (library.encode_ordinary(piece.decode("utf-8")) for piece in pieces), kept=0)
        self.classes = TokenCounter(definition).classes

    def encode(self, words: list[bytes]) -> Iterator[list[int]]:
        data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum(list(map(len, words)))
        starts = piece_starts(data, np.concatenate([[0], ends]), self.classes)
        ids, lengths = self.pieces.look_up(data, starts)
        upto = np.cumsum(lengths)[np.searchsorted(starts, ends) - 1].tolist()
        ids = ids.tolist()
        return (ids[a:b] for a, b in zip([0, *upto], upto))


class MarkedWords:
    """Tokens of a piece model in which a mark for the space starts a word and never stands after a letter."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(SPACE_MARK in name.lstrip(SPACE_MARK) for name in names):
            raise ValueError("the model must not hold pieces that go on after a word's end")
        self.tokens = [bytes([int(n[3:5], 16)]) if self.library.is_byte(i) else n.replace(SPACE_MARK, " ").encode() for i, n in enumerate(names)]
        self.lengths = np.array(list(map(len, self.tokens)), np.int64)
        self.mark = self.library.piece_to_id(SPACE_MARK)

    def encode(self, words: list[bytes]) -> Iterator[list[int] | None]:
        """The tokens of every word, which starts with a space; None if they don't give it back."""
        # The library puts a space before a text, but not before an empty one.
        for word, ids in zip(words, self.library.encode([word[1:].decode("utf-8") for word in words], num_threads=1)):
            ids = ids or [self.mark]
            yield ids if b"".join([self.tokens[i] for i in ids]) == word else None


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts' starts and all spaces that follow neither white space nor a character that is read as a space.

    Both tokenizers start a token there, whatever stands before or after.
    """
    first = data == 0x20
    first[1:] &= (data[:-1] > 0x20) | (data[:-1] < 0x09) | ((data[:-1] > 0x0D) & (data[:-1] < 0x20))
    wide = np.flatnonzero(first[3:] & (data[2:-1] >= 0x80)) + 3  # after characters of several bytes
    tails = data[wide - 1] | data[wide - 2].astype(np.int32) << 8
    first[wide] = ~np.isin(tails, BREAKS[2]) & ~np.isin(tails | data[wide - 3].astype(np.int32) << 16, BREAKS[3])
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(first)


def _ends(tokens: pa.ListArray, lengths: pa.Array, name: str) -> pa.Table:
    """All tokens with the number of tokens so far and a key: their text's number and the byte at which they end in it."""
    ids, text = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
    sums = pc.cumulative_sum(pa.concat_arrays([pa.array([0], pa.int64()), pc.take(lengths, ids)]))
    end = pc.subtract(sums[1:], pc.take(pc.take(sums, tokens.offsets), text))
    key = pc.bit_wise_or(pc.shift_left(pc.cast(text, pa.int64()), KEY_BITS), end)
    return pa.table({"key": key, f"{name}_upto": pa.array(np.arange(1, len(ids) + 1, dtype=np.int32)), name: ids})


def _joined(ids: pa.Array, upto: pa.Array) -> pa.Array:
    """The decimal ids of every group, between commas; ``upto`` are the groups' ends among the tokens."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), upto]), pc.cast(ids, pa.string())), ",")


class Aligner:
    def __init__(self, definition: str, model: bytes):
        self.a, self.b = BytePieces(definition), MarkedWords(model)
        self.lengths = pa.array(self.a.lengths), pa.array(self.b.lengths)
        # A word's tokens in A, then those in B, numbered on.
        size = len(self.a.lengths)
        self.words = PieceTokens(lambda words: ([LOSSY] if b is None else a + [size + i for i in b] for a, b in zip(self.a.encode(words), self.b.encode(words))))

    def tokens(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Both tokenizers' tokens of each text after a space; none for texts that one of them changes."""
        spaced = pc.if_else(pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0), pc.binary_join_element_wise("", texts, " "), "")
        data, offsets = utf8(spaced)
        if not len(data):
            return (list_array(np.zeros(0, np.int32), np.zeros(len(texts), np.int64)),) * 2
        starts = word_starts(data, offsets)
        ids, lengths = self.words.look_up(data, starts)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets[1:])]
        if (lost := np.flatnonzero(ids == LOSSY)).size:
            changed = np.isin(np.arange(len(texts)), np.searchsorted(ends, lost, side="right"))
            return self.tokens(pc.if_else(pa.array(changed), "", texts))
        in_b = ids >= len(self.a.lengths)
        of_b = np.concatenate([[0], np.cumsum(in_b)])[ends]
        return list_array(ids[~in_b], ends - of_b), list_array(ids[in_b] - len(self.a.lengths), of_b)

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Of each text: the numbers of both tokenizers' tokens, its groups as text, and its linked pairs."""
        a, b = self.tokens(texts)
        left, right = _ends(a, self.lengths[0], "a"), _ends(b, self.lengths[1], "b")
        links = left.join(right, keys="key", join_type="inner", use_threads=False).sort_by("a_upto")
        column = lambda name: links[name].combine_chunks()
        groups = pc.binary_join_element_wise(
            _joined(left["a"].combine_chunks(), column("a_upto")), _joined(right["b"].combine_chunks(), column("b_upto")), "|"
        )
        ends = np.cumsum(np.bincount(pc.shift_right(column("key"), KEY_BITS).to_numpy(), minlength=len(texts)))
        offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
        pairs = pc.add(pc.multiply(pc.cast(column("a"), pa.int64()), len(self.b.lengths)), pc.cast(column("b"), pa.int64()))
        counts = [pc.cast(pc.list_value_length(t), pa.int64()) for t in (a, b)]
        return [*counts, pc.binary_join(pa.ListArray.from_arrays(offsets, groups), ";"), pa.ListArray.from_arrays(offsets, pairs)]


@lru_cache(maxsize=2)
def aligner(definition: str, model: bytes) -> Aligner:
    """One aligner a worker process and pair of tokenizers, so its known pieces outlive a task."""
    return Aligner(definition, model)


def align_texts(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_a``, ``n_b``, ``groups`` and ``links`` of every row.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of both tokenizers' tokens between common
    ends. ``links`` numbers the pair that ends each group: id in A * size of B's vocabulary + id in B.
    """
    source = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    number = lambda name: T.StructField(name, T.LongType())
    schema = T.StructType([source.schema[0], number("n_a"), number("n_b"), T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(T.LongType()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*shared.value)
        for batch in chunks(batches, max_bytes=ALIGNED_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column(0), *own.align(batch.column(1))], names=schema.names)

    return source.mapInArrow(align, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n): how many links of all texts hold each pair."""
    bound_batches(aligned.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in chunks(batches, 0, LINKS_AT_ONCE, pc.list_value_length):
            pairs = pa.table({"pair": pc.list_flatten(batch.column(0))})
            held.append(pairs.group_by("pair", use_threads=False).aggregate([("pair", "count")]))
            if sum(t.num_rows for t in held) > HELD_PAIRS:
                held = [_combined(held)]
        if held:
            yield from _combined(held).to_batches()

    return aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _combined(counts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(counts).group_by("pair", use_threads=False).aggregate([("pair_count", "sum")]).rename_columns(["pair", "pair_count"])


def weigh_links(aligned: DataFrame, model: bytes) -> DataFrame:
    """``aligned``, which should be stored, with ``n_best`` and ``count_sum`` in place of ``links``.

    ``count_sum`` adds up how often each linked pair is linked in all texts; ``n_best``
    counts the links that no other partner of their token in B exceeds.
    """
    size = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    counts = pair_counts(aligned).orderBy("pair").toArrow()
    pairs, n = (counts[c].to_numpy() for c in ("pair", "n"))
    best = np.zeros(size, np.int64)
    np.maximum.at(best, pairs % size, n)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, n, n == best[pairs % size]))
    kept = [c for c in aligned.columns if c != "links"]
    schema = T.StructType([*aligned.select(*kept).schema.fields, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own_n, own_best = shared.value
        for batch in chunks(batches, len(kept), LINKS_AT_ONCE, pc.list_value_length):
            links = batch.column(len(kept))
            at = np.searchsorted(known, pc.list_flatten(links).to_numpy())
            ends = np.cumsum(pc.fill_null(pc.list_value_length(links), 0).to_numpy())
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[ends], prepend=0) for x in (own_best, own_n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *map(pa.array, sums)], names=schema.names)

    return aligned.select(*kept, "links").mapInArrow(weigh, schema)
