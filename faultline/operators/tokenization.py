"""Subword encoding of text columns: WordPiece ids, truncation, padding, masks.

Tokenizing is string work with no Spark built-in, so it runs in
``mapInArrow``: each task builds the tokenizer once from a broadcast
vocabulary and encodes Arrow batches of texts. A space always ends a word, so
what stands between spaces is encoded once for many texts, however often it
occurs in them. Truncation and padding are native array expressions.

The tokenizer is cased BERT-style WordPiece: NUL, U+FFFD and control
characters are dropped, text splits on white space, every punctuation
character and CJK ideograph is a word of its own, case and accents are kept,
and each word becomes the greedy longest-match pieces (continuations start
with ``##``), or ``[UNK]`` when a position matches nothing or the word is
longer than 100 characters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultline.operators.sizing import bounded_values

# Functions of this module run inside Python workers; shipping them by value
# means executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAD, UNK, CLS, SEP = "[PAD]", "[UNK]", "[CLS]", "[SEP]"
MAX_WORD_CHARS = 100
MAX_VOCAB = 2_000_000

# Bytes of texts encoded at a time, a longer text alone.
BYTES_AT_ONCE = 1 << 21

# Words encoded at a time: an encoding takes many times the memory of its ids.
WORDS_AT_ONCE = 1 << 12


def load_vocabulary(vocab: DataFrame, token_col: str = "token", id_col: str = "token_id") -> dict[str, int]:
    """The vocabulary table as a dict, checked to be of bounded size."""
    pairs = bounded_values(vocab.select(F.struct(token_col, id_col).alias("p")), "p", MAX_VOCAB)
    if pairs is None:
        raise ValueError("vocabulary too large")
    return {p[0]: int(p[1]) for p in pairs}


# White space that the normalizer would delete with the control characters, joining two words.
WHITE_CONTROLS = dict.fromkeys([0x0B, 0x0C, 0x1C, 0x1D, 0x1E, 0x1F, 0x85], " ")


def build_tokenizer(vocab: dict[str, int]):
    """A cased WordPiece tokenizer wrapping texts in [CLS] ... [SEP], never truncating."""
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

    tok = Tokenizer(models.WordPiece(vocab, unk_token=UNK, max_input_chars_per_word=MAX_WORD_CHARS))
    tok.normalizer = normalizers.BertNormalizer(
        clean_text=True, handle_chinese_chars=True, strip_accents=False, lowercase=False
    )
    tok.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tok.post_processor = processors.TemplateProcessing(
        single=f"{CLS} $A {SEP}", special_tokens=[(CLS, vocab[CLS]), (SEP, vocab[SEP])]
    )
    tok.no_truncation()
    tok.no_padding()
    return tok


def encode_words(tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``words`` one after the other, and how many each word has."""
    ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for start in range(0, len(words), WORDS_AT_ONCE):
        texts = [w.translate(WHITE_CONTROLS) for w in words.slice(start, WORDS_AT_ONCE).to_pylist()]
        own = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        counts.append(np.fromiter(map(len, own), np.int64, len(own)))
        ids.append(np.fromiter(chain.from_iterable(own), np.int32, counts[-1].sum()))
    return np.concatenate(ids), np.concatenate(counts)


def encode_texts(tokenizer, texts: pa.Array, cls_id: int, sep_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``texts`` one after the other, each text's between ``cls_id`` and ``sep_id``, and where each text ends."""
    split = pc.split_pattern(texts, " ")
    words = pc.list_flatten(split).dictionary_encode()
    ids, counts = encode_words(tokenizer, words.dictionary)
    word = words.indices.to_numpy()
    ends = np.cumsum(counts[word])
    # An occurrence's ids are those of its word, moved to where the occurrence stands.
    inner = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat((np.cumsum(counts) - counts)[word] - (ends - counts[word]), counts[word])]
    last_word = np.cumsum(pc.list_value_length(split).to_numpy())
    text_ends = np.concatenate([[0], ends])[last_word] + 2 * np.arange(1, len(texts) + 1)
    text_starts = np.concatenate([[0], text_ends[:-1]])
    out, between = np.empty(len(inner) + 2 * len(texts), np.int32), np.ones(len(inner) + 2 * len(texts), bool)
    out[text_starts], out[text_ends - 1] = cls_id, sep_id
    between[text_starts] = between[text_ends - 1] = False
    out[between] = inner
    return out, text_ends


def tokenize(
    df: DataFrame,
    vocab: dict[str, int],
    text_col: str = "text",
    keep: Sequence[str] = ("id",),
    ids_col: str = "ids",
) -> DataFrame:
    """Add ``ids`` (array<int>) and ``n_tokens`` for every row, untruncated.

    A NULL text encodes as the empty text: ``[CLS] [SEP]``.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocab)
    source = df.select(*keep, F.col(text_col).cast("string").alias("_text"))
    fields = [*source.schema.fields[: len(keep)], T.StructField(ids_col, T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.IntegerType())]
    names = [f.name for f in fields]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cls_id, sep_id = build_tokenizer(shared.value), shared.value[CLS], shared.value[SEP]
        for batch in batches:
            texts = pc.fill_null(batch.column(len(names) - 2), "")
            size = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            start = 0
            while start < batch.num_rows:
                before = size[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(size, before + BYTES_AT_ONCE, side="right")))
                ids, ends = encode_texts(tokenizer, texts.slice(start, end - start), cls_id, sep_id)
                offsets = np.concatenate([[0], ends]).astype(np.int32)
                kept = [column.slice(start, end - start) for column in batch.columns[: len(names) - 2]]
                yield pa.RecordBatch.from_arrays([*kept, pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.array(np.diff(offsets))], names=names)
                start = end

    return source.mapInArrow(encode, T.StructType(fields))


def truncate_ids(ids: F.Column, max_length: int, sep_id: int) -> F.Column:
    """Cut to ``max_length`` keeping the end token: first max_length-1 ids, then [SEP]."""
    return F.when(F.size(ids) <= max_length, ids).otherwise(
        F.concat(F.slice(ids, 1, max_length - 1), F.array(F.lit(sep_id)))
    )


def pad_ids(ids: F.Column, length: F.Column | int, pad_id: int = 0) -> F.Column:
    target = F.lit(length) if isinstance(length, int) else length
    return F.concat(ids, F.array_repeat(F.lit(pad_id), target - F.size(ids)))


def mask_for(ids: F.Column, length: F.Column | int) -> F.Column:
    target = F.lit(length) if isinstance(length, int) else length
    return F.concat(F.array_repeat(F.lit(1), F.size(ids)), F.array_repeat(F.lit(0), target - F.size(ids)))


def pad_truncate(df: DataFrame, max_length: int, vocab: dict[str, int], ids_col: str = "ids") -> DataFrame:
    """Fixed-length ``input_ids``, ``attention_mask`` and all-zero ``token_type_ids``."""
    cut = truncate_ids(F.col(ids_col), max_length, vocab[SEP])
    return (
        df.withColumn("_cut", cut)
        .withColumn("input_ids", pad_ids(F.col("_cut"), max_length, vocab[PAD]))
        .withColumn("attention_mask", mask_for(F.col("_cut"), max_length))
        .withColumn("token_type_ids", F.array_repeat(F.lit(0), max_length))
        .drop("_cut")
    )


def pad_to_longest(df: DataFrame, batch_col: str = "batch_id", ids_col: str = "ids", pad_id: int = 0) -> DataFrame:
    """Pad each batch's ids to its own longest row; batches are small, bounded groups."""
    longest = F.max(F.size(F.col(ids_col))).over(Window.partitionBy(batch_col))
    return (
        df.withColumn("_len", longest)
        .withColumn("input_ids", pad_ids(F.col(ids_col), F.col("_len"), pad_id))
        .withColumn("attention_mask", mask_for(F.col(ids_col), F.col("_len")))
        .drop("_len")
    )
