"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs. A letter's place in an n-gram is
marked by rotating its vector, and the n-gram's vector is the product of its
letters' (binding). A text's profile is the sum of its n-grams' vectors
(bundling), and a language's prototype the sum over its texts. The prediction is
the language whose prototype has the greatest cosine with the text's profile,
the first by name of equals.

Texts without a letter, null ones among them, are ``und`` with score 0. Rows
come back one for one.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from faultline.llm.arrow_text import chunks, id_and_text, utf8
from faultline.llm.fitting import summed

DIMENSIONS = 1024
NGRAM = 3
SEED = 11
UNDETERMINED = "und"

# Letter vectors: 0 is any character between words; basic and accented Latin letters have
# one each, letters of other scripts share the rest.
SLOTS = 128

# n-gram vectors that a worker keeps.
KEPT_VECTORS = 50_000


@lru_cache
def letter_slots() -> np.ndarray:
    """The slot of every code point, lower and upper case alike."""
    slots = np.zeros(0x110000, np.uint8)
    for point in range(0x40000):
        if unicodedata.category(character := chr(point))[0] == "L":
            low = ord(character.lower()[0])
            slots[point] = low - 96 if low < 0x80 else low - 0xDF + 27 if 0xDF <= low <= 0xFF else 60 + low % (SLOTS - 60)
    return slots


class Profiler:
    """Sums of n-gram vectors, which are bound when first needed and then kept."""

    def __init__(self) -> None:
        letters = np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (SLOTS, DIMENSIONS))
        self.placed = [np.roll(letters, place, axis=1) for place in range(NGRAM)]
        self.clear()

    def clear(self) -> None:
        self.row = np.full(SLOTS**NGRAM, -1, np.int32)
        self.vectors = np.zeros((0, DIMENSIONS), np.int8)

    def grams(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of all texts, runs between words as one character, and each text's offsets into them."""
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        slots = letter_slots()[points].astype(np.int32)
        kept = (slots > 0) | np.concatenate([[True], slots[:-1] > 0])
        slots, bounds = slots[kept], np.concatenate([[0], np.cumsum(kept)])[before]
        # A text that ends in a letter has its last n-grams cut at the text's end.
        padded = np.concatenate([slots, np.zeros(NGRAM, np.int32)])
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(slots))
        codes = sum(np.where(k < left, padded[k : k + len(slots)], 0) * SLOTS ** (NGRAM - 1 - k) for k in range(NGRAM))
        return codes, bounds

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """The profile of each text; all zero without a letter."""
        codes, bounds = self.grams(*utf8(texts))
        found = np.zeros((len(texts), DIMENSIONS), np.float32)
        if len(self.vectors) > KEPT_VECTORS:
            self.clear()
        new = np.unique(codes[self.row[codes] < 0])
        if len(new):
            self.row[new] = np.arange(len(new)) + len(self.vectors)
            bound = np.ones((len(new), DIMENSIONS), np.int8)
            for k in range(NGRAM):
                bound *= self.placed[k][new // SLOTS ** (NGRAM - 1 - k) % SLOTS]
            bound[new == 0] = 0
            self.vectors = np.concatenate([self.vectors, bound])
        rows = self.row[codes]
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            own = np.bincount(rows[a:b])
            held = np.flatnonzero(own)
            found[i] = own[held].astype(np.float32) @ self.vectors[held].astype(np.float32)
        return found


@lru_cache
def profiler() -> Profiler:
    return Profiler()


def learn_prototypes(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """The prototype of each language that has texts; every text weighs the same. One small vector a language and task is moved."""
    source = id_and_text(docs, lang_col, text_col).dropna()

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in chunks(batches):
            profiles = profiler().profiles(batch.column(1))
            profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)
            names = batch.column(0).dictionary_encode()
            for k, name in enumerate(names.dictionary.to_pylist()):
                total[name] = total.get(name, 0) + profiles[names.indices.to_numpy() == k].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["key", "sums"])

    found = summed(source.mapInArrow(bundle, "key string, sums binary"))
    return {name: sums / size for name, sums in found.items() if (size := np.linalg.norm(sums))}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (the cosine, at least 0) of every row."""
    source = id_and_text(docs, id_col, text_col)
    schema = T.StructType([source.schema[0]]).add("lang_pred", "string").add("score", "double")
    names = sorted(prototypes)
    shared = docs.sparkSession.sparkContext.broadcast(np.array([prototypes[n] for n in names], np.float32).reshape(-1, DIMENSIONS))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = np.array([*names, UNDETERMINED], object)
        for batch in chunks(batches):
            profiles = profiler().profiles(batch.column(1))
            size = np.linalg.norm(profiles, axis=1)
            cosine = np.column_stack([profiles @ shared.value.T / np.maximum(size, 1)[:, None], np.full(len(size), -2.0)])
            best = np.where(size > 0, cosine.argmax(axis=1), len(names))
            likeness = np.where(best < len(names), np.clip(cosine[np.arange(len(best)), best], 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(labels[best], pa.string()), pa.array(likeness)], names=schema.names)

    return source.mapInArrow(predict, schema)
