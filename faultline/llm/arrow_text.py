"""Texts as NumPy buffers: how the Arrow-batched operators see a string column.

Operators that work on characters take a whole Arrow batch as one buffer of
UTF-8 bytes with row offsets, so their per-character work is NumPy's and the
rows are not touched one by one. Batches are cut into pieces of a few MB, which
bounds a task's memory whatever the length of its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text bytes worked on at once, and in one Arrow batch from the JVM, which holds a batch outside its heap.
CHUNK_BYTES = 2 * 1024 * 1024
BATCH_BYTES = 8 * 1024 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches by bytes, so that long texts do not add up."""
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def id_and_text(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """The columns an operator reads, so that other columns can have any name."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col(id_col), F.col(text_col).cast("string"), *[F.col(c) for c in more])


def chunks(
    batches: Iterator[pa.RecordBatch], text_index: int = 1, max_bytes: int = CHUNK_BYTES, length: Callable[[pa.Array], pa.Array] = pc.binary_length
) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into runs of rows of about ``max_bytes`` of text, a longer text alone.

    With ``pc.list_value_length`` as ``length``, the column holds lists and their values are counted.
    """
    for batch in batches:
        lengths = pc.fill_null(length(batch.column(text_index)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows, null as empty, and each row's offsets into them (one more than rows)."""
    texts = pc.fill_null(texts, "")
    if texts.offset:
        texts = pa.concat_arrays([texts])
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def list_array(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """One list per row from flat ``values``; row i ends at ``ends[i]``."""
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(values))


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` of every pair, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
