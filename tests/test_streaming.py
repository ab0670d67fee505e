"""The streaming cleaning job equals the batch job, also across a restart."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from faultline.plans import records as R
from faultline.streaming.clean_stream import clean_stream

SCHEMA = "line_id long, src_file string, src_row long, c5 string, c78 string, c119 string"


def _stack(lines, offset):
    numbered = R.stack_records_frame(lines)
    return numbered.withColumn("row_ord", (F.col("row_ord") + F.lit(offset)).cast("long"))


def _land(spark, rows, landing, index):
    staging = f"{landing}_staging/{index}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(landing, exist_ok=True)
    target = f"{landing}/{index:04d}.parquet"
    os.link(f"{staging}/{part}", target)
    stamp = time.time() - 1000 + index
    os.utime(target, (stamp, stamp))


@pytest.mark.parametrize("max_listed_codes", [100_000, 0], ids=["listed", "joined"])
def test_stream_equals_batch_and_survives_restart(spark, scratch_dir, max_listed_codes):
    # Report numbers made up for the test: 'a' first rejected (invalid code), 'b' repeated, NULL twice.
    files = [
        [(1, "f1", 0, "a", "ZZ", "x"), (2, "f1", 1, "b", "AU", "y"), (3, "f1", 2, None, "DE", "z"), (4, "f1", 3, "b", "DE", "w")],
        [(5, "f2", 0, "a", "AU", "x"), (6, "f2", 1, "c", " ", "y"), (7, "f2", 2, None, "AU", "z"), (8, "f2", 3, "d", "AU", "  ")],
        [(9, "f3", 0, "e", "DE", "v"), (10, "f3", 1, "c", "AU", "u")],
    ]
    codes = spark.createDataFrame([("AU",), ("DE",), (None,)], "code string")
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    for i, rows in enumerate(files[:2]):
        _land(spark, rows, landing, i)
    clean_stream(spark, landing, SCHEMA, codes, out, _stack, max_listed_codes=max_listed_codes)
    _land(spark, files[2], landing, 2)
    streamed = clean_stream(spark, landing, SCHEMA, codes, out, _stack, max_listed_codes=max_listed_codes)
    everything = spark.createDataFrame([r for f in files for r in f], SCHEMA)
    batch = R.clean_records_frame(R.stack_records_frame(everything), codes)
    assert sorted(map(tuple, streamed.select(*batch.columns).collect())) == sorted(map(tuple, batch.collect()))
    assert sorted(r.line_id for r in streamed.collect()) == [2, 3, 8, 9]


def test_late_file_stops_the_stream(spark, scratch_dir):
    codes = spark.createDataFrame([("AU",)], "code string")
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _land(spark, [(1, "f2", 0, "a", "AU", "x")], landing, 0)
    clean_stream(spark, landing, SCHEMA, codes, out, _stack)
    _land(spark, [(2, "f1", 0, "b", "AU", "y")], landing, 1)
    with pytest.raises(StreamingQueryException, match="arrived after"):
        clean_stream(spark, landing, SCHEMA, codes, out, _stack)
