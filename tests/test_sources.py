"""CSV round trips, character sets, split folders, and restartable collection."""

from __future__ import annotations

import csv
import os
import random

import pytest

from faultline.plans import records as R
from faultline.plans import records_sql as RS
from faultline.sources import split_folders as SF
from faultline.sources.batch_ingest import collect_in_batches
from tests.oracle import assert_same

# Made-up values for the test: separators, quotes, escapes and line breaks.
ODD_TEXTS = ["a,b", 'say "hi"', "back\\slash", "cr\rlf\r\nnl\n", "  outer  ", "\ttab", "é ½ 引擎", "Null", "007", None]


def test_split_folders_empty_set_and_unknown_name(spark, scratch_dir):
    prepared = spark.createDataFrame(
        [(0, 1, "train", "x", "AU", 0), (0, 2, "test", "y", "AU", 0)],
        "fold int, id long, split string, text string, label string, label_id int",
    )
    SF.write_splits(prepared, f"{scratch_dir}/s", folds=1)
    assert os.path.isdir(f"{scratch_dir}/s/fold=0/split=val")
    assert SF.read_split(spark, f"{scratch_dir}/s", 0, "val").count() == 0
    assert SF.read_split(spark, f"{scratch_dir}/s", 0, "train").collect()[0].id == 1
    with pytest.raises(ValueError):
        SF.read_split(spark, f"{scratch_dir}/s", 0, "validation")


def test_restartable_collect_resumes_without_repeats(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/collect"
    partial = R.restartable_collect(spark, sf0001, root, max_files=3)
    assert partial.select("src_file").distinct().count() == 3
    # A pass cut off mid-write leaves a folder that no record names: it must be ignored.
    R.raw_records(spark, sf0001).limit(5).write.parquet(f"{root}/data/cut-off")
    full = R.restartable_collect(spark, sf0001, root)
    assert_same(full, sf0001, RS.STACKED_RECORDS_SQL)
    again = R.restartable_collect(spark, sf0001, root)
    assert again.count() == full.count()


def test_shuffle_partitions_grow_with_input(spark, sf001):
    from faultline.session import PARTITION_BYTES, input_bytes, shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024**4) >= 100 * 1024**4 // PARTITION_BYTES
    assert input_bytes(spark, f"{sf001}/incident_reports.parquet") > 0


def file_lines(spark, *names):
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], "src_file string, at long")


def numbered(batch, offset):
    return batch.selectExpr(f"{offset} + row_number() OVER (ORDER BY src_file, at) - 1 AS row_ord", "src_file")


def test_restart_redoes_files_that_grew(spark, scratch_dir):
    collect_in_batches(file_lines(spark, "a", "b"), scratch_dir, numbered)
    found = collect_in_batches(file_lines(spark, "a", "a", "b"), scratch_dir, numbered)
    assert sorted(map(tuple, found.collect())) == [(0, "a"), (1, "a"), (2, "b")]


def test_collection_in_several_passes_with_stops_and_growth(spark, scratch_dir):
    """Each pass takes whole files of about two lines; results equal a stack of all files in name order."""
    passes = []

    def stack(batch, offset):
        passes.append(sorted({r.src_file for r in batch.collect()}))
        return numbered(batch, offset)

    def collect(names, **options):
        passes.clear()
        found = collect_in_batches(file_lines(spark, *names), scratch_dir, stack, lines_per_commit=2, **options)
        return sorted(map(tuple, found.collect()))

    names = ["a", "b", "b", "c", "d", "e", "e", "e"]
    assert collect(names, max_files=3) == list(enumerate(names[:4])) and passes == [["a", "b"], ["c"]]
    assert collect(names) == list(enumerate(names)) and passes == [["d", "e"]]
    assert collect(names) == list(enumerate(names)) and passes == []
    names = sorted([*names, "b", "f"])
    # A planned stop after a file grew leaves out the files whose lines have other numbers now.
    assert collect(names, max_files=1) == list(enumerate(names[:4])) and passes == [["b"]]
    assert collect(names) == list(enumerate(names)) and [n for p in passes for n in p] == ["c", "d", "e", "f"]
    with pytest.raises(ValueError):
        collect(names[1:])


def test_collection_of_no_lines(spark, scratch_dir):
    assert collect_in_batches(file_lines(spark, "a").limit(0), scratch_dir, numbered) is None


def test_csv_files_with_different_headers_are_stacked_in_order_and_cleaned(spark, scratch_dir):
    # Made-up reports: the second file orders its columns differently and lacks one.
    files = {
        "b_first.csv": 'c5,c78,c119,c8\nr1,AU,"two\nlines, quoted",x\nr2,NA,no code,y\n',
        "a_second.csv": "c119,c5,c78\nagain,r1,AU\nunknown code,r3,??\nlast,r4,DE\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as f:
            f.write(text)
    paths = [os.path.join(scratch_dir, name) for name in files]
    stacked = R.collect_csv_files(spark, paths, f"{scratch_dir}/stacked").orderBy("row_ord").collect()
    assert [(r.row_ord, r.src_file, r.c5, r.c8) for r in stacked] == [
        (0, "b_first.csv", "r1", "x"), (1, "b_first.csv", "r2", "y"),
        (2, "a_second.csv", "r1", None), (3, "a_second.csv", "r3", None), (4, "a_second.csv", "r4", None),
    ]
    assert stacked[0].c119 == "two\nlines, quoted"
    codes = spark.createDataFrame([("AU",), ("DE",)], "code string")
    cleaned = R.clean_csv_files(spark, paths, codes, f"{scratch_dir}/cleaned").collect()
    assert sorted((r.row_ord, r.c78) for r in cleaned) == [(0, "AU"), (4, "DE")]


def test_split_folders_have_few_files(spark, scratch_dir):
    prepared = spark.range(3000).repartition(40).selectExpr(
        "CAST(id % 2 AS INT) AS fold", "id", "IF(id % 3 = 0, 'test', 'train') AS split", "'x' AS text", "'AU' AS label", "0 AS label_id"
    )
    SF.write_splits(prepared, f"{scratch_dir}/s", folds=2)
    assert len([f for f in os.listdir(f"{scratch_dir}/s/fold=0/split=train") if f.endswith(".parquet")]) == 1
    assert SF.read_all_splits(spark, f"{scratch_dir}/s").count() == 3000
