"""What each stage of the corpus pipeline drops, keeps and changes, on documents built here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from faultline.sources.workspace import stored_copy

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, _id string, bits long, segment string"
WORDS = {"en": ["the", "house", "with", "thing", "and", "which", "river", "stone"], "de": ["und", "schloss", "nicht", "über", "das", "zeit", "wald", "brücke"]}
ITEM = " ".join(f"answer{i}" for i in range(20))


def document(seed: int, lang: str, count: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) for _ in range(count))


def write_tables(spark, folder, rows):
    docs = spark.createDataFrame([(i, text, lang, None, len(text or ""), "x", 1, None) for i, text, lang in rows], COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("long", ITEM), ("brief", "house stone"), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_on_odd_documents(spark, tmp_path):
    """Rows without text, letters or id, copies, repeated rows, long texts and columns with clashing names."""
    clean = [(i, document(i, "de"), "de") for i in range(10)] + [(i, document(i, "en").replace("house stone", "house"), "en") for i in range(10, 20)]
    long_text = document(30, "de", 60_000)
    odd = [
        (20, None, "en"), (21, "", "en"), (22, "12 34 !", None), (23, clean[3][1], None), (24, long_text, "de"), (2, clean[2][1], "de"),
        (25, document(25, "de") + " " + ITEM.upper(), "de"),
        (26, document(26, "de") + " an jane@example.com", "de"),  # a made-up address
        (None, document(27, "de"), "de"),
    ]
    write_tables(spark, tmp_path, clean + odd)
    docs, kept, texts = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}, {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored_copy(stage(spark, docs, str(tmp_path)))
        kept[name] = sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.select("doc_id").collect())
        if name != "tokens":
            assert docs.columns == columns
            texts = {r.doc_id: r for r in docs.collect()}
    own = list(range(20))
    assert kept["language"] == sorted([-1, *own, 2, 23, 24, 25, 26])
    assert kept["near_duplicates"] == [-1, *own, 24, 25, 26]
    assert kept["benchmark"] == kept["private_data"] == kept["tokens"] == [-1, *own, 24, 26]
    assert texts[26].text == document(26, "de") + " an [email]" and texts[26].n_chars == len(texts[26].text)
    assert texts[24].text == long_text and texts[5].text == clean[5][1]
    assert docs.filter(F.size("token_ids") == 0).isEmpty()


def test_no_documents(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
