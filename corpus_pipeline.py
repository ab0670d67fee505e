"""Documents to training tokens: each stage applies one corpus operator to what the one before kept.

A stage takes ``(spark, docs, tables_dir)``. All but the last return the columns
of ``docs``. ``run`` stores every stage's result as Parquet and hands the stored
rows on, so a stage that is lost is repeated from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import byte_bpe, language_profiles, phrase_index, private_data, simhash
from faultline.llm.queries import is_contaminated, tokenizer_file
from faultline.sources.tables import read_table, write_table
from faultline.sources.workspace import run_dir

# The least likeness to any language's prototype that text in a known language has.
MIN_LIKENESS = 0.05


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or unlike every language that the documents are labelled with."""
    found = language_profiles.identify(docs, language_profiles.learn_prototypes(docs))
    rejected = found.filter((F.col("lang_pred") == language_profiles.UNDETERMINED) | (F.col("score") < MIN_LIKENESS))
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.first_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark items to a twentieth or more."""
    found = phrase_index.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.filter(is_contaminated()).select("doc_id"), "doc_id", "left_anti")


def without_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    hidden = private_data.redact(docs)
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and where each token ends in the text."""
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_passages),
    ("private_data", without_private_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; returns the stored tokens."""
    folder, docs = run_dir(spark, "corpus_pipeline"), read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
