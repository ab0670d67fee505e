"""The operators applied to the corpus tables of a folder, with production parameters.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Tokenizer
files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import (
    byte_bpe, kernel_quality, language_profiles, phrase_index, private_data, severity, simhash, simplex_clusters, text_quality, token_alignment, token_counts,
    url_reputation, web_archives,
)
from faultline.sources.tables import read_table, write_table
from faultline.sources.workspace import run_dir, stored_copy

# Tokens beyond which a document does not fit a training window.
TOKEN_LIMIT = 512


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as token ids and back, as digests that show both directions exactly."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents"), vocabulary)
    return byte_bpe.decode_tokens(encoded.drop("token_ends"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the training window."""
    definition = tokenizer_file("byte_bpe_50k.json").decode("utf-8")
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), definition)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> Column:
    """Whether benchmark passages make up at least a twentieth of a document."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * 20 >= F.col(n_words))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    found = phrase_index.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), slop=1)
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )


def _learned_from(rows: DataFrame, folds: int, held_out: int) -> Column:
    """Whether a document may be learned from, by a checksum of its id."""
    return F.crc32(rows["doc_id"].cast("string")) % folds != held_out


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countable properties of every document, and whether rules and learned quality keep it."""
    docs = read_table(spark, tables_dir, "documents")
    return text_quality.judge(docs, text_quality.fit_quality(docs, read_table(spark, tables_dir, "labels")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is held out of the prototypes."""
    docs = read_table(spark, tables_dir, "documents")
    prototypes = language_profiles.learn_prototypes(docs.filter(_learned_from(docs, 5, 0)))
    found = language_profiles.identify(docs, prototypes)
    return found.select("doc_id", (~_learned_from(found, 5, 0)).alias("held_out"), "lang_pred", "score")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is good; a third of the labels is held out."""
    described = stored_copy(kernel_quality.describe(read_table(spark, tables_dir, "documents")))
    labels = read_table(spark, tables_dir, "labels")
    model = kernel_quality.fit_kernel(described, labels.filter(_learned_from(labels, 3, 1)))
    found = kernel_quality.score(described, model)
    return found.select("doc_id", (~_learned_from(found, 3, 1)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return severity.grade(docs, severity.fit_severity(docs, read_table(spark, tables_dir, "labels")))


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page.

    A page's address ends in the number of the document that it shows, and its outcome is that document's quality label.
    """
    pages, labels = read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "labels")
    number = F.expr(r"try_cast(regexp_extract(url, '^[^?#]*/([0-9]+)[^/?#0-9]*/?(?:[?#]|$)', 1) as bigint)")
    outcomes = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", F.col("quality").alias("good"))
    return url_reputation.filter_urls(pages, outcomes, URL_RULES)


def private_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = private_data.find_private_data(read_table(spark, tables_dir, "documents"))
    number = lambda kind: F.size(F.filter("seeds", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, private_data.KINDS),
        F.sha2(private_data.listed(F.col("seeds")), 256).alias("base_sha256"), private_data.listed(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in newly written web archives: size and digest of its payload, and the page that it repeats."""
    folder = f"{run_dir(spark, 'web_archives')}/packages"
    web_archives.write_packages(read_table(spark, tables_dir, "pages"), folder)
    number = lambda name: web_archives.page_id(F.col(name)).cast("long")
    return web_archives.read_packages(spark, folder, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its linked pairs are in all documents."""
    model = tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align_texts(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode("utf-8"), model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), digest.alias("groups_sha256"), "links")
    stored = write_table(aligned, f"{run_dir(spark, 'token_alignment')}/aligned")
    # A pair of tokens is linked where both end, which is where a group ends.
    return token_alignment.weigh_links(stored, model).select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of sixteen centroids for every vector, with distances and the centroid's digest."""
    found = simplex_clusters.cluster(read_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
