"""Corpus operators against brute force, exact round trips and held-out labels, on rows built here."""

from __future__ import annotations

import os
import random
import re
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from faultline.llm import (
    byte_bpe, kernel_quality, language_profiles, phrase_index, private_data, severity, simhash, text_quality, token_counts, url_reputation,
)
from faultline.llm.arrays import blocks, running
from faultline.llm.arrow_text import id_and_text, utf8
from faultline.llm.components import components
from faultline.llm.queries import tokenizer_file

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ODD = [None, "", " ", "\n\n", "it's 'S we'll''ve  x", "a\u00a0 b\t\tc ", "½ 中文 😀é́", "a" * 3000, " " * 700 + "z", "<|endoftext|> x", "'" * 50, "same", "same"]

# Every operator must leave these alone: they bear names that its results use.
CLASHING = {"n_tokens": "x", "token_ids": "x", "bits": "x", "score": "x", "spans": "x", "statistics": "x", "row": "x", "segment": "x", "component_id": "x",
            "_id": "x", "_hash": "x", "_private": "x", "id0": "x", "hash0": "x", "spans0": "x"}


def frame(spark, texts, repeated=()):
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([*rows, *[rows[i] for i in repeated], (None, "no id")], "doc_id long, text string")
    return docs.withColumns({k: F.lit(v) for k, v in CLASHING.items()})


def by_id(df):
    return {r[0]: r for r in df.collect()}


def random_texts(n, parts, length):
    pick = random.Random(5)
    return ["".join(pick.choice(parts) for _ in range(pick.randrange(length))) for _ in range(n)]


def test_byte_bpe_equals_the_library_and_round_trips(spark):
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_bpe.read_ranks(vocabulary), special_tokens={})
    texts = ODD + random_texts(400, ["'s", "'re", "'", "l", " ", "  ", "\n", "é", "1", "!", "中", "\u3000", "The"], 15)
    found = by_id(byte_bpe.decode_tokens(byte_bpe.encode_texts(frame(spark, texts), vocabulary), vocabulary))
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        row, data = found[i], (text or "").encode()
        assert row.token_ids == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == data
        assert row.token_ends == np.cumsum([len(library.decode_single_token_bytes(t)) for t in row.token_ids]).tolist()


def test_long_and_short_merging_agree():
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for text in random_texts(200, ["the", "re", "a", "aa", "é", "tion", "!"], 60):
        if text:
            assert byte_bpe.merge_long(text.encode(), ranks) == byte_bpe.merge_short(text.encode(), ranks)


def test_token_counts_equal_the_library_with_any_chunks(spark):
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(definition)
    texts = ODD + random_texts(100, ["the ", "of", "'s", "  ", "\n", "<|endoftext|>", "1", "é"], 200) + ["a" * 300 + " b" * 90]
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    found = by_id(token_counts.count_tokens(frame(spark, texts), definition))
    assert [found[i].n_tokens for i in range(len(texts))] == expected
    assert [found[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    tiny = token_counts.TokenCounter(definition, chunk=40, overlap=20)
    assert [tiny.count((t or "").encode()) for t in texts] == expected


def test_simhash_groups_equal_brute_force(spark):
    words = [f"w{i}" for i in range(40)]
    texts = ODD + [" ".join(words), " ".join(words[:-1] + ["other"]), " ".join(words).upper(), "a b", "c d e"]
    found = by_id(simhash.near_duplicates(frame(spark, texts)))

    def fingerprint(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(own[i : i + 4]) for i in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    assert [found[i].bits % 2**64 for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == group
    kept = simhash.first_of_each_group(frame(spark, texts, repeated=(0, 1, len(texts) - 1)))
    left = sorted(r.doc_id for r in kept.filter("doc_id is not null").collect())
    assert left == sorted(set(group))


@pytest.mark.parametrize("subtree_rows, exact_blocks", [(50_000, None), (20, 1), (50_000, 2), (10, 3)])
def test_trie_join_equals_all_pairs(spark, subtree_rows, exact_blocks):
    """Also with crowded subtrees cut into parts, and with several blocks that agree."""
    rng = np.random.default_rng(1)
    values = np.repeat(rng.integers(0, 2**64, 12, dtype=np.uint64), 15)
    for _ in range(3):
        values = values ^ (np.uint64(1) << rng.integers(0, 64, len(values), dtype=np.uint64))
    values = np.unique(values)
    edges = simhash.near_fingerprints(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "bits long"), 4, subtree_rows, exact_blocks)
    found = {r.node: r.component for r in components(edges).collect()}
    group = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    for _ in values:
        group = np.where(near, group, len(values)).min(axis=1)
    own = [found.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len({*zip(own, group)}) == len(set(own)) == len(set(group.tolist()))


def test_more_blocks_agree_among_more_fingerprints():
    assert [simhash.fewest_copies(n, 4, 50_000) for n in (0, 10**8, 10**10, 10**13)] == [1, 1, 2, 3]
    assert all(sorted(b for first, width in order for b in range(first, first + width)) == [*range(64)] for order in simhash.layouts(4, 2))


def test_phrase_matches(spark):
    item = " ".join(f"Q{i}" for i in range(20))
    texts = ODD + ["x " * 5 + item.lower() + " y" * 5, item.replace(" ", ", "), " ".join(item.split()[3:16]), item.replace("Q9", "gap Q9"), "short item", "short", item + " " + item]
    items = spark.createDataFrame([("long", item), ("brief", "Short, item!"), ("none", "..."), (None, None)], "item_id string, text string")
    found = by_id(phrase_index.contamination(frame(spark, texts), items, slop=1))
    first = len(ODD)
    assert [found[first + k].n_hit for k in range(7)] == [20, 20, 13, 0, 2, 0, 40]
    assert [found[first + k].n_words for k in range(7)] == [30, 20, 13, 21, 2, 1, 40]
    assert found[first].items == ["long"] and found[first + 4].items == ["brief"]
    assert found[first + 3].items == [] and found[first + 3].near_items == ["long"]
    assert all(found[i].n_hit == 0 for i in range(first))


def test_few_segments_of_the_phrase_index_are_stored_together(spark, monkeypatch):
    """A reader holds a row group in memory, so its size must not follow the length of a task's input."""
    monkeypatch.setattr(phrase_index, "ROW_GROUP_BYTES", 4 << 20)
    docs = spark.range(24).coalesce(1).select(F.col("id").alias("doc_id"), F.expr("repeat('made up ', 1 << 17)").alias("text"))
    index = phrase_index.build_index(docs)
    stored = [pq.ParquetFile(urlparse(path).path).metadata for path in index.inputFiles()]
    sizes = [m.row_group(i).total_byte_size for m in stored for i in range(m.num_row_groups)]
    assert sum(m.num_rows for m in stored) == 12 and sum(sizes) > 8 << 20 and max(sizes) <= 4 << 20


def test_private_data_spans_and_discovery(spark):
    # Made-up addresses and numbers. The last two are found only through the word before them.
    texts = ODD + ["é a@b.c_d@e.f 1.2.3.4.5 999.1.1.1", "4111 1111-1111 1111 and +1 (988) 555-2485"]
    texts += [f"mailto x{i}@ex.com now" for i in range(9)] + ["mailto user12345(at)ex.com", "see user12345(at)ex.com", "12" * 20000]
    docs = frame(spark, texts)
    found = by_id(private_data.find_private_data(docs).select("doc_id", private_data.listed(F.col("seeds")).alias("base"), private_data.listed(F.col("spans")).alias("all")))
    first = len(ODD)
    assert found[first].base == "email:2:7,email:7:13,ip:14:21"
    assert found[first + 1].base == "card:0:19,phone:24:41"
    assert found[first + 11].base == "" and found[first + 11]["all"] == "email:7:26"
    hidden = by_id(private_data.redact(docs))
    assert hidden[first + 1].text == "[card] and [phone]" and hidden[first + 11].text == "mailto [email]"
    assert hidden[0].text is None and len(hidden) == len(texts) + 1


def test_running_values_of_arrays(spark):
    pick = random.Random(2)
    rows = [[pick.randrange(100) for _ in range(n)] for n in (*range(12), 99, 1000)]
    df = spark.createDataFrame([(r,) for r in rows], "v array<int>").coalesce(1)
    found = df.select("v", running(F.col("v"), lambda a, b: a + b, 0).alias("sums"), running(F.col("v"), F.greatest, 0).alias("most"), blocks(F.col("v")).alias("blocks")).collect()
    for row in found:
        assert row.sums == [sum(row.v[:i]) for i in range(len(row.v))]
        assert row.most == [max([0, *row.v[:i]]) for i in range(len(row.v))]
        assert [v for b in row.blocks for v in b] == row.v and all(row.blocks)


def test_spans_apart_from_others(spark):
    pick = random.Random(3)

    def spans(n):
        ends = sorted(pick.sample(range(200), 2 * n))
        return list(zip(ends[::2], ends[1::2]))

    rows = [(spans(pick.randrange(20)), spans(pick.randrange(12)) + spans(pick.randrange(3))) for _ in range(60)]
    df = spark.createDataFrame(rows, "own array<struct<start:int,end:int>>, others array<struct<start:int,end:int>>")
    for row in df.select("own", "others", private_data.apart(F.col("own"), F.col("others")).alias("found")).collect():
        assert row.found == [s for s in row.own if not any(o.start < s.end and s.start < o.end for o in row.others)]


def test_private_data_in_long_lists(spark):
    """Places and texts are those of Python's matcher, in a list far too long for work that grows with its square."""
    # Made-up addresses.
    lines = [f"é{i} <user{i}@mail{i % 7}.example.com>" for i in range(40_000)]
    text = "\n".join(lines)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = private_data.find_private_data(docs).first().spans
    expected = [m.span() for m in re.finditer(r"[a-z0-9]+@[a-z0-9.]+", text)]
    assert [(s.start, s.end) for s in spans] == expected
    assert private_data.redact(docs).first().text == re.sub(r"[a-z0-9]+@[a-z0-9.]+", "[email]", text)


def test_private_data_in_loose_forms(spark):
    # Made-up addresses and numbers. The later ones are found only through the word before them.
    texts = [f"mailto x{i}@ex.com now" for i in range(60)] + [f"call +1 (988) 555-24{i}" for i in range(10, 70)] + [f"host 10.0.0.{i}" for i in range(20)]
    loose = {
        "mailto jane.doe(at)example.com": "email:7:30", "mailto:x mailto jane [at] example [dot] com, thanks": "email:16:43", "mailto jane at example dot com": "email:7:30",
        "mailto jane.doe at example.com.": "email:7:30", "mailto us at example.com": "", "see jane.doe(at)example.com": "", "call (555) 123-4567": "phone:5:19",
        "call 555 1234 now": "phone:5:13", "call (030) 12345678.": "phone:5:19", "call 5551234": "phone:5:12", "call 12 people": "", "host fe80::1": "ip:5:12",
        "host 10 dot 0 dot 0 dot 1": "ip:5:25", "call 0800-HELP1": "phone:5:15", "a dot " * 20000: "", "a.1," * 20000: "", "1 2 " * 20000: "", "1:" * 20000: "", "a(at)b." * 20000: "",
    }
    docs = frame(spark, texts + list(loose))
    found = by_id(private_data.find_private_data(docs).select("doc_id", private_data.listed(F.col("spans")).alias("all")))
    assert {text[:60]: found[len(texts) + i]["all"] for i, text in enumerate(loose)} == {text[:60]: spans for text, spans in loose.items()}
    hidden = by_id(private_data.redact(docs))
    assert hidden[len(texts)].text == "mailto [email]" and hidden[len(texts) + 6].text == "call [phone]"


def test_order_numbers_beside_card_numbers_stay(spark):
    # Made-up card, order and part numbers.
    cards = [n for n in map(str, range(4000000000000000, 4000000000000100)) if sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(n))) % 10 == 0]
    texts = [f"number {c}" for c in cards[:5]] + [f"number 7700{i}-55" for i in range(10, 20)]
    texts += [f"visa {c}" for c in cards[:9]] + ["visa 12345-678 then part 12345-678", "part 12345-678"]
    docs = frame(spark, texts)
    found = by_id(private_data.find_private_data(docs).select("doc_id", private_data.listed(F.col("spans")).alias("all")))
    assert [found[i]["all"] for i in range(15)] == ["card:7:23"] * 5 + [""] * 10
    assert found[24]["all"] == "card:5:14" and found[25]["all"] == ""
    hidden = by_id(private_data.redact(docs))
    assert [hidden[i].text for i in (0, 5, 24, 25)] == ["number [card]", texts[5], "visa [card] then part 12345-678", texts[25]]


def test_url_rules_and_shrunken_reputation(spark):
    urls = [None, "no scheme", "http://A.Example.COM/de/x?y", "http://notexample.com/de/", "https://b.net", "https://b.net/q#f", "http://x.bad.co.uk/1", "http://new.bad.co.uk/2", "a://?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(f"http://x{i % 5}.bad.co.uk/{i}", 0) for i in range(60)] + [(f"http://y{i % 5}.good.org/{i}", 1) for i in range(90)] + [("http://x.bad.co.uk/", 0), (None, None)], "url string, good int")
    found = by_id(url_reputation.filter_urls(pages, outcomes, {"net/": "block", "example.com/de/": "block"}))
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(len(urls))] == [
        ("", "", None), ("", "", None), ("a.example.com", "/de/x", "example.com/de/"), ("notexample.com", "/de/", None),
        ("b.net", "", None), ("b.net", "/q", "net/"), ("x.bad.co.uk", "/1", None), ("new.bad.co.uk", "/2", None), ("", "", None),
    ]
    assert found[6].verdict == "block" and found[3].verdict == "allow"  # one bad page, but of a bad domain
    assert found[7].verdict == "block" and found[7].good_share < 0.2  # no labelled page: as its domain
    assert found[1].good_share == pytest.approx(90 / 151)  # no host: as all pages


def test_suffix_and_registered_domain(spark):
    hosts = ["a.b.example.co.uk", "a-co.uk", "x.example.com", "localhost", "", "co.uk"]
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    found = [tuple(r) for r in df.select(*url_reputation.suffix_and_domain(F.col("host"))).collect()]
    assert found == [("co.uk", "example.co.uk"), ("uk", "a-co.uk"), ("com", "example.com"), ("localhost", "localhost"), ("", ""), ("co.uk", "co.uk")]


WORDS = {"en": ["the", "house", "with", "thing", "and", "which"], "de": ["und", "schloss", "nicht", "über", "das", "zeit"]}


def sentences(lang, n, count=60):
    pick = random.Random(lang)
    return [" ".join(pick.choice(WORDS[lang]) for _ in range(count)) for _ in range(n)]


def test_languages_are_told_apart(spark):
    texts = sentences("en", 20) + sentences("de", 20)
    learned = spark.createDataFrame([(t, lang) for t, lang in zip(texts, ["en"] * 20 + ["de"] * 20)] + [("x", None)], "text string, lang string")
    prototypes = language_profiles.learn_prototypes(learned)
    found = by_id(language_profiles.identify(frame(spark, ODD + ["The THING, and a house", "Über das Schloss", "12 34"]), prototypes))
    assert [found[len(ODD) + k].lang_pred for k in range(3)] == ["en", "de", "und"]
    assert found[0].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())


def test_trained_scores_on_held_out_texts(spark):
    # Made-up junk and insults: junk is full of symbols, toxic texts hold one of two words.
    good = sentences("en", 60)
    junk = [t.replace(" ", " ### ") for t in sentences("de", 60)]
    toxic = [t + " vilename" * (1 + i % 5) for i, t in enumerate(good)]
    docs = frame(spark, good + junk + toxic + ODD)
    labels = spark.createDataFrame([(i, int(not 60 <= i < 120), int(120 <= i < 180)) for i in range(180) if i % 3], "doc_id long, quality int, toxic int")
    rules = by_id(text_quality.judge(docs, text_quality.fit_quality(docs, labels)))
    described = kernel_quality.describe(docs)
    kernel = by_id(kernel_quality.score(described, kernel_quality.fit_kernel(described, labels)))
    grades = by_id(severity.grade(docs, severity.fit_severity(docs, labels)))
    for i in range(0, 180, 3):  # those without a label
        assert (rules[i].probability >= 0.5) == (kernel[i].score >= 0.5) == (not 60 <= i < 120)
        assert grades[i].toxic == (i >= 120)
    assert grades[120].severity < grades[129].severity
    assert not rules[180].kept and len(rules) == len(kernel) == len(grades) == len(good + junk + toxic + ODD) + 1


def test_severity_learns_given_grades(spark):
    """Grades that differ by which words a text holds, not by how many."""
    # Made-up insults.
    mean = ["", " dullname", " vilename", " worstname"]
    texts = [t + mean[i % 4] for i, t in enumerate(sentences("en", 240))]
    labels = spark.createDataFrame([(i, i % 4) for i in range(240) if i % 5], "doc_id long, harm int")
    docs = frame(spark, texts)
    found = by_id(severity.grade(docs, severity.fit_severity(docs, labels, "harm")))
    held_out = range(0, 240, 5)
    assert [found[i].grade for i in held_out] == [i % 4 for i in held_out]
    assert all(abs(found[i].severity - i % 4) < 0.7 for i in held_out)


def test_severity_knows_inflected_words(spark):
    """Forms that no labelled text holds, by the beginning that they share with others."""
    # Made-up insults.
    endings = [a + b for a in "aeiou" for b in "bdfgklmnprst"]
    texts = [t + f" vilename{endings[i // 2]}" * (i % 2) for i, t in enumerate(sentences("en", 120))]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, toxic int")
    docs = frame(spark, texts)
    found = by_id(severity.grade(docs, severity.fit_severity(docs, labels)))
    assert [found[i].toxic for i in range(100, 120)] == [i % 2 == 1 for i in range(100, 120)]


def test_quality_features_keep_the_order_of_letters_and_words():
    def cells(text):
        row, bucket, _ = text_quality.features(*utf8(pa.array([text])))
        return [set(bucket[bucket >> text_quality.KIND_BITS == kind].tolist()) for kind in (1, 2)]

    assert cells("trial by fire")[0] != cells("trail by fire")[0]
    (words, pairs), (same_words, other_pairs) = cells("one two three"), cells("three two one")
    assert words == same_words and len(pairs) == 2 and pairs != other_pairs


def test_countable_properties():
    assert text_quality.counts("a b\na b\n\n#é* a b a".encode()) == (8, 10, 2, 1, 6)
    assert text_quality.counts(b"") == (0, 0, 0, 0, 0)


def test_empty_tables(spark):
    docs, labels = frame(spark, []).limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    described = kernel_quality.describe(docs)
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (
        byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")), simhash.near_duplicates(docs), phrase_index.contamination(docs, items),
        private_data.find_private_data(docs), text_quality.judge(docs, text_quality.fit_quality(docs, labels)), severity.grade(docs, severity.fit_severity(docs, labels)),
        kernel_quality.score(described, kernel_quality.fit_kernel(described, labels)), language_profiles.identify(docs, language_profiles.learn_prototypes(docs.withColumn("lang", F.lit("x")))),
    ):
        assert found.count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    found = corpus_pipeline.run(spark, tables)
    assert found.columns == ["doc_id", "token_ids", "token_ends"]
    assert 0.7 * spark.read.parquet(f"{tables}/documents.parquet").count() < found.count() == found.select("doc_id").distinct().count()


def test_long_texts_come_in_small_batches(spark):
    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('x', 1000000)").alias("text"))
    sizes = id_and_text(docs, "doc_id", "text").mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"rows": [b.num_rows]}) for b in batches), "rows long")
    rows = [r.rows for r in sizes.collect()]
    assert sum(rows) == 40 and max(rows) < 12
