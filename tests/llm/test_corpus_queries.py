"""The corpus queries against plain Python, on tables of random texts built here."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest
import tiktoken
from tokenizers import Tokenizer

from faultline.llm import byte_bpe, queries

WHITE = r"[^\x20\x09-\x0D]+"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ITEM = " ".join(f"Topic{i}" for i in range(18))
ITEMS = {"b10": ITEM, "b2": "short, Item", "b3": "?!", "b4": None}

# Made-up addresses and numbers among the words.
PIECES = [
    "the ", "house ", "Über ", "a ", "a ", "a ", "b\n", "b\n", "\n", "## ", "<b>", "中文 ", "short item ", "short ", ITEM + " ", ITEM.upper()[:100] + " ",
    "x.y@mail.example.com ", "a@b.c@d.e ", "10.0.0.1 ", "1.2.3.4.5 ", "300.1.1.1 ", "4111 1111 1111 1111 ", "4111-1111-1111-1112 ", "+1 (988) 555-2485 ", "+12 ",
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def remainder(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    pick = random.Random(8)
    made = ["".join(pick.choice(PIECES) for _ in range(pick.randrange(1, 150))) for _ in range(150)]
    return dict(enumerate([None, "", " \n ", "same", "same", "the " * 700, *made]))


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents = [(i, text, ["en", "de", None][i % 3]) for i, text in texts.items()]
    spark.createDataFrame(documents, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*ITEMS.items()], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 7 == 0)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def rows(df) -> dict:
    found = df.collect()
    assert len({r[0] for r in found}) == len(found)
    return {r[0]: r for r in found}


def test_token_digests(spark, tables, texts):
    ranks = byte_bpe.read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = {i: library.encode_ordinary(text or "") for i, text in texts.items()}
    found = rows(queries.encoded_documents(spark, tables))
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (len(own), digest(",".join(map(str, own))), digest(texts[i] or "")) for i, own in ids.items()}


def test_documents_over_the_token_limit(spark, tables, texts):
    library = Tokenizer.from_str(queries.tokenizer_file("byte_bpe_50k.json").decode())
    number = {i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text in texts.items()}
    found = rows(queries.document_token_counts(spark, tables))
    assert {i: (r.n_tokens, r.over_limit) for i, r in found.items()} == {i: (n, n > 512) for i, n in number.items()}
    assert {r.over_limit for r in found.values()} == {True, False}


def test_contamination(spark, tables, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def expected(text):
        own, hit, items = words(text), set(), []
        for name, item in ITEMS.items():
            asked = words(item)
            windows = [asked[k : k + 13] for k in range(max(1, len(asked) - 12))] if asked else []
            places = {j for w in windows for i in range(len(own)) if own[i : i + len(w)] == w for j in range(i, i + len(w))}
            hit |= places
            items += [name] if places else []
        return len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(own)

    found = rows(queries.benchmark_contamination(spark, tables))
    assert {i: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for i, r in found.items()} == {i: expected(t) for i, t in texts.items()}


def test_countable_quality(spark, tables, texts):
    def expected(text):
        text = text or ""
        own = re.findall(WHITE, text)
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        repeated = len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})
        lines = text.split("\n")
        again = sum(bool(re.search(WHITE, line)) and line in lines[:i] for i, line in enumerate(lines))
        return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), again, repeated, len(own) < 50 or 100 * repeated > 50 * len(own)

    found = rows(queries.judged_documents(spark, tables))
    assert {i: tuple(r)[1:6] + (r.base_failed,) for i, r in found.items()} == {i: expected(t) for i, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in found.values())


def test_private_data_by_fixed_patterns(spark, tables, texts):
    def passes_luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda match: re.sub("[^0-9]", "", match)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }

    def expected(text):
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, holds)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if holds(m[0])]
        number = [sum(s[3] == kind for s in spans) for kind in kinds]
        return *number, digest(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)))

    found = rows(queries.private_data_in_documents(spark, tables))
    assert {i: tuple(r)[1:6] for i, r in found.items()} == {i: expected(t) for i, t in texts.items()}


def test_held_out_documents(spark, tables, texts):
    languages, quality = rows(queries.document_languages(spark, tables)), rows(queries.document_quality_scores(spark, tables))
    assert {i: r.held_out for i, r in languages.items()} == {i: remainder(i, 5) == 0 for i in texts}
    assert {i: r.held_out for i, r in quality.items()} == {i: remainder(i, 3) == 1 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in quality.values())
    assert {r.lang_pred for r in languages.values()} <= {"en", "de", "und"}
    assert all((languages[i].lang_pred == "und") == (not re.search(r"[^\W\d_]", text or "")) for i, text in texts.items())


def test_url_rules(spark, tmp_path):
    pick = random.Random(4)
    hosts = ["example.net", "Example.COM", "a.example.com", "notexample.com", "x.org", "org", "b.net", "net", "", "example.net:80"]
    paths = ["", "/", "/en/", "/en", "/de/1", "/fr/2", "/de/x/3.html", "//en/"]
    urls = [None, "x.org/fr/", "://", *(pick.choice(["http://", "HTTPS://", "a://b://"]) + pick.choice(hosts) + pick.choice(paths) + pick.choice(["", "?q=/fr/", "#/de/"]) for _ in range(400))]
    spark.createDataFrame([*enumerate(urls)], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    def expected(url):
        host, path = re.fullmatch(r"(?s)(?:(?!://).)*://([^/?#]*)([^?#]*).*", url).groups() if "://" in (url or "") else ("", "")
        host, found = host.lower(), None
        for rule in ("net/", "example.net/en/", "example.com/de/", "org/fr/"):
            own, _, start = rule.partition("/")
            if ("." + host).endswith("." + own) and path.startswith("/" + start) and len(rule) > len(found or ""):
                found = rule
        return host, path, found, "block" if found in ("net/", "example.com/de/") else "allow"

    found = rows(queries.judged_pages(spark, str(tmp_path)))
    assert {i: tuple(found[i][name] for name in ("host", "path", "rule", "verdict")) for i in found} == {i: expected(url) for i, url in enumerate(urls)}


def test_no_pages_and_no_documents(spark, tmp_path):
    for name, columns in {
        "pages": "page_id long, url string", "documents": "doc_id long, text string, lang string", "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id string, text string",
    }.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (queries.judged_pages, queries.document_token_counts, queries.document_toxicity, queries.benchmark_contamination):
        assert query(spark, str(tmp_path)).count() == 0
