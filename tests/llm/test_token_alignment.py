"""Token alignment against both libraries on whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultline.llm import token_alignment
from faultline.llm.arrow_text import chunks
from faultline.llm.queries import aligned_documents, tokenizer_file

ODD = [
    None, "", " ", "  ", "\n\n", "it's 'S we'll''ve  x", "a  b\t\tc ", "½ 中文 😀é́", "a" * 3000, " " * 700 + "z", "<|endoftext|> x <s></s> <0x41>",
    "x▁ y", "▁", "a ▁ b", "▁▁ a", "\0 a\0", "\r\n a", "<unk>", "same", "same",
]


@pytest.fixture(scope="module")
def libraries():
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    library.encode_special_tokens = True
    return library, sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))


def aligned(text, libraries):
    """Both tokens' numbers, the groups and the linked pairs of one text, token by token."""
    a, b = libraries
    of = token_alignment.byte_of_character()
    ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
    names = [[bytes(of[c] for c in a.id_to_token(i)) for i in ids[0]], []]
    names[1] = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]
    if not text or {b"".join(n) for n in names} != {f" {text}".encode()}:
        return 0, 0, "", []
    groups, links, held, ends = [], [], [[], []], [0, 0]
    left = [list(zip(i, map(len, n))) for i, n in zip(ids, names)]
    while left[0] or left[1]:
        side = int(ends[0] > ends[1]) if ends[0] != ends[1] else int(not left[0])
        token, length = left[side].pop(0)
        held[side].append(token)
        ends[side] += length
        if ends[0] == ends[1]:
            groups.append("|".join(",".join(map(str, own)) for own in held))
            links.append((held[0][-1], held[1][-1]))
            held = [[], []]
    return len(ids[0]), len(ids[1]), ";".join(groups), links


def test_every_token_encodes_to_itself(libraries):
    """So that merging by ranks gives the merges of the file."""
    a, _ = libraries
    of, texts = token_alignment.byte_of_character(), {}
    for entry, i in a.get_vocab().items():
        try:
            texts[i] = bytes(of[c] for c in entry).decode()
        except UnicodeDecodeError:
            continue  # a part of a character, which no text consists of
    texts.pop(a.token_to_id("<|endoftext|>"))
    assert [e.ids for e in a.encode_batch(list(texts.values()), add_special_tokens=False)] == [[i] for i in texts]


def test_alignment_equals_the_libraries(spark, libraries):
    pick = random.Random(3)
    parts = ["'s", " ", "  ", "\n", "é", "1", "!", "中", "　", "The", "the ", " and", "▁", "<|endoftext|>", "\t"]
    texts = ODD + ["".join(pick.choice(parts) for _ in range(pick.randrange(18))) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string")
    docs = docs.withColumns({c: F.lit("x") for c in ("n_a", "links", "groups", "pair", "n")})
    model = tokenizer_file("piece_bpe_32k.model")
    result = token_alignment.align_texts(docs, tokenizer_file("byte_bpe_50k.json").decode(), model)
    found = {r.doc_id: r for r in result.collect()}
    expected = [aligned(text, libraries) for text in texts]
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        assert (found[i].n_a, found[i].n_b, found[i].groups) == (n_a, n_b, groups)
        assert [divmod(pair, 32_000) for pair in found[i].links] == links
    assert len(found) == len(texts) + 1
    counts = Counter(link for *_, links in [*expected, aligned("no id", libraries)] for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    weighed = {r.doc_id: r for r in token_alignment.weigh_links(result, model).collect()}
    for i, (*_, links) in enumerate(expected):
        assert weighed[i].count_sum == sum(counts[link] for link in links)
        assert weighed[i].n_best == sum(counts[link] == best[link[1]] for link in links)


def test_documents_of_the_tables(spark, sf0001, libraries):
    found = {r.doc_id: r for r in aligned_documents(spark, sf0001).collect()}
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()
    assert len(found) == len(docs)
    for r in docs:
        n_a, n_b, groups, links = aligned(r.text, libraries)
        digest = hashlib.sha256(groups.encode()).hexdigest() if n_a else ""
        row = found[r.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups_sha256) == (n_a, n_b, len(links), len(links), digest)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = tokenizer_file("piece_bpe_32k.model")
    assert token_alignment.weigh_links(token_alignment.align_texts(docs, tokenizer_file("byte_bpe_50k.json").decode(), model), model).count() == 0


def test_a_worker_keeps_words_but_not_their_pieces_too():
    own = token_alignment.Aligner(tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))
    for text in ("one two", "three four"):
        own.align(pa.array([text]))
    assert set(own.words.index) == {b" one", b" two", b" three", b" four"}
    assert set(own.a.pieces.index) == {b" three", b" four"}


def test_rows_of_lists_are_cut_by_their_values():
    rows = pa.RecordBatch.from_pydict({"links": [[1, 2], [3], None, [4, 5, 6, 7, 8], [9]]})
    cut = [part.column(0).to_pylist() for part in chunks([rows], 0, 3, pc.list_value_length)]
    assert cut == [[[1, 2], [3], None], [[4, 5, 6, 7, 8]], [[9]]]
