"""Personal data in texts: fixed patterns, and more identifiers found from their contexts.

Seeds are what fixed patterns match and checks confirm: e-mail addresses, IP
addresses, card numbers and phone numbers. The word before a seed becomes a
contextual pattern of its kind, such as "e-mail" or "call". Patterns and the
identifier-like tokens that they introduce form a graph: a pattern scores by
the share of its tokens that are seeds of its kind or were accepted from other
patterns before, and one with a high score and several different seeds accepts
its tokens, and so on for some rounds. What an accepted pattern introduces is
reported too, there and not after other words. Copies of a passage count once,
as the graph has each pair of pattern and token once.

Everything is DataFrame functions. Positions are code points, the end
exclusive. A null text is like an empty one. Rows come back one for one.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.arrays import blocks, once, running
from faultline.sources.workspace import stored_copy

# In the order in which spans that start together are listed. Possessive repeats keep the
# matcher's work and stack in proportion to the text; what they match is the same.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)

# A text without these has no match of the kind.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}

# What could be an identifier after a word that introduces some. Repeats are possessive or
# bounded here too.
_DOT = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot )"
_LABELS = rf"[\p{{L}}\p{{N}}-]++(?:(?:\.|{_DOT})[\p{{L}}\p{{N}}-]++)"
_NAME = rf"[\p{{L}}\p{{N}}_%+-]++(?:(?:\.|{_DOT})[\p{{L}}\p{{N}}_%+-]++){{0,9}}+"
_AT = r"(?: ?[\[({<] ?(?:at|@) ?[\])}>] ?| @ |@)"
# E-mail addresses with a substitute for the at sign. A bare "at" needs a second sign of an
# address, a name with a dot or digit or a dot in words, as "us at example.com" is none.
ADDRESS = (
    rf"(?i:(?<![\p{{L}}\p{{N}}._%+-])(?:{_NAME}{_AT}{_LABELS}*+"
    rf"|(?=[\p{{L}}%+-]*+[\p{{N}}._]){_NAME} at {_LABELS}++"
    rf"|{_NAME} at [\p{{L}}\p{{N}}-]++(?:\.[\p{{L}}\p{{N}}-]++)*+{_DOT}{_LABELS}*+))"
)
_SHAPES = (
    ADDRESS,
    # IP addresses with dots in words or brackets, and those of version 6.
    rf"(?i:(?<![^\s:])[0-9]{{1,3}}(?:(?:\.|{_DOT})[0-9]{{1,3}}){{3}}(?![0-9]))",
    r"(?<!\S)(?=:*+[0-9A-Fa-f])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![^\s.,;!?)])",
    # Six digits or more in groups, as in telephone and card numbers.
    r"(?<![^\s:])[+(]{0,2}(?![0-9]{8})[0-9](?:(?:[ ()/-]|\.(?=[0-9])){0,3}[0-9]){5,18}(?![^\s.,;:!?)'\"\]]|[.,:][0-9])",
    # Other tokens of eight characters or more with four digits at least.
    rf"(?<!\S)(?=\S{{8}})(?=(?:[^\s0-9]*+[0-9]){{4}})(?!(?i:\p{{L}}++:{_NAME}{_AT}))\S++",
)
CANDIDATE = "|".join(_SHAPES)

ROUNDS = 4
MIN_SEEDS = 5
MIN_SCORE = 0.8

def located(text: Column, pattern: str) -> Column:
    """start, end, value and the word before it, for each match of ``pattern`` in order."""
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def part(gap: Column, value: Column) -> Column:
        before = F.lower(F.regexp_extract(gap, r"(?<!\S)(\S++)\s*+$", 1))
        return F.when(value.isNotNull(), F.struct(F.length(gap).alias("gap"), F.length(value).alias("size"), value.alias("value"), before.alias("before")))

    def placed(parts: Column) -> Column:
        at = running(F.transform(parts, lambda p: p["gap"] + p["size"]), lambda a, b: a + b, 0)
        return F.zip_with(parts, at, lambda p, at: F.struct(
            (at + p["gap"]).alias("start"), (at + p["gap"] + p["size"]).alias("end"), p["value"].alias("value"), p["before"].alias("before")
        ))

    # The gap after the last match has no match of its own.
    return once(F.filter(F.zip_with(gaps, values, part), lambda p: p.isNotNull()), placed)


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``. ``spans`` don't overlap each other."""
    place = lambda s, span: F.struct(s["start"].alias("start"), s["end"].alias("end"), span.alias("span"))
    both = lambda own: F.sort_array(F.concat(F.transform(own, place), F.transform(others, lambda s: place(s, F.lit(None).cast("int")))))

    def free(places: Column) -> Column:
        last = 2**31 - 1
        ended = running(F.transform(places, lambda p: F.when(p["span"].isNull(), p["end"]).otherwise(0)), F.greatest, 0)
        coming = F.reverse(running(F.reverse(F.transform(places, lambda p: F.when(p["span"].isNull(), p["start"]).otherwise(last))), F.least, last))
        limits = F.zip_with(ended, coming, lambda e, c: F.struct(e.alias("ended"), c.alias("coming")))
        held = F.zip_with(places, limits, lambda p, l: F.when((l["ended"] <= p["start"]) & (p["end"] <= l["coming"]), p["span"]))
        return F.filter(held, lambda span: span.isNotNull())

    return once(spans, lambda own: F.transform(once(both(own), free), lambda i: F.get(own, i)))


def confirmed(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern passes its check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def seeds(text: Column) -> Column:
    """The confirmed matches of all kinds, by start and then kind."""
    return F.array_sort(F.concat(*[_seeds_of(kind, order, text) for order, kind in enumerate(KINDS)]))


def _seeds_of(kind: str, order: int, text: Column) -> Column:
    def label(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"), F.lit(order).alias("order"), span["end"].alias("end"),
            F.lit(kind).alias("kind"), span["value"].alias("value"), span["before"].alias("before"),
        )

    spans = F.transform(F.filter(located(text, PATTERNS[kind]), lambda s: confirmed(kind, s["value"])), label)
    present = text.contains(_NEEDS[kind]) if kind in _NEEDS else text.rlike("[0-9][ -]?[0-9]")
    return F.when(present, spans).otherwise(F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string,before:string>>"))


def accepted_contexts(marked: DataFrame) -> DataFrame:
    """(word, kind) of the contexts that introduce identifiers of a kind, from rows with ``seeds`` and ``candidates``."""
    seed = marked.select(F.explode("seeds").alias("s")).select("s.before", "s.value", F.col("s.kind").alias("seed"))
    token = marked.select(F.explode("candidates").alias("s")).select("s.before", "s.value", F.lit(None).cast("string").alias("seed"))
    pairs = stored_copy(seed.unionByName(token).filter("before <> ''").distinct())
    kinds = pairs.filter("seed is not null").groupBy("before", F.col("seed").alias("kind")).agg(F.count("*").alias("seeds")).filter(F.col("seeds") >= MIN_SEEDS)
    # Only contexts with enough seeds of a kind can induce a pattern.
    graph = stored_copy(pairs.join(kinds, "before"))
    accepted = graph.select("value", "kind", F.lit(1.0).alias("accepted")).limit(0)
    for _ in range(ROUNDS):
        # A token counts only once a context has passed without it, so none supports itself.
        held = F.when(F.col("seed").isNull(), F.coalesce("accepted", F.lit(0.0))).otherwise((F.col("seed") == F.col("kind")).cast("double"))
        rated = graph.join(accepted, ["value", "kind"], "left").groupBy("before", "kind").agg(F.avg(held).alias("score"))
        contexts = stored_copy(rated.filter(F.col("score") >= MIN_SCORE))
        accepted = graph.filter("seed is null").join(contexts, ["before", "kind"]).select("value", "kind", F.lit(1.0).alias("accepted")).distinct()
    return contexts.groupBy(F.col("before").alias("word")).agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``seeds`` (by the fixed patterns) and ``spans`` (all), arrays by start and then kind."""
    return _found(docs, id_col, text_col).select(id_col, "seeds", "spans")


def _found(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The columns of ``find_private_data`` and ``text_hash``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    marked = docs.select(F.col(id_col), text.alias("text")).select(id_col, "text", seeds(F.col("text")).alias("seeds"))
    candidates = F.when(F.col("text").rlike(r"(?i)[0-9@]|\bat\b"), located(F.col("text"), CANDIDATE)).otherwise(F.array())
    marked = marked.select(id_col, F.xxhash64("text").alias("text_hash"), "seeds", apart(candidates, F.col("seeds")).alias("candidates"))
    marked = stored_copy(marked.withColumn("row", F.monotonically_increasing_id()))  # the texts are read once; row numbers stay as they are
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    more = (
        marked.select("row", F.explode("candidates").alias("c"))
        .join(accepted_contexts(marked), F.col("c.before") == F.col("word"))
        .withColumn("kind", F.when(F.col("c.value").rlike(ADDRESS), "email").otherwise(F.col("kind")))
        .groupBy("row").agg(F.collect_list(F.struct("c.start", order.alias("order"), "c.end", "kind", "c.value", "c.before")).alias("more"))
    )
    spans = F.when(F.col("more").isNull(), F.col("seeds")).otherwise(F.array_sort(F.concat("seeds", "more")))
    return marked.join(more, "row", "left").select(id_col, "text_hash", "seeds", spans.alias("spans"))


def _with_kinds(text: Column, spans: Column) -> Column:
    """``text`` with the kind in brackets in place of each of ``spans``, which are sorted and at least one."""

    def cut(all_spans: Column) -> Column:
        ended = running(F.transform(all_spans, lambda s: s["end"]), F.greatest, 0)
        pieces = F.zip_with(all_spans, ended, lambda s, e: F.struct(e.alias("from"), s["start"].alias("to"), s["kind"].alias("kind")))
        rest = F.substring(text, F.array_max(F.transform(all_spans, lambda s: s["end"])) + 1, F.length(text))
        return F.concat(once(F.filter(pieces, lambda p: p["from"] <= p["to"]), lambda own: F.array_join(F.transform(blocks(own), written), "")), rest)

    def written(block: Column) -> Column:
        # A place in a long text is found by counting from its start, so a block's pieces are cut from its own part.
        first = block[0]["from"]
        part = F.substring(text, first + 1, F.element_at(block, -1)["to"] - first)
        piece = lambda own: lambda p: F.concat(F.substring(own, p["from"] - first + 1, p["to"] - p["from"]), F.lit("["), p["kind"], F.lit("]"))
        return once(part, lambda own: F.array_join(F.transform(block, piece(own)), ""))

    return once(spans, cut)


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by its kind in brackets; other columns stay.

    Only the found places change. Spans that overlap become one, named after the first.
    """
    taken = {c.lower() for c in docs.columns}
    own_id, own_hash, own_spans = (next(n for k in count() if (n := f"{name}{k}") not in taken) for name in ("id", "hash", "spans"))
    found = _found(docs, id_col, text_col).filter(F.size("spans") > 0)
    # Equal texts have equal spans, so an id that repeats needs no more than its text.
    places = found.groupBy(F.col(id_col).alias(own_id), F.col("text_hash").alias(own_hash)).agg(F.first("spans").alias(own_spans))
    text = F.col(text_col).cast("string")
    hidden = _with_kinds(text, F.col(own_spans))
    joined = docs.join(places, F.col(id_col).eqNullSafe(F.col(own_id)) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col(own_hash)), "left")
    return joined.withColumn(text_col, F.when(F.col(own_spans).isNull(), F.col(text_col)).otherwise(hidden)).select(*docs.columns)
