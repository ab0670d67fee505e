"""URL filters: fixed rules on hosts and paths, and a learned reputation of hosts.

Reputation is the share of good pages, shrunk in steps: a suffix towards all
pages, a registered domain towards its suffix, a host towards its domain. Each
step is a beta-binomial prior whose strength comes from how much the shares
differ between the groups of that level beyond chance. A host is blocked only
if even the upper bound of its share is low, so hosts with few labelled pages
follow their domain. A host without any has the posterior of its domain, else
of its suffix, else the share of all pages.

Everything is DataFrame functions. A null URL or one without ``://`` has an
empty host and path, fits no rule and has the reputation of all pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.sources.workspace import stored_copy

# Block a host if its share of good pages is below this at the upper bound, this many
# standard deviations above the mean.
MIN_GOOD_SHARE = 0.5
BOUND_DEVIATIONS = 1.645

# Second-level names that belong to the suffix, as in example.co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path up to a query or fragment."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _CAPITALS, _CAPITALS.lower()), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path`` start) that fits the host or a domain above it, else null."""

    def fits(rule: str) -> Column:
        name, start = rule.split("/", 1)
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)

    return F.coalesce(*[F.when(fits(rule), rule) for rule in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """The public suffix by a simple rule, and the registered domain: the suffix and one more label."""
    end = rf"(?:(?<![^.])(?:{'|'.join(SECOND_LEVEL)})\.[a-z]{{2}}|[^.]*)\z"
    suffix, domain = F.regexp_extract(host, end, 0), F.regexp_extract(host, rf"[^.]*\.?{end}", 0)
    return suffix, domain


def _prior_strength(groups: DataFrame, mean: float) -> float:
    """How many pages the prior of a level weighs: by the variance between its groups beyond chance."""
    share = F.col("good") / F.col("pages")
    pages, squares, spread, number = groups.agg(
        F.sum("pages"), F.sum(F.pow("pages", F.lit(2))), F.sum(F.col("pages") * F.pow(share - mean, F.lit(2))), F.count("*")
    ).first()
    room = (pages or 0) - (squares or 0) / max(pages or 0, 1) - (number - 1)
    if room <= 0 or not 0 < mean < 1:
        return 1.0
    alike = (spread / (mean * (1 - mean)) - (number - 1)) / room  # correlation of pages in one group
    return 1 / min(max(alike, 1e-3), 0.99) - 1


LEVELS = ("suffix", "domain", "host")


def reputations(outcomes: DataFrame, host_col: str = "host", good_col: str = "good") -> tuple[dict[str, DataFrame], float]:
    """For each of ``LEVELS``, (its name, good_share, upper) of those with labelled pages; and the share of good pages in all."""
    good = F.col(good_col).cast("double")
    hosts = outcomes.filter(good.isNotNull()).groupBy(F.col(host_col).alias("host")).agg(F.sum(good).alias("good"), F.count("*").alias("pages"))
    suffix, domain = suffix_and_domain(F.col("host"))
    hosts = hosts.withColumns({"suffix": suffix, "domain": domain})
    total = hosts.agg(F.sum("good"), F.sum("pages")).first()
    mean = total[0] / total[1] if total[1] else 1.0
    above = F.lit(mean)
    known, found = None, {}
    for depth, name in enumerate(LEVELS, 1):
        level = list(LEVELS[:depth])
        groups = hosts.groupBy(*level).agg(F.sum("good").alias("good"), F.sum("pages").alias("pages"))
        strength = _prior_strength(groups, mean)
        if known is not None:
            groups, above = groups.join(known, level[:-1]), F.col("above")
        share = (F.col("good") + strength * above) / (F.col("pages") + strength)
        # A posterior per suffix, domain or host, stored as the level below and the pages both read it.
        known = stored_copy(groups.select(*level, share.alias("above"), (F.col("pages") + strength).alias("weight")))
        deviation = F.sqrt(F.col("above") * (1 - F.col("above")) / (F.col("weight") + 1))
        upper = F.least(F.lit(1.0), F.col("above") + BOUND_DEVIATIONS * deviation)
        found[name] = known.select(name, F.struct(F.col("above").alias("good_share"), upper.alias("upper")).alias(f"of_{name}"))
    return found, mean


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], url_col: str = "url", id_col: str = "page_id", min_share: float = MIN_GOOD_SHARE) -> DataFrame:
    """``id_col``, host, path, rule, verdict and the host's good_share for every row of ``pages``.

    ``outcomes`` has a ``url`` and ``good`` (1, 0 or null) for labelled pages. ``rules`` maps ``host/path`` to
    ``allow`` or ``block``.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(id_col, host.alias("host"), path.alias("path"))
    learned_from, mean = reputations(outcomes.select(host_and_path(F.col("url"))[0].alias("host"), "good"))
    # Hosts are far fewer than pages: each gets its posterior from the nearest level that has one, then meets its pages.
    suffix, domain = suffix_and_domain(F.col("host"))
    hosts = rows.select("host").distinct().withColumns({"suffix": suffix, "domain": domain})
    for name in LEVELS:
        hosts = hosts.join(learned_from[name], name, "left")
    nearest = F.coalesce("of_host", "of_domain", "of_suffix", F.struct(F.lit(mean).alias("good_share"), F.lit(mean).alias("upper")))
    # Stored, so that Spark can split the pages of a large host in the join.
    hosts = stored_copy(hosts.select("host", nearest.alias("of")).select("host", "of.*"))
    rows = rows.join(hosts, "host").withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = reduce(lambda found, rule: found.when(F.col("rule") == rule[0], rule[1]), rules.items(), F.when(F.lit(False), ""))
    learned = F.when(F.col("upper") < min_share, "block").otherwise("allow")
    return rows.select(id_col, "host", "path", "rule", F.coalesce(by_rule, learned).alias("verdict"), "good_share")
