"""URL filter lists: which rule decides each URL.

A rule's patterns are literal text with ``*`` for any run of characters, held
against the URL's host and path.  Every pattern is indexed by the rarest of
its literal tokens, counted over the URLs themselves.  A URL looks up its own
tokens in that index and runs the regular expressions of the rules found
there, and no others.  The index travels with the query plan, so URLs are
judged where they are read, without a shuffle.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.common import ascii_lower, literal_rows

ENTRY = "token string, regex string, tier int, length int, place int, name string, action string"


@dataclass(frozen=True)
class Rule:
    """``action`` for URLs that fit one of ``patterns``; a higher ``tier``
    decides first, then the longer ``name``, then the earlier rule.  With
    ``in_host``, a leading ``*`` does not reach into the path."""

    name: str
    action: str
    patterns: tuple[str, ...]
    tier: int = 0
    in_host: bool = False


def site_rule(site: str, action: str) -> Rule:
    """A rule for a host with all its subdomains, below a path: ``example.com/en/``."""
    return Rule(site, action, (f"{site}*", f"*.{site}*"), tier=1, in_host=True)


#: Gambling, adult and pharmacy sites, by host label or path segment.
UNWANTED = tuple(
    Rule(word, "block", (f"{word}.*", f"*.{word}.*", f"*/{word}/*"))
    for word in ("free-bets", "casino", "betting", "poker", "porn", "xxx", "escorts",
                 "cheap-pills", "viagra", "payday-loans", "replica-watches", "warez"))


def _regex(pattern: str, in_host: bool = False) -> str:
    first, *others = [re.escape(part) for part in pattern.split("*")]
    if in_host and not first and others:
        first = "[^/]*" + others.pop(0)
    return "(?s)^" + ".*".join([first, *others]) + "$"


def _literal_tokens(pattern: str) -> list[str]:
    """Tokens that every fitting URL holds in full: runs of letters and digits
    not next to a ``*``, which could lengthen them."""
    return re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", pattern.lower())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, shape, group), F.lit(""))
    return ascii_lower(part(1)), part(2)


def url_tokens(address: Column) -> Column:
    """Distinct tokens of an address, with the empty token that every address has."""
    found = F.regexp_extract_all(ascii_lower(address), F.lit("([a-z0-9]+)"), F.lit(1))
    return F.array_distinct(F.concat(F.array(F.lit("")), found))


def token_counts(addresses: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How many addresses hold each of the rules' own tokens."""
    wanted = literal_rows(addresses.sparkSession, [{"token": t} for t in sorted(tokens)],
                          "token string")
    seen = addresses.select(F.explode(url_tokens(F.col("address"))).alias("token"))
    return {row["token"]: row["n"]
            for row in seen.join(wanted, "token").groupBy("token").agg(F.count("*").alias("n"))
            .collect()}


def build_index(rules: list[Rule], counts: dict[str, int]) -> list[list[dict]]:
    """Buckets of patterns, by the checksum of each pattern's rarest token."""
    entries = []
    for place, rule in enumerate(rules):
        for pattern in rule.patterns:
            token = min(_literal_tokens(pattern), key=lambda t: (counts.get(t, 0), t), default="")
            entries.append({"token": token, "regex": _regex(pattern, rule.in_host), "tier": rule.tier,
                            "length": len(rule.name), "place": -place, "name": rule.name,
                            "action": rule.action})
    buckets: list[list[dict]] = [[] for _ in range(2 * len(entries) + 1)]
    for entry in entries:
        buckets[zlib.crc32(entry["token"].encode()) % len(buckets)].append(entry)
    return buckets


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``decided_by`` (the rule, or null),
    ``decided_tier`` and ``verdict`` for every row.

    Columns of these names in the input are replaced.  Null and malformed
    URLs have an empty host and path and get ``default``, unless a pattern
    fits the empty address.
    """
    host, path = host_and_path(F.col(url))
    found = pages.withColumns({"host": host, "path": path})
    address = F.concat("host", "path")
    tokens = {t for rule in rules for p in rule.patterns for t in _literal_tokens(p)}
    counts = token_counts(found.select(address.alias("address")), tokens) if tokens else {}
    buckets = build_index(rules, counts)
    index = F.from_json(F.lit(json.dumps(buckets)), f"array<array<struct<{ENTRY}>>>")

    def candidates(token: Column) -> Column:
        bucket = F.get(index, F.pmod(F.crc32(token), F.lit(len(buckets))).cast("int"))
        return F.filter(bucket, lambda rule: rule["token"] == token)

    fitting = F.filter(F.flatten(F.transform(url_tokens(address), candidates)),
                       lambda rule: F.regexp_like(address, rule["regex"]))
    best = F.array_max(F.transform(fitting, lambda rule: F.struct(
        rule["tier"], rule["length"], rule["place"], rule["name"], rule["action"])))
    return (found.withColumn("_best", best)
            .withColumns({"decided_by": F.col("_best.name"), "decided_tier": F.col("_best.tier"),
                          "verdict": F.coalesce(F.col("_best.action"), F.lit(default))})
            .drop("_best"))
