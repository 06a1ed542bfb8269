"""Secrets in text: credentials by their shape, and random strings by a model.

Three shapes are certain: values assigned to a password-like name, access
keys, and long hexadecimal strings.  Any other long run of key characters is
judged by two Markov models of adjacent characters, one of random strings and
one of ordinary identifiers.  The run is a secret when the log-likelihood
ratio of the two favours randomness clearly enough.  Everything is a column
expression, so the texts are scanned inside Spark without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
ACCESS = r"(AKIA[A-Z0-9]{12,})"
HEX = r"([0-9a-f]{32,})"
#: Runs of 20 or more key characters that hold a digit and a letter.
CANDIDATE = (r"((?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])"
             r"[A-Za-z0-9+/_=-]{20,})")
IDENTIFIER = r"((?<![A-Za-z0-9_])[A-Za-z_]{10,}(?![A-Za-z0-9_]))"
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WIDTH = len(ALPHABET) + 1
SPAN = "array<struct<start: bigint, rank: int, end: bigint, value: string>>"


@dataclass(frozen=True)
class RandomStringModel:
    """Log-likelihood ratio of each pair of adjacent characters, random over
    ordinary, and the total from which a string counts as random."""

    ratios: tuple[float, ...]
    threshold: float


def _spans(text: Column, pattern: str, rank: int, value_group: int, least: int) -> Column:
    """Leftmost non-overlapping matches whose value has ``least`` characters.

    The gaps between matches and the matches themselves tile the text, so
    their running length gives each position, in characters.
    """
    gaps = F.split(text, pattern, -1)
    found = F.arrays_zip(gaps.alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))
    empty = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("spans"))

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.cast("bigint").alias("start"), F.lit(rank).alias("rank"),
                        end.cast("bigint").alias("end"), part["value"].alias("value"))
        keep = F.length(part["value"]) >= least
        return F.struct(end.cast("bigint").alias("at"),
                        F.when(keep, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    placed = F.aggregate(found, empty, place, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(F.array().cast(SPAN))


def certain_spans(text: Column) -> Column:
    """Assigned values of 8 or more characters, access keys of 16, hex strings of 32."""
    return F.array_sort(F.concat(_spans(text, ASSIGN, 0, 2, 8), _spans(text, ACCESS, 1, 1, 16),
                                 _spans(text, HEX, 2, 1, 32)))


def labelled_samples(docs: DataFrame, documents: int = 10_000) -> DataFrame:
    """``sample, random``: strings for training, from about ``documents`` texts.

    Values of certain secrets are the random ones, long words without digits
    the ordinary ones.  Texts are picked by their hash, the same on every run.
    """
    share = min(1.0, documents / max(1, docs.count()))
    text = F.coalesce("text", F.lit(""))
    picked = docs.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < round(share * 1_000_000))
    values = F.transform(certain_spans(text), lambda s: F.struct(
        s["value"].alias("sample"), F.lit(True).alias("random")))
    words = F.transform(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(1)), lambda w: F.struct(
        w.alias("sample"), F.lit(False).alias("random")))
    return picked.select(F.inline(F.concat(values, words)))


def train_model(samples: DataFrame, threshold: float = 4.0) -> RandomStringModel:
    """Count adjacent characters in ``sample`` strings, by whether they are ``random``.

    Counts are smoothed towards even odds, so an untrained model finds
    nothing.  At most one count per pair of characters reaches the driver.
    """
    pairs = samples.where(F.length("sample") > 1).select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("sample") - 1),
        lambda i: _pair(F.col("sample"), i))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["n"]
              for r in pairs.groupBy("random", "pair").agg(F.count("*").alias("n")).collect()}
    logs = {}
    for random in (True, False):
        for first in range(WIDTH):
            row = [counts.get((random, first * WIDTH + second), 0) + 0.5 for second in range(WIDTH)]
            logs[random, first] = [math.log(n / sum(row)) for n in row]
    ratios = tuple(round(a - b, 4) for first in range(WIDTH)
                   for a, b in zip(logs[True, first], logs[False, first]))
    return RandomStringModel(ratios, threshold)


def _pair(text: Column, place: Column) -> Column:
    at = lambda i: F.position(F.substring(text, i, F.lit(1)), F.lit(ALPHABET))
    return at(place) * WIDTH + at(place + 1)


def randomness(text: Column, model: RandomStringModel) -> Column:
    """Log-likelihood ratio of a string of two or more characters, random over ordinary."""
    ratios = F.from_json(F.lit(str(list(model.ratios))), "array<double>")
    return F.aggregate(F.sequence(F.lit(1), F.length(text) - 1), F.lit(0.0),
                       lambda total, i: total + F.get(ratios, _pair(text, i)))


def find_secrets(docs: DataFrame, model: RandomStringModel) -> DataFrame:
    """``docs`` with ``certain`` and ``secrets``: spans by start, then kind.

    A span holds ``start``, ``end`` (exclusive, in characters), ``rank`` (its
    place in ``KINDS``) and ``value``.  ``secrets`` adds random strings that
    touch no certain span.  A null or empty text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    apart = lambda span: ~F.exists("certain", lambda c: (c["start"] < span["end"])
                                   & (span["start"] < c["end"]))
    unsure = F.filter(_spans(text, CANDIDATE, 3, 1, 20), lambda span: apart(span) & (
        randomness(span["value"], model) > model.threshold))
    return (docs.withColumn("certain", certain_spans(text))
            .withColumn("secrets", F.array_sort(F.concat("certain", unsure))))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, model: RandomStringModel, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other texts stay as they are."""
    text = F.coalesce("text", F.lit(""))
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"),
                              (span["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"],
                               F.concat(state["text"], between, F.lit(mark)))
                        .otherwise(state["text"]).alias("text"))

    clean = F.aggregate("secrets", begin, step, lambda state: F.concat(
        state["text"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))
    return (find_secrets(docs, model)
            .withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))
            .select(*docs.columns))
