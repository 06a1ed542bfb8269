"""Toxic passages by maximum-scoring segments.

Words and word beginnings get log-odds of toxic against other labelled texts,
with a Dirichlet prior from their overall use.  A text is then a row of
scores: positive for toxic words and negative for all others, the more so for
words that toxic texts avoid.  A passage therefore ends where ordinary text
goes on.  One linear pass finds every maximal segment.
Their scores are compared with what the best segments of a harmless text of
that length would reach by chance, which follows an extreme-value law, and
what exceeds it is summed up.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.common import small_batches, texts

WORDS = re.compile(r"[^\W\d_]+")
STEM = 4


@dataclass(frozen=True)
class Lexicon:
    """Scores of words and of stems (ending in ``*``) whose use differs between
    toxic and other texts, the loss for any other word, and the log odds of a
    toxic text before reading it."""

    words: dict[str, float]
    loss: float
    prior: float


def train_lexicon(docs: DataFrame, labels: DataFrame, *, rows: int = 50_000, prior: float = 50.0,
                  certainty: float = 3.0, density: float = 0.4) -> Lexicon:
    """Learn from texts of ``docs`` whose ``doc_id`` is in ``labels`` (``toxic`` 0 or 1).

    At most ``rows`` labelled rows are used, picked by hash.  ``prior`` is the
    weight of the Dirichlet prior in texts.  A word needs log-odds of
    ``certainty`` standard errors to have a score of its own.  ``density`` is
    the share of toxic words in a toxic passage: an ordinary word is rarer
    there by that share, which is its loss.  Without toxic examples the lexicon
    is empty.  A repeated label counts as toxic if any of its rows is, and a
    repeated text counts each time.
    """
    loss = math.log(1 - density)
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    read = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # ``rows`` at most
    found = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"(\p{L}+)"), F.lit(1))
    stems = F.transform(F.filter(found, lambda w: F.length(w) > STEM),
                        lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))
    # the empty word, in every text, counts the texts themselves
    used = F.array_distinct(F.concat(F.array(F.lit("")), found, stems))
    counts = (read.select("toxic", F.explode(used).alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")))
    total = counts.where(F.col("word") == "").first()
    if not total or not total["toxic"] or total["toxic"] == total["all"]:
        return Lexicon({}, loss, math.log(0.01))
    toxic, clean = float(total["toxic"]), float(total["all"] - total["toxic"])
    share = F.col("all") / (toxic + clean) * prior
    hits, misses = F.col("toxic") + share, F.col("all") - F.col("toxic") + share
    odds = F.log(hits / (toxic + prior - hits)) - F.log(misses / (clean + prior - misses))
    certain = (counts.where(F.col("word") != "")
               .select("word", "toxic", odds.alias("odds"), F.sqrt(1 / hits + 1 / misses).alias("error"))
               .where(F.abs("odds") > certainty * F.col("error")))
    scored = certain.where((F.col("odds") < 0) | ((F.col("odds") > 1) & (F.col("toxic") > 1))).collect()
    return Lexicon({r["word"]: r["odds"] if r["odds"] > 0 else loss + r["odds"] for r in scored},
                   loss, math.log(toxic / clean))


def maximal_segments(scores: list[tuple[int, float]], loss: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a row of scores.

    ``scores`` holds places and their values; every place between them scores
    ``loss``, which is negative.  Each segment is merged with earlier ones at
    most once, so time is linear.
    """
    kept: list[tuple[int, int, float, float, int]] = []  # start, end, sums before and after, earlier
    total, at = 0.0, 0
    for place, score in scores:
        before = total + loss * (place - at)
        total, at = before + score, place + 1
        if score <= 0:
            continue
        start, left = place, before
        earlier = len(kept) - 1
        while True:
            while earlier >= 0 and kept[earlier][2] >= left:
                earlier = kept[earlier][4]
            if earlier < 0 or kept[earlier][3] >= total:
                break
            start, left = kept[earlier][0], kept[earlier][2]
            del kept[earlier:]
            earlier = len(kept) - 1
        kept.append((start, at, left, total, earlier))
    return [(start, end, after - before) for start, end, before, after, _ in kept]


def toxic_segments(text: str, lexicon: Lexicon) -> tuple[list[tuple[int, int, float]], int]:
    """Maximal segments, as places of words, and the number of words."""
    get, found = lexicon.words.get, []
    words = WORDS.findall(text.lower())
    for place, word in enumerate(words):
        score = get(word)
        if score is None and len(word) > STEM:
            score = get(word[:STEM] + "*")
        if score:
            found.append((place, score))
    return maximal_segments(found, lexicon.loss), len(words)


def beyond_chance(segments: list[tuple[int, int, float]], words: int,
                  chance: float = 0.05) -> list[tuple[int, int, float]]:
    """Segments better than harmless text would reach, with their excess, in text order.

    Log-odds scores have an extreme-value law with scale 1: among ``words``
    places, luck alone gives about ``chance * words / exp(s)`` segments of
    score ``s`` or more.  The best segment is therefore compared with
    ``log(chance * words)``, the second with half of those places, and so on.
    """
    ranked = sorted(segments, key=lambda segment: (-segment[2], segment[0]))
    return sorted((first, end, score - luck) for rank, (first, end, score) in enumerate(ranked, 1)
                  if score > (luck := math.log(max(1.0, chance * words / rank))))


def toxicity(passages: list[tuple[int, int, float]], prior: float) -> float:
    """Probability that a text is toxic, from what its passages exceed chance by."""
    odds = sum(excess for _, _, excess in passages) + prior
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score, passages`` for every row: the probability, and the word
    ranges of all segments beyond chance.  Null and empty texts get the prior.
    Repeated rows are each scored alike."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [beyond_chance(*toxic_segments(text, lexicon)) for text in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([toxicity(passages, lexicon.prior) for passages in found], pa.float64()),
                 pa.array([[{"first": a, "last": b - 1} for a, b, _ in passages] for passages in found],
                          SPANS)],
                ["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id bigint, score double, passages array<struct<first: int, last: int>>")


SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
