"""Quality rules: fixed limits, and likeness to trusted text.

Likeness is a log-likelihood ratio of two multinomials over hashed byte
n-grams, trusted texts against the whole raw corpus, divided by the text's
length.  Every document is held against one threshold.  The threshold lies
where labelled good and bad texts are told apart best.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.common import join_stored, small_batches, staged, texts

BUCKETS = 1 << 14
SYMBOLS = re.compile(r"[#*$%&|<>]")
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What each byte counts as: digits as one, all else as itself.
CLASSES = np.arange(256, dtype=np.uint32)
CLASSES[48:58] = 48


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray  # log-likelihood ratio of each bucket
    threshold: float


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of a text's runs of three bytes."""
    codes = CLASSES[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    if len(codes) < 3:
        return np.empty(0, np.int64)
    runs = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    return (runs * np.uint32(2654435761) >> np.uint32(32 - 14)).astype(np.int64)


def likeness(text: str, ratios: np.ndarray) -> float:
    """Mean log-likelihood ratio a byte run; 0 for texts too short to have one."""
    found = ngram_buckets(text)
    return float(ratios[found].mean()) if len(found) else 0.0


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Count n-grams of all ``docs`` and of those labelled good (``quality`` 1).

    All labelled texts set the threshold.  Without labels of both kinds, nothing is rejected.
    """
    known = staged(labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
                   .groupBy("doc_id").agg(F.min("quality").alias("quality")), "quality-labels")
    read = join_stored(docs.select("doc_id", "text"), known, ["doc_id"], "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in small_batches(batches, "text"):
            for text, quality in zip(texts(batch), batch.column("quality").to_pylist()):
                found = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                totals[0] += found
                if quality == 1:
                    totals[1] += found
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BUCKETS)), pa.array(totals[0]), pa.array(totals[1])],
            ["bucket", "raw", "trusted"])

    sums = (read.select("text", "quality").mapInArrow(count, "bucket bigint, raw bigint, trusted bigint")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")))
    totals = np.zeros((2, BUCKETS))
    for row in sums.collect():  # one row a bucket
        totals[:, row["bucket"]] = row["raw"], row["trusted"]
    smooth = totals + 0.5
    ratios = np.log(smooth[1] / smooth[1].sum()) - np.log(smooth[0] / smooth[0].sum())
    return QualityModel(ratios, _threshold(read.where(F.col("quality").isNotNull()), ratios))


def _threshold(labelled: DataFrame, ratios: np.ndarray) -> float:
    """The likeness, in steps of 0.01, that best separates good from bad texts among
    those within the fixed limits; in the middle of a range of equally good ones."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [(quality, round(100 * likeness(text, ratios)))
                     for text, quality in zip(texts(batch), batch.column("quality").to_pylist())
                     if not fails_limits(measures(text))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[at] for row in found], pa.int32()) for at in (0, 1)],
                ["quality", "step"])

    counts = Counter({(r["quality"], r["step"]): r["count"] for r in labelled.select("quality", "text")
                      .mapInArrow(judge, "quality int, step int").groupBy("quality", "step")
                      .count().collect()})
    good, bad = (sum(n for (q, _), n in counts.items() if q == kind) for kind in (1, 0))
    if not good or not bad:
        return -np.inf
    steps = range(min(s for _, s in counts), max(s for _, s in counts) + 2)
    lost, caught, gains = 0, 0, []
    for step in steps:  # texts below ``step`` are rejected
        gains.append(caught / bad - lost / good)
        lost, caught = lost + counts[1, step], caught + counts[0, step]
    best = [s for s, gain in zip(steps, gains) if gain >= max(gains) - 1e-12]
    return (best[0] + best[-1] - 1) / 200


def measures(text: str) -> tuple[int, ...]:
    """The numbers named in ``FIELDS``.

    Words are runs without ASCII white space.  Repeated words lie in a window
    of three words found twice or more.  A line counts as a duplicate if it
    has a word and equals an earlier line.
    """
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        counts, covered = Counter(runs), 0
        for at, run in enumerate(runs):
            if counts[run] > 1:
                repeated += at + 3 - max(covered, at)
                covered = at + 3
    lines = [line for line in data.split(b"\n") if line.strip()]
    chars = sum(map(len, words)) if text.isascii() else len(b"".join(words).decode("utf-8", "surrogatepass"))
    return len(words), chars, len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated


def fails_limits(found: tuple[int, ...]) -> bool:
    """Fewer than 50 words, or repeated words more than half of them."""
    return found[0] < 50 or 100 * found[4] > 50 * found[0]


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` with those in ``FIELDS``, ``base_failed``, ``likeness``
    and ``kept``, replacing columns of these names.

    ``kept`` needs both the fixed limits and the model's threshold.  Null and
    empty texts have no words and are rejected.
    """
    docs = docs.drop(*FIELDS, "base_failed", "likeness", "kept")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [(*measures(text), likeness(text, model.ratios)) for text in texts(batch)]
            columns = list(zip(*found))
            failed = [fails_limits(row) for row in found]
            kept = [not bad and row[-1] >= model.threshold for bad, row in zip(failed, found)]
            for name, column, kind in (*((n, c, pa.int64()) for n, c in zip(FIELDS, columns)),
                                       ("base_failed", failed, pa.bool_()),
                                       ("likeness", columns[-1], pa.float64()),
                                       ("kept", kept, pa.bool_())):
                batch = batch.append_column(name, pa.array(column, kind))
            yield batch

    schema = docs.withColumns({**{n: F.lit(0).cast("bigint") for n in FIELDS},
                               "base_failed": F.lit(True), "likeness": F.lit(0.0),
                               "kept": F.lit(True)}).schema
    return docs.mapInArrow(judge, schema)
