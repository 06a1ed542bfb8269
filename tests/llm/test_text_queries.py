"""Whole-table text jobs against plain Python versions of what they return, on
an ordinary and an odd set of tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from fnmatch import translate

import pyarrow.parquet as pq
import pytest

from paylake.llm import queries, url_filters
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def column(tables: str, table: str, key: str, value: str) -> dict:
    read = pq.read_table(f"{tables}/{table}.parquet", columns=[key, value]).to_pydict()
    return dict(zip(read[key], read[value]))


def rows_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_url_verdicts(spark, tables):
    sites = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}
    patterns = [re.compile(translate(p)) for rule in url_filters.UNWANTED for p in rule.patterns]

    def judge(url):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fitting = [site for site in sites for domain, _, below in [site.partition("/")]
                   if ("." + host).endswith("." + domain) and path.startswith("/" + below)]
        rule = max(fitting, key=len, default=None)
        unwanted = any(p.match(host + path) for p in patterns)
        return host, path, rule, sites[rule] if rule else "block" if unwanted else "allow"

    found = rows_by_id(queries.url_verdicts(spark, tables), "page_id")
    urls = column(tables, "pages", "page_id", "url")
    assert {i: (r["host"], r["path"], r["rule"], r["verdict"]) for i, r in found.items()} == {
        i: judge(url) for i, url in urls.items()}


def test_certain_secret_spans(spark, tables):
    shapes = [("assign", 2, 8, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                               r"([A-Za-z0-9+/_.=-]+)"),
              ("access", 0, 16, "AKIA[A-Z0-9]+"), ("hex", 0, 32, "[0-9a-f]+")]

    def spans(text):
        found = [(m.start(), rank, kind, m.end()) for rank, (kind, group, least, shape) in enumerate(shapes)
                 for m in re.finditer(shape, text or "") if len(m[group]) >= least]
        counts = Counter(kind for _, _, kind, _ in found)
        text = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        return counts["assign"], counts["access"], counts["hex"], hashlib.sha256(text.encode()).hexdigest()

    found = rows_by_id(queries.secret_spans(spark, tables))
    assert {i: tuple(r)[1:5] for i, r in found.items()} == {
        i: spans(text) for i, text in column(tables, "documents", "doc_id", "text").items()}


def test_document_shards(spark, tables):
    found = rows_by_id(queries.document_shards(spark, tables))
    texts = {i: (text or "").encode() for i, text in column(tables, "documents", "doc_id", "text").items()}
    assert {i: (r["size"], r["text_crc32"]) for i, r in found.items()} == {
        i: (len(text) + 16, zlib.crc32(text)) for i, text in texts.items()}
    shards = defaultdict(list)
    for doc_id in sorted(found):
        shards[found[doc_id]["shard"]].append(found[doc_id])
    assert set(shards) <= set(range(40)) and list(shards) == sorted(shards)
    assert all([r["slot"] for r in rows] == list(range(len(rows))) for rows in shards.values())
    # each cut lies within one document of its equal target
    total, largest, before = sum(r["size"] for r in found.values()), max(r["size"] for r in found.values()), 0
    for shard in range(40):
        assert abs(before - total * shard / 40) <= largest
        before += sum(r["size"] for r in shards[shard])


def test_quality_measures(spark, tables):
    def measures(text):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(repeated), failed)

    found = rows_by_id(queries.quality_verdicts(spark, tables))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {i: tuple(r[name] for name in names) for i, r in found.items()} == {
        i: measures(text) for i, text in column(tables, "documents", "doc_id", "text").items()}
    assert not any(r["kept"] and r["base_failed"] for r in found.values())
    assert any(r["kept"] for r in found.values())
