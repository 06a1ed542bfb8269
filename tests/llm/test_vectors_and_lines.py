"""Vector whitening, centroid clustering and line removal against brute force,
on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from paylake.llm import centroids, line_dedup, whitening
from paylake.llm.queries import unshared_lines, vector_clusters, whitened_vectors


def vectors(count: int, length: int, seed: int = 1) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    spread = rng.normal(size=(length, length)) / 8
    return (rng.normal(size=(count, length)) @ spread + rng.normal(size=length)).tolist()


def embeddings(spark, rows):
    """Rows with ids from 0 and columns named like those of the operators."""
    return spark.createDataFrame([(i, v, 1, 2) for i, v in enumerate(rows)],
                                 "vec_id bigint, embedding array<double>, key int, cluster int")


ODD_VECTORS = [None, [], [1.0], [None] * 5, [float("nan")] * 5, [0.1, 0.2, float("inf"), 0.0, 0.0], [1e30] * 5]


# --- whitening ---------------------------------------------------------------------------

@pytest.mark.parametrize("copies_weigh", [False, True])
def test_whitening_matches_a_direct_computation(spark, copies_weigh):
    rows = vectors(60, 5)
    rows += [rows[0]] * 40 + rows[:3]
    table = embeddings(spark, [*ODD_VECTORS, *rows])
    found = whitening.whiten(table, components=3, copies_weigh=copies_weigh)
    x = np.floor(64 * np.array(rows)).astype(int) + 1_000_000
    fit = x if copies_weigh else np.unique(x, axis=0)
    covariance = np.cov(fit.T.astype(float), bias=True)
    values, directions = (part[..., ::-1] for part in np.linalg.eigh(covariance))
    assert found.weight == len(fit) and found.identity_error < 1e-9
    assert found.explained == pytest.approx(values[:3] / values.sum())
    result = {r["vec_id"]: r for r in found.rows.collect()}
    assert sorted(result) == [i + len(ODD_VECTORS) for i in range(len(rows))]
    want = (x - fit.mean(axis=0)) @ directions[:, :3] / np.sqrt(values[:3])
    got = np.array([result[i]["whitened"] for i in sorted(result)])
    signs = np.sign((got * want).sum(axis=0))
    assert np.allclose(got, want * signs, atol=1e-8)
    assert [result[i]["deviation"] for i in sorted(result)] == (
        (len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance_or_rows(spark):
    same = whitening.whiten(embeddings(spark, [[0.5, 1.0]] * 4))
    assert same.explained == [] and [tuple(r[1:]) for r in same.rows.collect()] == [(0, [])] * 4
    flat = whitening.whiten(embeddings(spark, [[i / 7, 2.0 * (i // 7), 1.0] for i in range(30)]))
    assert len(flat.explained) == 2 and flat.identity_error < 1e-9
    for none in (embeddings(spark, [[1.0]]).limit(0), embeddings(spark, [None, []])):
        assert not whitening.whiten(none).rows.count()


def test_deviations_are_exact_or_null():
    offsets = np.array([[3_000_000_000, 1], [2, 3], [2_000_000_000, 2_000_000_000]])
    assert whitening._deviations(offsets) == [9_000_000_000_000_000_001, 13, 8_000_000_000_000_000_000]
    assert whitening._deviations(offsets * 2)[0] is None


# --- clustering --------------------------------------------------------------------------

def clustered(rows: dict[int, np.ndarray], clusters: int, rounds: int):
    """Every vector compared with every centroid."""
    names = sorted((n for n in rows if n is not None), key=lambda n: hashlib.sha256(f"1:{n}".encode()).hexdigest())
    centres = np.array([rows[n] for n in names[:clusters]])
    x = np.array(list(rows.values()))
    for step in range(rounds + 1):
        distances = ((x[:, None] - centres) ** 2).sum(axis=2)
        best = distances.argmin(axis=1)
        if step < rounds:
            centres = np.array([x[best == c].sum(axis=0) // (best == c).sum() if (best == c).any() else centres[c]
                                for c in range(len(centres))])
    least = distances.min(axis=1)
    return {n: (int(c), int(d), int(least[best == c].sum()), int(least.sum()),
                hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
            for n, c, d in zip(rows, best, least)}


@pytest.mark.parametrize("length,pivots", [(5, 4), (5, 1), (1, 8), (64, 8)])
def test_clusters_match_comparing_all_pairs(spark, length, pivots):
    rows = vectors(150, length) + [[0.0] * length] * 30 + [[1 / 64] * length] * 30
    odd = [v for v in ODD_VECTORS if length == 5 or v is None or len(v) != length]
    table = embeddings(spark, [*odd, *rows])
    found = centroids.cluster(table, clusters=7, length=length, pivots=pivots)
    x = {i + len(odd): np.floor(64 * np.array(v)).astype(int) for i, v in enumerate(rows)}
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == clustered(x, 7, 3)


def test_clusters_of_few_or_no_vectors(spark):
    two = centroids.cluster(embeddings(spark, [[1.0, 2.0]] * 2), length=2).collect()
    assert [(r["cluster"], r["distance"], r["inertia"]) for r in two] == [(0, 0, 0)] * 2
    assert not centroids.cluster(embeddings(spark, [[1.0]]), length=2).count()


def test_bounds_rule_out_most_centroids():
    rng = np.random.default_rng(3)
    centres = rng.integers(-1000, 1000, (16, 64))
    x = centres[rng.integers(0, 16, 2000)] + rng.integers(-20, 20, (2000, 64))
    simplex = centroids.Simplex.of(centres, 8)
    best, distances, compared = centroids.nearest(x, simplex.apexes(x), centres, simplex.apexes(centres))
    exact = centroids.squared_distances(x, centres)
    assert (best == exact.argmin(axis=1)).all() and (distances == exact.min(axis=1)).all()
    assert compared < 0.5 * exact.size


# --- shared lines ------------------------------------------------------------------------

LINES = ["Menu", "all rights reserved", "Ärger", "", "x" * 5000]


def texts(count: int, seed: int = 1) -> list[str | None]:
    rnd = random.Random(seed)
    made = ["\n".join(rnd.choice(["", " ", "\t"]) + rnd.choice([str.upper, str])(rnd.choice([*LINES, str(rnd.random())]))
                      for _ in range(rnd.randint(1, 9))) for _ in range(count)]
    return [None, "", "\n", "Menu", "Menu\r\nMENU\n\u00a0menu", *made, *made[:2]]


def without_shared(rows, counted, least, least_chars=1):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    uses = Counter(k for text in counted for k in {key(line) for line in (text or "").split("\n")})
    result = []
    for text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < least_chars or uses[key(line)] < least]
        result.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


def documents(spark, rows):
    return spark.createDataFrame([(i, text, 0) for i, text in enumerate(rows)], "doc_id bigint, text string, n_lines int")


@pytest.mark.parametrize("filter_bytes", [64 << 20, 0])
@pytest.mark.parametrize("least_chars", [1, 5, 6])
def test_shared_lines_go_from_all_documents(spark, filter_bytes, least_chars):
    rows = texts(60)
    docs = documents(spark, rows)
    index = line_dedup.add_documents(line_dedup.empty_index(spark, 10, least_chars), docs)
    found = line_dedup.drop_frequent_lines(docs, index, filter_bytes=filter_bytes).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == without_shared(rows, rows, 10, least_chars)


def test_removing_documents_undoes_adding_them(spark):
    first, more = texts(40, 2), texts(40, 3)
    state = lambda index: (sorted(map(tuple, index.counts.collect())), claims(index))

    def claims(index):
        found = line_dedup._membership(index)
        keys = [bytes(r["key"]) for r in index.counts.collect()]
        return {key for key in keys if key in found.frequent(keys)}

    one = line_dedup.add_documents(line_dedup.empty_index(spark, 30), documents(spark, first))
    both = line_dedup.add_documents(one, documents(spark, more))
    assert len(claims(both)) > len(claims(one))
    found = line_dedup.drop_frequent_lines(documents(spark, first), both).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == without_shared(first, first + more, 30)
    assert state(line_dedup.remove_documents(both, documents(spark, more))) == state(one)
    with pytest.raises(ValueError):
        line_dedup.remove_documents(one, documents(spark, ["never added"]))


def test_lines_of_an_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0)
    index = line_dedup.add_documents(line_dedup.empty_index(spark), docs)
    assert not line_dedup.drop_frequent_lines(docs, index).count()


def test_a_full_shard_of_the_filter_holds_its_lines_and_lets_them_go():
    keys = [hashlib.blake2b(str(i).encode(), digest_size=16).digest() for i in range(28_000)]
    slots = line_dedup.changed_filter(None, keys, [1] * len(keys), 1)
    table = np.frombuffer(slots, "<u2").reshape(-1, line_dedup.SLOTS)
    found = line_dedup.Membership(table, 1, frozenset())
    assert found.holds(keys).all()
    others = [hashlib.blake2b(str(-i).encode(), digest_size=16).digest() for i in range(1, 50_000)]
    assert found.holds(others).mean() < 0.001
    emptied = line_dedup.changed_filter(slots, keys, [-1] * len(keys), 1)
    assert not np.frombuffer(emptied, "<u2").any()


# --- the jobs over whole tables ------------------------------------------------------------

@pytest.mark.parametrize("which", ["small", "odd"])
def test_jobs_over_given_tables(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = without_shared([r["text"] for r in docs], [r["text"] for r in docs], 10)
    assert Counter(map(tuple, unshared_lines(spark, folder).collect())) == Counter(
        (r["doc_id"], lines, dropped, hashlib.sha256(text.encode()).hexdigest())
        for r, (text, lines, dropped) in zip(docs, want))
    rows = {r["vec_id"]: np.floor(64 * np.array(r["embedding"])).astype(int) for r in
            spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").collect()}
    assert {r[0]: tuple(r)[1:] for r in vector_clusters(spark, folder).collect()} == clustered(rows, 16, 3)
    whitened = whitened_vectors(spark, folder).toPandas()
    assert len(whitened) == 16 * len(rows) and whitened["identity_error"].max() < 1e-9
    assert set(whitened["n"]) == {len({tuple(v) for v in rows.values()})}
