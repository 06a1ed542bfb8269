"""Graph jobs against brute-force Python on the small and odd table sets."""

from __future__ import annotations

import sys
from collections import defaultdict, deque

import numpy as np
import pytest

from paylake import jobs
from paylake.operators import graph


def _fact_rows(spark, data_dir):
    return jobs.fact_of(spark, data_dir).select(
        "from_account", "to_account", "from_bank", "to_bank", "is_laundering").collect()


def _flagged_edges(rows):
    return [(r.from_account, r.to_account) for r in rows
            if r.is_laundering == 1 and r.from_account is not None and r.to_account is not None]


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_components_match_union_find(spark, data_dir):
    edges = _flagged_edges(_fact_rows(spark, data_dir))
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    comp_of = {n: min(ms) for ms in members.values() for n in ms}
    size = {min(ms): len(ms) for ms in members.values()}
    pays = defaultdict(int)
    for a, _ in edges:
        pays[comp_of[a]] += 1
    want = {n: (c, size[c], pays[c]) for n, c in comp_of.items()}
    got = {r.account: (r.component_id, r.component_size, r.component_payments)
           for r in jobs.flagged_account_components(spark, data_dir).collect()}
    assert got == want


def _tarjan(nodes, adj):
    sys.setrecursionlimit(100000)
    index, low, on, stack, out = {}, {}, set(), [], []
    counter = [0]

    def visit(v):
        index[v] = low[v] = counter[0]
        counter[0] += 1
        stack.append(v)
        on.add(v)
        for w in adj[v]:
            if w not in index:
                visit(w)
                low[v] = min(low[v], low[w])
            elif w in on:
                low[v] = min(low[v], index[w])
        if low[v] == index[v]:
            comp = []
            while True:
                w = stack.pop()
                on.discard(w)
                comp.append(w)
                if w == v:
                    break
            out.append(comp)

    for v in nodes:
        if v not in index:
            visit(v)
    return out


def test_rounds_on_long_paths_store_a_few_rows_a_node(spark, monkeypatch):
    names = np.random.default_rng(1).permutation(4000).tolist()
    pairs = [(a, b) for at, (a, b) in enumerate(zip(names, names[1:])) if at != 2999] + [(4000, 4000)]
    stored, cut = [], graph._cut

    def counted(df):
        kept = cut(df)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(graph, "_cut", counted)
    found = graph.connected_components(spark.createDataFrame(pairs, "src long, dst long")).collect()
    parts = [names[:3000], names[3000:], [4000]]
    assert sorted(map(tuple, found)) == sorted((node, min(part)) for part in parts for node in part)
    assert sum(stored) < 8 * len(found)


def test_cycles_match_tarjan(spark, data_dir):
    edges = _flagged_edges(_fact_rows(spark, data_dir))
    adj = defaultdict(set)
    nodes = set()
    for a, b in edges:
        adj[a].add(b)
        nodes.update((a, b))
    want = {}
    for comp in _tarjan(sorted(nodes), adj):
        if len(comp) > 1:
            for n in comp:
                want[n] = (min(comp), len(comp))
    for a, b in edges:
        if a == b and a not in want:
            want[a] = (a, 1)
    got = {r.account: (r.scc_id, r.scc_size)
           for r in jobs.flagged_cycle_accounts(spark, data_dir).collect()}
    assert got == want


def test_exposure_matches_bfs(spark, data_dir):
    rows = [r for r in _fact_rows(spark, data_dir)
            if r.from_account is not None and r.to_account is not None]
    adj = defaultdict(set)
    for r in rows:
        adj[r.from_account].add(r.to_account)
    dist = {r.from_account: 0 for r in rows if r.is_laundering == 1}
    queue = deque(dist)
    while queue:
        v = queue.popleft()
        if dist[v] == 2:
            continue
        for w in adj[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    got = {r.account: r.hops for r in jobs.flagged_exposure_hops(spark, data_dir).collect()}
    assert got == dist


def test_bank_rank_matches_power_iteration(spark, data_dir):
    rows = [(r.from_bank, r.to_bank) for r in _fact_rows(spark, data_dir)
            if r.from_bank is not None and r.to_bank is not None]
    banks = sorted({b for pair in rows for b in pair})
    pos = {b: i for i, b in enumerate(banks)}
    n = len(banks)
    w = np.zeros((n, n))
    for a, b in rows:
        w[pos[a], pos[b]] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        has = out > 0
        flow += (rank[has, None] * w[has] / out[has, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + rank[~has].sum() / n)
        done = np.abs(new - rank).sum() < 1e-15
        rank = new
        if done:
            break
    got = {r.bank_code: r.rank for r in jobs.bank_flow_rank(spark, data_dir).collect()}
    assert set(got) == set(banks)
    for b in banks:
        assert got[b] == pytest.approx(rank[pos[b]], rel=1e-6)
