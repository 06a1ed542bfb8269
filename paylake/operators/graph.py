"""Graph analyses over payments: accounts or banks as nodes, payments as edges.

Every algorithm is an iteration of DataFrame joins and aggregations over an
edge list and a node table, so it runs distributed whatever the graph size.
Each round ends with a reliable checkpoint in the shared folder, which keeps
query plans short and lets a lost executor recompute only the last round.
The loop stops on a convergence count, the only value that reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.operators.skew import join_per_key
from paylake.sources.tables import materialize

def _cut(df: DataFrame) -> DataFrame:
    return materialize(df)


def _nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("node"))
            .union(edges.select(F.col("dst").alias("node"))).distinct())


# --- connected components ------------------------------------------------------------

def min_label_closure(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Propagate the least label along ``edges`` (src -> dst) to a fixpoint.

    ``labels`` holds ``node, label`` with label <= node.  Each round takes
    the least label over in-neighbours, then jumps once through the label
    table (a label's own label is also reachable and no greater), which
    shortens the number of rounds on long paths.
    """
    labels = _cut(labels)
    while True:
        incoming = (edges.join(labels.withColumnRenamed("node", "src"), "src")
                    .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("_in")))
        step = (labels.join(incoming, "node", "left")
                .select("node", F.least("label", F.coalesce("_in", "label")).alias("label")))
        hop = step.select(F.col("node").alias("label"), F.col("label").alias("_via"))
        jumped = (step.join(hop, "label", "left")
                  .select("node", F.least("label", F.coalesce("_via", "label")).alias("label")))
        jumped = _cut(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the least node of each undirected component.

    Each round merges every node into the first, in an order drawn anew, of
    all nodes within two steps.  Only merged nodes that still have neighbours
    go on to the next round.  Their number falls by a factor each time, so all
    rounds together handle a small multiple of the nodes, however long the
    paths between them are.
    """
    near = _cut(edges.select("src", "dst").union(edges.select("dst", "src")).distinct())
    merges = []
    while not merges or near.limit(1).count():
        def place(name: str) -> Column:
            return F.struct(F.xxhash64(name, F.lit(len(merges))).alias("rank"), F.col(name).alias("into"))

        first = near.groupBy("src").agg(F.min(F.least(place("src"), place("dst"))).alias("first"))
        merged = _cut(near.join(first.withColumnRenamed("src", "dst"), "dst")
                      .groupBy(F.col("src").alias("node")).agg(F.min("first").alias("first"))
                      .select("node", "first.into"))
        merges.append(merged)
        near = _cut(near.join(merged.toDF("src", "one"), "src").join(merged.toDF("dst", "two"), "dst")
                    .where("one != two").select(F.col("one").alias("src"), F.col("two").alias("dst")).distinct())
    places = merges.pop()
    while merges:
        places = (merges.pop().join(places.toDF("into", "last"), "into", "left")
                  .select("node", F.coalesce("last", "into").alias("into")))
    places = _cut(places)
    least = places.groupBy("into").agg(F.min("node").alias("component"), F.count("*").alias("held"))
    return _cut(join_per_key(places, least, "into", "held").select("node", "component"))


def flagged_account_components(fact: DataFrame) -> DataFrame:
    """Accounts linked by flagged payments, grouped into connected networks."""
    flagged = fact.where((F.col("is_laundering") == 1) & F.col("from_account").isNotNull()
                         & F.col("to_account").isNotNull())
    edges = flagged.select(F.col("from_account").alias("src"), F.col("to_account").alias("dst"))
    comp = _cut(connected_components(edges))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    payments = (flagged.join(comp.withColumnRenamed("node", "from_account"), "from_account")
                .groupBy("component").agg(F.count(F.lit(1)).alias("component_payments")))
    return (comp.join(sizes, "component").join(payments, "component", "left")
            .select(F.col("node").alias("account"), F.col("component").alias("component_id"),
                    "component_size",
                    F.coalesce("component_payments", F.lit(0)).cast("long").alias("component_payments")))


# --- strongly connected components -------------------------------------------------

def _trim(edges: DataFrame) -> DataFrame:
    """Drop edges touching nodes without an in- or out-edge until none are
    left: such nodes lie on no cycle."""
    edges = _cut(edges)
    while True:
        has_in = edges.select(F.col("dst").alias("node")).distinct()
        has_out = edges.select(F.col("src").alias("node")).distinct()
        live = has_in.join(has_out, "node")
        kept = (edges.join(live.withColumnRenamed("node", "src"), "src", "left_semi")
                .join(live.withColumnRenamed("node", "dst"), "dst", "left_semi")
                .select("src", "dst"))
        kept = _cut(kept)
        removed = edges.count() - kept.count()
        edges = kept
        if removed == 0:
            break
    return edges


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """``node, scc`` for nodes on a cycle of two or more nodes; ``scc`` is the
    least node of the component.

    Forward colouring gives each node the least node that reaches it; a
    node whose colour is itself is a root, and its component is the set of
    same-coloured nodes that reach it back.  Found components are removed
    and the rest is coloured again until no edge is left.
    """
    edges = _trim(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    found = None
    while True:
        if not edges.limit(1).take(1):
            break
        nodes = _nodes(edges)
        color = min_label_closure(edges, nodes.select("node", F.col("node").alias("label")))
        color = color.withColumnRenamed("label", "color")
        same = (edges.join(color.withColumnRenamed("node", "src").withColumnRenamed("color", "_cs"), "src")
                .join(color.withColumnRenamed("node", "dst").withColumnRenamed("color", "_cd"), "dst")
                .where(F.col("_cs") == F.col("_cd")).select("src", "dst"))
        same = _cut(same)
        reach = _cut(color.where(F.col("node") == F.col("color")).select("node"))
        while True:
            back = (same.join(reach.withColumnRenamed("node", "dst"), "dst", "left_semi")
                    .select(F.col("src").alias("node")))
            grown = _cut(reach.union(back).distinct())
            added = grown.count() - reach.count()
            reach = grown
            if added == 0:
                break
        scc = reach.join(color, "node").select("node", F.col("color").alias("scc"))
        scc = _cut(scc)
        found = scc if found is None else _cut(found.unionByName(scc))
        rest = (edges.join(scc.withColumnRenamed("node", "src"), "src", "left_anti")
                .join(scc.withColumnRenamed("node", "dst"), "dst", "left_anti"))
        edges = _trim(rest)
    if found is None:
        return edges.sparkSession.createDataFrame([], "node string, scc string")
    sizes = found.groupBy("scc").agg(F.count(F.lit(1)).alias("_size"))
    return found.join(sizes.where(F.col("_size") > 1), "scc").select("node", "scc")


def flagged_cycle_accounts(fact: DataFrame) -> DataFrame:
    """Accounts on a directed cycle of flagged payments (including flagged
    self-payments), with their component's least account and size."""
    flagged = fact.where((F.col("is_laundering") == 1) & F.col("from_account").isNotNull()
                         & F.col("to_account").isNotNull())
    edges = flagged.select(F.col("from_account").alias("src"), F.col("to_account").alias("dst"))
    scc = _cut(strongly_connected_components(edges))
    sizes = scc.groupBy("scc").agg(F.count(F.lit(1)).alias("scc_size"))
    in_cycles = scc.join(sizes, "scc").select(F.col("node").alias("account"),
                                             F.col("scc").alias("scc_id"), "scc_size")
    self_payers = (edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("account"))
                   .distinct().join(in_cycles, "account", "left_anti")
                   .select("account", F.col("account").alias("scc_id"),
                           F.lit(1).cast("long").alias("scc_size")))
    return in_cycles.unionByName(self_payers)


# --- reachability -------------------------------------------------------------------

def flagged_exposure_hops(fact: DataFrame, max_hops: int = 2) -> DataFrame:
    """Accounts within ``max_hops`` payments downstream of a flagged sender.

    Breadth-first: each hop joins the current frontier with the distinct
    payment edges and keeps accounts not reached before.
    """
    rows = fact.where(F.col("from_account").isNotNull() & F.col("to_account").isNotNull())
    edges = _cut(rows.select(F.col("from_account").alias("src"),
                             F.col("to_account").alias("dst")).distinct())
    seen = _cut(rows.where(F.col("is_laundering") == 1)
                .select(F.col("from_account").alias("account")).distinct()
                .withColumn("hops", F.lit(0).cast("long")))
    frontier = seen.select("account")
    for hop in range(1, max_hops + 1):
        reached = (edges.join(frontier.withColumnRenamed("account", "src"), "src", "left_semi")
                   .select(F.col("dst").alias("account")).distinct()
                   .join(seen, "account", "left_anti"))
        reached = _cut(reached)
        seen = _cut(seen.unionByName(reached.withColumn("hops", F.lit(hop).cast("long"))))
        frontier = reached
    return seen


# --- bank rank -----------------------------------------------------------------------

def bank_flow_rank(fact: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """Stationary rank of the bank-to-bank payment graph (PageRank).

    Edge weights are payment counts; banks with no outgoing payment spread
    their rank evenly over all banks.  Power iteration until the total
    change falls below ``tolerance``.
    """
    rows = fact.where(F.col("from_bank").isNotNull() & F.col("to_bank").isNotNull())
    w = rows.groupBy(F.col("from_bank").alias("src"), F.col("to_bank").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("w"))
    out = w.groupBy("src").agg(F.sum("w").alias("out"))
    edges = _cut(w.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")))
    nodes = _cut(_nodes(w.select("src", "dst")))
    n = nodes.count()
    if n == 0:
        return fact.sparkSession.createDataFrame([], "bank_code string, rank double")
    senders = out.select(F.col("src").alias("node"))
    rank = _cut(nodes.withColumn("rank", F.lit(1.0 / n)))
    while True:
        dangling = (rank.join(senders, "node", "left_anti")
                    .agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("_d")))
        flow = (edges.join(rank.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("_f")))
        new = (nodes.join(flow, "node", "left").crossJoin(F.broadcast(dangling))
               .select("node", (F.lit((1 - damping) / n)
                                + F.lit(damping) * (F.coalesce("_f", F.lit(0.0)) + F.col("_d") / n))
                       .alias("rank")))
        new = _cut(new)
        delta = (new.join(rank.withColumnRenamed("rank", "_old"), "node")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0])
        rank = new
        if delta is not None and delta < tolerance:
            break
    return rank.select(F.col("node").alias("bank_code"), "rank")
