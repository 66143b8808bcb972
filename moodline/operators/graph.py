"""Iterative graph algorithms implemented with DataFrame joins.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor failure to one iteration. Skew from high-degree nodes is handled by
`operators.joins` and by aggregating before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.operators.joins import SkewJoiner, fits_broadcast, lookup
from moodline.workspace import IterationMaterializer, materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve (node, parent) edges to (node, root, depth) for every node that reaches a root.

    A root is a parent with no row of its own. Pointer jumping resolves a chain of n edges in
    log2(n) iterations. Nodes in a cycle and their descendants are omitted.
    """
    pending = materialize(
        edges.select(
            "node",
            F.col("parent").alias("ancestor"),
            F.lit(1).cast("long").alias("depth"),
            F.lit(False).alias("done"),
        )
    )
    resolved = pending.limit(0)
    while True:
        pointers = pending.union(resolved).toDF(
            "ancestor", "next", "next_depth", "next_done"
        )
        updated = materialize(
            lookup(pending, pointers, "ancestor").select(
                "node",
                F.coalesce("next", "ancestor").alias("ancestor"),
                (F.col("depth") + F.zeroifnull("next_depth")).alias("depth"),
                F.coalesce("next_done", F.lit(True)).alias("done"),
            )
        )
        resolved = resolved.union(updated.filter("done"))
        pending = updated.filter(~F.col("done"))
        # If any pending node can reach a root, the shallowest one resolves in the next iteration.
        any_done, all_done = updated.select(
            F.bool_or("done"), F.bool_and("done")
        ).first()
        if all_done or not any_done:
            return resolved.select("node", F.col("ancestor").alias("root"), "depth")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected edges (a, b). A component's ID is its minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and long chains shrink geometrically.
    """
    oriented = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    materializer = IterationMaterializer()
    oriented = materializer.materialize(
        oriented.filter(F.col("node") != F.col("other")).distinct()
    )
    while not _is_star_forest(oriented):
        # The minimum-neighbour tables have at most two rows per edge, which bounds their size.
        broadcast = fits_broadcast(oriented)
        oriented = materializer.materialize(
            _small_star(_large_star(oriented, broadcast), broadcast)
        )
    roots = oriented.select("other").distinct().select("other", "other")
    return oriented.union(roots).toDF("node", "component")


def _symmetrize_edges(oriented_edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return oriented_edges.select(
        F.inline(F.array(F.struct("node", "other"), reverse_edge))
    )


def _with_min_neighbour(edges: DataFrame, broadcast: bool) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    return SkewJoiner(edges, "node").join(min_neighbours, "inner", broadcast)


def _large_star(oriented_edges: DataFrame, broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return (
        _with_min_neighbour(_symmetrize_edges(oriented_edges), broadcast)
        .filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
    )


def _small_star(oriented_edges: DataFrame, broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    new_edges = _with_min_neighbour(oriented_edges, broadcast).select(source, "least")
    return new_edges.toDF("node", "other").distinct()


def _is_star_forest(oriented_edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(oriented_edges).groupBy("node")
    nodes = nodes.agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 8e-4
) -> DataFrame:
    """Compute PageRank over (source, target, weight) edges, returning (node, rank) with mean 1.

    Every node starts with rank 1, and each iteration propagates only the delta received in the
    previous one. Ranks accumulate these deltas. Dangling nodes distribute their rank uniformly,
    which only scales the solution, so the final normalization accounts for them.
    """
    totals = materialize(edges.groupBy("source").agg(F.sum("weight").alias("total")))
    edge_weight = (damping * F.col("weight") / F.col("total")).alias("part")
    weighted = materialize(
        lookup(edges, totals, "source").select("source", "target", edge_weight)
    )
    delta, rank = F.col("amount"), F.col("rank")

    initial_deltas = (
        weighted.groupBy("target").agg(F.sum("part")).toDF("source", "amount")
    )
    materializer = IterationMaterializer()
    state = materializer.materialize(initial_deltas.withColumn("rank", 1 + delta))
    broadcast = fits_broadcast(state)
    # Most edges start at a node with in-degree 0 and contribute nothing after the first iteration.
    active = SkewJoiner(weighted, "source").join(
        state.select("source"), "left_semi", broadcast
    )
    edge_joiner = SkewJoiner(materialize(active), "source")

    iteration = 1
    while not state.filter(
        delta > _convergence_threshold(rank, iteration, tolerance)
    ).isEmpty():
        contrib = delta * F.col("part")
        messages = edge_joiner.join(state, "inner", broadcast).select(
            "target", contrib, contrib
        )
        previous_ranks = state.withColumn("amount", F.lit(0.0))
        updated = previous_ranks.union(messages).groupBy("source").sum("amount", "rank")
        state = materializer.materialize(updated.toDF(*state.columns))
        iteration += 1

    nodes = state.select("source", rank).union(totals.select("source", F.lit(1.0)))
    ranks = materialize(nodes.groupBy("source").max("rank").toDF("node", "rank"))
    return ranks.withColumn("rank", rank / ranks.select(F.avg(rank)).scalar())


def _convergence_threshold(rank: Column, iterations: int, tolerance: float) -> Column:
    """Return a per-node delta limit. If no node exceeds it, every rank is within `tolerance`.

    A delta of `a` at every node adds at most `a` times each final rank. A delta of `b` times each
    current rank adds at most `b * (iterations + 1)` times the final rank. The second term keeps
    high-degree nodes from needing more iterations than low-degree ones.
    """
    return tolerance / 2 * (1 + rank / (iterations + 1))
