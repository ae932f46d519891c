"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is materialized to shared storage. This truncates lineage, so losing an executor
costs at most one iteration. Edge joins are salted to handle skew from high-degree nodes.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from verdictflow.operators.joins import lookup_join
from verdictflow.runtime.folders import materialize
from verdictflow.runtime.sizing import reused, slice_limit, slice_rows

_LEVELS_PER_TABLE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` of the undirected edges ``(node, other)``.

    In each phase, nodes get pseudo-random priorities and merge into the node with the lowest value
    within two hops (local contraction, after Lacki, Mirrokni and Wlodarczyk, 2018). The graph
    shrinks by a constant factor per phase, so a long chain takes O(log n) phases.
    """
    symmetrize_expr = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    active_edges = materialize(
        edges.filter("node <> other").selectExpr(symmetrize_expr).distinct()
    )
    phases = []
    while not active_edges.isEmpty():
        leaders = materialize(_find_leaders(active_edges, draw=len(phases)))
        phases.append(leaders)
        active_edges = materialize(_contract_edges(active_edges, leaders))
    if not phases:
        return active_edges.selectExpr("node", "other AS component")

    labels = phases.pop()
    for leaders in reversed(phases):
        final_labels = labels.selectExpr("node AS leader", "leader AS final")
        joined_df = lookup_join(leaders, final_labels, "leader", spread_by=["node"])
        labels = joined_df.selectExpr("node", "coalesce(final, leader) AS leader")
    return labels.withColumnRenamed("leader", "component")


def _find_leaders(edges: DataFrame, draw: int) -> DataFrame:
    def priority_expr(node_col: str) -> str:
        return f"struct(xxhash64({draw}, {node_col}) AS number, {node_col} AS holder)"

    one_hop_min = edges.groupBy(F.col("node").alias("other")).agg(
        F.expr(
            f"min(least({priority_expr('node')}, {priority_expr('other')})) AS ticket"
        )
    )
    return (
        lookup_join(edges, one_hop_min, "other", "inner", spread_by=["node"])
        .groupBy("node")
        .agg(F.expr("min(ticket).holder AS leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    neighbor_leaders = leaders.selectExpr("node AS other", "leader AS other_leader")
    edges_with_leader = reused(
        lookup_join(edges, leaders, "node", "inner", spread_by=["other"])
    )
    return (
        lookup_join(
            edges_with_leader, neighbor_leaders, "other", "inner", spread_by=["node"]
        )
        .filter("leader <> other_leader")
        .selectExpr("leader AS node", "other_leader AS other")
        .distinct()
    )


def find_nearest_goals(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Find each node's nearest goal along directed edges ``(node, target)``, with no depth limit.

    Returns each non-goal ``node`` that can reach a goal, with the minimum number of ``hops`` and
    the smallest ``goal`` at that distance. Runs a multi-source BFS backwards from the goals.
    """
    goals = materialize(goals.select("node"))
    edges = materialize(
        lookup_join(reused(edges), goals, "node", "left_anti", ["target"])
    )
    frontier = goals.selectExpr("node", "0 AS hops", "node AS goal")
    levels = [frontier.limit(0)]
    for hops in count(1):
        visited = reduce(DataFrame.unionByName, levels)
        if len(levels) > _LEVELS_PER_TABLE:
            visited = materialize(visited)
            levels = [visited]
        targets = frontier.selectExpr("node AS target", "goal")
        frontier = materialize(
            lookup_join(edges, targets, "target", "inner", spread_by=["node"])
            .groupBy("node")
            .agg(F.lit(hops).alias("hops"), F.min("goal").alias("goal"))
            .join(visited, "node", "left_anti")
        )
        if frontier.isEmpty():
            return visited
        levels.append(frontier)


def propagate_labels(edges: DataFrame, seed_labels: DataFrame, steps: int) -> DataFrame:
    """Run label propagation over the distinct edges ``(visitor, node)`` of a bipartite graph.

    Nodes in ``seed_labels`` keep their ``score``; the rest start at 0. In each step, every visitor
    gets the mean score of its nodes, then every unlabelled node gets the mean of its visitors.
    Returns the unlabelled nodes with their number of ``visitors`` and their ``score``.
    """
    edges, spark = reused(edges), edges.sparkSession
    # The edges are static, so compute salt counts for both endpoints once, from exact degrees.
    num_salts = f"CAST(least(ceil(count(*) / {slice_rows(spark)}), {slice_limit(spark)}) AS int)"
    nodes = (
        edges.groupBy("node")
        .agg(F.expr(f"{num_salts} AS node_salts"))
        .join(seed_labels, "node", "left")
    )
    scored_edges = reused(
        lookup_join(edges, reused(nodes), "node", spread_by=["visitor"])
    )
    # Seed nodes contribute a constant to each visitor, so iterate only on edges to other nodes.
    visitor_stats = scored_edges.groupBy("visitor").agg(
        F.count("*").alias("degree"),
        F.expr("coalesce(sum(score), 0D) AS settled"),
        F.expr(f"{num_salts} AS visitor_salts"),
    )
    unlabelled_edges = scored_edges.filter("score IS NULL").select(
        "visitor", "node", "node_salts"
    )
    active_edges = materialize(
        lookup_join(unlabelled_edges, visitor_stats, "visitor", "inner", ["node"])
    )

    def propagate_scores(scores: DataFrame, src: str, dst: str) -> GroupedData:
        explode_salts = f"explode(sequence(0, {src}_salts - 1)) AS salt"
        salted_edges = active_edges.selectExpr(
            "*", f"pmod(hash({dst}), {src}_salts) AS salt"
        )
        joined_df = salted_edges.join(
            scores.selectExpr(src, "score", explode_salts), [src, "salt"]
        )
        return joined_df.groupBy(dst, f"{dst}_salts")

    visitor_count = F.count("*").alias("visitors")
    scores = active_edges.groupBy("node", "node_salts").agg(
        visitor_count, F.expr("0D AS score")
    )
    for _ in range(steps):
        visitor_scores = propagate_scores(materialize(scores), "node", "visitor").agg(
            F.expr("(max(settled) + sum(score)) / max(degree) AS score")
        )
        scores = propagate_scores(visitor_scores, "visitor", "node").agg(
            visitor_count, F.expr("avg(score) score")
        )
    return scores.drop("node_salts")
