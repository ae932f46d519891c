"""Graph analytics on domains linked by shared visitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.log import POSITION_COLUMNS
from verdictflow.operators import changelog, graph
from verdictflow.operators.joins import lookup_join
from verdictflow.operators.visits import (
    MOVE_MS,
    count_user_domain_visits,
    moves,
    user_visits,
)
from verdictflow.runtime.folders import materialize
from verdictflow.sources.archive import Archive


def cluster_campaigns(
    activities: DataFrame, verdicts: DataFrame, min_visits: int
) -> DataFrame:
    """Cluster suspect domains into connected components.

    Two domains are linked if a user visited each at least ``min_visits`` times. The cluster ID is
    the lexicographically smallest domain in the cluster.
    """
    visits = activities.select(*POSITION_COLUMNS, "user_id", "domain")
    suspect_visits = lookup_join(
        visits, changelog.suspect_domains(verdicts), "domain", "left_semi"
    )
    user_domains = materialize(
        count_user_domain_visits(suspect_visits)
        .filter(f"count >= {min_visits}")
        .drop("count")
    )
    # Linking a user's domains to one anchor gives the same components as linking every pair.
    anchors = user_domains.groupBy("user_id").agg(F.min("domain").alias("anchor"))
    edges = lookup_join(user_domains, anchors, "user_id", "inner", spread_by=["domain"])
    components = graph.connected_components(
        edges.selectExpr("domain AS node", "anchor AS other")
    )
    domains = materialize(
        edges.groupBy("domain")
        .agg(F.expr("count_if(domain = anchor) AS anchored_users"))
        .join(components.withColumnRenamed("node", "domain"), "domain", "left")
        .withColumn("component", F.coalesce("component", "domain"))
    )
    clusters = domains.groupBy("component").agg(
        F.min("domain").alias("cluster_id"),
        F.count("*").alias("cluster_domains"),
        F.sum("anchored_users").alias("cluster_users"),
    )
    return lookup_join(
        domains, clusters, "component", "inner", spread_by=["domain"]
    ).select("domain", "cluster_id", "cluster_domains", "cluster_users")


def suspect_campaign_clusters(
    spark: SparkSession, data_dir: str, min_visits: int = 2
) -> DataFrame:
    """Group suspect domains into campaigns based on shared repeat visitors."""
    return cluster_campaigns(*Archive(spark, data_dir).history(), min_visits)


def propagate_risk(activities: DataFrame, verdicts: DataFrame, steps: int) -> DataFrame:
    """Score uncached domains from 0 to 1 by propagating known verdicts through shared visitors."""
    edges = count_user_domain_visits(activities).selectExpr(
        "user_id AS visitor", "domain AS node"
    )
    cached_verdicts = changelog.current_verdicts(verdicts)
    seed_labels = cached_verdicts.selectExpr(
        "domain AS node", "if(suspect, 1D, 0D) AS score"
    )
    scores = graph.propagate_labels(edges, seed_labels, steps)
    return scores.selectExpr("node AS domain", "visitors AS users", "score AS risk")


def domain_risk_propagation(
    spark: SparkSession, data_dir: str, steps: int = 10
) -> DataFrame:
    """Compute a risk score for each uncached domain to prioritize lookups."""
    return propagate_risk(*Archive(spark, data_dir).history(), steps)


def find_redirect_chains(
    activities: DataFrame, verdicts: DataFrame, min_users: int, within_ms: int
) -> DataFrame:
    """Find each domain's nearest suspect domain and the shortest-path distance to it.

    Edges are domain-to-domain transitions made by at least ``min_users`` distinct users.
    """
    edges = (
        moves(user_visits(activities), within_ms=within_ms)
        .groupBy(
            F.col("previous.domain").alias("node"), F.col("domain").alias("target")
        )
        .agg(F.count_distinct("user_id").alias("users"))
        .filter(f"users >= {min_users}")
        .drop("users")
    )
    suspect_nodes = changelog.suspect_domains(verdicts).withColumnRenamed(
        "domain", "node"
    )
    shortest_paths = graph.find_nearest_goals(edges, suspect_nodes)
    return shortest_paths.selectExpr(
        "node AS domain", "hops", "goal AS nearest_suspect"
    )


def hops_to_suspect(
    spark: SparkSession, data_dir: str, min_users: int = 2, within_ms: int = MOVE_MS
) -> DataFrame:
    """Report the hop count from each domain to the nearest suspect one via common transitions."""
    return find_redirect_chains(
        *Archive(spark, data_dir).history(), min_users, within_ms
    )
