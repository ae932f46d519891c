"""Behavioural analytics over each user's activity sequence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictflow.functions.geo import distance_km, has_valid_coordinates
from verdictflow.functions.instants import DAY_MS, HOUR_MS, MINUTE_MS, floor_to
from verdictflow.functions.log import LOG_ORDER, POSITION_COLUMNS
from verdictflow.operators import changelog
from verdictflow.operators.event_time import filter_dated
from verdictflow.operators.joins import lookup_join
from verdictflow.operators.lookup import with_cached_verdict
from verdictflow.operators.ordered import (
    running_max,
    nearest_rank,
    with_cumulative_counts,
    with_earlier,
    with_rank,
)
from verdictflow.operators.visits import MOVE_MS, TIME_ORDER, moves, user_visits
from verdictflow.runtime.sizing import reused
from verdictflow.sources.archive import Archive


def _flag_suspect_visits(activities: DataFrame, verdicts: DataFrame) -> DataFrame:
    suspects = changelog.current_verdicts(verdicts).filter("suspect")
    return with_cached_verdict(user_visits(activities), suspects).drop(
        "lookup_complete"
    )


def find_suspect_sessions(
    activities: DataFrame, verdicts: DataFrame, gap_ms: int
) -> DataFrame:
    """Sessionize user visits and return the sessions that include a suspect domain.

    An inactivity gap of ``gap_ms`` or more ends a session. A time bucket of width ``gap_ms`` cannot
    contain such a gap, so visits are pre-aggregated by bucket. The window partition that merges the
    buckets then scales with the time range rather than with the user's traffic.
    """
    ranked_visits = with_rank(
        _flag_suspect_visits(activities, verdicts), ["user_id"], TIME_ORDER, "step"
    )
    buckets = ranked_visits.groupBy(
        "user_id", floor_to("date_ms", gap_ms).alias("stretch_ms")
    ).agg(
        F.expr("min(date_ms) AS start_ms"),
        F.expr("max(date_ms) AS end_ms"),
        F.expr("count(*) AS visits"),
        F.expr("count_if(suspect) AS suspect_visits"),
        F.expr("max(step) AS last_step"),
        F.expr("min(if(suspect, struct(step, domain), NULL)) AS contact"),
    )
    user_window = Window.partitionBy("user_id").orderBy("stretch_ms")
    is_new_session = F.col("start_ms") - F.lag("end_ms").over(user_window) >= gap_ms
    return (
        buckets.withColumn("paused", is_new_session)
        .withColumn("session", F.count_if("paused").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.expr("min(start_ms) AS start_ms"),
            F.expr("max(end_ms) AS end_ms"),
            F.expr("sum(visits) AS activities"),
            F.expr("sum(suspect_visits) AS suspect_activities"),
            F.expr("min(contact).domain AS first_suspect_domain"),
            F.expr("max(last_step) - min(contact).step AS activities_after"),
        )
        .filter("suspect_activities > 0")
        .drop("session")
    )


def suspect_sessions(
    spark: SparkSession, data_dir: str, gap_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Report user sessions that include a suspect domain, as incidents to investigate."""
    return find_suspect_sessions(*Archive(spark, data_dir).history(), gap_ms)


def find_entry_points(
    activities: DataFrame, verdicts: DataFrame, within_ms: int
) -> DataFrame:
    """Find non-suspect domains from which users navigated to a suspect domain."""
    transitions = (
        moves(
            _flag_suspect_visits(activities, verdicts), "suspect", within_ms=within_ms
        )
        .filter("NOT previous.suspect")
        .selectExpr(
            "previous.domain AS origin",
            "if(suspect, domain, NULL) AS target",
            "if(suspect, user_id, NULL) AS lured",
        )
    )
    # Count each origin's transitions by suspect target and, separately, by user in a single pass.
    transition_counts = transitions.groupingSets(
        [("origin", "target"), ("origin", "lured")], "origin", "target", "lured"
    ).agg(F.expr("count(*) AS n"), F.expr("grouping(target) = 0 AS by_target"))
    return (
        transition_counts.groupBy(F.col("origin").alias("domain"))
        .agg(
            F.expr("sum(n) FILTER (WHERE by_target) AS moves"),
            F.expr("sum(n) FILTER (WHERE target IS NOT NULL) AS suspect_moves"),
            F.expr("count(lured) AS users"),
            F.expr(
                "min(if(target IS NULL, NULL, struct(-n, target))).target AS top_target"
            ),
        )
        .filter("suspect_moves > 0")
        .withColumn("suspect_share", F.expr("suspect_moves / moves"))
        .select(
            "domain", "moves", "suspect_moves", "suspect_share", "users", "top_target"
        )
    )


def suspect_entry_points(
    spark: SparkSession, data_dir: str, within_ms: int = MOVE_MS
) -> DataFrame:
    """Report non-suspect domains that lead users directly to suspect domains."""
    return find_entry_points(*Archive(spark, data_dir).history(), within_ms)


def detect_beaconing(
    activities: DataFrame, verdicts: DataFrame, min_contacts: int
) -> DataFrame:
    """Find user-domain pairs with at least half of their contact intervals within 10% of the median.

    Contacts are deduplicated by timestamp, so resent messages are not counted.
    """
    pair_keys = ["user_id", "domain"]
    contacts = user_visits(activities).select(*pair_keys, "date_ms").distinct()
    gap_counts = reused(
        with_earlier(
            contacts, pair_keys, ["date_ms"], previous_ms=running_max("date_ms")
        )
        .filter("previous_ms IS NOT NULL")
        .groupBy(*pair_keys, F.expr("date_ms - previous_ms AS gap_ms"))
        .count()
    )
    median_gaps = (
        with_cumulative_counts(gap_counts, pair_keys, "gap_ms")
        .filter(f"out_of + 1 >= {min_contacts}")
        .groupBy(*pair_keys)
        .agg(
            F.expr("sum(count) + 1 AS contacts"),
            nearest_rank("gap_ms", 50).alias("period_ms"),
        )
    )
    periodic_pairs = reused(
        lookup_join(gap_counts, median_gaps, pair_keys, "inner", spread_by=["gap_ms"])
        .filter("10 * abs(gap_ms - period_ms) <= period_ms")
        .groupBy(*pair_keys, "contacts", "period_ms")
        .agg(F.sum("count").alias("steady_gaps"))
        .filter("2 * steady_gaps >= contacts - 1")
    )
    cache = changelog.current_verdicts(verdicts)
    pairs_with_verdicts = lookup_join(
        periodic_pairs, cache, "domain", spread_by=["user_id"]
    )
    return pairs_with_verdicts.select(*periodic_pairs.columns, "suspect")


def beaconing_pairs(
    spark: SparkSession, data_dir: str, min_contacts: int = 8
) -> DataFrame:
    """Report users that contact a domain at regular intervals, with the domain's cached verdict."""
    return detect_beaconing(*Archive(spark, data_dir).history(), min_contacts)


def detect_impossible_travel(
    activities: DataFrame, verdicts: DataFrame, min_km: float, max_kmh: float
) -> DataFrame:
    """Find activities too far from the user's previous location to reach in the elapsed time.

    Coordinates (0, 0) are treated as an unknown location. ``after_suspect`` is true if the user
    visited a suspect domain in the 24 hours up to and including the flagged activity.
    """
    geolocated = filter_dated(
        activities.filter("user_id IS NOT NULL")
        .filter(has_valid_coordinates(F.col("location")))
        .filter("location.latitude <> 0 OR location.longitude <> 0")
    ).selectExpr(
        "user_id",
        *TIME_ORDER,
        "true AS located",
        f"struct({', '.join(TIME_ORDER)}, location.latitude, location.longitude) AS here",
    )
    suspect_visits = (
        _flag_suspect_visits(activities, verdicts)
        .filter("suspect")
        .selectExpr("user_id", *TIME_ORDER, "false AS located", "date_ms AS contact_ms")
    )
    # Suspect visits sort before geolocated rows with the same timestamp, so they are included in
    # those rows' last_contact_ms.
    timeline = with_earlier(
        geolocated.unionByName(suspect_visits, allowMissingColumns=True),
        ["user_id"],
        ["date_ms", "located", *LOG_ORDER],
        before=running_max("here"),
        last_contact_ms=running_max("contact_ms"),
    )
    return (
        timeline.withColumn("distance_km", distance_km(F.col("before"), F.col("here")))
        .selectExpr(
            *POSITION_COLUMNS,
            "user_id",
            "date_ms AS event_ms",
            "date_ms - before.date_ms AS gap_ms",
            "distance_km",
            f"coalesce(date_ms - last_contact_ms <= {DAY_MS}, false) AS after_suspect",
        )
        .filter(
            f"distance_km > {min_km} AND distance_km * {HOUR_MS} > {max_kmh}D * gap_ms"
        )
    )


def impossible_travel(
    spark: SparkSession, data_dir: str, min_km: float = 500, max_kmh: float = 1000
) -> DataFrame:
    """Report accounts whose consecutive locations imply an impossible travel speed."""
    return detect_impossible_travel(
        *Archive(spark, data_dir).history(), min_km, max_kmh
    )
