"""Look up each activity's verdict in the cache, falling back to the reputation service.

Lookups run per domain rather than per activity. Each batch is deduplicated by domain, the domains
are resolved, and the results are joined back. The service is therefore called once per missed
domain per batch, regardless of the domain's traffic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.instants import format_instant
from verdictflow.functions.log import (
    LOG_ORDER,
    POSITION_COLUMNS,
    first_in_log,
    log_position,
)
from verdictflow.functions.replies import Rules, parse_reply_verdict
from verdictflow.functions.text import has_text
from verdictflow.operators.expiry import Expiry, with_cache_fills
from verdictflow.operators.joins import lookup_join
from verdictflow.operators.ordered import asof_join
from verdictflow.runtime.folders import materialize
from verdictflow.runtime.sizing import reused
from verdictflow.sources.service import ReputationService

_IS_CACHE_HIT = "(cached IS NOT NULL AND if(cached, takes_suspect, takes_clean))"


def with_cached_verdict(activities: DataFrame, cache: DataFrame) -> DataFrame:
    """Add ``suspect`` and ``lookup_complete`` by exact domain match. Both are false on a miss."""
    # The cache is far smaller than its changelog, but its size is only known once materialized.
    entries = reused(
        cache.filter(has_text("domain")).selectExpr("domain", "suspect AS _cached")
    )
    return lookup_join(activities, entries, "domain").selectExpr(
        *activities.columns,
        "_cached <=> true AS suspect",
        "_cached IS NOT NULL AS lookup_complete",
    )


def count_visits_per_domain(
    activities: DataFrame, count_col: str = "activities"
) -> DataFrame:
    """Return the row count for each non-blank ``domain`` in ``count_col``."""
    counts = activities.groupBy("domain").agg(F.count("*").alias(count_col))
    return counts.filter(has_text("domain"))


def find_uncached_domains(
    activities: DataFrame, cache: DataFrame, count_col: str = "misses"
) -> DataFrame:
    """Return the rows of :func:`count_visits_per_domain` whose domain is not in the cache."""
    # An anti join would be pushed below the aggregation, sending a hot domain's rows to one task.
    joined_df = count_visits_per_domain(activities, count_col).join(
        cache, "domain", "left"
    )
    return joined_df.filter("suspect IS NULL").select("domain", count_col)


def fetch_verdicts(
    domains: DataFrame,
    service: ReputationService,
    rules: Rules = Rules.CORRECTED,
    only: str = "true",
) -> DataFrame:
    """Query the service and add its response, the ``fetched`` verdict and ``fetched_ms``."""
    return service.ask(domains, only).withColumns(
        {
            "fetched": parse_reply_verdict(rules),
            "fetched_ms": F.expr("unix_millis(current_timestamp())"),
        }
    )


def aggregate_lookup_keys(activities: DataFrame, *aggregates: Column) -> DataFrame:
    """Group by ``lookup_key`` as ``domain``, computing the ``messages`` count and ``aggregates``.

    ``stamp_ms`` is the latest event time, and ``cause`` is the position with the highest offset.
    """
    # Numeric columns allow hash aggregation; taking the max of a struct would require a sort.
    last_position = F.struct(
        F.max("src_offset").alias("src_offset"),
        F.max_by("src_partition", "src_offset").alias("src_partition"),
    )
    return (
        activities.filter("lookup_key IS NOT NULL")
        .groupBy(F.expr("lookup_key AS domain"))
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("max(event_ms) AS stamp_ms"),
            last_position.alias("cause"),
            *aggregates,
        )
    )


def as_changelog(fills: DataFrame) -> DataFrame:
    """Convert fetched verdicts to changelog rows, timestamped with the triggering event's time."""
    return fills.withColumn("fetched_text", format_instant("fetched_ms")).selectExpr(
        "cause.*",
        "stamp_ms AS record_ms",
        "domain AS msg_key",
        "domain",
        "fetched AS suspect",
        "fetched_text",
        "false AS deleted",
    )


@dataclass(frozen=True)
class BatchCache:
    """Cache strategy in which all activities read a snapshot from the start of the batch."""

    def demand(self, activities: DataFrame, cache: DataFrame) -> DataFrame:
        """Return one row per domain in the batch, with its ``cached`` verdict and a miss flag."""
        return (
            aggregate_lookup_keys(activities)
            .join(cache.selectExpr("domain", "suspect AS cached"), "domain", "left")
            .withColumn("missed", F.isnull("cached"))
        )

    def apply(self, activities: DataFrame, lookup_results: DataFrame) -> DataFrame:
        """Add ``cache_hit``, ``verdict`` and ``expires_ms`` to each activity."""
        verdicts = lookup_results.selectExpr(
            "domain AS lookup_key",
            "NOT missed AS cache_hit",
            "coalesce(cached, fetched) AS verdict",
            "CAST(NULL AS bigint) AS expires_ms",
        )
        return lookup_join(activities, verdicts, "lookup_key", unique=True)

    def fills(self, lookup_results: DataFrame) -> DataFrame:
        """Return one row per verdict to write back to the cache, excluding failed lookups."""
        return lookup_results.filter("fetched IS NOT NULL")


@dataclass(frozen=True)
class HitRuleCache(BatchCache):
    """A :class:`BatchCache` in which the routing hit rule can reject a cached verdict per activity.

    A domain is fetched if any of its activities rejects the cached verdict; the rest still use it.
    """

    def demand(self, activities: DataFrame, cache: DataFrame) -> DataFrame:
        hit_rule_aggs = (
            F.bool_and(name).alias(name) for name in ("takes_suspect", "takes_clean")
        )
        return (
            aggregate_lookup_keys(activities, *hit_rule_aggs)
            .join(cache.selectExpr("domain", "suspect AS cached"), "domain", "left")
            .withColumn("missed", F.expr(f"NOT {_IS_CACHE_HIT}"))
        )

    def apply(self, activities: DataFrame, lookup_results: DataFrame) -> DataFrame:
        verdicts = lookup_results.selectExpr(
            "domain AS lookup_key", "cached", "fetched"
        )
        return lookup_join(activities, verdicts, "lookup_key", unique=True).selectExpr(
            *activities.columns,
            f"{_IS_CACHE_HIT} AS cache_hit",
            f"if({_IS_CACHE_HIT}, cached, fetched) AS verdict",
            "CAST(NULL AS bigint) AS expires_ms",
        )


@dataclass(frozen=True)
class ArrivalCache:
    """Cache strategy that processes activities in log order, expiring entries between them.

    Each domain's clock is the running maximum of its arrival times (``record_ms``), so results
    depend only on the log, not on batch boundaries or wall-clock time. ``visits`` is the batch
    aggregated by domain and sweep period. Methods return the same outputs as :class:`BatchCache`.
    """

    visits: DataFrame

    @classmethod
    def over(
        cls, activities: DataFrame, cache: DataFrame, expiry: Expiry
    ) -> "ArrivalCache":
        """Simulate cache hits and misses for a batch, assuming every lookup succeeds."""
        entries = cache.selectExpr(
            "domain", "suspect AS cached", "expires_ms AS cached_until", "clock_ms"
        )
        # An out-of-order visit hits the entry its predecessor hit or filled, so its own period
        # can serve as the clock. Only the clock from earlier batches needs to be carried over.
        visits = (
            activities.filter("lookup_key IS NOT NULL")
            .withColumn("period_ms", expiry.period("record_ms"))
            .groupBy(F.expr("lookup_key AS domain"), "period_ms")
            .agg(
                F.min(log_position()).alias("cause"),
                first_in_log("event_ms").alias("stamp_ms"),
            )
            .join(entries, "domain", "left")
            .withColumn("clock_ms", F.greatest("period_ms", "clock_ms"))
            .withColumn(
                "expires_ms", expiry.removal(F.col("stamp_ms"), F.col("clock_ms"))
            )
        )
        resolved_df = with_cache_fills(
            visits, ["domain"], "cause", "cause", cached_until="cached_until"
        )
        return cls(
            materialize(
                resolved_df.selectExpr("* EXCEPT (fill)", "fill.cause <=> cause missed")
            )
        )

    def demand(self) -> DataFrame:
        return self.visits.groupBy("domain", "cached", "cached_until").agg(
            F.expr("max(clock_ms) AS clock_ms"),
            F.expr("max(expires_ms) FILTER (WHERE missed) AS filled_until"),
            F.expr("bool_or(missed) AS missed"),
        )

    def apply(self, activities: DataFrame, lookup_results: DataFrame) -> DataFrame:
        # Pre-existing entries have a null position, so they sort before all fills and activities.
        initial_entries = lookup_results.selectExpr(
            "domain AS lookup_key", "cached AS verdict", "cached_until AS expires_ms"
        )
        misses = self.visits.filter("missed").join(
            lookup_results.select("domain", "fetched"), "domain"
        )
        entries = misses.selectExpr(
            "cause.*",
            "domain AS lookup_key",
            "cause AS place",
            "fetched AS verdict",
            "expires_ms",
        ).unionByName(initial_entries, allowMissingColumns=True)
        positioned_df = activities.withColumn("place", log_position())
        enriched_df = asof_join(
            positioned_df, entries, "lookup_key", "place", "met", stored=True
        ).selectExpr(
            *activities.columns,
            "met.place IS NULL OR (met.verdict IS NOT NULL AND met.place < place) AS cache_hit",
            "met.verdict",
            "met.expires_ms",
        )
        return reused(enriched_df)

    def fills(self, lookup_results: DataFrame) -> DataFrame:
        fetched = lookup_results.filter("fetched IS NOT NULL").select(
            "domain", "fetched", "fetched_ms"
        )
        return self.visits.filter("missed").join(fetched, "domain")


def read_through(
    activities: DataFrame, service: ReputationService, expiry: Expiry
) -> DataFrame:
    """Replay activities in ``event_ms`` order against an initially empty read-through cache.

    Adds ``result`` (``hit``, ``fill`` or ``failed``) and the ``suspect`` flag and ``expires_ms`` of
    the entry used. The service is called once per domain, and the response reused for every miss.
    """
    activities = activities.withColumn("period_ms", expiry.period("event_ms"))
    visits = (
        activities.groupBy("domain", "period_ms")
        .agg(F.min(F.struct("event_ms", *LOG_ORDER)).alias("first"))
        .withColumnRenamed("period_ms", "clock_ms")
        .withColumn("expires_ms", expiry.due(F.col("first.event_ms")))
    )
    verdicts = fetch_verdicts(activities.select("domain").distinct(), service)
    verdicts = materialize(verdicts.selectExpr("domain", "fetched AS suspect").dropna())
    entries_by_period = (
        with_cache_fills(visits, ["domain"], "clock_ms", "first")
        .join(verdicts, "domain")
        .selectExpr(
            "domain",
            "clock_ms AS period_ms",
            "suspect",
            "fill.expires_ms",
            "fill.first AS filler",
        )
    )
    return lookup_join(
        activities, entries_by_period, ["domain", "period_ms"]
    ).selectExpr(
        *POSITION_COLUMNS,
        "domain",
        "event_ms",
        f"""CASE WHEN filler IS NULL THEN 'failed'
                 WHEN filler = struct(event_ms, {", ".join(LOG_ORDER)}) THEN 'fill'
                 ELSE 'hit'
            END AS result""",
        "suspect",
        "expires_ms",
    )
