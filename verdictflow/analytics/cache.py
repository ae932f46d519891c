"""Verdict cache analytics: hit rate, size, TTL tuning and warm-up planning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.instants import DAY_MS, HOUR_MS, MINUTE_MS, ceil_to, floor_to
from verdictflow.operators import changelog
from verdictflow.operators.expiry import Expiry, sweep, with_cache_fills
from verdictflow.operators.lookup import count_visits_per_domain
from verdictflow.operators.ordered import total, with_earlier
from verdictflow.operators.visits import dated_visits
from verdictflow.runtime.sizing import reused
from verdictflow.sources.archive import HISTORY_END_MS, HISTORY_START_MS, Archive

CANDIDATE_TTLS_MS = (30 * MINUTE_MS, HOUR_MS, 6 * HOUR_MS, DAY_MS, 3 * DAY_MS)


def _join_visits_to_verdicts(activities: DataFrame, verdicts: DataFrame) -> DataFrame:
    history = changelog.versions(verdicts)
    return changelog.with_verdict_as_of(dated_visits(activities), history, "date_ms")


def compute_hit_rates(
    activities: DataFrame, verdicts: DataFrame, expiry: Expiry
) -> DataFrame:
    """Compute hourly cache hits, hit rate, and misses due to expired or unknown verdicts."""
    return (
        _join_visits_to_verdicts(activities, verdicts)
        .withColumn("live", F.col("date_ms") < expiry.due(F.col("in_force.stamp_ms")))
        .groupBy(floor_to("date_ms", HOUR_MS).alias("hour_ms"))
        .agg(
            F.expr("count(*) AS activities"),
            F.expr("count_if(live) AS hits"),
            F.expr("count_if(NOT live) AS expired_misses"),
            F.expr("count_if(live IS NULL) AS unknown_misses"),
        )
        .withColumn("hit_rate", F.expr("hits / activities"))
    )


def cache_hit_rate_hourly(
    spark: SparkSession,
    data_dir: str,
    ttl_ms: int = Expiry.ttl_ms,
    sweep_ms: int = Expiry.sweep_ms,
) -> DataFrame:
    """Report the hourly cache hit rate, with misses broken down by cause."""
    return compute_hit_rates(
        *Archive(spark, data_dir).history(), Expiry(ttl_ms, sweep_ms)
    )


def compute_cache_sizes(
    verdicts: DataFrame, expiry: Expiry, from_ms: int, to_ms: int
) -> DataFrame:
    """Count entries ``kept`` and ``evicted`` at each sweep from ``from_ms`` to ``to_ms`` inclusive.

    To avoid joining verdicts to sweeps, each verdict emits +1 at the first sweep that retains it
    and -1 at the first that does not. A running sum of these deltas gives the cache size.
    """
    first_sweep_ms = -(-from_ms // expiry.sweep_ms) * expiry.sweep_ms
    entry_sweep_ms = ceil_to("from_ms", expiry.sweep_ms)
    lifetimes = changelog.spans(verdicts).select(
        F.col("suspect").cast("int"),
        entry_sweep_ms.alias("entered"),
        F.greatest(entry_sweep_ms, expiry.due(F.col("record_ms"))).alias("overdue"),
        ceil_to("to_ms", expiry.sweep_ms).alias("replaced"),
    )
    deltas = lifetimes.selectExpr(f"""stack(3,
            greatest(entered, {first_sweep_ms}), 1, suspect, 0,
            greatest(least(overdue, replaced), {first_sweep_ms}), -1, -suspect, 0,
            overdue, 0, 0, if(replaced <= overdue, 0, 1)
        ) AS (sweep_ms, added, added_suspect, evicted)""")
    sweeps = verdicts.sparkSession.range(first_sweep_ms, to_ms + 1, expiry.sweep_ms)
    deltas_per_sweep = (
        deltas.filter(f"sweep_ms BETWEEN {first_sweep_ms} AND {to_ms}")
        .union(sweeps.selectExpr("id", "0", "0", "0"))
        .groupBy("sweep_ms")
        .agg(
            *(F.sum(name).alias(name) for name in ("added", "added_suspect", "evicted"))
        )
    )
    running_totals = with_earlier(
        deltas_per_sweep,
        [],
        ["sweep_ms"],
        held=total("added"),
        held_suspect=total("added_suspect"),
    )
    return running_totals.selectExpr(
        "sweep_ms",
        "held + added AS kept",
        "held_suspect + added_suspect AS kept_suspect",
        "evicted",
    )


def cache_size_by_sweep(
    spark: SparkSession,
    data_dir: str,
    from_ms: int = HISTORY_START_MS,
    to_ms: int = HISTORY_END_MS,
    ttl_ms: int = Expiry.ttl_ms,
    sweep_ms: int = Expiry.sweep_ms,
) -> DataFrame:
    """Report cache size over time as the entries retained and evicted at each sweep."""
    verdicts = Archive(spark, data_dir).table("verdict_history")
    return compute_cache_sizes(verdicts, Expiry(ttl_ms, sweep_ms), from_ms, to_ms)


def compare_ttls(
    activities: DataFrame, verdicts: DataFrame, ttls_ms: Sequence[int], sweep_ms: int
) -> DataFrame:
    """Replay the traffic through an initially empty cache for each candidate TTL.

    Every lookup is assumed to succeed. A hit is stale if the changelog's verdict at that time
    differs from its verdict when the entry was cached. Traffic is aggregated once and shared by
    all candidates.
    """
    period_counts = (
        _join_visits_to_verdicts(activities, verdicts)
        .withColumn("truth", F.col("in_force.suspect"))
        .groupBy("domain", floor_to("date_ms", sweep_ms).alias("clock_ms"))
        .agg(
            F.expr("min(date_ms) AS first_ms"),
            F.expr("min_by(truth, date_ms) AS first_truth"),
            F.expr("count_if(truth) AS suspect"),
            F.expr("count_if(NOT truth) AS clean"),
            F.expr("count_if(truth IS NULL) AS unknown"),
        )
    )
    candidate_ttls = F.lit(sorted(set(ttls_ms))).cast("array<bigint>")
    periods_by_ttl = period_counts.withColumn(
        "ttl_ms", F.explode(candidate_ttls)
    ).withColumn("expires_ms", ceil_to(F.col("first_ms") + F.col("ttl_ms"), sweep_ms))
    simulated = with_cache_fills(
        periods_by_ttl, ["domain", "ttl_ms"], "clock_ms", "clock_ms", "first_truth"
    )
    period_metrics = simulated.selectExpr(
        "ttl_ms",
        "if(fill.clock_ms = clock_ms, 1, 0) AS lookups",
        "suspect + clean + unknown AS activities",
        "CASE fill.first_truth WHEN true THEN suspect WHEN false THEN clean"
        " ELSE unknown END AS accurate",
    )
    zero_metrics = activities.sparkSession.range(1).select(
        F.explode(candidate_ttls), *[F.lit(0)] * 3
    )
    return (
        period_metrics.union(zero_metrics)
        .groupBy("ttl_ms")
        .agg(
            F.expr("sum(lookups) AS lookups"),
            F.expr("sum(activities - lookups) AS hits"),
            F.expr(
                "try_divide(sum(activities - lookups), sum(activities)) AS hit_rate"
            ),
            F.expr("sum(activities - accurate) AS stale_hits"),
        )
    )


def ttl_tuning(
    spark: SparkSession,
    data_dir: str,
    ttls_ms: Sequence[int] = CANDIDATE_TTLS_MS,
    sweep_ms: int = Expiry.sweep_ms,
) -> DataFrame:
    """Report the service calls and stale hits that each candidate TTL would have caused."""
    return compare_ttls(*Archive(spark, data_dir).history(), ttls_ms, sweep_ms)


def build_warmup_queue(
    activities: DataFrame,
    verdicts: DataFrame,
    start_ms: int,
    ttl_ms: int,
    per_second: int,
) -> DataFrame:
    """Queue the visited domains that are unknown or expired at ``start_ms``, most visited first.

    ``covered_share`` is the cumulative fraction of the queue's traffic cached at each position.
    """
    cache = sweep(changelog.current_verdicts(verdicts, "record_ms"), start_ms, ttl_ms)
    uncached_domains = reused(
        count_visits_per_domain(activities)
        .join(cache, "domain", "left")
        .filter("evicted IS NOT FALSE")
        .selectExpr(
            "domain",
            "if(evicted, 'expired', 'unknown') AS reason",
            "activities",
            "-activities AS priority",
        )
    )
    queue = with_earlier(
        uncached_domains,
        [],
        ["priority", "domain"],
        ahead=total(F.lit(1)),
        covered=total("activities"),
    )
    return queue.withColumn(
        "traffic", uncached_domains.selectExpr("sum(activities)").scalar()
    ).selectExpr(
        "domain",
        "reason",
        "activities",
        "ahead + 1 AS queue_place",
        f"ahead DIV {per_second} AS send_second",
        "(covered + activities) / traffic AS covered_share",
    )


def cache_warmup_plan(
    spark: SparkSession,
    data_dir: str,
    start_ms: int = HISTORY_END_MS,
    ttl_ms: int = Expiry.ttl_ms,
    per_second: int = 10,
) -> DataFrame:
    """Plan the cache warm-up lookups in priority order, within the service's rate limit."""
    return build_warmup_queue(
        *Archive(spark, data_dir).history(), start_ms, ttl_ms, per_second
    )
