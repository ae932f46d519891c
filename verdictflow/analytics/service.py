"""Reputation service metrics derived from the client's call log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.instants import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    utc_day,
)
from verdictflow.functions.replies import answered, outcome, parse_reply_verdict
from verdictflow.operators import changelog
from verdictflow.operators.expiry import Expiry
from verdictflow.operators.joins import lookup_join
from verdictflow.operators.ordered import running_max, total, with_earlier, with_rank
from verdictflow.runtime.sizing import reused
from verdictflow.sources.archive import Archive

CALL_ORDER = ("called_ms", "call_id")
TOO_MANY_REQUESTS = 429


def deduplicate_calls(calls: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct calls with ``columns`` and ``verdict``. The log contains duplicate rows."""
    return calls.select(
        *CALL_ORDER, *columns, parse_reply_verdict().alias("verdict")
    ).distinct()


def compute_hourly_health(calls: DataFrame) -> DataFrame:
    """Compute call volume, failures by type and latency for each hour with calls."""
    calls = deduplicate_calls(
        calls, "domain", "latency_ms", "status", answered().alias("answered")
    )
    return calls.groupBy(floor_to("called_ms", HOUR_MS).alias("hour_ms")).agg(
        F.expr("count(*) AS calls"),
        F.expr("count(DISTINCT domain) AS domains"),
        F.expr("count_if(NOT answered) AS broken"),
        F.expr(f"count_if(answered AND status = {TOO_MANY_REQUESTS}) AS throttled"),
        F.expr(
            f"count_if(answered AND status <> {TOO_MANY_REQUESTS}"
            " AND status NOT BETWEEN 200 AND 299) AS http_errors"
        ),
        F.expr(
            "count_if(answered AND status BETWEEN 200 AND 299 AND verdict IS NULL) AS bad_bodies"
        ),
        F.expr("count_if(verdict IS NULL) / count(*) AS failure_rate"),
        F.expr("avg(latency_ms) AS mean_latency_ms"),
        F.expr("max(latency_ms) AS max_latency_ms"),
    )


def service_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the service's hourly load, failures and latency."""
    return compute_hourly_health(Archive(spark, data_dir).table("lookup_calls"))


def detect_outages(calls: DataFrame, verdicts: DataFrame, slot_ms: int) -> DataFrame:
    """Find runs of consecutive time slots in which more than half of the calls failed.

    ``suspect_verdicts`` counts the suspect verdicts recorded during each outage, which may just be
    cached errors.
    """
    slot_counts = reused(
        deduplicate_calls(calls, "domain")
        .groupBy(
            floor_to("called_ms", slot_ms).alias("slot_ms"),
            F.expr("if(verdict IS NULL, domain, NULL) AS failed_domain"),
        )
        .agg(F.expr("count(*) AS calls"), F.expr("count_if(verdict IS NULL) AS failed"))
    )
    outage_slots = (
        slot_counts.groupBy("slot_ms")
        .agg(F.expr("2 * sum(failed) > sum(calls) AS bad"))
        .filter("bad")
    )
    outage_runs = with_rank(outage_slots, [], ["slot_ms"], "place").selectExpr(
        "slot_ms", f"slot_ms - place * {slot_ms} AS run"
    )
    suspect_counts = (
        changelog.changes(verdicts)
        .filter("suspect")
        .groupBy(floor_to("record_ms", slot_ms).alias("slot_ms"))
        .agg(F.count("*").alias("stamped"))
    )
    slot_metrics = slot_counts.unionByName(suspect_counts, allowMissingColumns=True)
    return (
        lookup_join(
            slot_metrics, outage_runs, "slot_ms", "inner", spread_by=["failed_domain"]
        )
        .groupBy("run")
        .agg(
            F.expr("min(slot_ms) AS start_ms"),
            F.expr(f"max(slot_ms) + {slot_ms} AS end_ms"),
            F.expr("sum(calls) AS calls"),
            F.expr("sum(failed) AS failed_calls"),
            F.expr("count(DISTINCT failed_domain) AS failed_domains"),
            F.expr("coalesce(sum(stamped), 0) AS suspect_verdicts"),
        )
        .drop("run")
    )


def service_outages(
    spark: SparkSession, data_dir: str, slot_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Report service outages and the number of suspect verdicts recorded during each."""
    archive = Archive(spark, data_dir)
    return detect_outages(
        archive.table("lookup_calls"), archive.table("verdict_history"), slot_ms
    )


def find_calls_over_limit(calls: DataFrame, max_per_second: int) -> DataFrame:
    """Find calls that exceed ``max_per_second`` within a sliding one-second window.

    Each call increments the count when it starts and decrements it one second later, so a running
    sum of these deltas gives the window count at every call, regardless of burst size. The sum is
    partitioned by clock second, with the previous second's calls carried over.
    """
    calls = calls.select(*CALL_ORDER, "domain", "status").distinct()
    calls = reused(calls.withColumn("second_ms", floor_to("called_ms", SECOND_MS)))
    carryover = (
        calls.groupBy("second_ms", "called_ms")
        .count()
        .selectExpr(
            f"second_ms + {SECOND_MS} AS second_ms",
            f"stack(2, called_ms, count, called_ms + {SECOND_MS}, -count) AS (called_ms, step)",
        )
    )
    deltas = calls.withColumn("step", F.lit(1)).unionByName(
        carryover, allowMissingColumns=True
    )
    return (
        with_earlier(deltas, ["second_ms"], CALL_ORDER, others=total("step"))
        .filter(f"call_id IS NOT NULL AND others >= {max_per_second}")
        .selectExpr(
            "call_id",
            "domain",
            "called_ms",
            "others + 1 AS calls_in_second",
            f"status <=> {TOO_MANY_REQUESTS} AS throttled",
        )
    )


def rate_limit_breaches(
    spark: SparkSession, data_dir: str, per_second: int = 10
) -> DataFrame:
    """Report the calls that exceeded the declared rate limit."""
    return find_calls_over_limit(
        Archive(spark, data_dir).table("lookup_calls"), per_second
    )


def count_redundant_calls(calls: DataFrame, ttl_ms: int) -> DataFrame:
    """Count calls per domain made less than ``ttl_ms`` after a call that returned a verdict."""
    calls = deduplicate_calls(calls, "domain", "latency_ms")
    resolved_ms = F.expr("if(verdict IS NULL, NULL, called_ms)")
    is_redundant = f"called_ms - resolved_ms < {ttl_ms}"
    return (
        with_earlier(
            calls, ["domain"], CALL_ORDER, resolved_ms=running_max(resolved_ms)
        )
        .groupBy("domain")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr(f"count_if({is_redundant}) AS redundant_calls"),
            F.expr(
                f"coalesce(sum(latency_ms) FILTER (WHERE {is_redundant}), 0) AS wasted_ms"
            ),
        )
        .filter("redundant_calls > 0")
    )


def redundant_lookups(
    spark: SparkSession, data_dir: str, ttl_ms: int = Expiry.ttl_ms
) -> DataFrame:
    """Report the lookups per domain that should have been cache hits."""
    return count_redundant_calls(Archive(spark, data_dir).table("lookup_calls"), ttl_ms)


def estimate_latency_quantiles(calls: DataFrame) -> DataFrame:
    """Estimate latency percentiles per day and outcome, with a rank error of at most 0.1%."""
    return (
        deduplicate_calls(calls.filter("latency_ms IS NOT NULL"), "latency_ms")
        .groupBy(
            utc_day("called_ms").alias("call_day"),
            outcome(F.col("verdict")).alias("outcome"),
        )
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("percentile_approx(latency_ms, array(0.5, 0.95, 0.99), 1000) AS ms"),
        )
        .selectExpr(
            "* EXCEPT (ms)", "ms[0] AS p50_ms", "ms[1] AS p95_ms", "ms[2] AS p99_ms"
        )
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate service latency percentiles for timeout tuning."""
    return estimate_latency_quantiles(Archive(spark, data_dir).table("lookup_calls"))


def audit_suspects(
    activities: DataFrame, verdicts: DataFrame, calls: DataFrame
) -> DataFrame:
    """Reconcile each suspect domain with the service's latest response for that domain."""
    response_summary = (
        deduplicate_calls(calls.filter(answered()), "domain", "status")
        .groupBy("domain")
        .agg(
            F.max_by(F.struct("status", "verdict"), F.struct(*CALL_ORDER)).alias(
                "last"
            ),
            F.count_if("verdict").alias("confirming"),
        )
    )
    return (
        changelog.suspect_domains(verdicts)
        .join(response_summary, "domain", "left")
        .join(activities.groupBy("domain").count(), "domain", "left")
        .selectExpr(
            "domain",
            """CASE WHEN last IS NULL THEN 'no_answer'
                    WHEN last.verdict IS NULL THEN 'service_error'
                    WHEN last.verdict THEN 'confirmed'
                    ELSE 'contradicted'
               END AS finding""",
            "last.status AS last_status",
            "coalesce(confirming, 0) AS confirming_calls",
            "coalesce(count, 0) AS activities",
        )
    )


def unconfirmed_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cached suspect verdicts the call log confirms and which may be cached errors."""
    archive = Archive(spark, data_dir)
    return audit_suspects(*archive.history(), archive.table("lookup_calls"))
