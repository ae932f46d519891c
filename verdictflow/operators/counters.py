"""Service counters, computed as aggregates over routed messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.operators.routing import DEST, DLQ, REJECT, RETRY

# Counter name -> SQL predicate for the messages it counts.
COUNTERS = {
    "messages": "true",
    "rejects": f"route = '{REJECT}'",
    "dead_letters": f"route = '{DLQ}'",
    "retries": f"route = '{RETRY}'",
    "processed": f"route = '{DEST}'",
    "cache_hits": "cache_hit",
    "cache_misses": "NOT cache_hit",
    "resolved": f"route = '{DEST}' AND NOT cache_hit",
}

PARTITION_TOTALS_SCHEMA = ", ".join(
    [
        "src_partition int",
        "partition_ms bigint",
        *(f"{name} bigint" for name in COUNTERS),
    ]
)


def counter_aggs(*names: str) -> list[Column]:
    """Return aggregate expressions that compute the named counters."""
    return [F.expr(f"count_if({COUNTERS[name]}) AS {name}") for name in names]


def counter_sum_aggs(*names: str) -> list[Column]:
    """Return aggregate expressions that sum existing counter columns, defaulting to 0."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def as_partition_totals(routed: DataFrame) -> DataFrame:
    """Convert each message to a row of counter increments for its source partition."""
    increments = (
        f"if({condition}, 1L, 0L) AS {name}" for name, condition in COUNTERS.items()
    )
    return routed.selectExpr("src_partition", "event_ms AS partition_ms", *increments)


def merge_partition_totals(totals: DataFrame) -> DataFrame:
    """Sum each counter and take the maximum event time per source partition."""
    max_event_time = F.max("partition_ms").alias("partition_ms")
    return totals.groupBy("src_partition").agg(
        max_event_time, *counter_sum_aggs(*COUNTERS)
    )
