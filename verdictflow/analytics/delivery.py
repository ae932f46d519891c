"""Delivery metrics for the destination topic: throughput and retry backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.instants import MINUTE_MS, SECOND_MS, floor_to
from verdictflow.functions.log import last_in_log
from verdictflow.functions.text import has_text
from verdictflow.operators.codec import select_valid, decode_activities, decode_enriched
from verdictflow.runtime.sizing import spread
from verdictflow.sources.archive import Archive


def compute_throughput(enriched: DataFrame, window_ms: int) -> DataFrame:
    """Count valid messages, and those without a verdict, per tumbling window of ``record_ms``."""
    return (
        select_valid(decode_enriched(enriched, fields=[]))
        .groupBy(floor_to("record_ms", window_ms).alias("window_ms"))
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count_if(NOT lookup_complete) AS incomplete"),
        )
        .withColumn("per_second", F.col("messages") / (window_ms / SECOND_MS))
    )


def enriched_throughput(
    spark: SparkSession, data_dir: str, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Report enriched messages per second for each window (one minute by default)."""
    return compute_throughput(
        spread(Archive(spark, data_dir).table("enriched_messages")), window_ms
    )


def compute_retry_backlog(retries: DataFrame, enriched: DataFrame) -> DataFrame:
    """Count each domain's failed activities that were later delivered and those still pending.

    Retry messages with the same activity id count as one activity, attributed to its latest domain.
    """
    failed = (
        decode_activities(retries, ["activity_id", "domain"])
        .filter("activity_id IS NOT NULL")
        .groupBy("activity_id")
        .agg(
            last_in_log("domain").alias("domain"),
            F.count("*").alias("retry_rows"),
            F.min("record_ms").alias("since_ms"),
        )
        .filter(has_text("domain"))
    )
    delivered = (
        decode_enriched(enriched, ["activity_id"])
        .selectExpr("activity_id", "true AS delivered")
        .distinct()
    )
    return (
        failed.join(delivered, "activity_id", "left")
        .groupBy("domain")
        .agg(
            F.expr("sum(retry_rows) AS retry_rows"),
            F.expr("count(delivered) AS recovered"),
            F.expr("count_if(delivered IS NULL) AS waiting"),
            F.expr(
                "min(since_ms) FILTER (WHERE delivered IS NULL) AS oldest_waiting_ms"
            ),
        )
    )


def retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the retry topic with the destination topic."""
    archive = Archive(spark, data_dir)
    retries = archive.table("retry_messages")
    enriched = archive.table("enriched_messages")
    return compute_retry_backlog(spread(retries), spread(enriched))
