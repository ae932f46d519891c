"""Ingest raw topics into typed tables and quarantine malformed messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.log import LOG_ORDER, POSITION_COLUMNS, last_in_log
from verdictflow.operators import codec
from verdictflow.runtime.actions import run_concurrently
from verdictflow.runtime.folders import (
    resolve_job_folder,
    materialize,
    scratch_scope,
    write_once,
)
from verdictflow.runtime.sizing import spread
from verdictflow.schemas import ACTIVITY_FIELDS
from verdictflow.sources.archive import Archive
from verdictflow.sources.merge_table import MergeTable
from verdictflow.sources.replay import MIN_SEGMENTS, segment_by_log_order
from verdictflow.sources.topics import Topic, fan_out

DELIVERY_SCHEMA = (
    "activity_id string, user_id string, domain string, suspect boolean, lookup_complete boolean,"
    " src_offset bigint, src_partition int, deliveries bigint"
)
_DELIVERY_COLUMNS = ("user_id", "domain", "suspect", "lookup_complete", *LOG_ORDER)


def _clear_valid_raw_values(decoded: DataFrame) -> DataFrame:
    """Null out the raw value of valid rows, keeping it only for quarantined rows."""
    return decoded.withColumn("value", F.expr("if(reason IS NULL, NULL, value)"))


def _write_with_quarantine(
    decoded: DataFrame, job_dir: str, table_name: str
) -> list[DataFrame]:
    """Write the typed table and the quarantine table in one pass, then read both back.

    The typed table's files also contain all-null ``value`` and ``reason`` columns.
    """
    valid_topic = Topic(
        f"{job_dir}/{table_name}", schema=codec.select_valid(decoded).schema
    )
    quarantine_topic = Topic(
        f"{job_dir}/quarantine", schema=codec.select_quarantined(decoded).schema
    )
    flagged_df = _clear_valid_raw_values(decoded).withColumn(
        "readable", F.isnull("reason")
    )
    fan_out(
        flagged_df,
        "readable",
        {"true": valid_topic, "false": quarantine_topic},
        "loaded",
        [quarantine_topic],
    )
    return [
        topic.read(decoded.sparkSession) for topic in (valid_topic, quarantine_topic)
    ]


def ingest_activities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the activity topic. Returns every message, flattened, with a ``readable`` flag."""
    decoded = codec.decode_activities(
        spread(Archive(spark, data_dir).table("activity_messages"))
    )
    valid_df, quarantined_df = _write_with_quarantine(
        decoded, resolve_job_folder(spark, output_dir), "activities"
    )
    combined_df = valid_df.unionByName(
        quarantined_df, allowMissingColumns=True
    ).selectExpr(
        *POSITION_COLUMNS, "msg_key", "reason IS NULL AS readable", *ACTIVITY_FIELDS
    )
    return codec.flatten_location(combined_df)


def ingest_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the verdict topic into a typed changelog. Returns every message with its ``kind``."""
    decoded = codec.decode_verdicts(
        spread(Archive(spark, data_dir).table("verdict_messages"))
    )
    valid_df, quarantined_df = _write_with_quarantine(
        decoded, resolve_job_folder(spark, output_dir), "changelog"
    )
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True).selectExpr(
        *POSITION_COLUMNS,
        "msg_key",
        "record_ms",
        "if(reason IS NULL, if(deleted, 'delete', 'verdict'), 'unreadable') AS kind",
        "domain",
        "suspect",
        "fetched_text",
    )


def ingest_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the enriched topic into a flat table for downstream consumers, and return that table."""
    decoded = codec.decode_enriched(
        spread(Archive(spark, data_dir).table("enriched_messages"))
    )
    flattened = codec.flatten_location(decoded)
    valid_df, _ = _write_with_quarantine(
        flattened, resolve_job_folder(spark, output_dir), "enriched"
    )
    return valid_df.selectExpr(
        *POSITION_COLUMNS, "* EXCEPT (src_partition, src_offset, record_ms)"
    )


def _latest_deliveries(deliveries: DataFrame) -> DataFrame:
    return (
        deliveries.groupBy("activity_id")
        .agg(
            last_in_log(F.struct(*_DELIVERY_COLUMNS)).alias("last"),
            F.sum("deliveries").alias("n"),
        )
        .selectExpr("activity_id", "last.*", "n AS deliveries")
    )


class EnrichedTable:
    """A table that deduplicates the at-least-once enriched topic to one row per activity.

    Keeps the latest delivery in log order, regardless of which increment contains it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._quarantine = f"{base_dir}/quarantine"
        self._table = MergeTable(
            spark, f"{base_dir}/activities", DELIVERY_SCHEMA, _latest_deliveries
        )

    def load(self, messages: DataFrame, increment: int) -> None:
        """Idempotently upsert one numbered increment of the topic."""
        decoded = codec.decode_enriched(messages, ["activity_id", "user_id", "domain"])
        reason_expr = (
            "coalesce(reason, if(activity_id IS NULL, 'no activity id', NULL))"
        )
        validated = decoded.withColumn("reason", F.expr(reason_expr))
        with scratch_scope(messages.sparkSession):
            staged_df = materialize(_clear_valid_raw_values(validated))
            deliveries = codec.select_valid(staged_df).selectExpr(
                "activity_id", *_DELIVERY_COLUMNS, "1L AS deliveries"
            )
            run_concurrently(
                messages.sparkSession,
                partial(self._table.upsert, deliveries, increment),
                partial(
                    write_once,
                    codec.select_quarantined(staged_df),
                    f"{self._quarantine}/batch={increment}",
                ),
            )

    def read(self) -> DataFrame:
        """Return the table, including the ``deliveries`` count for each activity."""
        return self._table.read()


def upsert_enriched(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = MIN_SEGMENTS,
) -> DataFrame:
    """Incrementally load the enriched topic into an :class:`EnrichedTable` and return the table."""
    messages = Archive(spark, data_dir).table("enriched_messages")
    table = EnrichedTable(spark, resolve_job_folder(spark, output_dir))
    segment = segment_by_log_order(messages, increments)
    offset_bounds = messages.groupBy(segment.alias("segment")).agg(
        F.min("src_offset"), F.max("src_offset")
    )
    for increment, min_offset, max_offset in sorted(offset_bounds.collect()):
        # Literal bounds allow predicate pushdown, which the segment expression does not.
        in_range_df = messages.filter(
            f"src_offset BETWEEN {min_offset} AND {max_offset}"
        )
        table.load(spread(in_range_df.filter(segment == increment)), increment)
    return table.read().drop("src_partition")
