"""Serialize typed tables to wire-format messages. Each job reads back and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from verdictflow.functions.log import POSITION_COLUMNS
from verdictflow.functions.wire import serialize_activity, serialize_enriched
from verdictflow.operators import changelog, codec
from verdictflow.operators.lookup import with_cached_verdict
from verdictflow.runtime.folders import resolve_job_folder, store
from verdictflow.runtime.sizing import spread
from verdictflow.schemas import ENVELOPE_COLUMNS
from verdictflow.sources.archive import Archive


def export_activities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serialize archived activities for replay, preserving their message keys."""
    activities = spread(Archive(spark, data_dir).table("activity_history"))
    messages = activities.select(*ENVELOPE_COLUMNS, serialize_activity().alias("value"))
    output_df = store(messages, f"{resolve_job_folder(spark, output_dir)}/activities")
    return output_df.select(*POSITION_COLUMNS, "msg_key", "value")


def export_compacted_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the changelog to one message per cached domain, for bootstrapping a new cache."""
    latest = changelog.latest_per_key(Archive(spark, data_dir).table("verdict_history"))
    messages = codec.encode_verdicts(latest.filter("NOT deleted"))
    output_df = store(messages, f"{resolve_job_folder(spark, output_dir)}/verdicts")
    return codec.decode_verdicts(output_df).select(
        "msg_key", *POSITION_COLUMNS, "record_ms", "suspect", "value"
    )


def export_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the destination with the archived activities whose domain has a cached verdict.

    Messages are keyed by activity id. The verdict is also written as a separate column, so that
    consumers can filter for suspect activities without parsing the payload.
    """
    archive = Archive(spark, data_dir)
    cache = changelog.current_verdicts(archive.table("verdict_history"))
    enriched = with_cached_verdict(spread(archive.table("activity_history")), cache)
    messages = (
        enriched.filter("lookup_complete")
        .withColumns(
            {
                "msg_key": enriched["activity_id"],
                "value": serialize_enriched(serialize_activity()),
            }
        )
        .select(*ENVELOPE_COLUMNS, "value", "suspect")
    )
    output_df = store(messages, f"{resolve_job_folder(spark, output_dir)}/dest")
    return output_df.selectExpr(
        *POSITION_COLUMNS, "msg_key AS out_key", "suspect", "value"
    )
