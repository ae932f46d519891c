"""Replay the live service against recorded batch times for reproducible runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.log import POSITION_COLUMNS
from verdictflow.operators.expiry import Expiry
from verdictflow.runtime.actions import run_concurrently
from verdictflow.runtime.folders import resolve_job_folder
from verdictflow.settings import Settings, SettingsError, Topics
from verdictflow.sources.archive import Archive
from verdictflow.sources.replay import ClockedReplay, Replay, segment_by_arrival_time
from verdictflow.sources.service import TimeVaryingService
from verdictflow.streaming.enrichment import EnrichmentService


def enrich_stream_by_clock(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ttl_ms: int = Expiry.ttl_ms,
    sweep_ms: int = Expiry.sweep_ms,
) -> DataFrame:
    """Run one micro-batch per recorded time and return each message's outcome and batch time.

    The cache is seeded from the full changelog at the first batch time. Each batch applies the
    changelog updates from other writers up to its time, then enriches the activities that have
    arrived; the last batch processes all remaining records. Verdicts are evicted at the first sweep
    after their TTL, or at the next sweep if already expired when stored. A cache miss gets the
    service response as of ``clock_ms``, the batch time.
    """
    archive = Archive(spark, data_dir)
    job_dir = resolve_job_folder(spark, output_dir)
    batch_times = archive.batch_times()
    if not batch_times:
        raise SettingsError("the archive records no batch times")
    changelog = archive.table("verdict_messages")

    def create_replay(messages: DataFrame, name: str) -> Replay:
        return Replay(
            messages,
            f"{job_dir}/{name}",
            segment_by_arrival_time(messages, batch_times),
        )

    source, lookup = run_concurrently(
        spark,
        partial(create_replay, archive.table("activity_messages"), "source"),
        partial(
            create_replay,
            _rebase_offsets(changelog, archive.table("verdict_updates")),
            "lookup",
        ),
    )
    lookup.topic.publish(changelog, "writer=old/batch=0")
    clocked_replay = ClockedReplay(batch_times, source, lookup)
    reply_tables = (
        archive.table(name) for name in ("service_replies", "reply_changes")
    )
    settings = Settings(
        topics=Topics.writing_to(job_dir, source.topic, lookup.topic),
        state_dir=f"{job_dir}/state",
        service=TimeVaryingService(*reply_tables, clocked_replay.now_ms),
        expiry=Expiry(ttl_ms, sweep_ms),
    )
    service = EnrichmentService(
        spark, settings, follow_lookup=True, now_ms=clocked_replay.now_ms
    )
    service.job().play(clocked_replay)
    clock_ms = (
        F.lit(clocked_replay.played_ms)
        .cast("array<bigint>")[F.col("batch")]
        .alias("clock_ms")
    )
    return service.state.ledger().select(
        *POSITION_COLUMNS,
        clock_ms,
        "route",
        "domain",
        "event_ms",
        "suspect",
        "cache_hit",
    )


def _rebase_offsets(changelog: DataFrame, updates: DataFrame) -> DataFrame:
    """Shift the offsets of ``updates`` past the end of ``changelog``, preserving their order."""
    next_offset = changelog.selectExpr("coalesce(max(src_offset) + 1, 0)").first()[0]
    min_offset = updates.selectExpr("coalesce(min(src_offset), 0)").first()[0]
    return updates.withColumn(
        "src_offset", F.col("src_offset") + (next_offset - min_offset)
    )
