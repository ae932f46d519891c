"""Maintenance jobs for the persisted verdict cache."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from verdictflow import schemas
from verdictflow.functions.instants import DAY_MS
from verdictflow.functions.log import LOG_ORDER, POSITION_COLUMNS
from verdictflow.operators import changelog
from verdictflow.operators.expiry import Expiry, sweep
from verdictflow.operators.ordered import with_rank
from verdictflow.runtime.actions import run_concurrently
from verdictflow.runtime.folders import resolve_job_folder, materialize, store
from verdictflow.runtime.sizing import spread
from verdictflow.sources.archive import (
    CHANGELOG_END_MS,
    HISTORY_END_MS,
    HISTORY_START_MS,
    Archive,
)
from verdictflow.sources.merge_table import MergeTable
from verdictflow.sources.topics import Topic

log = logging.getLogger(__name__)


def verdict_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the cache table, which stores the latest changelog row per key.

    Deletes are kept as tombstones so that a late-arriving older verdict cannot restore a key.
    """
    return MergeTable(spark, path, schemas.CHANGELOG_SCHEMA, changelog.latest_per_key)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per key in the raw changelog, either a verdict or a tombstone."""
    messages = spread(Archive(spark, data_dir).table("verdict_messages"))
    latest = changelog.latest_per_key(changelog.parse_changelog(messages))
    return latest.select(
        "msg_key", *POSITION_COLUMNS, "record_ms", "deleted", "suspect"
    )


def cache_expiry_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now_ms: int = HISTORY_END_MS,
    ttl_ms: int = Expiry.ttl_ms,
) -> DataFrame:
    """Evict entries that have reached their TTL, and return all entries with their age.

    Writes the remaining ``cache``, the ``evicted`` entries and a one-row ``report``.
    """
    folder = resolve_job_folder(spark, output_dir)
    history = Archive(spark, data_dir).table("verdict_history")
    cache = changelog.current_verdicts(history, "record_ms")
    flagged = sweep(cache, now_ms, ttl_ms)
    retained, evicted = run_concurrently(
        spark,
        partial(store, flagged.filter("NOT evicted"), f"{folder}/cache"),
        partial(store, flagged.filter("evicted"), f"{folder}/evicted"),
    )
    entries = retained.unionByName(evicted)
    counts = entries.selectExpr(
        "count_if(evicted) AS removed", "count_if(NOT evicted) AS kept"
    )
    report = store(counts, f"{folder}/report").first()
    log.info(
        "The sweep removed %d cache entries and kept %d", report.removed, report.kept
    )
    return entries


def append_expiries(
    spark: SparkSession, verdict_topic: Topic, now_ms: int, ttl_ms: int
) -> str:
    """Append a tombstone to a raw changelog for each verdict that has reached its TTL.

    All changelog consumers then drop those entries. Returns the name of the appended batch.
    """
    cache = changelog.build_cache(
        verdict_topic.read(spark), "record_ms", *POSITION_COLUMNS
    )
    expired = sweep(cache, now_ms, ttl_ms).filter("evicted")
    # Renumber the offsets; otherwise the gaps between them would grow with every sweep.
    tombstones = with_rank(
        expired, ["src_partition"], ["src_offset"], "place"
    ).selectExpr(
        "place AS src_offset",
        "src_partition",
        f"{now_ms}L AS record_ms",
        "domain AS msg_key",
        "CAST(NULL AS string) AS value",
    )
    batch_name = f"sweep={now_ms}"
    verdict_topic.append(materialize(tombstones), batch_name)
    return batch_name


def ttl_evict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now_ms: int = CHANGELOG_END_MS,
    ttl_ms: int = Expiry.ttl_ms,
) -> DataFrame:
    """Expire old verdicts in a working copy of the raw changelog; return the new tombstones."""
    working_copy = Topic(f"{resolve_job_folder(spark, output_dir)}/changelog")
    working_copy.publish(Archive(spark, data_dir).table("verdict_messages"), "batch=0")
    batch_name = append_expiries(spark, working_copy, now_ms, ttl_ms)
    return working_copy.read_batch(spark, batch_name)


def diff_cache_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two :func:`verdict_table` snapshots. Any new latest row for a key is an update."""

    def select_as_struct(snapshot: DataFrame, alias: str) -> DataFrame:
        return changelog.entries(snapshot, *LOG_ORDER).selectExpr(
            "domain", f"struct(suspect, src_offset, src_partition) AS {alias}"
        )

    return (
        select_as_struct(before, "old")
        .join(select_as_struct(after, "new"), "domain", "full")
        .selectExpr(
            "domain",
            "old.suspect AS old_suspect",
            "new.suspect AS new_suspect",
            "new.src_offset AS new_offset",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new IS NULL THEN 'deleted'
                    WHEN old = new THEN 'unchanged'
                    ELSE 'updated'
               END AS change_kind""",
        )
    )


def verdict_cache_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_ms: int = HISTORY_START_MS + 10 * DAY_MS,
) -> DataFrame:
    """Build the cache from rows before ``cutoff_ms``, upsert the rest, and return the diff."""
    history = Archive(spark, data_dir).table("verdict_history")
    table = verdict_table(spark, f"{resolve_job_folder(spark, output_dir)}/cache")
    table.upsert(history.filter(f"record_ms < {cutoff_ms}"), 0)
    table.upsert(history.filter(f"record_ms >= {cutoff_ms}"), 1)
    return diff_cache_snapshots(table.read(before=1), table.read())


def verdict_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the history table of each domain's suspect and clean periods."""
    periods = changelog.build_verdict_periods(
        Archive(spark, data_dir).table("verdict_history")
    )
    return store(periods, f"{resolve_job_folder(spark, output_dir)}/periods")
