"""Backfill archived activities using the current, point-in-time or read-through cache."""

from pyspark.sql import DataFrame, SparkSession

from verdictflow.functions.log import POSITION_COLUMNS
from verdictflow.functions.text import has_text
from verdictflow.operators import changelog
from verdictflow.operators.event_time import with_date, with_event_time
from verdictflow.operators.expiry import Expiry
from verdictflow.operators.joins import lookup_join
from verdictflow.operators.lookup import read_through, with_cached_verdict
from verdictflow.runtime.sizing import reused
from verdictflow.sources.archive import Archive
from verdictflow.sources.service import RecordedService


def _with_domain(archive: Archive) -> DataFrame:
    activities = archive.table("activity_history").filter(has_text("domain"))
    return activities.select(*POSITION_COLUMNS, "activity_id", "domain")


def _load_timed_activities(archive: Archive, *columns: str) -> DataFrame:
    activities = with_date(archive.activities())
    return with_event_time(
        activities.select(*POSITION_COLUMNS, "date_ms", "undated", *columns)
    )


def _load_timed_visits(archive: Archive) -> DataFrame:
    # Activities with a blank domain still advance partition time, so filter them out last.
    timestamped = _load_timed_activities(archive, "domain").filter(
        "event_ms IS NOT NULL"
    )
    return timestamped.filter(has_text("domain")).select(
        *POSITION_COLUMNS, "domain", "event_ms"
    )


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time and its source for each archived activity."""
    return _load_timed_activities(Archive(spark, data_dir)).select(
        *POSITION_COLUMNS, "event_ms", "time_source"
    )


def enrich_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the current cached verdict to each activity with a domain, without service calls."""
    archive = Archive(spark, data_dir)
    cache = changelog.current_verdicts(archive.table("verdict_history"))
    return with_cached_verdict(_with_domain(archive), cache)


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each activity with its domain's verdict as of the activity's event time."""
    archive = Archive(spark, data_dir)
    history = changelog.versions(archive.table("verdict_history"))
    visits = _load_timed_visits(archive)
    return changelog.with_verdict_as_of(
        visits, history, "event_ms", stored=True
    ).selectExpr(
        *POSITION_COLUMNS,
        "domain",
        "event_ms",
        "in_force.suspect <=> true AS suspect",
        "in_force IS NOT NULL AS lookup_complete",
        "in_force.src_offset AS verdict_offset",
    )


def cache_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check activities that missed the previous cache against the latest cache.

    Only rows flagged ``needs_lookup`` require a service call.
    """
    archive = Archive(spark, data_dir)
    previous = changelog.current_verdicts(archive.table("verdict_history"))
    latest = changelog.build_cache(archive.table("verdict_messages"))
    # Join the two caches first so that the activities are joined only once.
    combined = previous.selectExpr("domain", "true AS was_cached").join(
        latest, "domain", "full"
    )
    misses = lookup_join(_with_domain(archive), reused(combined), "domain").filter(
        "was_cached IS NULL"
    )
    return misses.selectExpr(
        *POSITION_COLUMNS,
        "activity_id",
        "domain",
        "suspect IS NULL AS needs_lookup",
        "suspect",
    )


def read_through_cache(
    spark: SparkSession,
    data_dir: str,
    ttl_ms: int = Expiry.ttl_ms,
    sweep_ms: int = Expiry.sweep_ms,
) -> DataFrame:
    """Enrich archived activities using a read-through cache with a TTL, populated on misses."""
    archive = Archive(spark, data_dir)
    service = RecordedService(archive.table("service_replies"))
    return read_through(_load_timed_visits(archive), service, Expiry(ttl_ms, sweep_ms))
