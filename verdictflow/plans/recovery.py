"""Retry and recovery jobs for activities that received no verdict during enrichment."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictflow.functions.log import LOG_ORDER, POSITION_COLUMNS, last_in_log
from verdictflow.functions.text import has_text, extract_linked_domain
from verdictflow.functions.wire import serialize_activity, serialize_enriched
from verdictflow.operators import changelog, codec, lookup, routing
from verdictflow.operators.joins import lookup_join
from verdictflow.plans.batch import acquire_state_writer, route_batch, send
from verdictflow.runtime.actions import run_concurrently
from verdictflow.runtime.folders import (
    resolve_job_folder,
    materialize,
    scratch_scope,
    store,
)
from verdictflow.runtime.sizing import reused, spread
from verdictflow.schemas import ENVELOPE_COLUMNS
from verdictflow.settings import Settings, output_topics
from verdictflow.sources.archive import Archive
from verdictflow.sources.service import RecordedService, ReputationService


def latest_attempts(retries: DataFrame) -> DataFrame:
    """Return the latest message per key with its ``attempts`` count, plus all null-key messages."""
    latest_per_key = (
        retries.filter("msg_key IS NOT NULL")
        .groupBy("msg_key")
        .agg(
            last_in_log(F.struct(*LOG_ORDER, "record_ms", "value")).alias("last"),
            F.count("*").alias("attempts"),
        )
        .select("msg_key", "last.*", "attempts")
    )
    return latest_per_key.unionByName(
        retries.filter("msg_key IS NULL").withColumn("attempts", F.lit(1))
    )


def run_retries(spark: SparkSession, settings: Settings) -> DataFrame:
    """Deduplicate and enrich the retry topic configured as the source, and return the ledger.

    Each row also includes its ``msg_key`` and the number of ``attempts`` found in the topic.
    """
    latest = latest_attempts(settings.topics.source.read(spark))
    activities, ledger = _reprocess_retries(latest, settings, "retry")
    return ledger.join(
        activities.select(*POSITION_COLUMNS, "msg_key", "attempts"),
        list(POSITION_COLUMNS),
    )


def run_redelivery(spark: SparkSession, settings: Settings) -> DataFrame:
    """Enrich every message in the retry topic configured as the source, and return the ledger."""
    with scratch_scope(spark):
        return _reprocess_retries(
            spread(settings.topics.source.read(spark)), settings, "redeliver"
        )[1]


def _reprocess_retries(
    retries: DataFrame, settings: Settings, job: str
) -> tuple[DataFrame, DataFrame]:
    settings.require_no_expiry()
    writer = acquire_state_writer(retries.sparkSession, settings, job)
    activities = routing.admit_retries(retries, settings.routing)
    cache = changelog.build_cache(settings.topics.lookup.read(retries.sparkSession))
    return activities, route_batch(activities, cache, settings, writer).publish()


def retry_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the retry topic through enrichment, writing repeat failures to a new directory."""
    archive = Archive(spark, data_dir)
    job_dir = resolve_job_folder(spark, output_dir)
    settings = Settings.for_archive(archive, job_dir, archive.topic("retry_messages"))
    ledger = run_retries(spark, settings)
    return ledger.select(
        *POSITION_COLUMNS, "msg_key", "attempts", "route", "domain", "suspect"
    )


def drain_retries(
    retries: DataFrame, attempts: Sequence[ReputationService], job_dir: str
) -> DataFrame:
    """Look up the retry messages' domains once per attempt, until each has a verdict.

    The loop processes only domains; messages are joined once at the end. They are written to
    ``dest``, or to ``retry`` if no attempt succeeded. Returns the messages that have a domain, with
    their ``verdict`` and the number of the successful ``attempt``.
    """
    activities = routing.admit_retries(spread(retries))
    pending_domains = lookup.aggregate_lookup_keys(activities).select("domain")
    response_dfs = []
    for attempt, service in enumerate(attempts, start=1):
        responses = store(
            lookup.fetch_verdicts(pending_domains, service),
            f"{job_dir}/answers/attempt={attempt}",
        )
        response_dfs.append(responses.withColumn("attempt", F.lit(attempt)))
        pending_domains = responses.filter("fetched IS NULL").select("domain")
    verdicts = (
        reduce(DataFrame.unionByName, response_dfs)
        .filter("fetched IS NOT NULL")
        .selectExpr("domain AS lookup_key", "fetched AS verdict", "attempt")
    )
    enriched = lookup_join(activities, verdicts, "lookup_key")
    routed = routing.route(
        enriched.selectExpr("*", "false AS cache_hit", "NULL AS expires_ms")
    )
    send(activities, routed, output_topics(job_dir), "batch=0")
    return enriched.filter("lookup_key IS NOT NULL").select(
        *POSITION_COLUMNS, "domain", "verdict", "attempt"
    )


def recorded_attempts(calls: DataFrame, attempts: int) -> list[ReputationService]:
    """Build one service per attempt, where the n-th replays each domain's n-th logged call."""
    domain_window = Window.partitionBy("domain").orderBy("called_ms", "call_id")
    # Spark also applies the rank limit before the shuffle, so a hot domain cannot overload a task.
    first_calls = materialize(
        calls.dropDuplicates(["call_id"])
        .select(
            "domain",
            "status",
            "body",
            "error",
            F.row_number().over(domain_window).alias("turn"),
        )
        .filter(f"turn <= {attempts}")
    )
    return [
        RecordedService(first_calls.filter(f"turn = {n}"))
        for n in range(1, attempts + 1)
    ]


def retry_until_drained(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, attempts: int = 5
) -> DataFrame:
    """Retry failed activities against the call log until resolved or out of attempts."""
    archive = Archive(spark, data_dir)
    services = recorded_attempts(archive.table("lookup_calls"), attempts)
    results = drain_retries(
        archive.table("retry_messages"), services, resolve_job_folder(spark, output_dir)
    )
    return results.selectExpr(
        *POSITION_COLUMNS,
        "domain",
        "verdict IS NOT NULL AS resolved",
        f"coalesce(attempt, {attempts}) AS rounds",
        "verdict AS suspect",
    )


def repair_lost_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill cached verdicts into enriched messages that were published without one.

    The ``repaired`` messages are rewritten with their original key. Complete messages are skipped,
    even if their verdict has since changed.
    """
    archive = Archive(spark, data_dir)
    job_dir = resolve_job_folder(spark, output_dir)
    cache = changelog.build_cache(archive.table("verdict_messages"))
    decoded = codec.decode_enriched(spread(archive.table("enriched_messages")))
    incomplete = decoded.filter("lookup_complete IS NOT TRUE").drop("lookup_complete")
    enriched = materialize(
        lookup.with_cached_verdict(
            reused(incomplete.withColumnRenamed("suspect", "sent")), cache
        )
    )
    repaired = enriched.filter("lookup_complete").withColumn(
        "value", serialize_enriched(serialize_activity())
    )
    run_concurrently(
        spark,
        partial(
            store, repaired.select(*ENVELOPE_COLUMNS, "value"), f"{job_dir}/repaired"
        ),
        partial(store, codec.select_quarantined(enriched), f"{job_dir}/quarantine"),
    )
    return codec.select_valid(enriched).selectExpr(
        *POSITION_COLUMNS,
        "activity_id",
        "domain",
        "lookup_complete AS repaired",
        "if(lookup_complete, suspect, sent) AS suspect",
    )


def dead_letter_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover activities with a blank domain by extracting it from a link in their message text.

    Recovered activities are written to ``rescued`` for replay with the domain filled in, and the
    rest to ``dlq``.
    """
    archive = Archive(spark, data_dir)
    job_dir = resolve_job_folder(spark, output_dir)
    cache = changelog.current_verdicts(archive.table("verdict_history"))
    blank_domain_df = archive.table("activity_history").filter(~has_text("domain"))
    blank_domain_df = reused(
        blank_domain_df.withColumn("link", extract_linked_domain("message"))
    )

    def write_activities(activities: DataFrame, table_name: str) -> None:
        messages = activities.select(
            *ENVELOPE_COLUMNS, serialize_activity().alias("value")
        )
        store(messages, f"{job_dir}/{table_name}")

    link_domain_df = blank_domain_df.withColumn("domain", F.col("link"))
    run_concurrently(
        spark,
        partial(write_activities, link_domain_df.filter("link IS NOT NULL"), "rescued"),
        partial(write_activities, blank_domain_df.filter("link IS NULL"), "dlq"),
    )
    enriched = lookup.with_cached_verdict(
        link_domain_df.select(*POSITION_COLUMNS, "msg_key", "domain"), cache
    )
    return enriched.withColumnRenamed("domain", "recovered_domain")
