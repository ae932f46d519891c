"""End-to-end enrichment as a single batch job."""

from pyspark.sql import DataFrame, SparkSession

from verdictflow.functions.log import POSITION_COLUMNS
from verdictflow.functions.replies import Rules
from verdictflow.operators import changelog, routing
from verdictflow.operators.joins import lookup_join
from verdictflow.plans.batch import acquire_state_writer, route_batch
from verdictflow.runtime.folders import resolve_job_folder, scratch_scope
from verdictflow.runtime.sizing import spread
from verdictflow.settings import Settings
from verdictflow.sources.archive import Archive

_OUTCOME_COLUMNS = (
    *POSITION_COLUMNS,
    "route",
    "out_key",
    "domain",
    "event_ms",
    "suspect",
    "lookup_complete",
)

# Hit rule that treats a cached clean verdict as a miss for logins and uploads.
RECHECK_SENSITIVE = (
    r"suspect OR action IS NULL OR action NOT RLIKE r'(?i)\A(login|upload)\z'"
)


def run_backlog(spark: SparkSession, settings: Settings) -> DataFrame:
    """Enrich the entire source topic as one batch, and return the ledger.

    Rerunning with the same state folder only completes what the first run left unfinished.
    """
    settings.require_no_expiry()
    topics = settings.topics
    writer = acquire_state_writer(spark, settings, "enrich")
    with scratch_scope(spark):
        activities = routing.admit(spread(topics.source.read(spark)), settings.routing)
        cache = changelog.build_cache(topics.lookup.read(spark))
        return route_batch(activities, cache, settings, writer).publish()


def enrich_activities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the pending activities in one batch and return each message's outcome.

    Each message is routed to exactly one of dest, retry, DLQ or reject. Verdicts fetched for
    uncached domains are applied immediately and written back; failed lookups are never cached.
    """
    settings = Settings.for_archive(
        Archive(spark, data_dir), resolve_job_folder(spark, output_dir)
    )
    return run_backlog(spark, settings).select(*_OUTCOME_COLUMNS, "cache_hit")


def enrich_activities_as_is(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich the pending activities using the legacy service's rules, as a migration baseline.

    ``written_suspect`` is the verdict written to the changelog but not applied to the activity.
    """
    folder = resolve_job_folder(spark, output_dir)
    settings = Settings.for_archive(Archive(spark, data_dir), folder, rules=Rules.AS_IS)
    ledger = run_backlog(spark, settings)
    return ledger.selectExpr(
        *_OUTCOME_COLUMNS, "if(cache_hit, NULL, verdict) AS written_suspect"
    )


def enrich_with_hit_rule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hit_rule: str = RECHECK_SENSITIVE,
) -> DataFrame:
    """Enrich in one batch, with a new lookup wherever the cached verdict fails ``hit_rule``.

    The rule is a SQL predicate on the activity's fields and the cached ``suspect`` flag. A rejected
    verdict is not used as a fallback if the lookup fails. ``cached`` indicates whether the domain
    had a cached verdict, and ``cache_hit`` whether the rule also accepted it.
    """
    folder = resolve_job_folder(spark, output_dir)
    routing_config = routing.Routing(hit_rule=hit_rule)
    settings = Settings.for_archive(
        Archive(spark, data_dir), folder, routing=routing_config
    )
    ledger = run_backlog(spark, settings)
    answers = spark.read.parquet(f"{settings.state_dir}/answers")
    joined = lookup_join(
        ledger, answers.selectExpr("domain", "cached IS NOT NULL cached"), "domain"
    )
    return joined.select(*POSITION_COLUMNS, "route", "suspect", "cached", "cache_hit")


def _enrich_and_read_route(
    spark: SparkSession, data_dir: str, output_dir: str | None, route: str
) -> DataFrame:
    settings = Settings.for_archive(
        Archive(spark, data_dir), resolve_job_folder(spark, output_dir)
    )
    run_backlog(spark, settings)
    return settings.topics.outputs[route].read(spark)


def enriched_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich in one batch and return the dest topic: cache hits and resolved misses."""
    return _enrich_and_read_route(spark, data_dir, output_dir, routing.DEST)


def retry_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich in one batch and return the retry topic: unenriched activities keyed by their id."""
    return _enrich_and_read_route(spark, data_dir, output_dir, routing.RETRY)


def dlq_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich in one batch and return the DLQ: unenriched activities with their original key."""
    return _enrich_and_read_route(spark, data_dir, output_dir, routing.DLQ)
