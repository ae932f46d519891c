"""Dry runs of each enrichment stage on the pending activities, without publishing any output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.log import POSITION_COLUMNS
from verdictflow.functions.replies import Rules, outcome, parse_reply_verdict
from verdictflow.operators import changelog, lookup, routing
from verdictflow.operators.joins import lookup_join
from verdictflow.runtime.sizing import spread
from verdictflow.sources.archive import Archive
from verdictflow.sources.service import RecordedService


def _load_validated_messages(archive: Archive) -> DataFrame:
    return routing.validate_messages(spread(archive.table("activity_messages")))


def _load_enrichable_activities(archive: Archive) -> DataFrame:
    activities = _load_validated_messages(archive).filter("lookup_key IS NOT NULL")
    return activities.selectExpr(*POSITION_COLUMNS, "lookup_key AS domain")


def _load_cache(archive: Archive) -> DataFrame:
    return changelog.build_cache(archive.table("verdict_messages"))


def _load_recorded_service(archive: Archive) -> RecordedService:
    return RecordedService(archive.table("service_replies"))


def route_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as a reject (with its reason), a dead letter, or enrichable."""
    return _load_validated_messages(Archive(spark, data_dir)).selectExpr(
        *POSITION_COLUMNS,
        f"""CASE WHEN reason IS NOT NULL THEN '{routing.REJECT}'
                 WHEN lookup_key IS NULL THEN '{routing.DLQ}'
                 ELSE 'enrich'
            END AS route""",
        "reason",
    )


def rekey_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group enrichable messages by exact domain, returning their count and latest event time."""
    lookup_keys = lookup.aggregate_lookup_keys(
        _load_validated_messages(Archive(spark, data_dir))
    )
    return lookup_keys.selectExpr("domain", "messages", "stamp_ms AS last_event_ms")


def split_hit_miss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each enrichable message as a cache hit, with its verdict, or a cache miss."""
    archive = Archive(spark, data_dir)
    return lookup_join(
        _load_enrichable_activities(archive), _load_cache(archive), "domain"
    ).selectExpr(
        *POSITION_COLUMNS,
        "domain",
        "if(suspect IS NULL, 'miss', 'hit') AS result",
        "suspect",
    )


def split_ok_ko(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each uncached domain ``OK`` if its lookup succeeds, or ``KO`` if it needs a retry."""
    archive = Archive(spark, data_dir)
    misses = (
        lookup.BatchCache()
        .demand(_load_validated_messages(archive), _load_cache(archive))
        .filter("missed")
    )
    return lookup.fetch_verdicts(misses, _load_recorded_service(archive)).selectExpr(
        "domain",
        "messages",
        "status",
        "if(fetched IS NULL, 'KO', 'OK') AS lookup_state",
        "fetched AS suspect",
    )


def enrichment_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counters that a single batch would produce under each rule set."""
    archive = Archive(spark, data_dir)
    message_counts = (
        _load_validated_messages(archive)
        .groupBy(
            F.expr("reason IS NOT NULL AS rejected"), F.expr("lookup_key AS domain")
        )
        .count()
        .join(_load_cache(archive), "domain", "left")
        .withColumn("missed", F.expr("domain IS NOT NULL AND suspect IS NULL"))
    )
    failed_by_rule_set = F.create_map(
        *(
            item
            for rules in Rules
            for item in (F.lit(rules.value), parse_reply_verdict(rules).isNull())
        )
    )

    def sum_counts_if(condition: str, alias: str) -> Column:
        return F.expr(f"sum(if({condition}, count, 0)) AS {alias}")

    # The extra row keeps both rule sets in the report when the topic is empty.
    return (
        _load_recorded_service(archive)
        .ask(message_counts, only="missed")
        .unionByName(spark.sql("SELECT 0L AS count"), allowMissingColumns=True)
        .select("*", F.explode(failed_by_rule_set).alias("rule_set", "failed"))
        .groupBy("rule_set")
        .agg(
            sum_counts_if("true", "messages"),
            sum_counts_if("rejected", "rejects"),
            sum_counts_if("NOT rejected AND domain IS NULL", "dead_letters"),
            sum_counts_if("missed", "cache_misses"),
            sum_counts_if("missed AND failed", "retries"),
        )
        .withColumn("processed", F.expr("messages - rejects - dead_letters - retries"))
    )


def migration_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncached domains on which the legacy and corrected rules disagree, and why.

    ``cached_error`` is a failed call that the legacy rules cache as a verdict, and ``false_alarm``
    a clean reply that they misparse. ``lost_verdict`` means both find the domain suspect, but the
    legacy rules publish its messages as clean.
    """
    archive = Archive(spark, data_dir)
    misses = (
        lookup.BatchCache()
        .demand(_load_validated_messages(archive), _load_cache(archive))
        .filter("missed")
    )
    difference = """
        CASE corrected_outcome WHEN 'failed' THEN 'cached_error'
                               WHEN 'clean' THEN 'false_alarm'
                               ELSE 'lost_verdict'
        END AS difference"""
    return (
        _load_recorded_service(archive)
        .ask(misses)
        .withColumns(
            {f"{rules}_outcome": outcome(parse_reply_verdict(rules)) for rules in Rules}
        )
        .filter("as_is_outcome <> corrected_outcome OR corrected_outcome = 'suspect'")
        .select("domain", "messages", "status", "as_is_outcome", "corrected_outcome")
        .selectExpr("*", difference)
    )
