"""Reputation service lookup jobs: request building, response handling and cache write-back."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.instants import format_instant
from verdictflow.functions.replies import Rules, outcome, parse_reply_verdict
from verdictflow.functions.text import request_body
from verdictflow.operators import changelog, codec, lookup, routing
from verdictflow.runtime.folders import resolve_job_folder, store, write_once
from verdictflow.runtime.sizing import spread
from verdictflow.runtime.writers import Writer
from verdictflow.sources.archive import Archive
from verdictflow.sources.service import (
    RecordedService,
    ReputationService,
    build_simulated_service,
)
from verdictflow.sources.topics import Topic


def _find_uncached_history_domains(archive: Archive) -> DataFrame:
    cache = changelog.current_verdicts(archive.table("verdict_history"))
    return lookup.find_uncached_domains(archive.table("activity_history"), cache)


def build_request_bodies(domains: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    """Render a ``request_body`` for each combination of ``domain`` and named template."""
    pairs = (
        (F.lit(name), request_body(template, "domain"))
        for name, template in templates.items()
    )
    bodies = F.create_map(*(item for pair in pairs for item in pair)).cast(
        "map<string, string>"
    )
    return domains.select(
        "domain", F.explode(bodies).alias("template_name", "request_body")
    )


def build_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build request bodies for all uncached domains in the activity history."""
    archive = Archive(spark, data_dir)
    requests = build_request_bodies(
        _find_uncached_history_domains(archive), archive.request_templates()
    )
    return requests.select("template_name", "domain", "request_body")


def lookup_missing_domains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: ReputationService | None = None,
) -> DataFrame:
    """Look up each uncached domain in the activity history once and store the raw responses.

    ``service`` provides the caller's client, credentials and rate limit. It defaults to a simulated
    service that returns the archive's recorded responses with no rate limit.
    """
    archive = Archive(spark, data_dir)
    service = service or build_simulated_service(archive.table("service_replies"))
    responses = service.ask(_find_uncached_history_domains(archive))
    return store(responses, f"{resolve_job_folder(spark, output_dir)}/answers").select(
        "domain",
        "misses",
        "status",
        "body",
        F.isnotnull("error").alias("broke_off"),
        outcome(parse_reply_verdict()).alias("outcome"),
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged response under both the legacy and the corrected rules."""
    calls = Archive(spark, data_dir).table("lookup_calls")
    verdicts = calls.select(
        "call_id",
        "domain",
        "called_ms",
        parse_reply_verdict(Rules.AS_IS).alias("old_suspect"),
        parse_reply_verdict(Rules.CORRECTED).alias("new_suspect"),
    )
    return (
        verdicts.distinct()
        .withColumn("fetched_text", format_instant("called_ms"))
        .selectExpr(
            "call_id",
            "domain",
            "if(old_suspect IS NULL, 'KO', 'OK') AS old_state",
            "old_suspect",
            "if(new_suspect IS NULL, 'KO', 'OK') AS new_state",
            "new_suspect",
            "fetched_text",
        )
    )


def _writer(spark: SparkSession, state_dir: str) -> Writer:
    return Writer.claim(spark, state_dir, "writeback")


def write_back_unknown(
    messages: DataFrame,
    verdict_topic: Topic,
    service: ReputationService,
    state_dir: str,
    batch_name: str,
) -> DataFrame:
    """Look up activity domains missing from ``verdict_topic`` and append the results to it.

    ``batch_name`` identifies the batch within ``state_dir``, e.g. ``batch=1``. Returns one response
    per requested domain.
    """
    batch_path = _writer(messages.sparkSession, state_dir).batch(batch_name)
    cache = changelog.build_cache(verdict_topic.read(messages.sparkSession))
    policy = lookup.BatchCache()
    cache_misses = policy.demand(routing.validate_messages(messages), cache).filter(
        "missed"
    )
    responses = write_once(
        lookup.fetch_verdicts(cache_misses, service),
        f"{state_dir}/answers/{batch_name}",
    )
    verdict_topic.append(
        codec.encode_verdicts(lookup.as_changelog(policy.fills(responses))), batch_path
    )
    return responses


def verdict_writeback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append verdicts for pending activities' uncached domains to a working copy of the changelog.

    Reads back and returns the appended messages, each with the count of ``misses`` it resolves.
    """
    archive = Archive(spark, data_dir)
    job_dir = resolve_job_folder(spark, output_dir)
    working_copy = Topic(f"{job_dir}/changelog")
    working_copy.publish(archive.table("verdict_messages"), "batch=0")
    service = RecordedService(archive.table("service_replies"))
    messages = spread(archive.table("activity_messages"))
    responses = write_back_unknown(
        messages, working_copy, service, f"{job_dir}/state", "batch=1"
    )
    batch_path = _writer(spark, f"{job_dir}/state").batch(1)
    return (
        codec.decode_verdicts(working_copy.read_batch(spark, batch_path))
        .join(
            responses.selectExpr("domain AS msg_key", "messages AS misses"), "msg_key"
        )
        .select("msg_key", "suspect", "record_ms", "misses", "value")
    )
