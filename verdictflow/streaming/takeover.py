"""Take over existing topics by appending to them with a streaming job and then a retry job."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.operators import codec
from verdictflow.plans.recovery import run_redelivery
from verdictflow.runtime.actions import run_concurrently
from verdictflow.runtime.folders import resolve_job_folder
from verdictflow.settings import Settings, Topics
from verdictflow.sources.archive import Archive
from verdictflow.sources.replay import Replay
from verdictflow.sources.service import RecordedService, latest_replies
from verdictflow.sources.topics import Topic
from verdictflow.streaming.enrichment import EnrichmentService


def deliver_to_shared_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Run the stream and then a retry job, both appending to copies of the legacy service's topics.

    The retry job has its own state. It consumes the whole retry topic, including legacy messages,
    and uses the verdicts written back by the stream and the service's latest replies. Messages that
    fail again go to ``retry_next``. Returns the count of valid ``messages`` read back from each of
    the five topics, grouped by key, domain and suspect flag.
    """
    archive = Archive(spark, data_dir)
    folder = resolve_job_folder(spark, output_dir)
    legacy_tables = {
        "dest": "enriched_messages",
        "retry": "retry_messages",
        "lookup": "verdict_messages",
    }
    replay, *_ = run_concurrently(
        spark,
        partial(
            Replay, archive.table("activity_messages"), f"{folder}/source", batches
        ),
        *(
            partial(
                Topic(f"{folder}/{role}").publish,
                archive.table(table),
                "writer=old/batch=0",
            )
            for role, table in legacy_tables.items()
        ),
    )
    lookup = Topic(f"{folder}/lookup")
    replies = archive.table("service_replies")
    topics = replace(Topics.writing_to(folder, replay.topic, lookup), writeback=lookup)
    stream_settings = Settings(
        topics, f"{folder}/stream_state", RecordedService(replies)
    )
    EnrichmentService(spark, stream_settings).job().play(replay)

    retry_settings = Settings(
        replace(topics, source=topics.retry, retry=Topic(f"{folder}/retry_next")),
        f"{folder}/retry_state",
        RecordedService(latest_replies(replies, archive.table("reply_changes"))),
    )
    run_redelivery(spark, retry_settings)
    return _count_topic_messages(spark, topics, retry_settings.topics.retry)


def _count_topic_messages(
    spark: SparkSession, topics: Topics, retry_next: Topic
) -> DataFrame:
    def read_activities(topic: Topic) -> DataFrame:
        decoded = codec.decode_activities(topic.read(spark), ["domain"])
        return decoded.withColumn("suspect", F.lit(None).cast("boolean"))

    decoded_by_topic = {
        "dest": codec.decode_enriched(topics.dest.read(spark), ["domain"]),
        "lookup": codec.decode_verdicts(topics.lookup.read(spark)).filter(
            "NOT deleted"
        ),
        "retry": read_activities(topics.retry),
        "retry_next": read_activities(retry_next),
        "dlq": read_activities(topics.dlq),
    }
    valid_dfs = (
        codec.select_valid(df).select(
            F.lit(name).alias("topic"), "msg_key", "domain", "suspect"
        )
        for name, df in decoded_by_topic.items()
    )
    messages = reduce(DataFrame.union, valid_dfs)
    return messages.groupBy(messages.columns).agg(F.count("*").alias("messages"))
