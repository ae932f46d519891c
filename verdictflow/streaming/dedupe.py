"""Deduplicate the raw activity stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow import schemas
from verdictflow.functions.log import LOG_ORDER, POSITION_COLUMNS
from verdictflow.operators import codec
from verdictflow.runtime.actions import run_concurrently
from verdictflow.runtime.folders import resolve_job_folder, materialize
from verdictflow.runtime.sizing import reused
from verdictflow.runtime.writers import Writer
from verdictflow.sources.archive import Archive
from verdictflow.sources.replay import Replay
from verdictflow.sources.topics import Topic
from verdictflow.streaming.job import StreamJob, union_streams, part


def deduplicate_messages(
    messages: DataFrame, output: Topic, quarantine: Topic, state_dir: str
) -> StreamJob:
    """Forward the first message per activity ID, and all valid messages without an ID, unchanged.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all copies to
    one task. Instead, a streaming aggregate tracks each ID's first position in the state store, and
    only the message at that position is kept. IDs never expire; messages without one add no state.
    """
    writer = Writer.claim(messages.sparkSession, state_dir, "dedupe")
    # Order by batch time first so a lagging partition cannot cause an ID to be emitted twice.
    first_positions = (
        codec.decode_activities(messages, ["activity_id"])
        .filter("activity_id IS NOT NULL")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("activity_id")
        .agg(F.min(F.struct("batch_time", *LOG_ORDER)).alias("claim"))
        .select("claim.*")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Most messages are first occurrences, so only the others are parsed again. Anti-joining
        # against the few excluded rows avoids shuffling the rest.
        incoming = part(batch_df, "messages")
        join_keys = list(POSITION_COLUMNS)
        unmatched = reused(
            incoming.select(join_keys).join(
                part(batch_df, "firsts"), join_keys, "left_anti"
            )
        )
        decoded = codec.decode_activities(
            incoming.join(unmatched, join_keys), ["activity_id"]
        )
        excluded = materialize(
            decoded.filter("activity_id IS NOT NULL OR reason IS NOT NULL")
        )
        deduplicated = incoming.join(excluded, join_keys, "left_anti").select(
            incoming.columns
        )
        run_concurrently(
            batch_df.sparkSession,
            partial(output.publish, deduplicated, writer.batch(batch_id)),
            partial(
                quarantine.publish,
                codec.select_quarantined(excluded),
                writer.batch(batch_id),
            ),
        )

    return StreamJob(
        union_streams(messages=messages, firsts=first_positions),
        process_batch,
        state_dir,
        "update",
    )


def dedupe_activities_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Deduplicate the activity topic, restarting once mid-stream, and return the result."""
    job_dir = resolve_job_folder(spark, output_dir)
    messages = Archive(spark, data_dir).table("activity_messages")
    replay = Replay(messages, f"{job_dir}/source", batches)
    output = Topic(f"{job_dir}/kept").create(spark)
    quarantine = Topic(
        f"{job_dir}/quarantine", schema=schemas.QUARANTINED_MESSAGE_SCHEMA
    )
    job = deduplicate_messages(
        replay.topic.read_stream(spark), output, quarantine, job_dir
    )
    job.play(replay, batches=1)
    job.play(replay)
    fields = ["activity_id", "user_id", "domain"]
    return codec.decode_activities(output.read(spark), fields).select(
        *POSITION_COLUMNS, "record_ms", *fields
    )
