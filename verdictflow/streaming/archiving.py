"""Stream a live topic into the archive for batch jobs to read."""

from pyspark.sql import DataFrame, SparkSession

from verdictflow.runtime.folders import resolve_job_folder
from verdictflow.runtime.writers import Writer
from verdictflow.sources.archive import Archive
from verdictflow.sources.replay import Replay
from verdictflow.sources.topics import Topic
from verdictflow.streaming.job import StreamJob


def copy_topic(
    spark: SparkSession, source: Topic, target: Topic, state_dir: str
) -> StreamJob:
    """Build a streaming job that copies each message once from ``source`` to ``target``.

    The partition, offset, timestamp, key and raw value are preserved.
    """
    writer = Writer.claim(spark, state_dir, "copy", source.location)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target.publish(batch_df, writer.batch(batch_id))

    return StreamJob(source.read_stream(spark), process_batch, state_dir)


def _copy_and_read_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    job_dir = resolve_job_folder(spark, output_dir)
    replay = Replay(Archive(spark, data_dir).table(table), f"{job_dir}/source")
    target = Archive(spark, f"{job_dir}/archive").topic(table).create(spark)
    copy_topic(spark, replay.topic, target, f"{job_dir}/state").play(replay)
    return target.read(spark)


def activity_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the activity topic into a new archive and return the raw messages."""
    return _copy_and_read_topic(spark, data_dir, output_dir, "activity_messages")


def domain_log_source(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the verdict changelog, including deletes, into a new archive and return the copy."""
    return _copy_and_read_topic(spark, data_dir, output_dir, "verdict_messages")
