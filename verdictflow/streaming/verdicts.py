"""Streaming jobs that consume the verdict changelog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.log import LOG_ORDER, POSITION_COLUMNS
from verdictflow.operators import changelog, codec
from verdictflow.operators.ordered import total, with_earlier, with_previous
from verdictflow.plans.cache import verdict_table
from verdictflow.runtime.actions import persisted, run_concurrently
from verdictflow.runtime.folders import resolve_job_folder, write_once
from verdictflow.runtime.sizing import reused
from verdictflow.runtime.writers import Writer
from verdictflow.sources.archive import Archive
from verdictflow.sources.merge_table import stream_state
from verdictflow.sources.replay import Replay
from verdictflow.sources.topics import Topic
from verdictflow.streaming.job import StreamJob

FLIP_SCHEMA = (
    "src_partition int, src_offset bigint, domain string, suspect boolean, record_ms bigint,"
    " previous_ms bigint, flip_no bigint"
)
_LAST_VERDICT_SCHEMA = (
    "domain string, batch_no bigint, src_offset bigint, src_partition int, record_ms bigint,"
    " suspect boolean, flips bigint"
)


class CacheUpdater:
    """Keeps the stored cache table up to date from raw changelog messages."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = verdict_table(spark, f"{folder}/cache")

    def job(self, messages: DataFrame) -> StreamJob:
        """Build a job that upserts verdicts, applies deletes and quarantines invalid messages."""
        return StreamJob(codec.decode_verdicts(messages), self._handle, self._folder)

    def entries(self) -> DataFrame:
        """Return the cached domains as of the latest batch."""
        return changelog.entries(
            self._table.read(), "fetched_text", "record_ms", "src_offset"
        )

    def _handle(self, decoded: DataFrame, batch_no: int) -> None:
        quarantine_path = f"{self._folder}/quarantine/batch={batch_no}"
        with persisted(decoded):
            run_concurrently(
                decoded.sparkSession,
                partial(self._table.upsert, codec.select_valid(decoded), batch_no),
                partial(write_once, codec.select_quarantined(decoded), quarantine_path),
            )


def verdict_cache_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream the changelog into an empty cache table, restarting once, and return its entries."""
    folder = resolve_job_folder(spark, output_dir)
    replay = Replay(
        Archive(spark, data_dir).table("verdict_messages"), f"{folder}/source", batches
    )
    updater = CacheUpdater(spark, folder)
    job = updater.job(replay.topic.read_stream(spark))
    job.play(replay, batches=1)
    job.play(replay)
    return updater.entries()


def _last_verdicts(verdicts: DataFrame) -> DataFrame:
    state = F.struct("batch_no", *LOG_ORDER, "record_ms", "suspect", "flips")
    return (
        verdicts.groupBy("domain")
        .agg(F.max(state).alias("last"))
        .select("domain", "last.*")
    )


class FlipDetector:
    """Emits an event whenever a domain's verdict differs from its previous one.

    Deletes are ignored, so a flip is detected even if the previous verdict has expired.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._writer = Writer.claim(spark, folder, "flips")
        self._memory = stream_state(
            spark,
            f"{folder}/last_verdicts",
            _LAST_VERDICT_SCHEMA,
            _last_verdicts,
            bucket_by="domain",
        )
        self.flips = Topic(f"{folder}/flips", schema=FLIP_SCHEMA).create(spark)

    def job(self, messages: DataFrame) -> StreamJob:
        """Build a job that appends each flip to :attr:`flips` exactly once."""
        verdicts = changelog.changes(changelog.parse_changelog(messages)).filter(
            "suspect IS NOT NULL"
        )
        return StreamJob(verdicts, self._handle, self._folder)

    def _handle(self, verdicts: DataFrame, batch_no: int) -> None:
        # Sort each domain's stored state (last verdict and flip count) before its new verdicts.
        order_columns = ["batch_no", *LOG_ORDER]
        with persisted(verdicts):
            previous_state = self._memory.read(
                batch_no, covering=verdicts.select("domain")
            )
            combined = previous_state.unionByName(
                verdicts.selectExpr("*", f"{batch_no}L AS batch_no", "0L AS flips")
            )
            compared = with_previous(
                combined, ["domain"], order_columns, "record_ms", "suspect"
            )
            compared = compared.selectExpr(
                "* EXCEPT (previous, flips)",
                "previous.record_ms AS previous_ms",
                "flips + if(suspect <> previous.suspect, 1, 0) AS step",
            )
            running_counts = reused(
                with_earlier(compared, ["domain"], order_columns, flips=total("step"))
                .filter(f"batch_no = {batch_no}")
                .withColumn("flips", F.expr("flips + step"))
            )
            flips = running_counts.filter("step = 1").selectExpr(
                *POSITION_COLUMNS,
                "domain",
                "suspect",
                "record_ms",
                "previous_ms",
                "flips AS flip_no",
            )
            run_concurrently(
                verdicts.sparkSession,
                partial(self.flips.publish, flips, self._writer.batch(batch_no)),
                partial(
                    self._memory.upsert,
                    running_counts.drop("previous_ms", "step"),
                    batch_no,
                ),
            )


def verdict_flips_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream the changelog and return each domain's transitions between clean and suspect."""
    folder = resolve_job_folder(spark, output_dir)
    replay = Replay(
        Archive(spark, data_dir).table("verdict_messages"), f"{folder}/source", batches
    )
    detector = FlipDetector(spark, folder)
    detector.job(replay.topic.read_stream(spark)).play(replay)
    return detector.flips.read(spark)
