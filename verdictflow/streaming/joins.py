"""Join the activity stream with the typed verdict changelog stream.

Spark's built-in stream-stream join pairs all rows for a key within the time bounds in a single
task. These jobs need only one match per activity, so they persist both sides in state tables and
run an as-of join in each micro-batch.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictflow import schemas
from verdictflow.functions.instants import DAY_MS, HOUR_MS, floor_to
from verdictflow.functions.log import LOG_ORDER, POSITION_COLUMNS
from verdictflow.functions.text import has_text
from verdictflow.operators import changelog
from verdictflow.operators.ordered import asof_join
from verdictflow.operators.visits import dated_visits
from verdictflow.runtime.actions import run_concurrently
from verdictflow.runtime.folders import resolve_job_folder
from verdictflow.runtime.sizing import fits_one_task, reused
from verdictflow.runtime.writers import Writer
from verdictflow.sources.archive import Archive
from verdictflow.sources.merge_table import by_day, empty_table, keep_all, stream_state
from verdictflow.sources.replay import Replay
from verdictflow.sources.topics import Topic
from verdictflow.streaming.job import StreamJob, union_streams, part

ARRIVAL = "src_partition int, src_offset bigint, domain string, record_ms bigint"
ENRICHED_ARRIVAL_SCHEMA = f"{ARRIVAL}, suspect boolean, lookup_complete boolean"
LATE_ALERT_SCHEMA = (
    "src_partition int, src_offset bigint, user_id string, domain string, event_ms bigint,"
    " verdict_ms bigint"
)
_CHANGE_SCHEMA = f"{schemas.ENVELOPE_SCHEMA}, suspect boolean, deleted boolean"
_TIME_BUCKET_SCHEMA = (
    "src_offset bigint, src_partition int, domain string, at_ms bigint, cell_ms bigint"
)
_PROGRESS_SCHEMA = f"{schemas.PROGRESS_MARK_SCHEMA}, consumed bigint"
_MIN_TIMESTAMP_MS = -(2**63)
# A longer date range would read most buckets anyway.
_MAX_SELECTED_DAYS = 366


def _arrived_before(cutoff_ms: int) -> Column:
    return (
        F.lit(True)
        if cutoff_ms == schemas.MAX_TIMESTAMP_MS
        else F.col("record_ms") < cutoff_ms
    )


def _merge_progress(rows: DataFrame) -> DataFrame:
    """Keep each partition's progress marks beyond the ``consumed`` offset and the highest reached.

    The reached mark gets offset -1, like a mark that does not wait on any message being consumed.
    """
    consumed_offset = F.coalesce(
        F.max("consumed").over(Window.partitionBy("src_partition")), F.lit(-1)
    )
    return (
        rows.withColumn("consumed", consumed_offset)
        .withColumn("src_offset", F.expr("if(src_offset > consumed, src_offset, -1)"))
        .groupBy(*LOG_ORDER)
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("complete_before_ms", "consumed")
            )
        )
    )


class TemporalCacheJoin:
    """Enriches each activity with the verdict as of its arrival time (``record_ms``).

    Output rows are final, so an activity is buffered until the changelog is complete up to its
    arrival. Timestamps cannot establish this, since any row may be late or future-dated. Instead,
    the changelog source emits progress marks (``schemas.PROGRESS_MARK_SCHEMA``), initially for all
    partitions. A mark takes effect once the changelog has been consumed up to its offset, so either
    stream may lag.

    Pending activities are bucketed by day. Each batch appends its own and reads only the days over
    which it advances the watermark, the time before which all activities have been emitted.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self._spark = spark
        self._folder = job_dir
        self._writer = Writer.claim(spark, job_dir, "join")
        self._log = stream_state(
            spark, f"{job_dir}/changelog", _CHANGE_SCHEMA, keep_all, bucket_by="msg_key"
        )
        self._marks = stream_state(
            spark,
            f"{job_dir}/marks",
            _PROGRESS_SCHEMA,
            _merge_progress,
            snapshot_every=1,
        )
        self._frontier = stream_state(
            spark, f"{job_dir}/frontier", "before_ms bigint", keep_all
        )
        self._waiting = stream_state(
            spark,
            f"{job_dir}/waiting",
            f"{ARRIVAL}, day_ms bigint",
            keep_all,
            bucket_by="day_ms",
        )
        self.enriched = Topic(
            f"{job_dir}/enriched", schema=ENRICHED_ARRIVAL_SCHEMA
        ).create(spark)

    def job(
        self, activities: DataFrame, verdicts: DataFrame, marks: DataFrame
    ) -> StreamJob:
        """Build a job that appends each activity with a domain to :attr:`enriched` exactly once."""
        rows = union_streams(
            arrivals=activities.select(*POSITION_COLUMNS, "domain", "record_ms"),
            changes=verdicts.select(*schemas.ENVELOPE_COLUMNS, "suspect", "deleted"),
            marks=marks.select(*LOG_ORDER, "complete_before_ms"),
        )
        return StreamJob(rows, self._handle, self._folder)

    def _consume_changelog(self, rows: DataFrame, batch_id: int) -> int:
        """Upsert a batch's changes and marks; return the time before which the log is complete."""
        changes_by_partition = self._log.upsert(
            part(rows, "changes"), batch_id
        ).groupBy("src_partition")
        consumed_offsets = changes_by_partition.agg(
            F.max("src_offset").alias("consumed")
        )
        updates = part(rows, "marks").unionByName(
            consumed_offsets, allowMissingColumns=True
        )
        watermark_agg = F.expr(
            "max(complete_before_ms) FILTER (WHERE src_offset = -1) AS ms"
        )
        watermarks = (
            self._marks.upsert(updates, batch_id)
            .groupBy("src_partition")
            .agg(watermark_agg)
        )
        min_watermark_ms = watermarks.selectExpr(
            "if(count(ms) = count(*), min(ms), NULL)"
        ).first()[0]
        return _MIN_TIMESTAMP_MS if min_watermark_ms is None else min_watermark_ms

    def _released_before_ms(self, batch_id: int) -> int:
        watermark_row = self._frontier.read(batch_id).first()
        return watermark_row.before_ms if watermark_row else _MIN_TIMESTAMP_MS

    def _waiting_between(self, start_ms: int, end_ms: int, batch_id: int) -> DataFrame:
        if start_ms == end_ms:
            return empty_table(self._spark, ARRIVAL)
        days = None
        if end_ms - start_ms <= _MAX_SELECTED_DAYS * DAY_MS:
            days = self._spark.range(start_ms - start_ms % DAY_MS, end_ms, DAY_MS).toDF(
                "day_ms"
            )
        pending = self._waiting.read(batch_id, covering=days).drop("day_ms")
        return pending.filter(~_arrived_before(start_ms) & _arrived_before(end_ms))

    def _handle(self, rows: DataFrame, batch_id: int) -> None:
        prior_watermark_ms, complete_before_ms, arrivals = run_concurrently(
            rows.sparkSession,
            partial(self._released_before_ms, batch_id),
            partial(self._consume_changelog, rows, batch_id),
            partial(reused, part(rows, "arrivals").filter(has_text("domain"))),
        )
        watermark_ms = max(prior_watermark_ms, complete_before_ms)
        watermark_df = self._spark.sql(
            "SELECT CAST(? AS bigint) AS before_ms", [watermark_ms]
        )
        is_ready = _arrived_before(watermark_ms)
        pending = arrivals.filter(~is_ready).withColumn(
            "day_ms", floor_to("record_ms", DAY_MS)
        )
        ready = arrivals.filter(is_ready).unionByName(
            self._waiting_between(prior_watermark_ms, watermark_ms, batch_id)
        )

        lookup_keys = ready.selectExpr("domain AS msg_key")
        use_full_scan = self._log.is_better_read_whole(lookup_keys, batch_id + 1)
        changes = self._log.read(
            batch_id + 1, covering=None if use_full_scan else lookup_keys
        )
        history = changelog.versions(changes, stored=use_full_scan).drop("record_ms")
        joined = changelog.with_verdict_as_of(ready, history, "record_ms", stored=True)
        enriched = joined.selectExpr(
            *ready.columns,
            "in_force.suspect <=> true AS suspect",
            "in_force IS NOT NULL AS lookup_complete",
        )
        run_concurrently(
            rows.sparkSession,
            partial(self.enriched.publish, enriched, self._writer.batch(batch_id)),
            partial(self._waiting.upsert, pending, batch_id, retain=~is_ready),
            partial(self._frontier.replace, watermark_df, batch_id),
        )


def _earliest_reports(alerts: DataFrame) -> DataFrame:
    by_activity = alerts.groupBy(*POSITION_COLUMNS, "user_id", "domain", "event_ms")
    return by_activity.agg(F.min("verdict_ms").alias("verdict_ms"))


class LateVerdictAlerts:
    """Alerts on activities whose domain is reported suspect within ``within_ms`` afterwards.

    Either side may arrive first or late. Both are stored by domain and time bucket (``cell_ms``),
    and each batch reads only the buckets that its own rows could match.
    """

    def __init__(self, spark: SparkSession, job_dir: str, within_ms: int = HOUR_MS):
        self._folder = job_dir
        self._within_ms = within_ms
        create_bucketed_state = partial(
            stream_state, spark, merge=keep_all, bucket_by=by_day("cell_ms")
        )
        self._visits = create_bucketed_state(
            f"{job_dir}/visits", f"{_TIME_BUCKET_SCHEMA}, user_id string"
        )
        self._reports = create_bucketed_state(f"{job_dir}/reports", _TIME_BUCKET_SCHEMA)
        self.alerts = stream_state(
            spark, f"{job_dir}/alerts", LATE_ALERT_SCHEMA, _earliest_reports
        )

    def job(self, activities: DataFrame, verdicts: DataFrame) -> StreamJob:
        """Build a job that upserts each matching activity's earliest report into :attr:`alerts`."""

        def with_time_bucket(
            rows: DataFrame, time_col: str, *columns: str
        ) -> DataFrame:
            at_ms = F.col(time_col).alias("at_ms")
            bucket_ms = floor_to(time_col, self._within_ms).alias("cell_ms")
            return rows.select(*LOG_ORDER, "domain", at_ms, bucket_ms, *columns)

        rows = union_streams(
            visits=with_time_bucket(
                dated_visits(activities, "user_id"), "date_ms", "user_id"
            ),
            reports=with_time_bucket(
                changelog.changes(verdicts).filter("suspect"), "record_ms"
            ),
        )
        return StreamJob(rows, self._handle, self._folder)

    def _handle(self, rows: DataFrame, batch_id: int) -> None:
        new_visits, new_reports = run_concurrently(
            rows.sparkSession,
            partial(self._visits.upsert, part(rows, "visits"), batch_id),
            partial(self._reports.upsert, part(rows, "reports"), batch_id),
        )

        def get_candidate_buckets(df: DataFrame, step_ms: int) -> DataFrame:
            buckets_expr = f"explode(array(cell_ms, cell_ms + {step_ms})) AS cell_ms"
            return df.selectExpr("domain", buckets_expr)

        # Read the new reports and any that could match a new visit. Few visits fall near them.
        new_report_buckets = new_reports.select("domain", "cell_ms")
        buckets = get_candidate_buckets(new_visits, self._within_ms).unionByName(
            new_report_buckets
        )
        if not fits_one_task(buckets):
            # Keyed by domain, a large batch would have about twice as many bucket keys as visits.
            buckets = buckets.drop("domain")
        reports = reused(self._reports.read(batch_id + 1, covering=buckets))
        visits = self._visits.read(
            batch_id + 1, covering=get_candidate_buckets(reports, -self._within_ms)
        )
        self.alerts.upsert(self._matches(visits, reports), batch_id)

    def _matches(self, visits: DataFrame, reports: DataFrame) -> DataFrame:
        # Negate the timestamps so the backward as-of join finds the first report after each visit.
        joined = asof_join(
            visits.selectExpr("*", "-(at_ms + 1) AS countdown"),
            reports.selectExpr(*LOG_ORDER, "domain", "-at_ms AS countdown"),
            "domain",
            "countdown",
            "report",
        )
        return joined.selectExpr(
            *POSITION_COLUMNS,
            "user_id",
            "domain",
            "at_ms AS event_ms",
            "-report.countdown AS verdict_ms",
        ).filter(f"verdict_ms - event_ms <= {self._within_ms}")


def _replay_history(
    archive: Archive, job_dir: str, batches: int | None, *fields: str
) -> list[Replay]:
    """Create activity and verdict replays, pruning activities to the ``fields`` the job reads."""
    activities, verdicts = archive.history()
    projected = activities.select(*POSITION_COLUMNS, "record_ms", *fields)
    return run_concurrently(
        archive.spark,
        partial(Replay, projected, f"{job_dir}/source", batches),
        partial(
            Replay,
            verdicts.drop("domain", "fetched_text"),
            f"{job_dir}/lookup",
            batches,
        ),
    )


def enrich_changing_cache_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream both histories and enrich each activity with the verdict as of its arrival time."""
    archive = Archive(spark, data_dir)
    job_dir = resolve_job_folder(spark, output_dir)
    activities, verdicts = _replay_history(archive, job_dir, batches, "domain")
    replays = (activities, verdicts, verdicts.progress_marks(f"{job_dir}/lookup_marks"))
    temporal_join = TemporalCacheJoin(spark, job_dir)
    temporal_join.job(*(replay.topic.read_stream(spark) for replay in replays)).play(
        *replays
    )
    return temporal_join.enriched.read(spark)


def late_verdict_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
    within_ms: int = HOUR_MS,
) -> DataFrame:
    """Stream both histories and return activities whose domain was reported suspect soon after."""
    job_dir = resolve_job_folder(spark, output_dir)
    fields = ("user_id", "domain", "date_text")
    activities, verdicts = _replay_history(
        Archive(spark, data_dir), job_dir, batches, *fields
    )
    monitor = LateVerdictAlerts(spark, job_dir, within_ms)
    job = monitor.job(
        activities.topic.read_stream(spark), verdicts.topic.read_stream(spark)
    )
    job.play(activities, verdicts)
    return monitor.alerts.read()
