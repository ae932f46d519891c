"""Streaming traffic monitors for throughput, bursts, new domains and hot domains."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.instants import MINUTE_MS, SECOND_MS, floor_to
from verdictflow.functions.text import has_text
from verdictflow.operators import changelog, codec
from verdictflow.operators.joins import lookup_join
from verdictflow.operators.visits import dated_visits, user_visits
from verdictflow.runtime.folders import resolve_job_folder, write_once
from verdictflow.runtime.sizing import reused
from verdictflow.sources.archive import Archive
from verdictflow.sources.merge_table import SEED_VERSION, by_day, keep_all, stream_state
from verdictflow.sources.replay import Replay
from verdictflow.streaming.job import StreamJob

WINDOW_COUNTS_SCHEMA = "window_ms bigint, messages bigint, suspect_messages bigint"
BURST_SCHEMA = "user_id string, window_ms bigint, domains bigint, activities bigint, first_ms bigint"
SIGHTING_SCHEMA = (
    "domain string, activities bigint, first_ms bigint, last_ms bigint, first_user string,"
    " is_new boolean"
)
HOT_DOMAIN_SCHEMA = "domain string, estimated_messages bigint, total_messages bigint"
_WINDOW_VISITS_SCHEMA = "user_id string, window_ms bigint, domain string, activities bigint, first_ms bigint"
_VISIT_FIELDS = ("user_id", "domain", "date_text")


def _create_replay(
    spark: SparkSession, data_dir: str, table: str, job_dir: str, batches: int | None
):
    return Replay(Archive(spark, data_dir).table(table), f"{job_dir}/source", batches)


def _latest_counts(windows: DataFrame) -> DataFrame:
    """Return the latest counts per window. Counts never decrease, so the maximum is the latest."""
    max_counts = (F.max(name).alias(name) for name in ("messages", "suspect_messages"))
    return windows.groupBy("window_ms").agg(*max_counts)


class ThroughputMonitor:
    """Counts enriched and suspect messages in sliding windows over their record timestamps.

    ``max_lateness_ms`` sets a watermark so Spark can evict old windows; later rows may be dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        window_ms: int = 5 * MINUTE_MS,
        slide_ms: int = MINUTE_MS,
        max_lateness_ms: int | None = None,
    ):
        self._folder = job_dir
        self._window_ms = window_ms
        self._slide_ms = slide_ms
        self._max_lateness_ms = max_lateness_ms
        self._windows = stream_state(
            spark, f"{job_dir}/windows", WINDOW_COUNTS_SCHEMA, _latest_counts
        )

    def job(self, messages: DataFrame) -> StreamJob:
        """Build a job that upserts the windows updated by each batch."""
        events = codec.select_valid(
            codec.decode_enriched(messages, fields=[])
        ).selectExpr("timestamp_millis(record_ms) AS time", "suspect")
        if self._max_lateness_ms is not None:
            events = events.withWatermark(
                "time", f"{self._max_lateness_ms} milliseconds"
            )
        duration = f"{self._window_ms} milliseconds"
        slide = f"{self._slide_ms} milliseconds"
        window = F.window("time", duration, slide)
        counts = (
            events.groupBy(window)
            .agg(
                F.expr("count(*) AS messages"),
                F.expr("count_if(suspect) AS suspect_messages"),
            )
            .selectExpr(
                "unix_millis(window.start) AS window_ms", "messages", "suspect_messages"
            )
        )
        return StreamJob(counts, self._windows.upsert, self._folder, "update")

    def rates(self) -> DataFrame:
        """Return each non-empty window with its rate in messages per second."""
        window_seconds = self._window_ms / SECOND_MS
        return self._windows.read().withColumn(
            "per_second", F.col("messages") / window_seconds
        )


def enriched_throughput_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream the enriched topic and return throughput in 5-minute windows with a 1-minute slide."""
    job_dir = resolve_job_folder(spark, output_dir)
    replay = _create_replay(spark, data_dir, "enriched_messages", job_dir, batches)
    monitor = ThroughputMonitor(spark, job_dir)
    monitor.job(replay.topic.read_stream(spark)).play(replay)
    return monitor.rates()


def _merge_window_visits(contacts: DataFrame) -> DataFrame:
    return contacts.groupBy("user_id", "window_ms", "domain").agg(
        F.sum("activities").alias("activities"), F.min("first_ms").alias("first_ms")
    )


def _latest_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("user_id", "window_ms").agg(
        F.max("domains").alias("domains"),
        F.max("activities").alias("activities"),
        F.min("first_ms").alias("first_ms"),
    )


class BurstAlerts:
    """Alerts when a user visits at least ``min_domains`` suspect domains in one tumbling window.

    State is stored as one row per user, window and domain, because a set of domains per user would
    grow without bound for a shared account.
    """

    def __init__(
        self,
        suspect_domains: DataFrame,
        job_dir: str,
        window_ms: int = 10 * MINUTE_MS,
        min_domains: int = 2,
    ):
        spark = suspect_domains.sparkSession
        self._folder = job_dir
        self._window_ms = window_ms
        self._min_domains = min_domains
        self._suspects = write_once(
            suspect_domains.select("domain"), f"{job_dir}/suspects"
        )
        self._contacts = stream_state(
            spark,
            f"{job_dir}/contacts",
            _WINDOW_VISITS_SCHEMA,
            _merge_window_visits,
            bucket_by=by_day("window_ms"),
        )
        self.alerts = stream_state(
            spark, f"{job_dir}/alerts", BURST_SCHEMA, _latest_alerts
        )

    def job(self, messages: DataFrame) -> StreamJob:
        """Build a job that upserts :attr:`alerts` by user and window, including late activities."""
        visits = user_visits(codec.decode_activities(messages, _VISIT_FIELDS))
        return StreamJob(visits, self._handle, self._folder)

    def _handle(self, visits: DataFrame, batch_id: int) -> None:
        suspect_visits = (
            lookup_join(reused(visits), self._suspects, "domain", "left_semi")
            .withColumn("window_ms", floor_to("date_ms", self._window_ms))
            .selectExpr(
                "user_id",
                "window_ms",
                "domain",
                "1L AS activities",
                "date_ms AS first_ms",
            )
        )
        updated_keys = self._contacts.upsert(suspect_visits, batch_id).select(
            "user_id", "window_ms"
        )
        window_counts = (
            self._contacts.read(batch_id + 1, covering=updated_keys)
            .groupBy("user_id", "window_ms")
            .agg(
                F.count("*").alias("domains"),
                F.sum("activities").alias("activities"),
                F.min("first_ms").alias("first_ms"),
            )
        )
        self.alerts.upsert(
            window_counts.filter(f"domains >= {self._min_domains}"), batch_id
        )


def suspect_burst_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream activities and return users who visit multiple suspect domains in a 10-minute window."""
    job_dir = resolve_job_folder(spark, output_dir)
    replay = _create_replay(spark, data_dir, "activity_messages", job_dir, batches)
    cache = changelog.build_cache(Archive(spark, data_dir).table("verdict_messages"))
    monitor = BurstAlerts(cache.filter("suspect"), job_dir)
    monitor.job(replay.topic.read_stream(spark)).play(replay)
    return monitor.alerts.read()


def _as_sightings(activities: DataFrame, is_new: bool) -> DataFrame:
    return dated_visits(activities, "user_id").selectExpr(
        "domain",
        "1L AS activities",
        "date_ms AS first_ms",
        "date_ms AS last_ms",
        "user_id AS first_user",
        f"{is_new} AS is_new",
    )


def _merge_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("domain").agg(
        F.expr("sum(activities) AS activities"),
        F.expr("min(first_ms) AS first_ms"),
        F.expr("max(last_ms) AS last_ms"),
        F.expr(
            "min(struct(first_ms, first_user IS NULL, first_user)).first_user AS first_user"
        ),
        F.expr("bool_and(is_new) AS is_new"),
    )


class DomainRegistry:
    """Tracks every observed domain with its first-seen time, last-seen time and first visitor."""

    def __init__(self, history: DataFrame, job_dir: str):
        self._folder = job_dir
        spark = history.sparkSession
        self.table = stream_state(
            spark, f"{job_dir}/register", SIGHTING_SCHEMA, _merge_sightings
        )
        self.table.upsert(_as_sightings(history, is_new=False), SEED_VERSION)

    def job(self, messages: DataFrame) -> StreamJob:
        """Build a job that upserts each batch, flagging domains not in ``history`` as ``is_new``."""
        sightings = _as_sightings(
            codec.decode_activities(messages, _VISIT_FIELDS), is_new=True
        )
        return StreamJob(sightings, self.table.upsert, self._folder)


def domain_sightings_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Seed the domain registry from the activity history and stream the activity topic into it."""
    job_dir = resolve_job_folder(spark, output_dir)
    replay = _create_replay(spark, data_dir, "activity_messages", job_dir, batches)
    registry = DomainRegistry(
        Archive(spark, data_dir).table("activity_history"), job_dir
    )
    registry.job(replay.topic.read_stream(spark)).play(replay)
    return registry.table.read()


class HotDomainDetector:
    """Finds heavy hitters: domains that account for at least ``min_share`` of all messages.

    The only state is one frequent-items sketch, whose size depends only on ``min_share``. The
    estimation error is at most 10% of that share. There are no false negatives, and no domain below
    80% of the threshold is reported.
    """

    # The sketch's error is at most 3.5 * total messages / tracked items.
    _ITEMS_PER_HOT_DOMAIN = 35

    def __init__(self, spark: SparkSession, job_dir: str, min_share: float = 0.01):
        self._folder = job_dir
        self._share = min_share
        self.table = stream_state(spark, f"{job_dir}/hot", HOT_DOMAIN_SCHEMA, keep_all)

    def job(self, messages: DataFrame) -> StreamJob:
        """Build a job that overwrites :attr:`table` with the current hot domains after each batch."""
        max_hot_domains = math.ceil(1 / self._share)
        top_k_expr = f"approx_top_k(domain, {2 * max_hot_domains}, {self._ITEMS_PER_HOT_DOMAIN * max_hot_domains})"
        hot_domains = (
            codec.decode_activities(messages, ["domain"])
            .filter(has_text("domain"))
            .selectExpr(f"{top_k_expr} AS top", "count(*) AS total_messages")
            .selectExpr("inline(top) AS (domain, estimated_messages)", "total_messages")
            .filter(f"estimated_messages >= {0.9 * self._share}D * total_messages")
        )
        return StreamJob(hot_domains, self.table.replace, self._folder, "complete")


def approx_hot_domains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream activities and return domains with about 1% or more of traffic, for cache pinning."""
    job_dir = resolve_job_folder(spark, output_dir)
    replay = _create_replay(spark, data_dir, "activity_messages", job_dir, batches)
    detector = HotDomainDetector(spark, job_dir)
    detector.job(replay.topic.read_stream(spark)).play(replay)
    return detector.table.read()
