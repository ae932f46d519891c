"""The enrichment service: activities in, enriched activities out, fetched verdicts fed back."""

import time
from collections.abc import Callable
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.log import POSITION_COLUMNS
from verdictflow.operators import changelog, counters, routing
from verdictflow.operators.codec import decode_enriched
from verdictflow.operators.expiry import Expiry
from verdictflow.plans.batch import (
    DecidedBatch,
    EnrichmentState,
    to_cache_entries,
    acquire_state_writer,
    route_batch,
    newest_entries,
)
from verdictflow.runtime.actions import run_concurrently
from verdictflow.runtime.folders import (
    list_child_names,
    resolve_job_folder,
    materialize,
)
from verdictflow.runtime.writers import Writer
from verdictflow.settings import Clock, Settings, SettingsError, Topics
from verdictflow.sources.archive import Archive
from verdictflow.sources.replay import Replay
from verdictflow.sources.service import build_simulated_service
from verdictflow.sources.topics import Topic
from verdictflow.streaming.job import StreamJob, union_streams, part


def wall_clock_ms() -> int:
    """The time of day in milliseconds since 1970."""
    return time.time_ns() // 1_000_000


class EnrichmentService:
    """Enriches the source topic as it grows.

    A Spark plan cannot hold a cycle, so the feedback runs through the stored cache: a batch appends
    what it fetched, and reads only what earlier batches appended. Partition times and counters
    travel the same way, which is why a restart needs nothing but the state folder.

    The cache starts as the current verdicts of the whole lookup topic. With ``follow_lookup`` that
    topic is streamed as well, and what it gains applies before the activities of the same batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        follow_lookup: bool = False,
        now_ms: Callable[[], int] = wall_clock_ms,
    ):
        if follow_lookup and settings.clock == Clock.ARRIVAL:
            raise SettingsError(
                "the lookup topic can be followed only by the wall clock"
            )
        self._spark = spark
        self._settings = settings
        self._follow_lookup = follow_lookup
        self._now_ms = now_ms
        self.state = EnrichmentState(spark, settings)

    def job(self) -> StreamJob:
        """The service, ready to start or to go on where it stopped."""
        topics = self._settings.topics
        writer = acquire_state_writer(self._spark, self._settings, "serve")
        started_ms = self._now_ms() if self._settings.clock == Clock.WALL else None
        self.state.seed_cache(started_ms, marked=self._follow_lookup)
        streams = {"activities": topics.source.read_stream(self._spark)}
        if self._follow_lookup:
            streams["verdicts"] = topics.lookup.read_stream(self._spark)
        rows = union_streams(**streams)
        handle = partial(self._handle, writer)
        return StreamJob(
            rows, handle, self._settings.state_dir, name=self._settings.name
        )

    def totals(self, *names: str) -> DataFrame:
        """The running counters as of the last batch, in one row."""
        return self.state.totals.read().agg(
            *counters.counter_sum_aggs(*(names or counters.COUNTERS))
        )

    def _handle(self, writer: Writer, rows: DataFrame, batch_no: int) -> None:
        state, now_ms = self.state, self._now_ms()
        # By the wall clock, an entry is out of sight from its sweep on and is dropped for good with
        # the next snapshot. By arrival time, expired entries still carry their domain's clock.
        live = F.lit(True)
        if self._settings.clock == Clock.WALL:
            live = F.expr(
                f"suspect IS NOT NULL AND coalesce(expires_ms > {now_ms}, true)"
            )

        keys = self._settings.routing
        reached = state.totals.read(before=batch_no)
        activities, announced = run_concurrently(
            rows.sparkSession,
            partial(routing.admit, part(rows, "activities"), keys, reached),
            partial(self._announced, rows, batch_no, now_ms),
        )
        domains = activities.selectExpr("lookup_key AS domain")
        whole = state.cache.is_better_read_whole(domains, batch_no)
        cache = state.cache.read(batch_no, covering=None if whole else domains)
        if announced is not None:
            cache = newest_entries(cache.unionByName(announced))

        batch = route_batch(
            activities, cache.filter(live), self._settings, writer, f"batch={batch_no}"
        )
        learned = self._learned(batch, batch_no, now_ms)
        if announced is not None:
            learned = learned.unionByName(
                announced.join(learned, "domain", "left_anti")
            )

        def tally(ledger: DataFrame) -> None:
            state.totals.upsert(counters.as_partition_totals(ledger), batch_no)

        batch.publish(partial(state.cache.upsert, learned, batch_no, live), tally=tally)

    def _entries(self, verdicts: DataFrame, batch_no: int, now_ms: int) -> DataFrame:
        expiry = self._settings.expiry
        removal = expiry.removal(F.col("record_ms"), F.lit(now_ms)) if expiry else None
        return to_cache_entries(verdicts, batch_no, removal)

    def _announced(
        self, rows: DataFrame, batch_no: int, now_ms: int
    ) -> DataFrame | None:
        """The cache entries that the lookup topic brought in this batch, if it is followed."""
        if not self._follow_lookup:
            return None
        news = self.state.after_seed(part(rows, "verdicts"))
        latest = changelog.latest_per_key(changelog.parse_changelog(news))
        return materialize(self._entries(changelog.changes(latest), batch_no, now_ms))

    def _learned(self, batch: DecidedBatch, batch_no: int, now_ms: int) -> DataFrame:
        """The cache entries that the batch's own lookups leave behind."""
        if self._settings.clock == Clock.WALL:
            return self._entries(batch.fetched, batch_no, now_ms)
        return batch.answers.selectExpr(
            "domain",
            "coalesce(fetched, cached) AS suspect",
            "if(fetched IS NULL, cached_until, filled_until) AS expires_ms",
            "clock_ms",
            f"CAST({batch_no} AS bigint) AS version",
        )


def _prepare_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    batches: int | None,
    **settings,
) -> tuple[Settings, Replay]:
    archive = Archive(spark, data_dir)
    folder = resolve_job_folder(spark, output_dir)
    replay = Replay(archive.table("activity_messages"), f"{folder}/source", batches)
    return Settings.for_archive(archive, folder, replay.topic, **settings), replay


def _run_to_end(
    spark: SparkSession, settings: Settings, replay: Replay
) -> EnrichmentService:
    service = EnrichmentService(spark, settings)
    service.job().play(replay)
    return service


def enrich_activities_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream the waiting activities through the service and say what became of each message.

    A domain fetched in one batch is a cache hit in all later ones. Nothing expires.
    """
    service = _run_to_end(spark, *_prepare_replay(spark, data_dir, output_dir, batches))
    return service.state.ledger().selectExpr(
        *POSITION_COLUMNS,
        "route",
        "out_key",
        "domain",
        "event_ms",
        "suspect",
        "batch AS batch_no",
        "cache_hit",
    )


def enrichment_counters_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Stream the waiting activities through the service and return its last published counters."""
    service = _run_to_end(spark, *_prepare_replay(spark, data_dir, output_dir, batches))
    return service.totals(
        "messages", "rejects", "dead_letters", "retries", "processed", "cache_misses"
    )


def enrich_stream_with_expiry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
    ttl_ms: int = Expiry.ttl_ms,
    sweep_ms: int = Expiry.sweep_ms,
) -> DataFrame:
    """Stream the waiting activities through a cache that is swept by arrival time.

    Verdicts age from the event time of the activity that fetched them. ``result`` tells a ``hit``
    from a ``fill``, the activity that had the verdict fetched, and otherwise names the route. The
    service is stopped after its first batch and goes on from its state folder.
    """
    cache = {"expiry": Expiry(ttl_ms, sweep_ms), "clock": Clock.ARRIVAL}
    settings, replay = _prepare_replay(spark, data_dir, output_dir, batches, **cache)
    EnrichmentService(spark, settings).job().play(replay, batches=1)
    service = _run_to_end(spark, settings, replay)
    return service.state.ledger().selectExpr(
        *POSITION_COLUMNS,
        f"if(route = '{routing.DEST}', if(cache_hit, 'hit', 'fill'), route) AS result",
        "suspect",
        "expires_ms",
    )


class PlannedCrash(Exception):
    """Ends a recovery drill's first run at the worst moment."""


def enrich_stream_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
    crash_in_batch: int = 1,
) -> DataFrame:
    """A recovery drill: crash the service between a batch's writes and its commit, and restart it.

    The result is read back from the four outputs, so a lost or doubled message shows in it.
    ``run_no`` is the run that wrote the message.
    """
    settings, replay = _prepare_replay(spark, data_dir, output_dir, batches)

    def crash(batch_no: int) -> None:
        if batch_no == crash_in_batch:
            raise PlannedCrash(f"batch {batch_no} is written but not committed")

    try:
        EnrichmentService(spark, settings).job().followed_by(crash).play(replay)
    except StreamingQueryException as failure:
        if PlannedCrash.__name__ not in str(failure):
            raise
    first_run_batches = len(list_child_names(spark, f"{settings.state_dir}/ledger"))
    _run_to_end(spark, settings, replay)
    return _read_outputs(spark, settings.topics).selectExpr(
        *POSITION_COLUMNS,
        "route",
        f"if(route = '{routing.REJECT}', NULL, record_ms) AS event_ms",
        "suspect",
        f"if(batch < {first_run_batches}, 1, 2) AS run_no",
    )


def _read_outputs(spark: SparkSession, topics: Topics) -> DataFrame:
    """The messages in the four output folders, with ``route``, ``batch`` and ``suspect``."""

    def read(route: str, topic: Topic) -> DataFrame:
        reader = spark.read.schema(f"{topic.schema}, batch bigint")
        messages = reader.parquet(topic.create(spark).location)
        if route == routing.DEST:
            messages = decode_enriched(messages, fields=[])
        return messages.withColumn("route", F.lit(route))

    outputs = [read(route, topic) for route, topic in topics.outputs.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), outputs)


def enrich_stream_live_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int | None = None,
    template_name: str | None = None,
    now_ms: int | None = None,
) -> DataFrame:
    """Rehearse the endless service on the archive, and return its ledger.

    It runs as it would in production: it starts from the whole changelog and then follows it,
    requests are built from a template and sent by a client on the executors, and one-hour verdicts
    are swept every half hour by the wall clock. Only the client answers from recorded replies, and
    the topics come to an end. ``template_name`` chooses the archive's request template, by default
    the first by name; a missing one is refused. ``now_ms`` holds the clock still.
    """
    archive = Archive(spark, data_dir)
    folder = resolve_job_folder(spark, output_dir)
    templates = archive.request_templates()
    chosen = min(templates, default=None) if template_name is None else template_name
    if chosen not in templates:
        raise SettingsError(
            f"no such request template; the archive has {sorted(templates)}"
        )
    lookup = Topic(f"{folder}/lookup")
    activities, _ = run_concurrently(
        spark,
        partial(
            Replay, archive.table("activity_messages"), f"{folder}/source", batches
        ),
        partial(
            lookup.publish, archive.table("verdict_messages"), "writer=old/batch=0"
        ),
    )
    settings = Settings(
        topics=Topics.writing_to(folder, activities.topic, lookup),
        state_dir=f"{folder}/state",
        service=build_simulated_service(
            archive.table("service_replies"), templates[chosen]
        ),
        expiry=Expiry(),
    )
    clock = wall_clock_ms if now_ms is None else lambda: now_ms
    service = EnrichmentService(spark, settings, follow_lookup=True, now_ms=clock)
    service.job().play(activities)
    return service.state.ledger().selectExpr(
        *POSITION_COLUMNS,
        "route",
        "out_key",
        "domain",
        "event_ms",
        "suspect",
        "cache_hit",
        "reason",
        "batch AS batch_no",
    )
