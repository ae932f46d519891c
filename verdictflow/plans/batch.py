"""Single-batch enrichment, shared by backfills, daily runs and streams.

Batches are idempotent. Service responses are persisted before anything is derived from them, and
each output is written once, keyed by writer and batch name. A rerun makes no service calls,
produces the same routing and writes only the missing outputs.

The state folder holds, per batch, ``answers`` (one row per domain) and the ``ledger`` (one row per
message, recording its outcome), and across batches the ``cache`` and the running ``totals``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.operators import changelog, codec, counters, lookup, routing
from verdictflow.operators.joins import lookup_join
from verdictflow.runtime.actions import run_concurrently
from verdictflow.runtime.folders import exists, write_once
from verdictflow.runtime.writers import Writer
from verdictflow.settings import Clock, Settings
from verdictflow.sources.merge_table import SEED_VERSION, empty_table, stream_state
from verdictflow.sources.topics import Topic, fan_out

CACHE_ENTRY_SCHEMA = (
    "domain string, suspect boolean, expires_ms bigint, clock_ms bigint, version bigint"
)
LEDGER_SCHEMA = (
    "src_partition int, src_offset bigint, record_ms bigint, route string, out_key string,"
    " domain string, event_ms bigint, suspect boolean, lookup_complete boolean, cache_hit boolean,"
    " verdict boolean, expires_ms bigint, reason string"
)


def acquire_state_writer(spark: SparkSession, settings: Settings, job: str) -> Writer:
    """Acquire the writer for a job's state folder; fail if another job or source owns it."""
    return Writer.claim(spark, settings.state_dir, job, settings.topics.source.location)


def send(
    activities: DataFrame, routed: DataFrame, outputs: Mapping[str, Topic], name: str
) -> None:
    """Publish a batch's rejects unmodified, and its other messages to their route's topic."""
    topics_by_route = {
        route: topic for route, topic in outputs.items() if route != routing.REJECT
    }
    run_concurrently(
        routed.sparkSession,
        partial(
            fan_out, routing.to_output_messages(routed), "route", topics_by_route, name
        ),
        partial(
            outputs[routing.REJECT].publish, codec.select_quarantined(activities), name
        ),
    )


@dataclass(frozen=True)
class DecidedBatch:
    """A batch of ``activities`` with its lookup results (``answers``) and ``routed`` output.

    ``fetched`` holds the new verdicts as changelog rows.
    """

    settings: Settings
    writer: Writer
    name: str
    activities: DataFrame
    answers: DataFrame
    fetched: DataFrame
    routed: DataFrame

    def publish(
        self,
        *state_updates: Callable[[], object],
        tally: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Write the five outputs and the ledger concurrently with ``state_updates``.

        Returns the ledger. ``tally`` is called with the ledger as soon as it has been written.
        """
        topics = self.settings.topics
        batch = self.writer.batch(self.name)
        write_back = (
            topics.writeback.append if topics.feeds_back else topics.writeback.publish
        )

        def write_ledger() -> DataFrame:
            path = f"{self.settings.state_dir}/ledger/{self.name}"
            ledger = write_once(self.routed.drop("value"), path)
            if tally:
                tally(ledger)
            return ledger

        return run_concurrently(
            self.routed.sparkSession,
            write_ledger,
            partial(send, self.activities, self.routed, topics.outputs, batch),
            partial(write_back, codec.encode_verdicts(self.fetched), batch),
            *state_updates,
        )[0]


def route_batch(
    activities: DataFrame,
    cache: DataFrame,
    settings: Settings,
    writer: Writer,
    name: str = "batch=0",
) -> DecidedBatch:
    """Look up verdicts for parsed activities and route them."""
    cache = cache.filter(settings.routing.trusted)
    if settings.clock == Clock.ARRIVAL:
        policy = lookup.ArrivalCache.over(activities, cache, settings.expiry)
        requests = policy.demand()
    else:
        policy = (
            lookup.HitRuleCache() if settings.routing.hit_rule else lookup.BatchCache()
        )
        requests = policy.demand(activities, cache)
    answers = lookup.fetch_verdicts(
        requests, settings.service, settings.rules, only="missed"
    )
    answers = write_once(answers, f"{settings.state_dir}/answers/{name}")
    routed = routing.route(policy.apply(activities, answers), settings.rules)
    fetched = lookup.as_changelog(policy.fills(answers))
    return DecidedBatch(settings, writer, name, activities, answers, fetched, routed)


def to_cache_entries(
    verdicts: DataFrame, version: int, expires_ms: Column | None = None
) -> DataFrame:
    """Convert ``(domain, suspect)`` rows to cache entries; a null ``suspect`` is a tombstone."""
    expires_ms = F.lit(None) if expires_ms is None else expires_ms
    return verdicts.withColumn("expires_ms", expires_ms).selectExpr(
        "domain",
        "suspect",
        "CAST(expires_ms AS bigint)",
        "CAST(NULL AS bigint) AS clock_ms",
        f"CAST({version} AS bigint) AS version",
    )


def newest_entries(entries: DataFrame) -> DataFrame:
    """Return the entry with the highest version for each domain."""
    # Scalar columns allow hash aggregation; a struct would force sort aggregation.
    value_cols = ("suspect", "expires_ms", "clock_ms", "version")
    return entries.groupBy("domain").agg(
        *(F.max_by(c, "version").alias(c) for c in value_cols)
    )


class EnrichmentState:
    """The tables in an enrichment job's state folder."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self._spark = spark
        self._settings = settings
        self.cache = stream_state(
            spark,
            f"{settings.state_dir}/cache",
            CACHE_ENTRY_SCHEMA,
            newest_entries,
            bucket_by="domain",
        )
        self.totals = stream_state(
            spark,
            f"{settings.state_dir}/totals",
            counters.PARTITION_TOTALS_SCHEMA,
            counters.merge_partition_totals,
            snapshot_every=1,
        )

    def seed_cache(self, now_ms: int | None = None, marked: bool = False) -> None:
        """On the first run, seed the cache with the current verdicts from the whole lookup topic.

        If ``now_ms`` is given, verdicts already past their TTL stay valid until the next sweep.
        If ``marked`` is set, the topic's end offsets are saved for :meth:`after_seed`.
        """
        if self.cache.versions():
            return
        messages = self._settings.topics.lookup.read(self._spark)
        if marked:
            messages = self._with_seed_end(messages).filter("src_offset <= seed_end")
        expiry = self._settings.expiry
        record_ms = F.col("record_ms")
        expires_ms = None
        if expiry:
            expires_ms = (
                expiry.due(record_ms)
                if now_ms is None
                else expiry.removal(record_ms, F.lit(now_ms))
            )
        verdicts = changelog.build_cache(messages, "record_ms")
        self.cache.upsert(
            to_cache_entries(verdicts, SEED_VERSION, expires_ms), SEED_VERSION
        )

    def after_seed(self, messages: DataFrame) -> DataFrame:
        """Return the lookup topic messages beyond the offsets used to seed the cache."""
        return self._with_seed_end(messages).filter(
            "coalesce(src_offset > seed_end, true)"
        )

    def _with_seed_end(self, messages: DataFrame) -> DataFrame:
        return lookup_join(messages, self._seed_ends, "src_partition")

    @cached_property
    def _seed_ends(self) -> DataFrame:
        partitions = self._settings.topics.lookup.read(self._spark).groupBy(
            "src_partition"
        )
        end_offsets = partitions.agg(F.max("src_offset").alias("seed_end"))
        return write_once(end_offsets, f"{self._settings.state_dir}/seed_ends")

    def ledger(self) -> DataFrame:
        """Return the outcome and ``batch`` number of every message the stream has processed."""
        path = f"{self._settings.state_dir}/ledger"
        schema = f"{LEDGER_SCHEMA}, batch bigint"
        if not exists(self._spark, path):
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(path)
