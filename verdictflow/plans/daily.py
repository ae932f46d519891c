"""Incremental enrichment in scheduled daily runs, each processing only that day's messages."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.instants import DAY_MS, utc_day
from verdictflow.functions.log import POSITION_COLUMNS
from verdictflow.operators import counters, routing
from verdictflow.operators.codec import decode_activities
from verdictflow.operators.event_time import with_date
from verdictflow.operators.joins import lookup_join
from verdictflow.operators.ordered import running_max, with_earlier
from verdictflow.plans.batch import (
    EnrichmentState,
    to_cache_entries,
    acquire_state_writer,
    route_batch,
)
from verdictflow.runtime.folders import (
    exists,
    resolve_job_folder,
    materialize,
    scratch_scope,
    write_once,
)
from verdictflow.runtime.sizing import reused, spread
from verdictflow.settings import Settings
from verdictflow.sources.archive import Archive
from verdictflow.sources.merge_table import empty_table, keep_all, stream_state

DAY_REPORT_SCHEMA = (
    "run_day date, messages bigint, rejects bigint, dead_letters bigint, cache_hits bigint,"
    " resolved bigint, retries bigint, lookups bigint, cache_size bigint"
)
_DATED_POSITION_SCHEMA = "src_partition int, src_offset bigint, date_ms bigint"
_END_SENTINEL = 2**63 - 1


def _find_out_of_order_messages(
    topic: DataFrame, seen: DataFrame, end_ms: int
) -> DataFrame:
    """Return position and date of the few later-day messages that precede a ``seen`` offset."""
    end_offsets = materialize(
        seen.groupBy("src_partition").agg(F.max("src_offset").alias("last"))
    )
    # Literal bounds allow predicate pushdown, so the scan skips files from other days.
    max_offset = end_offsets.selectExpr("nvl(max(last), -1)").first()[0]
    candidates = topic.filter(f"record_ms >= {end_ms} AND src_offset < {max_offset}")
    messages = lookup_join(candidates, end_offsets, "src_partition", "inner").filter(
        "src_offset < last"
    )
    dates = with_date(decode_activities(messages, ["date_text"]))
    return materialize(dates.select(*POSITION_COLUMNS, "date_ms"))


def _candidates(dates: DataFrame, out_of_order: DataFrame) -> DataFrame:
    """Select candidate fallback dates from the non-null ``dates``.

    Per partition, keeps the maximum before the first out-of-order message and all dates after it.
    """
    first_offsets = out_of_order.groupBy("src_partition").agg(
        F.min("src_offset").alias("first")
    )
    dates = lookup_join(
        dates.filter("date_ms IS NOT NULL"), materialize(first_offsets), "src_partition"
    )
    max_dates = (
        dates.filter("first IS NULL OR src_offset < first")
        .groupBy("src_partition")
        .agg(F.expr("max(struct(date_ms, -src_offset AS earliness)) AS best"))
        .selectExpr("src_partition", "-best.earliness AS src_offset", "best.date_ms")
    )
    return reused(
        max_dates.unionByName(dates.filter("src_offset >= first").drop("first"))
    )


def _select_fallback_dates(dates: DataFrame, out_of_order: DataFrame) -> DataFrame:
    """Select the ``dates`` that later days' messages may need as a fallback event time.

    These hold the partition's maximum date before each out-of-order message and at its end.
    """
    dates = _candidates(dates, out_of_order)
    sentinels = (
        dates.select("src_partition")
        .distinct()
        .withColumn("src_offset", F.lit(_END_SENTINEL))
    )
    probe_positions = out_of_order.select(*POSITION_COLUMNS).unionByName(sentinels)
    combined = dates.unionByName(probe_positions, allowMissingColumns=True)
    date_key = F.expr(
        "if(date_ms IS NULL, NULL, struct(date_ms, -src_offset AS earliness))"
    )
    return (
        with_earlier(
            combined, ["src_partition"], ["src_offset"], setter=running_max(date_key)
        )
        .filter("date_ms IS NULL AND setter IS NOT NULL")
        .selectExpr(
            "src_partition", "-setter.earliness AS src_offset", "setter.date_ms"
        )
        .distinct()
    )


def _read_daily_activities(
    topic: DataFrame, start_ms: int, fallback_dates: DataFrame, keys: routing.Routing
) -> tuple[DataFrame, DataFrame]:
    """Return one arrival day's activities with event times, and the next run's fallback dates.

    Arrival times are not monotonic in offset order, so a missing date may depend on another day's
    message. ``fallback_dates`` supplies those from earlier days, which avoids rereading them.
    """
    end_ms = start_ms + DAY_MS
    messages = topic.filter(f"record_ms >= {start_ms} AND record_ms < {end_ms}")
    out_of_order = _find_out_of_order_messages(
        topic,
        messages.select(*POSITION_COLUMNS).union(
            fallback_dates.select(*POSITION_COLUMNS)
        ),
        end_ms,
    )
    interleaved = fallback_dates.unionByName(out_of_order.filter("date_ms IS NOT NULL"))
    activities = routing.admit(spread(messages), keys, between=interleaved)
    dates = fallback_dates.unionByName(activities.select(*POSITION_COLUMNS, "date_ms"))
    return activities, _select_fallback_dates(dates, out_of_order)


def run_day(spark: SparkSession, settings: Settings, day: date) -> DataFrame:
    """Enrich the messages that arrived on one UTC day, and return the day's report.

    Days must run in chronological order because the cache carries over. Completed days are skipped.
    """
    settings.require_no_expiry()
    writer = acquire_state_writer(spark, settings, "day")
    batch_name = f"day={day.isoformat()}"
    report_path = f"{settings.state_dir}/reports/{batch_name}"
    if exists(spark, report_path):
        return spark.read.schema(DAY_REPORT_SCHEMA).parquet(report_path)

    epoch_day = (day - date(1970, 1, 1)).days
    state = EnrichmentState(spark, settings)
    if any(version > epoch_day for version in state.cache.versions()):
        raise ValueError(f"{day} cannot be run after a later day")
    state.seed_cache()
    cache = state.cache.read(before=epoch_day)
    fallback_table = stream_state(
        spark, f"{settings.state_dir}/time_setters", _DATED_POSITION_SCHEMA, keep_all
    )
    topic = settings.topics.source.read(spark)
    fallback_dates = fallback_table.read(before=epoch_day)
    with scratch_scope(spark):
        activities, next_fallback_dates = _read_daily_activities(
            topic, epoch_day * DAY_MS, fallback_dates, settings.routing
        )
        batch = route_batch(activities, cache, settings, writer, batch_name)
        ledger = batch.publish(
            partial(
                state.cache.upsert,
                to_cache_entries(batch.fetched, epoch_day),
                epoch_day,
            ),
            partial(fallback_table.replace, next_fallback_dates, epoch_day),
        )
    counter_names = (
        "messages",
        "rejects",
        "dead_letters",
        "cache_hits",
        "resolved",
        "retries",
    )
    report = ledger.agg(*counters.counter_aggs(*counter_names)).select(
        F.expr(f"DATE'{day.isoformat()}' AS run_day"),
        *counter_names,
        batch.answers.selectExpr("count_if(missed)").scalar().alias("lookups"),
        state.cache.read(before=epoch_day + 1)
        .selectExpr("count(*)")
        .scalar()
        .alias("cache_size"),
    )
    return write_once(report, report_path)


def enrich_daily_increments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the enrichment once for every day on which messages arrived, and return the reports."""
    archive = Archive(spark, data_dir)
    settings = Settings.for_archive(archive, resolve_job_folder(spark, output_dir))
    distinct_days_agg = F.sort_array(F.collect_set(utc_day("record_ms")))
    days = archive.table("activity_messages").agg(distinct_days_agg).first()[0]
    if not days:
        return empty_table(spark, DAY_REPORT_SCHEMA)
    for day in days:
        run_day(spark, settings, day)
    return (
        spark.read.schema(DAY_REPORT_SCHEMA)
        .parquet(f"{settings.state_dir}/reports")
        .drop("day")
    )
