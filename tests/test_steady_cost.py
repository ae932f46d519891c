"""Tests that micro-batch I/O scales with batch size rather than with accumulated state."""

import re
from collections import Counter, defaultdict
from dataclasses import replace
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    activity,
    activity_message,
    assert_same_rows,
    run_sql_definition,
    make_dataframe,
    make_reply,
    read_parquet_rows,
    topic,
    values,
    verdict,
    verdict_message,
)
from tests.test_streams import make_replay
from verdictflow import schemas
from verdictflow.functions.instants import DAY_MS
from verdictflow.runtime import folders, sizing
from verdictflow.settings import Settings, Topics
from verdictflow.sources.merge_table import MergeTable
from verdictflow.sources.service import RecordedService
from verdictflow.sources.topics import Topic
from verdictflow.streaming import enrichment, joins, monitors, verdicts


@pytest.fixture
def buckets_read(monkeypatch):
    """Record the bucket count in each batch read's partition filter by table name; 0 if unfiltered."""
    bucket_counts = defaultdict(list)
    original_read = MergeTable.read

    def spy_read(table, before=None, covering=None):
        df = original_read(table, before, covering)
        if table.bucket_by and before is not None and df.inputFiles():
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            match = re.search(r"bucket#\d+ IN \(-1((?:,\d+)*)\)|bucket#\d+ = -1", plan)
            bucket_counts[Path(table.path).name].append(
                1 + (match[1] or "").count(",") if match else 0
            )
        return df

    monkeypatch.setattr(MergeTable, "read", spy_read)
    return bucket_counts


def test_enrichment_io_stays_constant_over_thirty_batches(
    spark, tmp_path, buckets_read, monkeypatch
):
    session = spark.newSession()
    session.conf.set(sizing.SINGLE_TASK_BYTES, 100_000)
    monkeypatch.setattr("verdictflow.sources.merge_table._BUCKETS", 16)
    cached_domains = [sha256(bytes(i)).hexdigest() for i in range(3_000)]
    lookup = Topic(f"{tmp_path}/lookup")
    changelog = topic(*(verdict_message(domain, True) for domain in cached_domains))
    lookup.publish(
        make_dataframe(session, changelog, schemas.MESSAGE), "writer=old/batch=0"
    )
    domains = [
        domain for i in range(10) for domain in (cached_domains[i], *[f"{i}.test"] * 2)
    ]
    batch_id_col = F.col("src_offset")
    source = make_replay(
        session, map(activity_message, domains), tmp_path / "source", batch_id_col
    )
    replies_df = make_dataframe(
        session, [make_reply(f"{i}.test") for i in range(10)], schemas.REPLY_SCHEMA
    )
    topics = replace(
        Topics.writing_to(str(tmp_path), source.topic, lookup), writeback=lookup
    )
    settings = Settings(topics, f"{tmp_path}/state", RecordedService(replies_df))
    service = enrichment.EnrichmentService(session, settings)
    job = service.job()
    scan_counts = Counter()
    original_read = Topic.read

    def spy_read(scanned_topic, spark_session):
        scan_counts[scanned_topic.location] += 1
        return original_read(scanned_topic, spark_session)

    monkeypatch.setattr(Topic, "read", spy_read)
    job.play(source)
    assert values(service.state.ledger(), "cache_hit") == [True, False, True] * 10
    assert buckets_read["cache"] == [2] * 30
    assert scan_counts[lookup.location] == 1
    versions = folders.list_child_names(session, f"{tmp_path}/state/cache")
    assert len(versions) <= 15 and [name for name in versions if "snap" in name] == [
        "snapshot=-1"
    ]


def test_buffered_rows_are_written_once_and_read_by_day(
    split_spark, tmp_path, buckets_read
):
    visits = [activity("a.test", START + day * DAY_MS + 1) for day in range(6)]
    changes = [verdict("a.test", day == 1, START + day * DAY_MS) for day in range(3)]
    source = make_replay(split_spark, visits, tmp_path / "source", 1, schemas.ACTIVITY)
    lookup = make_replay(
        split_spark, changes, tmp_path / "lookup", 3, schemas.CHANGELOG_SCHEMA
    )
    replays = (source, lookup, lookup.progress_marks(f"{tmp_path}/lookup_marks"))
    join = joins.TemporalCacheJoin(split_spark, str(tmp_path))
    join.job(*(replay.topic.read_stream(split_spark) for replay in replays)).play(
        *replays
    )
    assert values(join.enriched.read(split_spark), "suspect") == [
        day == 1 for day in range(6)
    ]
    assert (
        sum(
            len(read_parquet_rows(file))
            for file in (tmp_path / "waiting").rglob("*.parquet")
        )
        == 5
    )
    assert buckets_read["waiting"][0] == 2 and set(buckets_read["changelog"]) == {2}


def test_late_verdict_alerts_read_only_days_in_join_window(
    split_spark, tmp_path, buckets_read
):
    timestamps = [START + day * DAY_MS + DAY_MS // 2 for day in (0, 5)]
    visits = [activity("a.test", event_ms) for event_ms in timestamps]
    reports = [verdict("a.test", True, event_ms + 1) for event_ms in timestamps]
    source = make_replay(split_spark, visits, tmp_path / "source", 2, schemas.ACTIVITY)
    lookup = make_replay(
        split_spark, reports, tmp_path / "lookup", 2, schemas.CHANGELOG_SCHEMA
    )
    streams = (replay.topic.read_stream(split_spark) for replay in (source, lookup))
    joins.LateVerdictAlerts(split_spark, str(tmp_path)).job(*streams).play(
        source, lookup
    )
    assert buckets_read == {"visits": [2, 2], "reports": [2, 2]}


def test_flip_detector_reads_only_domains_in_batch(split_spark, tmp_path, buckets_read):
    changelog = [verdict_message(domain, True) for domain in ("a.test", "b.test")]
    replay = make_replay(split_spark, changelog, tmp_path / "source", 2)
    detector = verdicts.FlipDetector(split_spark, str(tmp_path))
    detector.job(replay.topic.read_stream(split_spark)).play(replay)
    assert {bucket_counts[-1] for bucket_counts in buckets_read.values()} == {2}


def test_burst_alerts_read_only_days_in_batch(split_spark, tmp_path, buckets_read):
    rows = [activity_message("a", START + day * DAY_MS, USERID="ann") for day in (0, 5)]
    replay = make_replay(split_spark, rows, tmp_path / "source", 2)
    monitor = monitors.BurstAlerts(
        make_dataframe(split_spark, [("a",)], "domain string"), str(tmp_path)
    )
    monitor.job(replay.topic.read_stream(split_spark)).play(replay)
    assert {bucket_counts[-1] for bucket_counts in buckets_read.values()} == {2}


def test_large_visit_batch_prunes_reports_by_time_only(
    split_spark, tmp_path, monkeypatch
):
    lookup_key_counts = {}
    original_read = MergeTable.read

    def spy_read(table, before=None, covering=None):
        if covering is not None:
            lookup_key_counts[Path(table.path).name] = covering.distinct().count()
        return original_read(table, before, covering)

    monkeypatch.setattr(MergeTable, "read", spy_read)
    visits = [activity(f"{i}.test") for i in range(30)]
    reports = [
        verdict(domain, True, START + 1) for domain in ("7.test", "unvisited.test")
    ]
    source = make_replay(split_spark, visits, tmp_path / "source", 1, schemas.ACTIVITY)
    lookup = make_replay(
        split_spark, reports, tmp_path / "lookup", 1, schemas.CHANGELOG_SCHEMA
    )
    streams = (replay.topic.read_stream(split_spark) for replay in (source, lookup))
    monitor = joins.LateVerdictAlerts(split_spark, str(tmp_path))
    monitor.job(*streams).play(source, lookup)
    assert values(monitor.alerts.read(), "domain") == ["7.test"]
    assert lookup_key_counts["reports"] == 2


def test_moderate_size_changelog_is_stored_in_few_files(spark, archive, out):
    session = spark.newSession()
    session.conf.set(sizing.SINGLE_TASK_BYTES, 1_000)
    archive_dir = archive(
        activity_history=topic(activity("7.test")),
        verdict_history=topic(*(verdict(f"{i}.test", i == 7) for i in range(200))),
    )
    assert values(
        joins.enrich_changing_cache_stream(session, archive_dir, out, 1), "suspect"
    ) == [True]
    assert 1 < len(list(Path(out, "changelog").rglob("*.parquet"))) <= 32


def test_large_batch_changelog_join_materializes_each_input_once(
    spark, archive, monkeypatch
):
    session = spark.newSession()
    session.conf.set(sizing.SINGLE_TASK_BYTES, 500_000)
    session.conf.set(sizing.SLICE_ROWS, 1_000)
    domains = [
        sha256(b"%d" % i).hexdigest() if i % 4 else "hot.test" for i in range(30_000)
    ]
    visits = [
        activity(domain, START + i) for i, domain in enumerate([*domains, " ", None])
    ]
    changes = [
        verdict(domain, (True, False, None)[i % 3], START + i + i % 11 - 5)
        for i, domain in enumerate(domains)
    ]
    archive_dir = archive(
        activity_history=topic(*visits), verdict_history=topic(*changes)
    )
    scratch_row_counts = []
    original_write_scratch = folders.write_scratch

    def spy_write_scratch(df, partition_by=()):
        path = original_write_scratch(df, partition_by)
        scratch_row_counts.append(session.read.schema(df.schema).parquet(path).count())
        return path

    monkeypatch.setattr(folders, "write_scratch", spy_write_scratch)
    enriched_df = joins.enrich_changing_cache_stream(session, archive_dir, batches=1)
    assert_same_rows(
        enriched_df.collect(),
        run_sql_definition("enrich_changing_cache_stream", archive_dir)[1],
    )
    assert sum(scratch_row_counts) < 1.01 * (len(visits) + len(changes))
