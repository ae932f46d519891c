"""Tests for cache write-back, expiry, late data and crash recovery in the streaming jobs."""

import json
import time
from collections import Counter
from dataclasses import replace
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    MATCH_BODY,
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
from tests.test_service import make_logging_client, read_logged_requests
from verdictflow import schemas
from verdictflow.functions.instants import DAY_MS, HOUR_MS, MINUTE_MS
from verdictflow.operators.expiry import Expiry
from verdictflow.operators.routing import Routing
from verdictflow.settings import Clock, Settings, SettingsError, Topics
from verdictflow.sources.archive import Archive
from verdictflow.sources.replay import Replay
from verdictflow.sources.service import RecordedService, RemoteService
from verdictflow.sources.topics import Topic
from verdictflow.streaming import dedupe, enrichment, joins, monitors, verdicts
from verdictflow.streaming.job import StreamJob


def make_replay(spark, rows, path, batches, schema=schemas.MESSAGE):
    return Replay(make_dataframe(spark, topic(*rows), schema), str(path), batches)


def play_with_crash(job, *replays):
    """Replay all input, crashing after the second batch's writes so that it is processed twice."""

    def crash(batch_no):
        if batch_no == 1:
            raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        job.followed_by(crash).play(*replays)
    job.play(*replays)


def play_with_early_crash(job, *replays):
    """Replay all input, crashing and restarting before the second batch writes anything."""

    def crash(batch_df, batch_no):
        if batch_no == 1:
            raise RuntimeError("power cut")
        job.handle(batch_df, batch_no)

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, handle=crash).play(*replays)
    job.play(*replays)


def test_fetched_domain_is_cache_hit_in_later_batches(spark, awkward_archive, out):
    rows = enrichment.enrich_activities_stream(spark, awkward_archive, out).collect()
    columns = "src_partition, src_offset, route, out_key, domain, event_ms, suspect"
    _, expected = run_sql_definition("enrich_activities", awkward_archive, columns)
    assert_same_rows([row[:7] for row in rows], expected)

    batches = [
        row.batch_no
        for row in sorted(rows, key=lambda r: (r.src_offset, r.src_partition))
    ]
    assert batches == sorted(batches) and set(batches) == {0, 1, 2}
    cached_in_batch = dict(
        run_sql_definition("latest_cache", awkward_archive, "domain, -1")[1]
    )
    for row in sorted(rows, key=lambda row: row.batch_no):
        if row.route == "dest":
            assert row.cache_hit == (
                cached_in_batch.setdefault(row.domain, row.batch_no) < row.batch_no
            )
    fetched = [
        (row["msg_key"], row["batch"]) for row in read_parquet_rows(f"{out}/verdicts")
    ]
    assert_same_rows(
        fetched, [entry for entry in cached_in_batch.items() if entry[1] >= 0]
    )


def test_crash_before_commit_causes_no_loss_or_duplicates(spark, awkward_archive, out):
    rows = enrichment.enrich_stream_restart(spark, awkward_archive, out).collect()
    columns = "src_partition, src_offset, route, event_ms, suspect"
    _, expected = run_sql_definition("enrich_activities", awkward_archive, columns)
    assert_same_rows([row[:5] for row in rows], expected)
    assert {row.run_no for row in rows} == {1, 2}
    assert set(
        Counter(row["msg_key"] for row in read_parquet_rows(f"{out}/verdicts")).values()
    ) == {1}
    assert sum(
        row["messages"] for row in read_parquet_rows(f"{out}/state/totals/snapshot=2")
    ) == len(rows)


def test_stream_restarts_until_consecutive_failures_exceed_limit(spark, tmp_path):
    source = Topic(f"{tmp_path}/source", options={"maxFilesPerTrigger": "1"})
    for i in range(2):
        source.publish(
            make_dataframe(spark, topic({}), schemas.MESSAGE).coalesce(1), f"batch={i}"
        )
    attempted_batches = []

    def flaky_handler(_batch_df, batch_no):
        attempted_batches.append(batch_no)
        if attempted_batches != [0, 0]:
            raise RuntimeError("storage is away")

    job = StreamJob(source.read_stream(spark), flaky_handler, str(tmp_path))
    with pytest.raises(StreamingQueryException, match="storage is away"):
        job.run(Event(), restarts=1, pause_s=0)
    assert attempted_batches == [0, 0, 1, 1]


def test_graceful_shutdown_commits_current_batch(spark, tmp_path):
    source = Topic(f"{tmp_path}/source")
    target = Topic(f"{tmp_path}/target")
    stop_event = Event()
    source.publish(make_dataframe(spark, topic({}), schemas.MESSAGE), "batch=0")

    def stop_then_publish(batch_df, batch_no):
        stop_event.set()
        time.sleep(2)
        target.publish(batch_df, f"batch={batch_no}")

    StreamJob(source.read_stream(spark), stop_then_publish, str(tmp_path)).run(
        stop_event
    )
    assert target.read(spark).count() == 1
    assert (tmp_path / "progress" / "commits" / "0").exists()


def test_counters_are_published_after_every_batch(spark, archive, out):
    data_dir = archive(
        activity_messages=topic(
            *map(
                activity_message, ("new.test", "new.test", "", "new.test", "down.test")
            ),
            {},
        ),
        service_replies=[make_reply("new.test")],
    )
    totals = enrichment.enrichment_counters_stream(
        spark, data_dir, out, batches=2
    ).first()
    assert totals.asDict() == {
        "messages": 6,
        "rejects": 1,
        "dead_letters": 1,
        "retries": 1,
        "processed": 3,
        "cache_misses": 3,
    }
    assert sorted(
        row["messages"] for row in read_parquet_rows(f"{out}/state/totals")
    ) == [3, 6]


def test_large_cache_is_joined_on_lookup_key(split_spark, archive, out):
    data_dir = archive(verdict_messages=topic(verdict_message("a.test", True)))
    replay = make_replay(split_spark, [activity_message("A.test")], f"{out}/source", 1)
    settings = Settings.for_archive(
        Archive(split_spark, data_dir),
        out,
        replay.topic,
        routing=Routing("lower(domain)"),
    )
    service = enrichment.EnrichmentService(split_spark, settings)
    service.job().play(replay)
    assert values(service.state.ledger(), "cache_hit", "suspect") == [(True, True)]


def test_arrival_clock_keeps_entry_expired_for_late_rows(spark, archive):
    expires_ms = START + 90 * MINUTE_MS
    data_dir = archive(
        activity_messages=topic(
            activity_message("down.test", arrived=expires_ms - 1),
            activity_message("down.test", arrived=expires_ms),
            activity_message("old.test", START - DAY_MS, arrived=expires_ms),
            activity_message("down.test", arrived=START),
            activity_message("old.test", arrived=expires_ms + 30 * MINUTE_MS - 1),
            activity_message(
                "old.test", expires_ms + HOUR_MS, arrived=expires_ms + 30 * MINUTE_MS
            ),
        ),
        verdict_messages=topic(verdict_message("down.test", True, START + 1)),
        service_replies=[make_reply("old.test")],
    )
    result = enrichment.enrich_stream_with_expiry(spark, data_dir, batches=2)
    assert values(result, "result", "expires_ms") == [
        ("hit", expires_ms),
        ("retry", None),
        ("fill", expires_ms + 30 * MINUTE_MS),
        ("retry", None),
        ("hit", expires_ms + 30 * MINUTE_MS),
        ("fill", expires_ms + 2 * HOUR_MS),
    ]


def test_expiring_entries_and_partition_times_are_restored_after_crash(
    spark, awkward_archive, out
):
    tables = Archive(spark, awkward_archive)
    replay = Replay(tables.table("activity_messages"), f"{out}/source", 4)
    settings = Settings.for_archive(
        tables, out, replay.topic, expiry=Expiry(), clock=Clock.ARRIVAL
    )
    service = enrichment.EnrichmentService(spark, settings)
    play_with_crash(service.job(), replay)
    columns = ("src_partition", "src_offset", "suspect", "expires_ms")
    _, expected = run_sql_definition(
        "enrich_stream_with_expiry", awkward_archive, ", ".join(columns)
    )
    assert_same_rows(service.state.ledger().select(*columns).collect(), expected)
    _, fills = run_sql_definition(
        "enrich_stream_with_expiry", awkward_archive, rest="WHERE result = 'fill'"
    )
    assert settings.topics.writeback.read(spark).count() == len(fills)


def test_live_service_follows_changelog_and_evicts_by_wall_clock(spark, out):
    source, lookup = (
        Topic(f"{out}/{name}").create(spark) for name in ("source", "lookup")
    )
    settings = Settings(
        topics=replace(Topics.writing_to(out, source, lookup), writeback=lookup),
        state_dir=f"{out}/state",
        service=RecordedService(
            make_dataframe(
                spark, [make_reply("a.test", MATCH_BODY)], schemas.REPLY_SCHEMA
            )
        ),
        expiry=Expiry(),
    )

    def run_step(step_no, minutes, *verdict_updates):
        now = START + minutes * MINUTE_MS
        for input_topic, rows in (
            (source, [activity_message("a.test", now)]),
            (lookup, verdict_updates),
        ):
            if rows:
                input_topic.append(
                    make_dataframe(spark, topic(*rows), schemas.MESSAGE),
                    f"step={step_no}",
                )
        service = enrichment.EnrichmentService(
            spark, settings, follow_lookup=True, now_ms=lambda: now
        )
        service.job().start(availableNow=True).awaitTermination()
        return values(service.state.ledger(), "cache_hit", "suspect")[-1]

    assert run_step(0, 59, verdict_message("a.test", False, START)) == (True, False)
    assert run_step(1, 60) == (False, True)
    assert run_step(2, 119) == (True, True)
    assert run_step(3, 119, verdict_message("a.test", None)) == (False, True)


def test_live_service_replay_routes_every_message(spark, archive):
    data_dir = archive(
        activity_messages=topic(
            *map(activity_message, ("new.test", "", "told.test", "down.test"))
        ),
        verdict_messages=topic(
            verdict_message("other.test", False), verdict_message("told.test", True)
        ),
        service_replies=[make_reply("new.test")],
        request_templates=[("only", '{"url": "%DOMAIN%"}')],
    )
    ledger = enrichment.enrich_stream_live_service(spark, data_dir, batches=2)
    assert values(ledger, "route", "suspect", "cache_hit", "batch_no") == [
        ("dest", False, False, 0),
        ("dlq", None, None, 0),
        ("dest", True, True, 1),
        ("retry", None, False, 1),
    ]


@pytest.mark.parametrize("play", [play_with_crash, play_with_early_crash])
def test_deduplication_restores_state_after_crash_and_preserves_messages(
    spark, tmp_path, play
):
    ids = [*"aabcba", None, None]
    payloads = [json.dumps({"ACTIVITYID": key, "N": n}) for n, key in enumerate(ids)]
    rows = [
        {"msg_key": "k", "value": payload} for payload in [*payloads, "made-up junk"]
    ]
    replay = make_replay(spark, rows, tmp_path / "source", 3)
    deduplicated = Topic(f"{tmp_path}/kept")
    quarantine = Topic(f"{tmp_path}/quarantine")
    job = dedupe.deduplicate_messages(
        replay.topic.read_stream(spark), deduplicated, quarantine, str(tmp_path)
    )
    play(job, replay)
    expected = [("k", payloads[n]) for n in (0, 2, 3, 6, 7)]
    assert values(deduplicated.read(spark), "msg_key", "value") == expected
    assert values(quarantine.read(spark), "value") == ["made-up junk"]
    assert spark.read.format("statestore").load(f"{tmp_path}/progress").count() == len(
        "abc"
    )


@pytest.mark.parametrize("play", [play_with_crash, play_with_early_crash])
def test_temporal_join_buffers_activity_until_earlier_verdict_arrives(
    spark, tmp_path, play
):
    visits = [
        activity("late.test", START + 5),
        activity("a.test", START + 5),
        activity("a.test"),
    ]
    changes = [
        verdict("a.test", True, START + 5),
        verdict("a.test", None, START + 9),
        verdict("late.test", True),
    ]
    source = make_replay(spark, visits, tmp_path / "source", 3, schemas.ACTIVITY)
    lookup = make_replay(
        spark, changes, tmp_path / "lookup", 3, schemas.CHANGELOG_SCHEMA
    )
    replays = (source, lookup, lookup.progress_marks(f"{tmp_path}/lookup_marks"))
    join = joins.TemporalCacheJoin(spark, str(tmp_path))
    play(join.job(*(replay.topic.read_stream(spark) for replay in replays)), *replays)
    assert values(join.enriched.read(spark), "suspect") == [True, True, False]


def test_temporal_join_does_not_emit_on_early_progress_mark_or_future_timestamp(
    spark, tmp_path
):
    visits = [activity("a.test", START + 9), activity("a.test", START + 10)]
    changes = [
        verdict("b.test", False, START + 365 * DAY_MS),
        verdict("a.test", True),
        verdict("b.test", True, START + 15),
    ]
    source = make_replay(spark, visits, tmp_path / "source", 1, schemas.ACTIVITY)
    lookup = make_replay(
        spark, changes, tmp_path / "lookup", 3, schemas.CHANGELOG_SCHEMA
    )
    mark = {"src_offset": 2, "complete_before_ms": START + 10}
    marks = make_replay(
        spark, [mark], tmp_path / "lookup_marks", 1, schemas.PROGRESS_MARK_SCHEMA
    )
    join = joins.TemporalCacheJoin(spark, str(tmp_path))
    replays = (source, lookup, marks)
    join.job(*(replay.topic.read_stream(spark) for replay in replays)).play(*replays)
    assert values(join.enriched.read(spark), "record_ms", "suspect") == [
        (START + 9, True)
    ]


def test_flip_numbering_continues_across_deletes_and_crash(spark, tmp_path):
    flags = [False, True, None, False, False, True]
    messages = [
        verdict_message("a.test", flag, at=100 - n) for n, flag in enumerate(flags)
    ]
    replay = make_replay(spark, messages, tmp_path / "source", 3)
    detector = verdicts.FlipDetector(spark, str(tmp_path))
    play_with_crash(detector.job(replay.topic.read_stream(spark)), replay)
    flips = values(detector.flips.read(spark), "suspect", "previous_ms", "flip_no")
    assert flips == [(True, 100, 1), (False, 99, 2), (True, 96, 3)]


def test_domain_registry_does_not_double_count_reprocessed_batch(spark, tmp_path):
    visits = [(9, "bob"), (2, None), (2, "zoe")]
    rows = [
        activity_message("a.test", START + offset_ms, USERID=user)
        for offset_ms, user in visits
    ]
    replay = make_replay(spark, rows, tmp_path / "source", 3)
    history = make_dataframe(
        spark, topic(activity("a.test", START + 5)), schemas.ACTIVITY
    )
    registry = monitors.DomainRegistry(history, str(tmp_path))
    play_with_crash(registry.job(replay.topic.read_stream(spark)), replay)
    assert registry.table.read().collect() == [
        ("a.test", 4, START + 2, START + 9, "zoe", False)
    ]


def test_window_counts_include_arbitrarily_late_rows_after_crash(spark, tmp_path):
    rows = [
        {"value": "{}", "record_ms": record_ms}
        for record_ms in (START + DAY_MS, START, START)
    ]
    replay = make_replay(spark, rows, tmp_path / "source", 3)
    monitor = monitors.ThroughputMonitor(spark, str(tmp_path), window_ms=MINUTE_MS)
    play_with_crash(monitor.job(replay.topic.read_stream(spark)), replay)
    assert sorted(row[:2] for row in monitor.rates().collect()) == [
        (START, 2),
        (START + DAY_MS, 1),
    ]


def test_hot_domains_are_found_when_cardinality_exceeds_sketch_capacity(spark, archive):
    counts = {"third.test": 10_000, "just.test": 300, "nearly.test": 239}
    counts |= {f"rare{n}.test": 1 for n in range(30_000 - sum(counts.values()))}
    domains = [*Counter(counts).elements(), " ", None]
    interleaved = [domain for offset in range(7) for domain in domains[offset::7]]
    rows = [{"value": json.dumps({"DOMAIN": domain})} for domain in interleaved]
    hot_domains = monitors.approx_hot_domains(
        spark, archive(activity_messages=topic(*rows))
    ).collect()
    assert {row.domain for row in hot_domains} == {"third.test", "just.test"}
    for domain, estimate, total in hot_domains:
        assert total == 30_000 and abs(estimate - counts[domain]) <= 0.001 * total


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_live_service_bootstraps_from_full_changelog(spark, awkward_archive, batches):
    now_ms = START + 900 * DAY_MS
    ledger = enrichment.enrich_stream_live_service(
        spark, awkward_archive, None, batches, None, now_ms
    )
    columns = ("src_partition", "src_offset", "route", "suspect")
    _, expected = run_sql_definition(
        "enrich_activities", awkward_archive, ", ".join(columns)
    )
    assert_same_rows(ledger.select(*columns).collect(), expected)


def test_live_service_raises_on_missing_template(spark, awkward_archive, empty_archive):
    for data_dir, name in ((awkward_archive, "no such name"), (empty_archive, None)):
        with pytest.raises(SettingsError, match="no such request template"):
            enrichment.enrich_stream_live_service(spark, data_dir, template_name=name)


def test_restart_does_not_repeat_completed_requests(
    spark, empty_archive, tmp_path, out
):
    rows = map(
        activity_message, ("a.test", "b.test", "a.test", "c.test", "b.test", "c.test")
    )
    replay = make_replay(spark, rows, tmp_path / "source", 3)
    service = RemoteService(make_logging_client(str(tmp_path)), "%DOMAIN%", tasks=1)
    settings = Settings.for_archive(
        Archive(spark, empty_archive), out, replay.topic, service=service
    )
    play_with_crash(enrichment.EnrichmentService(spark, settings).job(), replay)
    assert sorted(body for _, body in read_logged_requests(tmp_path)) == [
        "a.test",
        "b.test",
        "c.test",
    ]


@pytest.mark.parametrize("play", [play_with_crash, play_with_early_crash])
def test_late_verdict_alerts_recover_from_crash_when_either_stream_is_late(
    spark, tmp_path, play
):
    event_times = [START + 1, START + HOUR_MS + 1, START]
    changes = [
        verdict("a.test", True, ts)
        for ts in (START + HOUR_MS + 1, START, START + HOUR_MS)
    ]
    visits = [activity("a.test", ts) for ts in event_times]
    source = make_replay(spark, visits, tmp_path / "source", 3, schemas.ACTIVITY)
    lookup = make_replay(
        spark, changes, tmp_path / "lookup", 3, schemas.CHANGELOG_SCHEMA
    )
    monitor = joins.LateVerdictAlerts(spark, str(tmp_path))
    play(
        monitor.job(source.topic.read_stream(spark), lookup.topic.read_stream(spark)),
        source,
        lookup,
    )
    alerts = values(monitor.alerts.read(), "event_ms", "verdict_ms")
    assert alerts == [(START + 1, START + HOUR_MS), (START, START + HOUR_MS)]


@pytest.mark.parametrize("play", [play_with_crash, play_with_early_crash])
def test_burst_completed_by_late_row_is_counted_once(spark, tmp_path, play):
    end_ms = START + 10 * MINUTE_MS
    visits = [
        ("a", START + 5),
        ("b", end_ms),
        ("a", START),
        ("b", START + DAY_MS),
        ("b", end_ms - 1),
    ]
    rows = [activity_message(domain, ts, USERID="ann") for domain, ts in visits]
    replay = make_replay(spark, rows, tmp_path / "source", 3)
    monitor = monitors.BurstAlerts(
        make_dataframe(spark, [("a",), ("b",)], "domain string"), str(tmp_path)
    )
    play(monitor.job(replay.topic.read_stream(spark)), replay)
    assert monitor.alerts.read().collect() == [("ann", START, 2, 3, START)]
