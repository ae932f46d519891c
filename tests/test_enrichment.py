"""Tests for batch enrichment: service lookups, outputs and rerun behavior."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    MATCH_BODY,
    START,
    activity_message,
    assert_same_rows,
    run_sql_definition,
    make_dataframe,
    format_iso_timestamp,
    make_reply,
    read_parquet_rows,
    topic,
    values,
    verdict,
    verdict_message,
)
from verdictflow import schemas
from verdictflow.functions.instants import DAY_MS, HOUR_MS
from verdictflow.operators import changelog
from verdictflow.operators.routing import Routing
from verdictflow.plans import cache, daily, dry_run, enrichment, lookups
from verdictflow.settings import Settings
from verdictflow.sources.archive import Archive
from verdictflow.sources.service import RecordedService
from verdictflow.sources.topics import Topic


@pytest.fixture
def backlog(archive):
    return archive(
        activity_messages=topic(
            activity_message("never.test", at=None),
            activity_message("cached.test", ACTIVITYID="hit"),
            activity_message("new.test", START + 9, ACTIVITYID="miss"),
            activity_message("new.test", START + 5, ACTIVITYID=None),
            activity_message("busy.test", at=None, ACTIVITYID="throttled"),
            activity_message("silent.test", ACTIVITYID="unanswered"),
            activity_message("\t", EXTRA=1),
            activity_message("never.test", DATE="yesterday"),
            # Intentionally truncated JSON.
            {"value": '{"DOMAIN":"never.test"'},
        ),
        verdict_messages=topic(
            verdict_message("cached.test", True),
            verdict_message("new.test", False),
            verdict_message("new.test", None) | {"src_offset": 500},
        ),
        service_replies=[
            make_reply("cached.test"),
            make_reply("new.test", MATCH_BODY),
            make_reply("busy.test", status=429),
            make_reply("never.test"),
        ],
    )


def sent(output_dir):
    return [
        (row["msg_key"], json.loads(row["value"]))
        for row in read_parquet_rows(output_dir)
    ]


def asked(answers_dir):
    return sorted(
        row["domain"] for row in read_parquet_rows(answers_dir) if row["missed"]
    )


def files(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_routes_each_message_to_one_output_in_wire_format(spark, backlog, out):
    enrichment.enrich_activities(spark, backlog, out)

    def make_payload(event_ms, **fields):
        return {
            "ACTIVITY": {**fields, "DATE": format_iso_timestamp(event_ms)},
            "SUSPECT": True,
            "lookup_complete": True,
        }

    assert sent(f"{out}/dest") == [
        ("hit", make_payload(START, ACTIVITYID="hit", DOMAIN="cached.test")),
        ("miss", make_payload(START + 9, ACTIVITYID="miss", DOMAIN="new.test")),
        (None, make_payload(START + 5, DOMAIN="new.test")),
    ]
    assert sent(f"{out}/retry") == [
        ("throttled", {"ACTIVITYID": "throttled", "DOMAIN": "busy.test"}),
        (
            "unanswered",
            {
                "ACTIVITYID": "unanswered",
                "DOMAIN": "silent.test",
                "DATE": format_iso_timestamp(START),
            },
        ),
    ]
    assert [row["record_ms"] for row in read_parquet_rows(f"{out}/retry")] == [
        START + 9,
        START,
    ]
    assert sent(f"{out}/dlq") == [
        (
            "sender",
            {"ACTIVITYID": "id", "DOMAIN": "\t", "DATE": format_iso_timestamp(START)},
        )
    ]
    raw_values = [
        row["value"]
        for row in read_parquet_rows(f"{backlog}/activity_messages.parquet")
    ]
    assert [
        (row["value"], row["reason"]) for row in read_parquet_rows(f"{out}/rejects")
    ] == [
        (raw_values[0], "no date and no partition time"),
        (raw_values[7], "invalid date"),
        (raw_values[8], "malformed JSON"),
    ]
    assert asked(f"{out}/state/answers") == ["busy.test", "new.test", "silent.test"]
    ((key, payload),) = sent(f"{out}/verdicts")
    assert (key, payload["domain"], payload["suspect"]) == (
        "new.test",
        "new.test",
        True,
    )


def test_legacy_rules_drop_verdicts_and_cache_errors(spark, backlog, out):
    enrichment.enrich_activities_as_is(spark, backlog, out)
    flags = [
        (key, v["SUSPECT"], v["lookup_complete"]) for key, v in sent(f"{out}/dest")
    ]
    incomplete_flags = [(key, False, False) for key in ("miss", None, "throttled")]
    assert flags == [("hit", True, True), *incomplete_flags]
    cached_verdicts = {key: value["suspect"] for key, value in sent(f"{out}/verdicts")}
    assert cached_verdicts == {"new.test": True, "busy.test": True}


def test_rerun_completes_failed_run_even_if_service_replies_change(
    spark, backlog, out, tmp_path
):
    settings = Settings.for_archive(Archive(spark, backlog), out)
    (tmp_path / "file").write_text("a file where a folder is needed")
    unwritable_topics = replace(settings.topics, retry=Topic(f"{tmp_path}/file/retry"))
    with pytest.raises(Exception, match="file"):
        enrichment.run_backlog(spark, replace(settings, topics=unwritable_topics))

    successful_replies_df = make_dataframe(
        spark,
        [make_reply("busy.test"), make_reply("silent.test")],
        schemas.REPLY_SCHEMA,
    )
    enrichment.run_backlog(
        spark, replace(settings, service=RecordedService(successful_replies_df))
    )
    outputs = [
        read_parquet_rows(sink.location) for sink in settings.topics.outputs.values()
    ]
    assert sorted(row["src_offset"] for rows in outputs for row in rows) == list(
        range(9)
    )


def test_routing_keys_and_trust_predicate_are_configurable(spark, archive, out):
    archive_dir = archive(
        activity_messages=topic(
            *(
                activity_message(d, USERID="ann")
                for d in ("A.test", "B.test", "intranet")
            )
        ),
        verdict_messages=topic(
            verdict_message("a.test", False), verdict_message("b.test", True)
        ),
        service_replies=[make_reply("b.test")],
    )
    routing = Routing(
        "nullif(lower(domain), 'intranet')", output_key="user_id", trusted="NOT suspect"
    )
    settings = Settings.for_archive(Archive(spark, archive_dir), out, routing=routing)
    ledger_df = enrichment.run_backlog(spark, settings)
    assert values(ledger_df, "route", "out_key", "domain", "suspect", "cache_hit") == [
        ("dest", "ann", "A.test", False, True),
        ("dest", "ann", "B.test", False, False),
        ("dlq", "sender", "intranet", None, None),
    ]


@pytest.mark.parametrize(
    ("job", "route"),
    [
        (enrichment.enriched_sink, "dest"),
        (enrichment.retry_sink, "retry"),
        (enrichment.dlq_sink, "dlq"),
    ],
)
def test_sink_contains_messages_for_its_route(spark, awkward_archive, job, route):
    def summarize_message(message):
        value = json.loads(message.value)
        return (
            *message[:4],
            value.get("ACTIVITY", value).get("DOMAIN"),
            value.get("SUSPECT"),
        )

    columns = "src_offset, src_partition, event_ms, out_key, domain, suspect"
    _, expected = run_sql_definition(
        "enrich_activities", awkward_archive, columns, f"WHERE route = '{route}'"
    )
    assert_same_rows(
        map(summarize_message, job(spark, awkward_archive).collect()), expected
    )


def test_dry_run_reports_routes_and_reject_reasons(spark, backlog):
    assert values(dry_run.route_by_domain(spark, backlog), "route", "reason") == [
        ("reject", "no date and no partition time"),
        *[("enrich", None)] * 5,
        ("dlq", None),
        ("reject", "invalid date"),
        ("reject", "malformed JSON"),
    ]


def test_written_back_verdicts_are_cached_and_not_refetched(spark, backlog, out):
    (appended_row,) = lookups.verdict_writeback(spark, backlog, out).collect()
    assert appended_row[:4] == ("new.test", True, START + 9, 2)
    assert json.loads(appended_row.value).keys() == {"domain", "suspect", "timestamp"}

    source = Archive(spark, backlog)
    changelog_topic = Topic(f"{out}/changelog")
    service = RecordedService(source.table("service_replies"))
    messages_df = source.table("activity_messages")
    second_batch_df = lookups.write_back_unknown(
        messages_df, changelog_topic, service, out, "batch=2"
    )
    assert sorted(row.domain for row in second_batch_df.collect()) == [
        "busy.test",
        "silent.test",
    ]
    assert values(changelog_topic.read(spark), "src_offset") == [0, 1, 500, 501]
    verdicts_df = changelog.current_verdicts(
        changelog.parse_changelog(changelog_topic.read(spark))
    )
    assert dict(verdicts_df.collect()) == {"cached.test": True, "new.test": True}


def test_daily_runs_carry_over_cache_and_partition_times_and_are_idempotent(
    spark, archive, out
):
    second_day_ms = START + DAY_MS
    archive_dir = archive(
        activity_messages=topic(
            activity_message("new.test", START + 1),
            activity_message("new.test", at=None, arrived=second_day_ms),
            activity_message("new.test", START + 2, arrived=second_day_ms),
            activity_message("down.test", at=None),
            activity_message("down.test", START + 3),
            activity_message("down.test", at=None, arrived=second_day_ms),
        ),
        service_replies=[make_reply("new.test")],
    )
    reports_df = daily.enrich_daily_increments(spark, archive_dir, out)
    assert_same_rows(
        reports_df.collect(),
        run_sql_definition("enrich_daily_increments", archive_dir)[1],
    )
    assert [
        row["event_ms"] - START for row in read_parquet_rows(f"{out}/state/ledger")
    ] == [1, 1, 2, 2, 3, 3]

    mtimes_before = files(out)
    settings = Settings.for_archive(Archive(spark, archive_dir), out)
    assert daily.run_day(spark, settings, date(2024, 3, 1)).first().lookups == 2
    assert files(out) == mtimes_before
    with pytest.raises(ValueError, match="after a later day"):
        daily.run_day(spark, settings, date(2024, 2, 29))


def test_expiry_sweep_evicts_entries_exactly_at_ttl(spark, archive, out):
    ages_ms = {"young": HOUR_MS - 1, "due": HOUR_MS, "future": -5}
    history = topic(
        *(verdict(domain, False, START - age) for domain, age in ages_ms.items())
    )
    cache.cache_expiry_sweep(
        spark, archive(verdict_history=history), out, START, HOUR_MS
    )
    assert sorted(row["domain"] for row in read_parquet_rows(f"{out}/cache")) == [
        "future",
        "young",
    ]
    assert read_parquet_rows(f"{out}/report") == [{"removed": 1, "kept": 2}]


def test_upsert_is_idempotent_and_does_not_restore_deleted_keys(spark, out):
    stale_update, tombstone = topic(verdict("a.test", True), verdict("a.test", None))
    table = cache.verdict_table(spark, out)
    for version, row in enumerate([tombstone, stale_update, stale_update]):
        table.upsert(make_dataframe(spark, [row], schemas.CHANGELOG_SCHEMA), version)
    assert changelog.entries(table.read()).collect() == []


def test_daily_run_sorts_only_dates_needed_for_out_of_order_messages(
    any_spark, monkeypatch
):
    sorted_row_counts = []
    original_with_earlier = daily.with_earlier

    def with_earlier_spy(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return original_with_earlier(df, *args, **kwargs)

    monkeypatch.setattr(daily, "with_earlier", with_earlier_spy)
    schema = "src_partition int, src_offset bigint, date_ms bigint"
    dates = [
        (partition, offset, offset // 2)
        for partition in (0, 1)
        for offset in range(99)
        if offset != 96
    ]
    out_of_order_df = make_dataframe(any_spark, [(0, 96, None)], schema)
    fallback_dates_df = daily._select_fallback_dates(
        make_dataframe(any_spark, dates, schema), out_of_order_df
    )
    assert sorted(fallback_dates_df.collect()) == [
        (0, 94, 47),
        (0, 98, 49),
        (1, 98, 49),
    ]
    assert sorted_row_counts == [7]
