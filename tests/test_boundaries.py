"""Boundary tests for report and backfill thresholds, with hand-computed expected values."""

import math

import pytest

from tests.support import (
    MATCH_BODY,
    START,
    activity,
    activity_message,
    assert_same_rows,
    make_reply,
    topic,
    values,
    verdict,
    verdict_message,
)
from verdictflow.analytics import behaviour, cache, learning, links, quality, service
from verdictflow.functions.instants import DAY_MS, HOUR_MS, MINUTE_MS
from verdictflow.operators.expiry import with_cache_fills
from verdictflow.plans import backfill, dry_run
from verdictflow.plans.cache import verdict_periods

HALF_HOUR_MS = 30 * MINUTE_MS


def make_call(call_id, called_ms, domain="a.test", **reply_fields):
    return {
        "call_id": call_id,
        "called_ms": called_ms,
        **make_reply(domain, **reply_fields),
    }


def test_row_exactly_at_expiry_is_cache_miss(spark, archive):
    expires_ms = START + 3 * HALF_HOUR_MS
    timestamps = [
        START + 1,
        START + 1,
        expires_ms - 1,
        expires_ms,
        expires_ms + HOUR_MS - 1,
    ]
    rows = topic(*(activity("a.test", ts) for ts in timestamps), activity("down.test"))
    archive_dir = archive(
        activity_history=rows, service_replies=[make_reply("a.test", MATCH_BODY)]
    )
    assert values(
        backfill.read_through_cache(spark, archive_dir), "result", "expires_ms"
    ) == [
        ("fill", expires_ms),
        ("hit", expires_ms),
        ("hit", expires_ms),
        ("fill", expires_ms + HOUR_MS),
        ("hit", expires_ms + HOUR_MS),
        ("failed", None),
    ]


def test_cache_fill_state_carries_across_arrow_batches(spark):
    visits_df = spark.range(1_000_000).selectExpr(
        "0 AS domain", "id clock_ms", "id + 3 expires_ms"
    )
    result_df = with_cache_fills(
        visits_df, ["domain"], "clock_ms", "clock_ms", cached_until="15000L"
    )
    expected = "if(clock_ms < 15000, NULL, clock_ms - clock_ms % 3)"
    assert result_df.filter(f"fill.clock_ms <=> {expected}").count() == 1_000_000


def test_longer_ttl_reduces_lookups_and_increases_stale_hits(spark, archive):
    timestamps = [
        START,
        START + HALF_HOUR_MS - 1,
        START + HALF_HOUR_MS,
        START + HOUR_MS,
    ]
    archive_dir = archive(
        activity_history=topic(*(activity("a.test", ts) for ts in timestamps)),
        verdict_history=topic(verdict("a.test", True, START + HALF_HOUR_MS)),
    )
    results = cache.ttl_tuning(
        spark, archive_dir, [HALF_HOUR_MS, HOUR_MS, DAY_MS]
    ).collect()
    assert sorted(results) == [
        (HALF_HOUR_MS, 3, 1, 0.25, 0),
        (HOUR_MS, 2, 2, 0.5, 1),
        (DAY_MS, 1, 3, 0.75, 2),
    ]


def test_recheck_resolves_only_misses_present_in_latest_cache(spark, archive):
    archive_dir = archive(
        activity_history=topic(*map(activity, ("old", "new", "New", "gone", " "))),
        verdict_history=topic(verdict("old", False)),
        verdict_messages=topic(
            *map(verdict_message, ("new", "gone", "gone"), (True, True, None))
        ),
    )
    results = values(
        backfill.cache_recheck(spark, archive_dir), "domain", "needs_lookup", "suspect"
    )
    assert results == [("new", False, True), ("New", True, None), ("gone", True, None)]


def test_verdict_periods_merge_equal_verdicts_and_skip_empty_intervals(spark, archive):
    changelog = [
        (False, 1),
        (False, 2),
        (True, 5),
        (False, 3),
        (None, 7),
        (False, 8),
        (True, 9),
    ]
    archive_dir = archive(
        verdict_history=topic(*(verdict("a", suspect, ts) for suspect, ts in changelog))
    )
    expected = [("a", 1, 7, False), ("a", 8, 9, False), ("a", 9, None, True)]
    assert_same_rows(verdict_periods(spark, archive_dir).collect(), expected)


def test_evicts_entries_once_and_skips_replaced_entries(spark, archive):
    changelog = [
        verdict("due", True),
        verdict("renewed", False),
        verdict("renewed", False, START + 1),
    ]
    archive_dir = archive(verdict_history=topic(*changelog))
    sweeps = sorted(cache.cache_size_by_sweep(spark, archive_dir).collect())
    assert [row[1:] for row in sweeps[:5]] == [
        (2, 1, 0),
        (2, 1, 0),
        (1, 0, 1),
        (0, 0, 1),
        (0, 0, 0),
    ]


def test_gap_of_exactly_30_minutes_starts_new_session(spark, archive):
    session_end_ms = START + HALF_HOUR_MS - 1
    visits = [
        ("ok", START),
        ("bad", session_end_ms),
        ("ok", session_end_ms),
        ("bad", session_end_ms + HALF_HOUR_MS),
    ]
    archive_dir = archive(
        activity_history=topic(
            *(activity(*visit) for visit in visits), activity("ok", user="bob")
        ),
        verdict_history=topic(verdict("bad", True)),
    )
    assert sorted(behaviour.suspect_sessions(spark, archive_dir).collect()) == [
        ("ann", START, session_end_ms, 3, 1, "bad", 1),
        (
            "ann",
            session_end_ms + HALF_HOUR_MS,
            session_end_ms + HALF_HOUR_MS,
            1,
            1,
            "bad",
            0,
        ),
    ]


def test_beaconing_requires_8_contacts_and_half_of_gaps_within_10_percent(
    spark, archive
):
    gaps_by_domain = {
        "half": [1, 89, 90, 100, 100, 110, 111, 500],
        "less": [1, 89, 89, 100, 100, 110, 111, 500],
        "short": [100] * 6 + [0],
    }
    rows = [
        activity(domain, START + sum(gaps[:count]))
        for domain, gaps in gaps_by_domain.items()
        for count in range(len(gaps) + 1)
    ]
    results = behaviour.beaconing_pairs(
        spark, archive(activity_history=topic(*rows))
    ).collect()
    assert results == [("ann", "half", 9, 100, 4, None)]


def test_impossible_travel_requires_both_distance_and_speed_thresholds(spark, archive):
    distance_km = 6371 * math.radians(5)
    min_travel_ms = math.ceil(distance_km / 1000 * HOUR_MS)
    trips = {
        "fast": (5, min_travel_ms - 1),
        "slow": (5, min_travel_ms),
        "near": (4.49, 0),
    }
    rows = [activity("bad", START + min_travel_ms - 1 - DAY_MS, "fast")]
    for user, (degrees, gap_ms) in trips.items():
        for longitude, ts in ((10.0, START), (10.0 + degrees, START + gap_ms)):
            rows.append(
                activity(
                    "a", ts, user, location={"latitude": 0.0, "longitude": longitude}
                )
            )
    archive_dir = archive(
        activity_history=topic(*rows), verdict_history=topic(verdict("bad", True))
    )
    (result,) = behaviour.impossible_travel(spark, archive_dir).collect()
    assert result[2:] == (
        "fast",
        START + min_travel_ms - 1,
        min_travel_ms - 1,
        pytest.approx(distance_km),
        True,
    )


def test_rate_limit_window_excludes_call_exactly_one_second_earlier(spark, archive):
    calls = [
        make_call(0, 0),
        *[make_call(n, 500) for n in range(1, 10)] * 2,
        make_call(10, 1_000),
    ]
    archive_dir = archive(
        lookup_calls=[*calls, make_call(11, 1_499, status=429), make_call(12, 1_500)]
    )
    assert service.rate_limit_breaches(spark, archive_dir).collect() == [
        (11, "a.test", 1_499, 11, True)
    ]


def test_outage_requires_majority_of_calls_in_window_to_fail(spark, archive):
    window_ms = 10 * MINUTE_MS
    outcomes = [
        (window_ms - 1, 500),
        (window_ms, 500),
        (window_ms, 500),
        (window_ms, 200),
        (2 * window_ms, 500),
        (2 * window_ms, 200),
    ]
    archive_dir = archive(
        lookup_calls=[
            make_call(n, ts, status=status) for n, (ts, status) in enumerate(outcomes)
        ],
        verdict_history=topic(
            verdict("in", True, 0), verdict("after", True, 2 * window_ms)
        ),
    )
    assert service.service_outages(spark, archive_dir).collect() == [
        (0, 2 * window_ms, 4, 3, 1, 1)
    ]


def test_risk_propagation_halves_residual_in_each_of_ten_iterations(spark, archive):
    archive_dir = archive(
        activity_history=topic(
            *map(activity, ("bad", "new", "new")), activity("far", user="bob")
        ),
        verdict_history=topic(verdict("bad", True)),
    )
    results = links.domain_risk_propagation(spark, archive_dir).collect()
    assert_same_rows(results, [("new", 1, 1 - 0.5**10), ("far", 1, 0.0)])


def test_dry_runs_split_hits_failures_and_migration_differences(spark, archive):
    domains = ("cached", "clean", "bad", "padded", "error", "silent")
    archive_dir = archive(
        activity_messages=topic(*map(activity_message, (*domains, " "))),
        verdict_messages=topic(verdict_message("cached", False)),
        service_replies=[
            make_reply("clean"),
            make_reply("bad", MATCH_BODY),
            make_reply("padded", "{ }"),
            make_reply("error", status=300),
        ],
    )
    assert values(dry_run.split_hit_miss(spark, archive_dir), "result") == [
        "hit",
        *["miss"] * 5,
    ]
    states_df = dry_run.split_ok_ko(spark, archive_dir).select("domain", "lookup_state")
    assert dict(states_df.collect()) == dict(
        zip(domains[1:], ("OK", "OK", "OK", "KO", "KO"))
    )
    differences = (
        dry_run.migration_differences(spark, archive_dir).select("domain").collect()
    )
    assert sorted(row.domain for row in differences) == ["bad", "error", "padded"]


def test_forecast_includes_old_calls(spark, archive):
    archive_dir = archive(
        lookup_calls=[make_call(n, START - 70 * DAY_MS + HOUR_MS) for n in range(6)]
    )
    forecast = sorted(
        learning.forecast_lookup_load(spark, archive_dir, START, 3).collect()
    )
    assert [row.predicted_calls for row in forecast] == pytest.approx([0, 6, 0])


def test_schema_drift_reports_all_fields_despite_duplicate_nested_keys(spark, archive):
    payloads = [
        '{"DOMAIN":"a","X":{"k":1,"k":2}}',
        r'{n1_y : [{k:"\":", "k" :2}], "a b":null}',
    ]
    archive_dir = archive(
        activity_messages=topic(*({"value": payload} for payload in payloads))
    )
    result_df = quality.message_schema_drift(spark, archive_dir).select(
        "member_name", "json_type"
    )
    assert dict(result_df.collect()) == {
        "DOMAIN": "string",
        "X": "object",
        "n1_y": "array",
        "a b": "null",
    }
