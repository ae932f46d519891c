"""Test that sketches stay within their error bounds and models generalize to held-out data."""

import bisect
import random
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np

from tests.support import (
    START,
    activity,
    run_sql_definition,
    make_dataframe,
    read_parquet_rows,
    topic,
    verdict,
)
from verdictflow import schemas
from verdictflow.analytics import domains, learning, service
from verdictflow.functions.instants import DAY_MS, HOUR_MS


def compute_roc_auc(positive_scores, negative_scores):
    """Return the area under the ROC curve."""
    differences = np.subtract.outer(positive_scores, negative_scores)
    return (differences > 0).mean() + (differences == 0).mean() / 2


def test_approx_distinct_counts_are_within_tolerance(spark, large_archive):
    _, visits = run_sql_definition(
        "archived_visits", large_archive, "arrival_day, domain, user_id"
    )
    rows = domains.approx_distinct_domains(spark, large_archive).collect()
    assert sorted(row.arrival_day for row in rows) == sorted(
        {visit[0] for visit in visits}
    )
    for day, *estimates in rows:
        windows = [
            [v for v in visits if day - timedelta(days) < v[0] <= day]
            for days in (1, 7)
        ]
        exact_counts = [
            len({v[column] for v in window} - {None})
            for window in windows
            for column in (1, 2)
        ]
        assert np.allclose(estimates, exact_counts, rtol=0.03)


def test_weekly_counts_span_seven_calendar_days_and_handle_null_users(spark, archive):
    visits = [("a", 0, ""), ("b", 6, None), ("c", 7, None), (" ", 8, "ann")]
    history = topic(
        *(activity(domain, START + day * DAY_MS, user) for domain, day, user in visits)
    )
    counts_df = domains.approx_distinct_domains(
        spark, archive(activity_history=history)
    )
    assert sorted(counts_df.collect()) == [
        (date(2024, 3, 1), 1, 1, 1, 1),
        (date(2024, 3, 7), 1, 0, 2, 1),
        (date(2024, 3, 8), 1, 0, 2, 0),
    ]


def test_latency_quantiles_are_within_rank_error(spark, large_archive):
    groups = defaultdict(list)
    columns = "make_timestamp(called_ms * 1000)::DATE, verdict, latency_ms"
    _, calls = run_sql_definition(
        "logged_calls", large_archive, columns, "WHERE latency_ms IS NOT NULL"
    )
    for day, is_suspect, latency in calls:
        bisect.insort(
            groups[day, {True: "suspect", False: "clean", None: "failed"}[is_suspect]],
            latency,
        )
    rows = service.approx_latency_quantiles(spark, large_archive).collect()
    assert len(rows) == len(groups)
    for day, outcome, count, *estimates in rows:
        latencies = groups[day, outcome]
        assert count == len(latencies)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = [n for n, latency in enumerate(latencies, 1) if latency == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_prescreen_is_compact_and_has_no_false_negatives(any_spark, large_archive, out):
    screened_df = domains.suspect_prescreen(any_spark, large_archive, out)
    flagged = {row.domain: row[1:] for row in screened_df.collect()}
    _, visited = run_sql_definition(
        "visited_domains", large_archive, "domain, activities, suspect IS TRUE"
    )
    ground_truth = {row[0]: row[1:] for row in visited}
    assert flagged.items() <= ground_truth.items()
    suspects = {domain for domain, (_, suspect) in ground_truth.items() if suspect}
    assert suspects <= flagged.keys()
    assert len(flagged) - len(suspects) <= 0.003 * len(ground_truth)
    _, [(suspect_count,)] = run_sql_definition(
        "archived_cache", large_archive, "count(*)", "WHERE suspect"
    )
    assert (
        sum(file.stat().st_size for file in Path(out).rglob("*.parquet"))
        <= 3 * suspect_count + 1024
    )


def test_domain_name_model_predicts_held_out_verdicts(spark, large_archive):
    rows = learning.learn_domain_name_risk(spark, large_archive).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    test_rows = [row for row in rows if row.data_split == "test"]
    scores_by_label = [
        [row.score for row in test_rows if row.label is label]
        for label in (True, False)
    ]
    assert min(map(len, scores_by_label)) >= 50
    assert compute_roc_auc(*scores_by_label) >= 0.75


def test_held_out_labels_do_not_leak_into_scores(spark, archive):
    names = [f"site{n}.test" for n in range(12)] + ["x", "\U0001f600", "\xa0"]

    def score_domains(suspects):
        history = topic(*(verdict(name, name in suspects) for name in names))
        visits = topic(activity("unseen.test"), activity(" "), activity(None))
        archive_dir = archive(verdict_history=history, activity_history=visits)
        return sorted(learning.learn_domain_name_risk(spark, archive_dir).collect())

    baseline = score_domains(set())
    held_out = {row.domain for row in baseline if row.data_split == "test"}
    assert held_out and [row.domain for row in baseline] == sorted(
        [*names, "unseen.test"]
    )
    assert np.allclose(
        [row.score for row in score_domains(held_out)], [row.score for row in baseline]
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, large_archive):
    cutoff = START + 12 * DAY_MS
    forecast_df = learning.forecast_lookup_load(spark, large_archive)
    _, actual, predicted = np.array(sorted(forecast_df.collect())).T
    _, calls = run_sql_definition(
        "logged_calls", large_archive, f"(called_ms - {START}) // {HOUR_MS}"
    )
    hourly_counts = np.bincount([hour for (hour,) in calls], minlength=336)
    assert list(actual) == list(hourly_counts[288:336])
    assert (
        abs(predicted - actual).mean()
        <= 0.4 * abs(hourly_counts[:288].mean() - actual).mean()
    )

    calls_df = spark.read.parquet(f"{large_archive}/lookup_calls.parquet")
    train_df = calls_df.filter(f"called_ms < {cutoff}")
    train_only_forecast = sorted(
        learning.forecast_hourly_calls(train_df, cutoff, 48).collect()
    )
    assert np.allclose([row.predicted_calls for row in train_only_forecast], predicted)


def test_models_handle_empty_archive(spark, empty_archive):
    forecast = learning.forecast_lookup_load(spark, empty_archive).collect()
    assert [row[1:] for row in forecast] == [(0, 0.0)] * 48
    assert learning.learn_user_segments(spark, empty_archive).collect() == []
    assert learning.user_anomaly_scores(spark, empty_archive).collect() == []


def test_segments_explain_most_user_profile_variance(spark, sample_archive):
    counts = defaultdict(lambda: np.zeros(len(learning.ACTIONS)))
    for row in read_parquet_rows(f"{sample_archive}/activity_history.parquet"):
        action = (row["action"] or "").lower()
        if row["user_id"] is not None and action in learning.ACTIONS:
            counts[row["user_id"]][learning.ACTIONS.index(action)] += 1
    rows = learning.learn_user_segments(spark, sample_archive).collect()
    assert {row.user_id: row.activities for row in rows} == {
        u: n.sum() for u, n in counts.items()
    }

    def sum_squared_errors(users):
        profiles = np.array([counts[row.user_id] / row.activities for row in users])
        return ((profiles - profiles.mean(axis=0)) ** 2).sum()

    within_segment_sse = sum(
        sum_squared_errors([row for row in rows if row.segment == segment])
        for segment in range(4)
    )
    assert within_segment_sse <= 0.35 * sum_squared_errors(rows)


def test_identical_profiles_share_a_segment_with_few_users(spark, archive):
    history = topic(
        *(activity(None, user=user, action="VIEW") for user in ("ann", "bob", "bob"))
    )
    rows = learning.learn_user_segments(
        spark, archive(activity_history=history)
    ).collect()
    assert len(rows) == 2 and rows[0].segment == rows[1].segment


def test_account_takeover_days_have_highest_anomaly_scores(any_spark):
    # Synthetic users with distinct behavior. On day 5, the first five each act like another user.
    rng = random.Random(3)

    def generate_activity(profile_id, day):
        return activity(
            rng.choice(
                [
                    "portal.test",
                    f"own{profile_id}.test",
                    f"rare{rng.randrange(99)}.test",
                    None,
                ]
            ),
            START + day * DAY_MS + (profile_id % 6 * 3 + rng.randrange(5)) * HOUR_MS,
            action=rng.choice([learning.ACTIONS[profile_id % 6], "view", None]),
            location=rng.choice([{"city": f"city{profile_id % 7}"}] * 9 + [None]),
        )

    rows = [
        generate_activity(user + 9 if day == 5 and user < 5 else user, day)
        | {"user_id": f"u{user}"}
        for user in range(20)
        for day in range(8)
        for _ in range(6)
    ]
    rows += [activity("a.test", user="newcomer"), activity("a.test", user=None)]
    daily_scores = learning.score_daily_anomalies(
        make_dataframe(any_spark, topic(*rows), schemas.ACTIVITY),
        make_dataframe(
            any_spark, topic(verdict("a.test", True)), schemas.CHANGELOG_SCHEMA
        ),
    ).collect()
    top_anomalies = sorted(daily_scores, key=lambda row: -row.score)[:5]
    assert {row[:2] for row in top_anomalies} == {
        (f"u{user}", date(2024, 3, 6)) for user in range(5)
    }
    (new_user,) = (row for row in daily_scores if row.user_id == "newcomer")
    assert (len(daily_scores), new_user.suspect_activities, new_user.score) == (
        161,
        1,
        0,
    )
