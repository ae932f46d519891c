"""Test that query plans avoid unnecessary reads and use the available parallelism."""

import re

import pytest

from tests.support import (
    START,
    activity_message,
    make_dataframe,
    make_reply,
    topic,
    values,
)
from verdictflow import catalog, schemas
from verdictflow.functions.instants import HOUR_MS
from verdictflow.operators import lookup, routing
from verdictflow.operators.expiry import Expiry
from verdictflow.plans.batch import CACHE_ENTRY_SCHEMA
from verdictflow.runtime import sizing
from verdictflow.runtime.folders import materialize
from verdictflow.sources.archive import Archive
from verdictflow.sources.merge_table import empty_table
from verdictflow.sources.service import RecordedService


@pytest.fixture
def plan_of(spark, sample_archive, capsys):
    def explain_job(name):
        catalog.jobs()[name](spark, sample_archive).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("enrich_from_cache", "src_offset src_partition activity_id domain"),
        ("assign_event_time", "src_offset src_partition date_text"),
        ("suspect_sessions", "src_offset src_partition user_id domain date_text"),
        ("build_lookup_requests", "domain"),
    ],
)
def test_activities_are_scanned_once_with_column_pruning(plan_of, name, columns):
    plan = plan_of(name)
    (read_schema,) = re.findall(
        r"activity_history\.parquet\]\n(?:.*\n)?ReadSchema: struct<(.*)>", plan
    )
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_forecast_pushes_down_time_filter(plan_of):
    assert re.search(
        r"PushedFilters: .*LessThan\(called_ms", plan_of("forecast_lookup_load")
    )


def test_repartitions_only_unsplittable_input(spark, large_archive, out):
    session = spark.newSession()
    session.conf.set(sizing.SINGLE_TASK_BYTES, -1)
    parallelism = session.sparkContext.defaultParallelism
    single_row_group_df = Archive(session, large_archive).table("activity_messages")
    sizing.spread(single_row_group_df).write.parquet(out)
    multi_file_df = session.read.parquet(out)
    assert len(multi_file_df.inputFiles()) >= min(parallelism, 8)
    assert sizing.spread(multi_file_df) is multi_file_df


def test_expiring_cache_results_are_materialized_for_reuse(split_spark, capsys):
    timestamps = [START, None, START + 2 * HOUR_MS]
    rows = topic(*(activity_message("a.test", event_ms) for event_ms in timestamps))
    activities_df = routing.admit(make_dataframe(split_spark, rows, schemas.MESSAGE))
    cache = lookup.ArrivalCache.over(
        activities_df, empty_table(split_spark, CACHE_ENTRY_SCHEMA), Expiry()
    )
    service = RecordedService(
        make_dataframe(split_spark, [make_reply("a.test")], schemas.REPLY_SCHEMA)
    )
    enriched_df = cache.apply(
        activities_df, lookup.fetch_verdicts(cache.demand(), service)
    )
    assert values(enriched_df, "cache_hit") == [False, True, False]
    for df in (activities_df, enriched_df):
        df.explain()
        assert not re.search("Exchange|Join", capsys.readouterr().out)


def test_batch_cache_uses_shuffled_hash_join_when_lookup_results_fit(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    position_exprs = ("0 AS src_partition", "id AS src_offset")
    activities_df = materialize(
        session.range(30_000).selectExpr(*position_exprs, "id % 9 AS lookup_key")
    )
    flag_exprs = ("false AS missed", "true AS cached", "false AS fetched")
    lookup_results_df = materialize(
        session.range(3).selectExpr("id AS domain", *flag_exprs)
    )
    for task_bytes, expected_join in (
        (sizing.input_bytes(lookup_results_df), "ShuffledHashJoin"),
        (1, "SortMergeJoin"),
    ):
        session.conf.set(sizing.SINGLE_TASK_BYTES, task_bytes)
        enriched_df = lookup.BatchCache().apply(activities_df, lookup_results_df)
        enriched_df.explain()
        assert expected_join in capsys.readouterr().out
        assert dict(enriched_df.groupBy("verdict").count().collect()) == {
            True: 10_002,
            None: 19_998,
        }
