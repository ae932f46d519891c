"""Test that skew-aware operators return exact results and split hot keys across partitions."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_dataframe
from verdictflow.operators import ordered
from verdictflow.operators.event_time import with_event_time
from verdictflow.operators.joins import lookup_join
from verdictflow.runtime import sizing

ROW_SCHEMA = "k string, t bigint, src_offset bigint, src_partition int, v bigint"
ORDER_COLUMNS = ["t", "src_offset"]


def generate_skewed_rows(seed, count=900):
    """Generate rows with about a third on one key (half at one timestamp) and many null keys."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(
                [
                    "hot",
                    "hot",
                    None,
                    "",
                    f"k{rng.randrange(9)}",
                    f"k{rng.randrange(200)}",
                ]
            ),
            rng.choice([50, rng.randrange(100)]),
            offset,
            0,
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for offset in rng.sample(range(10 * count), count)
    ]


@pytest.fixture
def wide_spark(split_spark):
    """Return a ``split_spark`` variant with 16 uncoalesced shuffle partitions to measure skew."""
    session = split_spark.newSession()
    config_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        sizing.SINGLE_TASK_BYTES,
        sizing.SLICE_ROWS,
    )
    for key in config_keys:
        session.conf.set(key, split_spark.conf.get(key))
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def get_max_partition_share(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_aggregates_match_python_reference(any_spark, keys):
    rows = generate_skewed_rows(seed=1)

    def get_group_key(row):
        return repr(row[0]) if keys else ""

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (get_group_key(row), *row[1:3])), get_group_key
    ):
        preceding_values = []
        for row in group:
            expected.append(
                (*row, max(preceding_values, default=None), sum(preceding_values))
            )
            preceding_values += [row[4]] if row[4] is not None else []
    aggregates = {"top": ordered.running_max("v"), "so_far": ordered.total("v")}
    result_df = ordered.with_earlier(
        make_dataframe(any_spark, rows, ROW_SCHEMA), keys, ORDER_COLUMNS, **aggregates
    )
    assert_same_rows(result_df.collect(), expected)


def test_asof_join_matches_brute_force_search(any_spark):
    rows = generate_skewed_rows(seed=2, count=400)
    versions = generate_skewed_rows(seed=3, count=400)

    def find_latest_offset(row):
        candidates = [
            version
            for version in versions
            if version[0] == row[0] and version[1] <= row[1]
        ]
        return (
            max(candidates, key=lambda version: version[1:3])[2] if candidates else None
        )

    joined_df = ordered.asof_join(
        make_dataframe(any_spark, rows, ROW_SCHEMA),
        make_dataframe(any_spark, versions, ROW_SCHEMA),
        "k",
        "t",
        "version",
    )
    actual = joined_df.select("src_offset", "version.src_offset").collect()
    assert_same_rows(actual, [(row[2], find_latest_offset(row)) for row in rows])


def test_percentiles_use_nearest_rank(any_spark):
    rng = random.Random(4)
    groups = {
        "many": [rng.randrange(-99, 99) for _ in range(700)],
        "two": [3, 8],
        "one": [5],
    }
    histogram = [
        (k, v, n) for k, group in groups.items() for v, n in Counter(group).items()
    ]
    histogram_df = make_dataframe(
        any_spark, histogram, "k string, v bigint, count bigint"
    )
    percentiles = (1, 50, 99, 100)
    result_df = (
        ordered.with_cumulative_counts(histogram_df, ["k"], "v")
        .groupBy("k")
        .agg(*(ordered.nearest_rank("v", percentile) for percentile in percentiles))
    )
    expected = [
        (
            k,
            *(
                sorted(group)[-(-percentile * len(group) // 100) - 1]
                for percentile in percentiles
            ),
        )
        for k, group in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(split_spark, how):
    skewed_df = make_dataframe(split_spark, generate_skewed_rows(seed=5), ROW_SCHEMA)
    lookup_rows = [
        ("hot", 50, "x"),
        ("hot", 50, "y"),
        ("k1", 50, "z"),
        (None, 50, "null"),
        ("no", 1, ""),
    ]
    lookup_df = make_dataframe(
        split_spark, lookup_rows, "k string, t int, found string"
    )
    expected_df = skewed_df.join(lookup_df, ["k", "t"], how)
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["k", "t"], how).collect(),
        expected_df.collect(),
    )


def test_hot_keys_are_split_across_partitions(wide_spark):
    skewed_df = make_dataframe(
        wide_spark, generate_skewed_rows(seed=6, count=6000), ROW_SCHEMA
    )
    lookup_df = make_dataframe(wide_spark, [("hot", 1)], "k string, found int")
    assert get_max_partition_share(skewed_df.join(lookup_df, "k", "left")) > 0.3
    assert get_max_partition_share(lookup_join(skewed_df, lookup_df, "k")) < 0.15
    assert (
        get_max_partition_share(ordered.with_rank(skewed_df, ["k"], ORDER_COLUMNS, "n"))
        < 0.15
    )
    assert (
        get_max_partition_share(ordered.with_rank(skewed_df, [], ORDER_COLUMNS, "n"))
        < 0.15
    )


def test_fits_broadcast_respects_threshold(spark, sample_archive):
    session = spark.newSession()
    df = session.read.parquet(f"{sample_archive}/verdict_history.parquet")
    size_bytes = sizing.input_bytes(df)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", size_bytes)
    assert sizing.fits_broadcast(df)
    assert not sizing.fits_broadcast(df.union(df))


def test_partition_time_forward_fills_long_runs_of_missing_dates(split_spark):
    rng, initial_times = random.Random(7), {1: 4_000}
    rows = []
    expected = []
    partition_times = dict(initial_times)
    for offset in sorted(rng.sample(range(9_000), 900)):
        partition = offset % 3
        undated = offset % 3_000 < 700 or rng.random() < 0.3
        date_ms = None if undated else offset + rng.randrange(500)
        rows.append((partition, offset, date_ms, undated))
        expected.append(
            (offset, partition_times.get(partition) if undated else date_ms)
        )
        if not undated:
            partition_times[partition] = max(date_ms, partition_times.get(partition, 0))
    schema = "src_partition int, src_offset bigint, date_ms bigint, undated boolean"
    result_df = with_event_time(
        make_dataframe(split_spark, rows, schema),
        make_dataframe(
            split_spark, initial_times.items(), "src_partition int, partition_ms bigint"
        ),
    )
    assert_same_rows(result_df.select("src_offset", "event_ms").collect(), expected)
