"""Tests for source mixing: target sizes, nested samples across budgets and partition invariance."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    documents,
    collect_results,
)
from tests.support import make_dataframe
from verdictflow.llm import jobs
from verdictflow.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    build_mixed_corpus,
)

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes, weights, total_budget):
    """Compute per-source targets, redistributing the excess until none exceeds 3x its size."""
    capped = set()
    while True:
        remaining_budget = total_budget - sum(3 * sizes[source] for source in capped)
        scale = remaining_budget / (
            sum(weights[source] for source in sizes if source not in capped) or 1
        )
        targets = {
            s: 3 * sizes[s] if s in capped else weights[s] * scale for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_nested_budgets_meet_targets_with_skewed_sources(any_spark):
    rng = random.Random(1)
    weights = {"hot": 1.0, "small": 9.0, "middle": 2.0, None: 1.5, "unweighted": 0.0}
    sources = rng.choices(list(weights), [60, 1, 12, 20, 7], k=30_000)
    rows = [{"source": source, "n_chars": rng.randrange(100)} for source in sources]
    budgets = [0.1, 1.0, 5.0]
    weights_df = make_dataframe(
        any_spark,
        [*list(weights.items())[:-1], ("hot", 0.5), ("absent", 4.0)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = mix_sources(
        documents(any_spark, rows), weights_df, budgets, size=F.col("n_chars")
    )
    mixes = collect_results(mixed_df, "mix")

    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["n_chars"]
    for i, budget in enumerate(budgets):
        targets, sampled_sizes = (
            compute_expected_targets(sizes, weights, budget * sizes.total()),
            Counter(),
        )
        for source, mix in zip(sources, mixes):
            sampled_sizes[source] += mix.size * mix.copies[i]
        actual_targets = {source: mix.targets[i] for source, mix in zip(sources, mixes)}
        assert actual_targets == pytest.approx(targets)
        assert all(
            abs(sampled_sizes[source] - targets[source]) <= 50 for source in sizes
        )
    assert all(
        mix.copies == sorted(mix.copies) and mix.copies[-1] <= 3 for mix in mixes
    )


def test_mix_upsamples_rows_independently_of_partitioning(spark):
    docs = documents(
        spark, [{"text": "one two", "source": "ab"[n < 20]} for n in range(200)] + [""]
    )
    weights_df = make_dataframe(
        spark, [("a", 3.0), ("b", 1.0), (None, 1.0)], WEIGHTS_SCHEMA
    )
    baseline_rows, repartitioned_rows = (
        sorted(
            build_mixed_corpus(df, weights_df)
            .select("source", "doc_id", "copy")
            .collect()
        )
        for df in (docs, docs.repartition(7))
    )
    assert baseline_rows == repartitioned_rows
    assert Counter((row.source, row.copy) for row in baseline_rows) == {
        ("a", 0): 150,
        ("b", 0): 20,
        ("b", 1): 20,
        ("b", 2): 10,
    }


def test_edge_case_text_sizes_with_single_source(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    mixes = collect_results(mix_sources(docs, assign_round_robin_weights(docs)), "mix")
    assert [mix.size for mix in mixes] == [
        len(split_on_whitespace(text)) for text in EDGE_CASE_TEXTS
    ]
    assert all(mix.copies == [int(mix.size > 0)] for mix in mixes)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = ["", "Z", "a", "src10", "src2", "￿", "😀", None]
    docs = documents(session, [{"source": name} for name in names[::-1] * 2])
    assert dict(assign_round_robin_weights(docs).collect()) == dict(
        zip(names, [1, 2, 3] * 3)
    )


def test_source_mix_job_meets_targets_on_sample_data(spark, sample_archive):
    docs = spark.read.parquet(f"{sample_archive}/documents.parquet")
    source_stats = (
        jobs.source_mix(spark, sample_archive)
        .join(docs, "doc_id")
        .groupBy("source", "source_size", "target")
        .agg(F.sum("taken").alias("taken"), F.max("size").alias("largest"))
        .collect()
    )
    sizes = {row.source: row.source_size for row in source_stats}
    targets = compute_expected_targets(
        sizes, dict(zip(sorted(sizes), [1, 2, 3] * 9)), sum(sizes.values())
    )
    assert {row.source: row.target for row in source_stats} == pytest.approx(targets)
    assert all(abs(row.taken - row.target) <= row.largest / 2 for row in source_stats)
