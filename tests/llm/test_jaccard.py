"""Tests for the prefix-filtered Jaccard join, checked against an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    documents,
    generate_text,
    collect_results,
)
from verdictflow.llm import jaccard
from verdictflow.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from verdictflow.operators import joins


def shingles(text, width=5):
    words = split_on_whitespace(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_pairs(texts, threshold=0.75, width=5):
    shingle_sets = [shingles(text, width) for text in texts]
    return {
        (left, right): overlap
        for left, right in combinations(range(len(texts)), 2)
        if (overlap := len(shingle_sets[left] & shingle_sets[right]))
        and overlap
        >= Fraction(str(threshold))
        * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
    }


def brute_force_clusters(texts):
    cluster_ids = list(range(len(texts)))
    edges = brute_force_pairs(texts)
    while unmerged_edges := [
        pair for pair in edges if cluster_ids[pair[0]] != cluster_ids[pair[1]]
    ]:
        for left, right in unmerged_edges:
            cluster_ids[left] = cluster_ids[right] = min(
                cluster_ids[left], cluster_ids[right]
            )
    return [
        (len(shingles(text)), cluster_id)
        for text, cluster_id in zip(texts, cluster_ids)
    ]


def changed(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.choices(
            ["x", "y", f"z{rng.random()}"], k=rng.randrange(3)
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Return shuffled texts covering several similarity patterns.

    Includes a large cluster near the threshold, a long transitive chain, small clusters, texts
    with a shared passage, and edge cases.
    """
    rng = random.Random(5)
    chain_words = generate_text("chain", 400).split()
    samples = [
        changed(rng, generate_text("crowd", 70), rng.randrange(5)) for _ in range(120)
    ]
    samples += [" ".join(chain_words[i : i + 60]) for i in range(0, 340, 8)]
    samples += [
        changed(rng, generate_text(n % 20, 10 + n % 20 * 4), rng.randrange(3))
        for n in range(60)
    ]
    samples += [
        f"{generate_text('passage', 55)} {generate_text(n, n)}" for n in range(40)
    ]
    samples += [" ".join(rng.choices("ab", k=rng.randrange(5, 60))) for _ in range(60)]
    samples += [*EDGE_CASE_TEXTS[:-1] * 2, "A  b\tC d"]
    rng.shuffle(samples)
    return samples


def test_clusters_match_brute_force(any_spark, texts):
    clustered_df = cluster_near_duplicates(documents(any_spark, texts))
    assert collect_results(clustered_df, "duplicates") == brute_force_clusters(texts)


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 5), (0.4, 2), (1.0, 1)])
def test_pairs_match_brute_force(spark, texts, threshold, width):
    pairs, membership = find_similar_pairs(documents(spark, texts), threshold, width)
    coalesced_texts = [text or "" for text in texts]
    canonical_ids = {
        doc_id: coalesced_texts.index(text)
        for doc_id, text in enumerate(coalesced_texts)
    }
    assert dict(membership.collect()) == canonical_ids
    assert sorted(row[:3] for row in pairs.collect()) == sorted(
        (left, right, overlap)
        for (left, right), overlap in brute_force_pairs(texts, threshold, width).items()
        if canonical_ids[left] == left and canonical_ids[right] == right
    )


def test_large_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(2)
    candidate_counts = []
    original_verify = jaccard._PrefixJoin._verified

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard._PrefixJoin, "_verified", verify_spy)
    similar_texts = [
        changed(rng, generate_text("crowd", 150), rng.randrange(7))
        for _ in range(1_500)
    ]
    clusters = collect_results(
        cluster_near_duplicates(documents(spark, similar_texts)), "duplicates"
    )
    assert len({row.component_id for row in clusters}) < 400
    assert sum(candidate_counts) < 6 * len(similar_texts)


def test_salts_leader_and_shingle_join_keys_for_large_cluster(split_spark, monkeypatch):
    rng = random.Random(3)
    salt_counts = Counter()
    original_hot_keys = joins._hot_keys

    def hot_keys_spy(df, keys, spread_by):
        hot_keys_df = original_hot_keys(df, keys, spread_by)
        salt_counts[" ".join(keys)] += sum(
            row["_salts"] for row in hot_keys_df.collect()
        )
        return hot_keys_df

    monkeypatch.setattr(joins, "_hot_keys", hot_keys_spy)
    similar_texts = [f"{generate_text('crowd', 80)} end{i}" for i in range(200)]
    similar_texts += [changed(rng, generate_text("crowd", 80), 3) for _ in range(20)]
    clustered_df = cluster_near_duplicates(documents(split_spark, similar_texts))
    assert collect_results(clustered_df, "duplicates") == brute_force_clusters(
        similar_texts
    )
    assert (
        min(
            salt_counts[keys]
            for keys in ("other", "shingle class", "shingle other_class")
        )
        >= 5
    )


def test_keeps_one_row_per_cluster(spark):
    at_threshold, below_threshold = (
        " ".join(map(str, range(count))) for count in (7, 6)
    )
    rows = [
        *[{"doc_id": 1, "text": "0 1 2 3 4 5 6 7"}] * 2,
        {"doc_id": 2, "text": at_threshold},
        {"doc_id": None, "text": at_threshold},
        {"doc_id": 3, "text": below_threshold},
        {"doc_id": 3, "text": EDGE_CASE_TEXTS[-1]},
        {"doc_id": 4, "text": EDGE_CASE_TEXTS[-1] + " more"},
        *[{"doc_id": 5, "text": None}] * 2,
        {"doc_id": None, "text": "no id"},
    ]
    deduplicated_rows = (
        drop_near_duplicates(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert sorted(map(repr, map(tuple, deduplicated_rows))) == sorted(
        repr(tuple(rows[i].values())) for i in (0, 4, 5, 7, 8, 9)
    )
