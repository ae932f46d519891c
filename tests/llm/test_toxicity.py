"""Tests for exact top-k index search and toxicity scoring, including accuracy on held-out data."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    generate_text,
    collect_results,
)
from tests.support import make_dataframe
from verdictflow.llm import jobs
from verdictflow.llm.block_max import BlockMaxIndex
from verdictflow.llm.toxicity import ModelLimits, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up words used as placeholders for insults.
TOXIC_TERMS = "grubnik snarfle blorpo zounder".split()


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(4)
    return [
        " ".join(
            [
                generate_text(n, 20 + n % 50),
                *rng.choices(TOXIC_TERMS, k=(n % 4 == 0) * (1 + n % 3)),
            ]
        )
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    return make_dataframe(
        spark, [*rows, (0, 0), (1, None), (None, 1), (9_999, 1)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark, examples, labels):
    return fit_toxicity(documents(spark, examples), labels)


@pytest.mark.parametrize("block", [1, 4, 32])
def test_index_search_matches_brute_force_dot_products(block):
    rng = np.random.default_rng(block)
    matrix = rng.integers(1, 4, (500, 30)) * (rng.random((500, 30)) < 0.1) / 4
    index = BlockMaxIndex.of(*matrix.nonzero(), matrix[matrix > 0], 30, block)
    for query in matrix[:100]:
        dot_products = matrix @ query
        expected_ids = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[row]
        ]
        actual_ids, scores = index.search(np.flatnonzero(query), query[query > 0], 7)
        assert (actual_ids.tolist(), scores.tolist()) == (
            expected_ids,
            dot_products[expected_ids].tolist(),
        )


def test_index_search_prunes_blocks_below_top_k_threshold(monkeypatch):
    index = BlockMaxIndex.of(
        np.arange(3_200), np.zeros(3_200, int), np.linspace(0.1, 1, 3_200), 1
    )
    scored_blocks = []
    original_score = BlockMaxIndex._score
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: scored_blocks.extend(args[1]) or original_score(*args),
    )
    assert index.search(np.array([0]), np.array([1.0]), 2)[0].tolist() == [3_199, 3_198]
    assert len(scored_blocks) == 2


def test_neighbours_are_top_k_by_cosine_similarity(spark, examples, model):
    idf = dict(zip([*model.terms.to_pylist(), "other"], model.idf))
    assert set(idf) == {*TOXIC_TERMS, "other"}

    def compute_tfidf(text):
        counts = Counter(word if word in idf else "other" for word in plain_words(text))
        weights = np.array(
            [counts[w] and (1 + math.log(counts[w])) * idf[w] for w in idf]
        )
        return weights / np.linalg.norm(weights)

    texts = [
        f"{generate_text('query', 40)} {' '.join(TOXIC_TERMS[:count])} grubnik"
        for count in (1, 2, 4)
    ]
    results = collect_results(
        score_toxicity(documents(spark, texts), model), "toxicity"
    )
    for text, row in zip(texts, results):
        similarities = {
            doc_id: compute_tfidf(text) @ compute_tfidf(examples[doc_id])
            for doc_id in model.doc_ids
        }
        actual = [neighbour.cosine for neighbour in row.neighbours]
        assert actual == pytest.approx(sorted(similarities.values(), reverse=True)[:10])
        assert actual == pytest.approx(
            [similarities[neighbour.doc_id] for neighbour in row.neighbours]
        )
        assert row.terms[0] == "grubnik" and row.score > 0.8


def test_scores_full_text_and_does_not_flag_edge_cases(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} “SNARFLE” blorpo zounder grubnik!",
        "zounder",
    ]
    *clean_rows, long_text_row, single_word_row = collect_results(
        score_toxicity(documents(spark, texts), model), "toxicity"
    )
    assert all(0 <= row.score < 0.05 and not row.neighbours for row in clean_rows)
    assert (
        long_text_row.score > 0.3
        and set(long_text_row.terms) == set(TOXIC_TERMS)
        and single_word_row.score > 0.3
    )


def test_model_respects_size_limits(spark, examples, labels):
    limits = ModelLimits(examples=100, terms=500, postings=300)
    small_model = fit_toxicity(
        documents(spark, examples), labels, min_odds_ratio=None, limits=limits
    )
    assert 0 < len(small_model.doc_ids) <= 100
    assert len(small_model.index.weights) <= 300 + len(small_model.doc_ids)


def test_scores_are_zero_without_toxic_examples(spark, examples, labels):
    docs_df = documents(spark, examples)
    model = fit_toxicity(docs_df, labels.filter("toxic = 0"))
    assert set(collect_results(score_toxicity(docs_df, model), "toxicity.score")) == {
        0.0
    }


def test_held_out_scores_are_accurate_and_calibrated(spark, large_archive):
    labels = spark.read.parquet(f"{large_archive}/labels.parquet")
    held_out_df = (
        jobs.toxicity_scores(spark, large_archive)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    toxic, predicted, score = np.array(
        held_out_df.select("toxic", "predicted", "score").collect()
    ).T
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.02
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.02)
