"""Tests for quality metrics, language reference distances and low-quality text filtering."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    documents,
    generate_text,
    collect_results,
)
from verdictflow.llm import jobs
from verdictflow.llm.quality import (
    jensen_shannon_distance,
    judge_quality,
    fit_language_references,
)

CLEAN_DOCS = [
    {"text": generate_text(n, 50 + 9 * n, lang), "lang": lang}
    for lang in COMMON_WORDS
    for n in range(30)
]


def brute_force(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_quality_metrics_match_brute_force(spark):
    numbers = [str(number) for number in range(100)]
    boundary_texts = [" ".join(numbers[:count] + ["a"] * 30) for count in (30, 29)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a b c",
        "a b c",
        " ".join(numbers[:49]),
        " ".join(numbers[:50]),
    ]
    results = collect_results(
        judge_quality(documents(spark, texts), references=[]), "quality"
    )
    assert [row[:6] for row in results] == list(map(brute_force, texts))
    assert all(
        row.kept != row.base_failed and row.char_distance is None for row in results
    )


def test_jensen_shannon_distance_is_sqrt_of_base2_divergence():
    distances = jensen_shannon_distance(
        np.array([[7, 0], [0, 3], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_rejects_low_quality_docs_even_when_duplicates_dominate(spark):
    words = generate_text("junk", 400).split()
    rare_words = [word for word in words if word not in COMMON_WORDS["en"]]
    # Synthetic low-quality text: all caps, leftover markup, a word list and a navigation menu.
    cases = [
        (" ".join(words).upper(), "unusual_characters"),
        ("### ".join(words), "unusual_characters"),
        (" ".join(rare_words), "unusual_words"),
        (" | ".join(rare_words), "unusual_words"),
        ({"text": generate_text(1, 300, "de"), "lang": "en"}, None),
        ({"text": generate_text(2, 300, "de"), "lang": None}, None),
        ({"text": " ".join(rare_words), "lang": "rare"}, None),
        (None, "too_short"),
        ("la " * 60, "repetitive"),
    ]
    cases += [cases[0]] * 100
    docs_df = documents(spark, [text for text, _ in cases] + CLEAN_DOCS)
    results = collect_results(judge_quality(docs_df), "quality")
    assert [row.reason for row in results] == [reason for _, reason in cases] + [
        None
    ] * len(CLEAN_DOCS)
    assert all(row.kept == (row.reason is None) for row in results)
    assert [row.nearest_lang for row in results[4:6]] == ["de", "de"]


def test_language_references_contain_common_words(spark):
    references = fit_language_references(documents(spark, CLEAN_DOCS))
    assert [reference.lang for reference in references] == ["de", "en"]
    for reference in references:
        common_words = COMMON_WORDS[reference.lang]
        assert set(reference.words[: len(common_words)]) == set(common_words)
        assert reference.word_shares[-1] == pytest.approx(0.6, abs=0.05)


def test_quality_verdicts_match_sample_labels(spark, large_archive):
    labels_df = spark.read.parquet(f"{large_archive}/labels.parquet")
    verdicts_df = jobs.quality_verdicts(spark, large_archive).join(labels_df, "doc_id")
    confusion_matrix = Counter(
        verdicts_df.filter("NOT base_failed").select("quality", "kept").collect()
    )
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
