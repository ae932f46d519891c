"""Tests for exact matching of licence names and fuzzy matching of licence notices."""

import random

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    generate_text,
    collect_results,
    write_corpus,
)
from verdictflow.llm import jobs
from verdictflow.llm.licence_templates import NOTICES, Template
from verdictflow.llm.licences import scan_licences

BASE_LICENCE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BSD = (
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:"
)


def brute_force(text):
    words = plain_words(text)
    matches = [
        (start, label)
        for phrase, label in BASE_LICENCE_LABELS.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_common_licence_names_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    words = "MIT mit-License license, Apache general Public lesser licenses the émit".split()
    texts = [*EDGE_CASE_TEXTS, "ends in MIT", "License starts", "MIT license " * 20_000]
    texts += [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(200)]
    corpus = write_corpus(tmp_path, documents=list(enumerate(texts)))
    results = sorted(jobs.licence_scan(spark, corpus).collect())
    assert [row[1:6] for row in results] == list(map(brute_force, texts))
    for row in results:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else (row.score == 0)


def test_each_notice_matches_once_at_correct_offset(spark):
    texts = [
        f"{generate_text(1, 30)} {notice.text} {generate_text(2, 30)}"
        for notice in NOTICES
    ]
    results = collect_results(
        scan_licences(documents(spark, texts), NOTICES), "licences"
    )
    assert [row.matches for row in results] == [
        [(30, 30 + len(plain_words(notice.text)), i, notice.label, 1.0)]
        for i, notice in enumerate(NOTICES)
    ]


def test_notice_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    texts = [
        BSD.replace("modification,", "any kind of modification,"),
        BSD.replace("the following", "these"),
        f"{BSD}\n{BSD}",
        BSD.replace("are permitted", "are not permitted"),
        BSD.replace("with or without\n * modification, ", "").replace(
            "following", "two"
        ),
        " ".join(reversed(BSD.split())),
    ]
    results = collect_results(scan_licences(documents(spark, texts)), "licences")
    assert [[match.score for match in row.matches] for row in results] == [
        [1.0],
        [19 / 21],
        [1.0, 1.0],
        [],
        [],
        [],
    ]


def test_custom_templates_allow_overlapping_matches(spark):
    templates = [Template("echo", "{{la la}}", 0.5), Template("word", "LA")]
    (result,) = collect_results(
        scan_licences(documents(spark, ["la la la"]), templates), "licences"
    )
    assert [match[:3] for match in result.matches] == [
        (0, 1, 1),
        (0, 2, 0),
        (1, 2, 1),
        (1, 3, 0),
        (2, 3, 1),
    ]
    assert (result.labels, result.score) == (["echo", "word"], 1.0)
