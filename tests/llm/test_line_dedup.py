"""Tests that line deduplication removes frequent lines and preserves the order of the rest."""

from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_results
from verdictflow.llm.line_dedup import dedupe_lines


def test_threshold_counts_distinct_documents(any_spark):
    texts = [
        "Menu\nfirst\n\nMENU \ntwice\ntwice\ntwice",
        "second\n\n\tmenu\r\ntwice\nÉté",
        "menu",
        *[{"doc_id": 3, "text": "Été\nrepeated row"}] * 3,
        "été\n",
        {"doc_id": None, "text": "last\nmenu"},
    ]
    assert collect_results(
        dedupe_lines(documents(any_spark, texts), min_docs=3), "lines"
    ) == [
        ("first\n\ntwice\ntwice\ntwice", 7, 2),
        ("second\n\ntwice\nÉté", 5, 1),
        ("", 1, 1),
        *[("Été\nrepeated row", 2, 0)] * 3,
        ("été\n", 2, 0),
        ("last", 2, 1),
    ]


def test_null_and_empty_texts_count_as_one_empty_line(spark):
    assert (
        collect_results(dedupe_lines(documents(spark, [None, ""] * 6)), "lines")
        == [("", 1, 0)] * 12
    )


def test_removes_alternating_duplicate_lines_from_long_text(spark):
    lines = EDGE_CASE_TEXTS[-1].split("\n")
    docs = documents(spark, [EDGE_CASE_TEXTS[-1], "\n".join(lines[::2])])
    assert collect_results(dedupe_lines(docs, min_docs=2), "lines") == [
        ("\n".join(lines[1::2]), 20_000, 10_000),
        ("", 10_000, 10_000),
    ]
