"""Tests for automaton-based benchmark matching, checked against a brute-force n-gram search."""

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    generate_text,
    collect_results,
)
from tests.support import make_dataframe
from verdictflow.llm.decontamination import drop_contaminated, find_benchmark_overlap

SCHEMA = "item_id bigint, question string, answer string"
ITEMS = [
    (2, generate_text("two", 30), "Forty-two!"),
    (10, generate_text("two", 12), None),
    (10, generate_text("ten", 10), ""),
    (None, "nameless item", "..."),
    (7, "la la", generate_text(19_999, 9)),
]


def brute_force(text):
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, *fields in ITEMS:
        for item_words in filter(None, map(plain_words, fields)):
            width = min(len(item_words), 10)
            ngrams = {
                tuple(item_words[i : i + width])
                for i in range(len(item_words) - width + 1)
            }
            for i in range(len(words)):
                if tuple(words[i : i + width]) in ngrams:
                    matched_positions.update(range(i, i + width))
                    matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("automaton_bytes", [2**19, 200])
def test_overlap_matches_brute_force(spark, automaton_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 20)} {generate_text('two', 17).upper().replace('Ö', 'ö')} -- {generate_text('ten', 10)}",
        f"{generate_text('two', 9)} interrupted {generate_text('ten', 9)}",
        "xforty two, forty twox, FORTY\ntwo",
        "a nameless item",
    ]
    overlap_df = find_benchmark_overlap(
        documents(spark, texts),
        make_dataframe(spark, ITEMS, SCHEMA),
        ["question", "answer"],
        automaton_bytes=automaton_bytes,
    )
    assert [row[:3] for row in collect_results(overlap_df, "overlap")] == list(
        map(brute_force, texts)
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Größe: ** Forty -\n TWO, forty two ** and forty two"
    overlap_df = find_benchmark_overlap(
        documents(spark, [text]), make_dataframe(spark, ITEMS, SCHEMA), ["answer"]
    )
    (overlap,) = collect_results(overlap_df, "overlap")
    assert [(*span[:2], text[span.start : span.end]) for span in overlap.spans] == [
        (2, 6, "Forty -\n TWO, forty two"),
        (7, 9, "forty two"),
    ]


def test_empty_benchmark_keeps_all_documents(spark):
    docs = documents(spark, [None, "some text"])
    assert (
        drop_contaminated(
            docs, make_dataframe(spark, [], "item_id bigint, text string")
        ).count()
        == 2
    )
