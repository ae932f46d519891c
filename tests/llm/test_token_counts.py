"""Tests that incrementally updated token counts match re-tokenizing the full text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_results
from tests.support import make_dataframe
from verdictflow.llm.token_counts import Tokenizer, apply_edits, count_tokens
from verdictflow.llm.token_tree import Edit, TokenTree, edited

EDITS_SCHEMA = "doc_id bigint, start bigint, deleted bigint, inserted string"
TEXT_FRAGMENTS = [*"  \n\x1c\xa0's1.,_", "\r\n", "the", "ing", "ll", "語。😀"]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@settings(max_examples=400, deadline=None, database=None)
@given(TEXT_STRATEGY, st.integers(1, 8), st.data())
def test_token_tree_matches_full_count_after_random_edits(
    tokenizer, text, leaf_chars, data
):
    tree = TokenTree.of(text, tokenizer.count, leaf_chars)
    for _ in range(3):
        assert (tree.chars[1], tree.tokens[1]) == (len(text), tokenizer.count(text))
        offsets = sorted(data.draw(st.lists(st.integers(0, len(text)), max_size=6)))
        edits = [
            Edit(start, end, data.draw(TEXT_STRATEGY))
            for start, end in zip(offsets[::2], offsets[1::2])
        ]
        tree.edit(text, edits, tokenizer.count, leaf_chars)
        text = edited(text, edits, 0, len(text))
    assert tree.tokens[1] == tokenizer.count(text)


def test_count_tokens_matches_tokenizer_on_edge_cases(spark, tokenizer):
    token_counts = collect_results(
        count_tokens(documents(spark, EDGE_CASE_TEXTS), tokenizer), "tokens.n_tokens"
    )
    assert token_counts == [tokenizer.count(text or "") for text in EDGE_CASE_TEXTS]


def test_persisted_trees_are_updated_incrementally(spark, tokenizer, out):
    text = EDGE_CASE_TEXTS[-1]
    count_tokens(documents(spark, [text]), tokenizer).write.parquet(out)
    df = spark.read.parquet(out)
    for start in (500_000, 3):
        df = apply_edits(
            df,
            make_dataframe(spark, [(0, start, 9, "<|endoftext|>")], EDITS_SCHEMA),
            tokenizer,
        )
        text = f"{text[:start]}<|endoftext|>{text[start + 9 :]}"
    (row,) = df.collect()
    assert (row.text, row.tokens.n_tokens) == (text, tokenizer.count(text))
    assert 0 < row.tokens.encoded_chars < 3 * tokenizer.leaf_chars


def test_apply_edits_handles_duplicate_overlapping_and_invalid_edits(
    any_spark, tokenizer
):
    edits = [
        *[(0, 0, 3, "ONE")] * 2,
        (0, 2, 3, "overlaps"),
        (0, 8, 5, None),
        (0, 8, 6, "too long"),
        (1, 0, None, "b"),
        (1, 0, 0, "a"),
        *[(2, start, 0, "outside") for start in (None, -1, *range(5, 300))],
        (2, 2**63 - 1, 2**63 - 1, "far outside"),
        (9, 0, 0, "unknown"),
        (None, 0, 0, "no id"),
    ]
    counts_df = count_tokens(
        documents(any_spark, ["one two three", None, "same", None]), tokenizer
    )
    result_df = apply_edits(
        counts_df, make_dataframe(any_spark, edits, EDITS_SCHEMA), tokenizer
    ).orderBy("doc_id")
    columns = ("text", "tokens.n_tokens", "tokens.n_applied", "tokens.n_rejected")
    assert result_df.select(*columns).collect() == [
        ("ONE two ", 3, 2, 2),
        ("a", 1, 1, 1),
        ("same", 1, 0, 298),
        (None, 0, 0, 0),
    ]
