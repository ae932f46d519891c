"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

An automaton over every 10-gram would store each word of an item ten times. This one stores seed
patterns of half that length, spaced so that each full n-gram contains one. A seed match is then
verified by looking up the few full n-grams around it.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verdictflow.llm.batches import map_text_batches, whole_text
from verdictflow.llm.frames import filter_by_operator, stored, make_unique_name
from verdictflow.llm.words import ALPHANUMERIC_TABLE

SPAN_SCHEMA = "struct<first_word: long, end_word: long, start: long, end: long>"
OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans array<{SPAN_SCHEMA}>"
)

# Matches the same words as tokenizing with ALPHANUMERIC_TABLE, but in the original text.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def find_benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 2**22,
    into: str = "overlap",
) -> DataFrame:
    """Add the overlap struct ``into``: ``n_words``, ``n_hit``, sorted ``item_ids`` and ``spans``.

    Texts are tokenized by lowercasing ASCII letters and splitting on non-alphanumeric ASCII
    characters. An item has an ``item_id`` and text ``fields``, such as a question and an answer.
    Each field yields all its n-grams of ``window`` words, or one shorter n-gram if it has fewer.
    ``n_hit`` counts the document words covered by any such n-gram. A span is a maximal sequence of
    matched words, given as zero-based, end-exclusive word and code point offsets into the
    original text.

    Null document or item text is treated as empty. Items without an ID still match but are omitted
    from ``item_ids``, and IDs are deduplicated. Each row of ``docs`` is scanned in full and
    independently. If ``items`` is empty, nothing matches.

    Documents are scanned once, without a shuffle. An automaton uses up to 100 times its input size
    in memory, so items exceeding ``automaton_bytes`` in total are sharded across several automata.
    This takes one scan per shard and gives the same result.
    """
    item_texts = items.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*map(whole_text, fields))).alias("text"),
    ).select("item_id", F.col("text").cast("binary"))
    total_bytes = item_texts.agg(
        F.sum(F.length("text") + F.zeroifnull(F.length("item_id")) + 1)
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / automaton_bytes)

    temp_col = make_unique_name(into, *docs.columns)
    docs = docs.withColumn(
        temp_col, F.lit(None).cast(StructType.fromDDL(OVERLAP_SCHEMA))
    )
    for shard_id in range(n_shards):
        shard_df = item_texts.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard_id
        ).distinct()
        scan_fn = partial(_scan_batch, _Matcher.of(shard_df.collect(), window))
        overlap = map_text_batches(
            scan_fn, OVERLAP_SCHEMA, whole_text(), F.col(temp_col)
        )
        docs = (stored(docs) if shard_id else docs).withColumn(temp_col, overlap)
    return docs.withColumn(into, F.col(temp_col)).drop(temp_col)


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop documents in which :func:`find_benchmark_overlap` matches any word."""
    operator = partial(find_benchmark_overlap, items=items, **options)
    return filter_by_operator(docs, operator, lambda overlap: overlap["n_hit"] == 0)


def _join_padded_words(words: Sequence[bytes]) -> str:
    """Join words with spaces and pad both ends, so that only whole words can match."""
    return b" ".join((b"", *words, b"")).decode("latin-1")


@dataclass(frozen=True)
class _Matcher:
    """Maps n-grams to item IDs, with a seed automaton that locates candidate n-grams."""

    owners: dict[bytes, frozenset]
    automaton: ahocorasick.Automaton | None

    @staticmethod
    def of(items: Iterable[tuple], window: int) -> "_Matcher":
        ids_by_ngram = defaultdict(set)
        widths_by_seed = defaultdict(set)
        for item_id, text in items:
            if not (words := bytes(text).translate(ALPHANUMERIC_TABLE).split()):
                continue
            width = min(len(words), window)
            for start in range(len(words) - width + 1):
                ids_by_ngram[b" ".join(words[start : start + width])].add(item_id)
            seed_len = width if len(words) == width else (width + 1) // 2
            for start in range(0, len(words) - seed_len + 1, width - seed_len + 1):
                widths_by_seed[_join_padded_words(words[start : start + seed_len])].add(
                    width
                )
        automaton = ahocorasick.Automaton()
        for seed, widths in widths_by_seed.items():
            automaton.add_word(seed, (seed.count(" ") - 1, tuple(widths)))
        automaton.make_automaton()
        # Intern the ID sets, since most n-grams of an item map to the same item IDs.
        interned_ids = {
            ids: ids - {None} for ids in map(frozenset, ids_by_ngram.values())
        }
        ngram_index = {
            ngram: interned_ids[frozenset(ids)] for ngram, ids in ids_by_ngram.items()
        }
        return _Matcher(ngram_index, automaton if widths_by_seed else None)

    def runs(self, words: Sequence[bytes]) -> dict[tuple[int, int], frozenset]:
        """Map the (start, end) word offsets of each matching n-gram to its item IDs."""
        if not (
            seed_matches := self.automaton
            and list(self.automaton.iter(_join_padded_words(words)))
        ):
            return {}
        space_offsets = accumulate(len(word) + 1 for word in words)
        word_count_by_offset = {
            offset: count for count, offset in enumerate(space_offsets, 1)
        }
        matches = {}
        for offset, (seed_len, widths) in seed_matches:
            end = word_count_by_offset[offset]
            for width in widths:
                for start in range(
                    max(end - width, 0), min(end - seed_len, len(words) - width) + 1
                ):
                    ids = self.owners.get(b" ".join(words[start : start + width]))
                    if ids is not None:
                        matches[start, start + width] = ids
        return matches


def _scan_batch(
    matcher: _Matcher, texts: Sequence[bytes], earlier: pa.Array
) -> list[tuple]:
    return [_scan(matcher, *row) for row in zip(texts, earlier.to_pylist())]


def _scan(matcher: _Matcher, text: bytes, earlier: dict | None) -> tuple:
    words = text.translate(ALPHANUMERIC_TABLE).split()
    matches = matcher.runs(words)
    intervals, item_ids = list(matches), set().union(*set(matches.values()))
    if earlier:
        intervals += [
            (span["first_word"], span["end_word"]) for span in earlier["spans"]
        ]
        item_ids.update(earlier["item_ids"])
    if not intervals:
        return len(words), 0, [], []
    offsets = [word.span() for word in _WORD_PATTERN.finditer(text.decode())]
    spans = [
        (start, end, offsets[start][0], offsets[end - 1][1])
        for start, end in _merge_intervals(intervals)
    ]
    return (
        len(words),
        sum(end - start for start, end, *_ in spans),
        sorted(item_ids),
        spans,
    )


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
