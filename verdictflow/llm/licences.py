"""Detect licence names and notices using a positional inverted index of their rarest words.

A template that allows m missing words is indexed by its m + 2 rarest words (its anchors), so any
match contains at least two of them. Each anchor hit implies a start position for the template.
Sequence alignment and key phrase checks run only where enough anchors agree on a start.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from verdictflow.llm.batches import (
    map_text_batches,
    concat_ranges,
    compute_row_offsets,
    whole_text,
)
from verdictflow.llm.licence_templates import TEMPLATES, Template
from verdictflow.llm.words import ALPHANUMERIC_TABLE, Words, lookup_word_ids

LICENCES_SCHEMA = """
    n_words long, labels array<string>, score double,
    matches array<struct<
        first_word: long, end_word: long, template: int, label: string, score: double
    >>
"""

_KEY_PHRASE_PATTERN = re.compile(r"\{\{(.*?)\}\}", re.DOTALL)
_MIN_ANCHOR_MATCHES = 2


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    into: str = "licences",
) -> DataFrame:
    """Add a struct column ``into``: ``n_words``, sorted ``labels``, top ``score`` and ``matches``.

    Texts are tokenized with A-Z lowercased and non-alphanumeric ASCII characters as separators, so
    comment markers and line breaks are ignored. A match must contain the template's key phrases
    word for word and at least ``min_coverage`` of its words in order. Inserted words have the same
    limit as missing words. Each match reports its zero-based start and end word offsets, its
    ``template`` index, its ``label``, and a ``score`` of coverage times template strength.
    Matches are sorted by position; matches of different templates may overlap.

    A null or empty text has no words, no matches and a score of 0. Each row is scanned in full and
    independently, with no shuffle.
    """
    index = _Index.of(templates, min_coverage)
    return docs.withColumn(
        into, map_text_batches(index.describe, LICENCES_SCHEMA, whole_text())
    )


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template encoded as word ids. A match may omit up to ``slack`` words."""

    template: Template
    words: list[int]
    phrases: list[list[int]]
    slack: int

    def match(self, word_ids: np.ndarray, start: int) -> tuple[int, int, float] | None:
        """Return the start, end and coverage of a match starting near ``start``, or None."""
        offset = max(start - self.slack, 0)
        window = word_ids[offset : start + len(self.words) + 2 * self.slack].tolist()
        if not self.slack:
            return (offset, offset + len(window), 1.0) if window == self.words else None
        if not all(_contains_phrase(window, phrase) for phrase in self.phrases):
            return None
        *blocks, _ = SequenceMatcher(
            None, window, self.words, False
        ).get_matching_blocks()
        n_matched = sum(block.size for block in blocks)
        if n_matched < len(self.words) - self.slack:
            return None
        end = offset + blocks[-1].a + blocks[-1].size
        return offset + blocks[0].a, end, n_matched / len(self.words)


@dataclass(frozen=True)
class _Index:
    """Inverted index from each anchor word to its (template, offset) postings."""

    vocabulary: pa.StringArray
    wordings: list[_EncodedTemplate]
    first_posting: np.ndarray
    templates: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(templates: Sequence[Template], min_coverage: float) -> "_Index":
        tokenized = [_tokenize(template.text) for template in templates]
        if not 0 < min_coverage <= 1 or not tokenized or not all(tokenized):
            raise ValueError(
                "give templates that have words, and a coverage above 0 and up to 1"
            )
        frequency = Counter(word for words in tokenized for word in set(words))
        # Assign ids by descending IDF. Ties go to longer words, which tend to be rarer elsewhere.
        vocabulary = sorted(
            frequency, key=lambda word: (frequency[word], -len(word), word)
        )
        word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}

        def encode(text: str) -> list[int]:
            return [word_to_id[word] for word in _tokenize(text)]

        encoded_templates, postings = [], []
        for template in templates:
            words = encode(template.text)
            phrases = [
                encode(phrase) for phrase in _KEY_PHRASE_PATTERN.findall(template.text)
            ]
            min_words = max(
                math.ceil(round(min_coverage * len(words), 9)),
                sum(map(len, phrases)),
                1,
            )
            slack = len(words) - min_words
            anchors = sorted(range(len(words)), key=words.__getitem__)[
                : slack + _MIN_ANCHOR_MATCHES
            ]
            postings += [
                (words[offset], len(encoded_templates), offset) for offset in anchors
            ]
            encoded_templates.append(_EncodedTemplate(template, words, phrases, slack))
        anchors, template_ids, offsets = np.array(sorted(postings)).T
        first_posting = compute_row_offsets(anchors, len(vocabulary))
        return _Index(
            pa.array(vocabulary),
            encoded_templates,
            first_posting,
            template_ids,
            offsets,
        )

    def describe(self, texts: Sequence[bytes]) -> dict:
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        word_ids = lookup_word_ids(words.vocabulary, self.vocabulary)[words.codes]
        word_ids_by_row = np.split(word_ids, words.starts[1:])
        results: list[list[tuple]] = [[] for _ in texts]
        for template_id, row, start in self._candidates(words, word_ids):
            encoded_template, matches = self.wordings[template_id], results[row]
            if not (match := encoded_template.match(word_ids_by_row[row], start)):
                continue
            first_word, end_word, coverage = match
            score = coverage * encoded_template.template.strength
            matches.append(
                (
                    first_word,
                    end_word,
                    template_id,
                    encoded_template.template.label,
                    score,
                )
            )
            # Deduplicate: inserted or missing words give one notice several candidate starts.
            if encoded_template.slack and len(matches) > 1:
                _, prev_end, prev_template_id, _, prev_score = matches[-2]
                if (
                    prev_template_id == template_id
                    and first_word + encoded_template.slack < prev_end
                ):
                    del matches[-2 if score > prev_score else -1]
        return {
            "n_words": words.counts,
            "labels": [
                sorted({label for *_, label, _ in matches}) for matches in results
            ],
            "score": [
                max((score for *_, score in matches), default=0.0)
                for matches in results
            ],
            "matches": [sorted(matches) for matches in results],
        }

    def _candidates(
        self, words: Words, word_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return the (template, row, start) candidates with enough anchor hits, in sorted order."""
        positions = np.flatnonzero(word_ids >= 0)
        posting_counts = np.diff(self.first_posting)[word_ids[positions]]
        postings = concat_ranges(
            self.first_posting[word_ids[positions]], posting_counts
        )
        positions = np.repeat(positions, posting_counts)
        rows = words.rows[positions]
        template_ids = self.templates[postings]
        starts = positions - words.starts[rows] - self.offsets[postings]

        # Pack each hit into one integer key. The stride separates different templates and rows.
        stride = words.counts.max() + 2 * max(
            len(template.words) for template in self.wordings
        )
        hit_keys = (template_ids * len(words.counts) + rows) * stride + starts
        keys, first_idx, hit_counts = np.unique(
            hit_keys, return_index=True, return_counts=True
        )
        slack = np.array([template.slack for template in self.wordings])
        min_hits = np.bincount(self.templates) - slack
        cum_hits = np.append(0, np.cumsum(hit_counts))
        end_idx = np.searchsorted(
            keys, keys + slack[template_ids[first_idx]], side="right"
        )
        selected = first_idx[
            cum_hits[end_idx] - cum_hits[:-1] >= min_hits[template_ids[first_idx]]
        ]
        return zip(
            template_ids[selected].tolist(),
            rows[selected].tolist(),
            starts[selected].tolist(),
        )


def _tokenize(text: str) -> list[str]:
    return [
        word.decode() for word in text.encode().translate(ALPHANUMERIC_TABLE).split()
    ]


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(words[i : i + len(phrase)] == phrase for i in range(len(words)))
