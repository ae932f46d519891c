"""Quality filtering that keeps documents resembling prose in one of the corpus's languages.

Each text is profiled by two histograms: the relative frequencies of its character classes and of a
language's most common words. All-caps text, leftover markup, menus and word lists are far from
every language in at least one of them, as measured by Jensen-Shannon distance (0 for identical
histograms, 1 for disjoint ones).
"""

import string
import unicodedata
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictflow.llm.batches import map_text_batches, group_values_by_row, whole_text
from verdictflow.llm.frames import filter_by_operator, stored
from verdictflow.llm.words import IDENTITY_TABLE, Words, lookup_word_ids, count_pairs
from verdictflow.runtime.folders import scratch_scope

QUALITY_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string,
    nearest_lang string, char_distance double, word_distance double
"""

SYMBOLS = "#*$%&|<>"
CHAR_CLASSES = ("letter", "capital", "digit", "space", "punctuation", "symbol", "other")
# Maps each major Unicode category to a character class.
_UNICODE_CATEGORY_TO_CLASS = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
    "S": "symbol",
    "C": "other",
}
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
# Shares are fixed-point integers at these scales, so sums and medians do not depend on row order.
_CHAR_PARTS, _WORD_PARTS = 2_000, 1_000_000
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and settings for fitting language references."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.3
    max_word_distance: float = 0.35
    chance_allowance: float = 1.0
    """Tolerance for sampling noise, as a multiple of the divergence expected at a text's length."""
    common_words: int = 24
    common_word_chars: int = 6
    """Maximum length of a common word. Common words are function words, which are short."""
    min_reference_docs: int = 10
    max_references: int = 1_000
    """Caps the references sent to every task. Languages with the most documents take priority."""


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over ``CHAR_CLASSES`` and over its common words.

    The last bin of ``word_shares`` covers all other words.
    """

    lang: str | None
    char_shares: np.ndarray
    words: tuple[str, ...]
    word_shares: np.ndarray


def fit_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Fit one reference per ``lang`` (including null) from documents of at least ``min_words``.

    No clean sample is required: profiles are deduplicated, documents are weighted equally, common
    words are ranked by document frequency, and character shares are medians, which are robust to
    outliers.
    """
    schema = "n_words long, chars array<int>, word array<string>, count array<int>"
    profile = map_text_batches(partial(_profile_texts, rules), schema, whole_text())
    with scratch_scope(docs.sparkSession):
        profiles = stored(
            docs.select(F.col("lang").cast("string"), profile.alias("profile"))
            .select("lang", "profile.*")
            .filter(F.col("n_words") >= max(rules.min_words, 1))
            .distinct()
        )
        top_lang_counts = (
            profiles.groupBy("lang")
            .count()
            .filter(F.col("count") >= rules.min_reference_docs)
            .orderBy(F.desc("count"), "lang")
            .take(rules.max_references)
        )
        langs = [row.lang for row in top_lang_counts]
        profiles = profiles.filter(
            F.coalesce(profiles.lang.isin(langs), profiles.lang.isNull())
        )
        char_shares = _compute_median_char_shares(profiles)
        word_shares = _find_common_words(profiles, rules.common_words)
    return [
        LanguageReference(
            lang,
            (char_shares[lang] + 1e-9) / (char_shares[lang] + 1e-9).sum(),
            tuple(word_shares[lang]),
            np.array(
                [
                    *word_shares[lang].values(),
                    max(0.0, 1 - sum(word_shares[lang].values())),
                ]
            ),
        )
        for lang in langs
    ]


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[LanguageReference] | None = None,
    into: str = "quality",
) -> DataFrame:
    """Add a struct column ``into`` with quality metrics, ``kept`` and any rejection ``reason``.

    Words are delimited by ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols`` (characters in ``SYMBOLS``), ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line), ``n_repeat_words`` (words in repeated trigrams) and the
    character and word distances to the nearest language.

    ``base_failed`` flags texts that are too repetitive or too short for a meaningful histogram.
    Any other text is kept if its two distances fall within the ellipse whose semi-axes are their
    thresholds, so one large distance or two moderately large ones reject it. The thresholds are
    relaxed for short texts to allow for sampling noise.

    ``references`` are fitted on ``docs`` by default. The nearest reference is used (the first on
    ties), so an incorrect or null ``lang`` is tolerated. If a text's ``lang`` has no reference,
    only its character distance is checked. With no references at all, only the base rules apply.
    Null and empty texts have no words, fail the base rules and get null distances. Each row is
    evaluated in full and independently.
    """
    if references is None:
        references = fit_language_references(docs, rules)
    evaluate = partial(_evaluate_quality, rules, references)
    lang = F.col("lang").cast("string")
    return docs.withColumn(
        into, map_text_batches(evaluate, QUALITY_SCHEMA, whole_text(), lang)
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that pass :func:`judge_quality`."""
    return filter_by_operator(
        docs, partial(judge_quality, **options), lambda quality: quality["kept"]
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance from each row of counts to a distribution."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        entropy((probs + reference) / 2) - (entropy(probs) + entropy(reference)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _compute_median_char_shares(profiles: DataFrame) -> dict:
    """Compute the exact median share per language and character class.

    Each median comes from a histogram whose row count is bounded by ``_CHAR_PARTS``.
    """
    window = Window.partitionBy("lang", "class")
    running_total, total = (
        F.sum("count").over(w) for w in (window.orderBy("share"), window)
    )
    medians = (
        profiles.select("lang", F.posexplode("chars").alias("class", "share"))
        .groupBy("lang", "class", "share")
        .count()
        .withColumn("upper_half", 2 * running_total >= total)
        .filter("upper_half")
        .groupBy("lang", "class")
        .min("share")
    )
    shares_by_lang = defaultdict(lambda: np.zeros(len(CHAR_CLASSES)))
    for lang, char_class, share in medians.collect():
        shares_by_lang[lang][char_class] = share
    return shares_by_lang


def _find_common_words(profiles: DataFrame, top_n: int) -> dict:
    """Return each language's top words by document frequency, with their mean document share."""
    doc_counts = dict(profiles.groupBy("lang").count().collect())
    rank_window = Window.partitionBy("lang").orderBy(
        F.desc("docs"), F.desc("parts"), "word"
    )
    top_words = (
        profiles.select("lang", "n_words", F.inline(F.arrays_zip("word", "count")))
        .groupBy("lang", "word")
        .agg(
            F.expr("count(*) docs"),
            F.expr(f"sum(count * {_WORD_PARTS}L div n_words) parts"),
        )
        .select(F.row_number().over(rank_window).alias("rank"), "lang", "word", "parts")
        .filter(F.col("rank") <= top_n)
    )
    shares_by_lang = defaultdict(dict)
    for _, lang, word, share_sum in sorted(
        top_words.collect(), key=lambda row: row.rank
    ):
        shares_by_lang[lang][word] = share_sum / _WORD_PARTS / doc_counts[lang]
    return shares_by_lang


def _classify_char(character: str) -> int:
    if character.isspace():
        return CHAR_CLASSES.index("space")
    if character in SYMBOLS:
        return CHAR_CLASSES.index("symbol")
    category = unicodedata.category(character)
    return CHAR_CLASSES.index(
        "capital" if category == "Lu" else _UNICODE_CATEGORY_TO_CLASS[category[0]]
    )


def _count_char_classes(texts: Sequence[bytes]) -> np.ndarray:
    utf32_texts = [text.decode().encode("utf-32-le") for text in texts]
    code_points = np.frombuffer(b"".join(utf32_texts), np.uint32)
    class_ids = np.bincount(code_points)
    for code_point in np.flatnonzero(class_ids):
        class_ids[code_point] = _classify_char(chr(code_point))
    offsets = np.repeat(
        np.arange(len(texts)) * len(CHAR_CLASSES),
        [len(text) // 4 for text in utf32_texts],
    )
    counts = np.bincount(
        offsets + class_ids[code_points], minlength=len(texts) * len(CHAR_CLASSES)
    )
    return counts.reshape(len(texts), len(CHAR_CLASSES))


def _normalize_vocabulary(words: Words) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)


def _profile_texts(rules: QualityRules, texts: Sequence[bytes]) -> dict:
    words = Words.of(texts, IDENTITY_TABLE)
    char_counts = _count_char_classes(texts)
    vocab = _normalize_vocabulary(words)
    short_words = vocab.filter(
        pc.less_equal(pc.utf8_length(vocab), rules.common_word_chars)
    ).unique()
    # Sort so that identical texts produce identical profiles regardless of their batch slice.
    candidates = short_words.filter(
        pc.match_substring_regex(short_words, r"^[\pL\pM]+$")
    ).sort()
    rows, ids, counts = count_pairs(
        words.rows, lookup_word_ids(vocab, candidates)[words.codes]
    )
    shares = (
        char_counts
        * _CHAR_PARTS
        / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
    )
    return {
        "n_words": words.counts,
        "chars": list(shares.round().astype(np.int32)),
        "word": group_values_by_row(rows, len(texts), candidates.take(ids)),
        "count": group_values_by_row(rows, len(texts), counts.astype(np.int32)),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    row_word_keys = (words.rows << 32 | words.codes).astype(np.uint64)
    ngram_starts, hashes = words.windows(row_word_keys, _REPEAT_NGRAM_SIZE)
    ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    repeat_starts = ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(row_word_keys), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        is_repeated[repeat_starts + offset] = True
    return np.bincount(words.rows[is_repeated], minlength=len(words.counts))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_distances(
    references: Sequence[LanguageReference], words: Words, char_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character and word distance matrices, each with one row per reference."""
    reference_vocab = pa.array(
        [word for ref in references for word in ref.words], pa.string()
    ).unique()
    rows, ids, counts = count_pairs(
        words.rows,
        lookup_word_ids(_normalize_vocabulary(words), reference_vocab)[words.codes],
    )
    char_distances, word_distances = [], []
    for reference in references:
        bins = lookup_word_ids(reference_vocab, pa.array(reference.words, pa.string()))[
            ids
        ]
        histograms = np.zeros((len(char_counts), len(reference.word_shares)))
        histograms[rows, bins] = counts
        histograms[:, -1] = words.counts - histograms[:, :-1].sum(axis=1)
        char_distances.append(
            jensen_shannon_distance(char_counts, reference.char_shares)
        )
        word_distances.append(
            jensen_shannon_distance(histograms, reference.word_shares)
        )
    return np.array(char_distances), np.array(word_distances)


def _compute_distance_threshold(
    rules: QualityRules, max_distance: float, n_bins: int, sample_sizes: np.ndarray
) -> np.ndarray:
    """Relax ``max_distance`` to allow for sampling noise.

    A sample of size n drawn from the reference diverges from it by about (n_bins - 1) / (8 n ln 2).
    """
    expected_divergence = (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_sizes, 1))
    return np.sqrt(max_distance**2 + rules.chance_allowance * expected_divergence)


def _check_divergence(
    rules: QualityRules,
    references: Sequence[LanguageReference],
    words: Words,
    char_counts: np.ndarray,
    langs: pa.Array,
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return the nearest-reference fields and the character and word outlier masks."""
    if not references:
        nulls = [None] * len(char_counts)
        no_outliers = np.zeros(len(char_counts), bool)
        fields = dict.fromkeys(
            ("nearest_lang", "char_distance", "word_distance"), nulls
        )
        return fields, no_outliers, no_outliers
    reference_langs = [reference.lang for reference in references]
    is_comparable = np.array(
        [lang is None or lang in reference_langs for lang in langs.to_pylist()]
    )
    char_distances, word_distances = _compute_distances(references, words, char_counts)
    char_threshold = _compute_distance_threshold(
        rules, rules.max_char_distance, len(CHAR_CLASSES), char_counts.sum(axis=1)
    )
    word_threshold = _compute_distance_threshold(
        rules, rules.max_word_distance, rules.common_words + 1, words.counts
    )
    char_ratio = char_distances / char_threshold
    word_ratio = is_comparable * word_distances / word_threshold
    combined_ratio = np.hypot(char_ratio, word_ratio)
    nearest = combined_ratio.argmin(axis=0), np.arange(len(char_counts))
    is_outlier = combined_ratio[nearest] > 1
    chars_dominate = (char_ratio >= word_ratio)[nearest]
    has_words = words.counts > 0
    fields = {
        "nearest_lang": np.where(
            has_words, np.array(reference_langs, object)[nearest[0]], None
        ),
        "char_distance": np.where(has_words, char_distances[nearest], np.nan),
        "word_distance": np.where(
            has_words & is_comparable, word_distances[nearest], np.nan
        ),
    }
    return fields, is_outlier & chars_dominate, is_outlier & ~chars_dominate


def _evaluate_quality(
    rules: QualityRules,
    references: Sequence[LanguageReference],
    texts: Sequence[bytes],
    langs: pa.Array,
) -> dict:
    words = Words.of(texts, IDENTITY_TABLE)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    repeat_counts = _count_repeated_words(words)
    fields, is_char_outlier, is_word_outlier = _check_divergence(
        rules, references, words, _count_char_classes(texts), langs
    )
    failures = {
        "too_short": words.counts < rules.min_words,
        "repetitive": 100 * repeat_counts > rules.max_repeat_percent * words.counts,
        "unusual_characters": is_char_outlier,
        "unusual_words": is_word_outlier,
    }
    return fields | {
        "n_words": words.counts,
        "word_chars": np.bincount(words.rows, word_lengths, len(texts)).astype(
            np.int64
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS.encode())) for text in texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": repeat_counts,
        "base_failed": failures["too_short"] | failures["repetitive"],
        "kept": ~np.any(list(failures.values()), axis=0),
        "reason": np.select(list(failures.values()), list(failures), None),
    }
