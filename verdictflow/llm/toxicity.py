"""Toxicity scoring with a k-nearest-neighbour classifier over TF-IDF cosine similarity.

Toxic content is usually a few words in a text about something else, so with the full vocabulary
the nearest neighbours match on topic rather than toxicity. The vectors therefore have one dimension
per discriminative term, selected using the labels, and one shared dimension for all other words.
The search is exact in this feature space.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdictflow.llm.batches import (
    map_text_batches,
    group_values_by_row,
    compute_row_offsets,
    whole_text,
)
from verdictflow.llm.block_max import BlockMaxIndex
from verdictflow.llm.frames import stored
from verdictflow.llm.words import (
    ALPHANUMERIC_TABLE,
    Words,
    lookup_word_ids,
    count_pairs,
)
from verdictflow.runtime.folders import scratch_scope

TOXICITY_SCHEMA = """
    score double, vote double, terms array<string>,
    neighbours array<struct<doc_id: long, toxic: boolean, cosine: double>>
"""

_MINHASH_SHINGLE_WIDTH = 5
_NUM_FOLDS = 4
_CONFIDENCE_Z_SCORE = 2.0
# Added to each neighbour's distance so that an exact match does not dominate the vote.
_MIN_DISTANCE = 0.1


@dataclass(frozen=True)
class ModelLimits:
    """Size limits for the model, which is broadcast to every task."""

    examples: int = 30_000
    terms: int = 100_000
    postings: int = 3_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index and the logistic curve (slope, intercept) that maps votes to probabilities."""

    terms: pa.StringArray
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    prior: float
    """The toxic rate among examples with no selected terms. They share one vector, so they are not
    indexed and instead cast a single vote, weighted as ``neighbours / 2`` such examples."""
    curve: tuple[float, float] | None = None

    def report(self) -> Column:
        """Return the struct column that :func:`score_toxicity` adds."""
        return map_text_batches(self._describe, TOXICITY_SCHEMA, whole_text())

    def _describe(self, texts: Sequence[bytes]) -> dict:
        words = _tokenize(texts)
        term_counts = count_pairs(
            words.rows, lookup_word_ids(words.vocabulary, self.terms)[words.codes]
        )
        rows, term_ids, weights = _build_unit_vectors(
            *term_counts, words.counts, self.idf
        )
        offsets = compute_row_offsets(rows, len(texts))
        votes = np.full(len(texts), self.prior)
        neighbours = [[]] * len(texts)
        for row in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            votes[row], neighbours[row] = self._vote(
                term_ids[row_slice], weights[row_slice]
            )
        order = np.lexsort((-weights, rows))
        order = order[term_ids[order] < len(self.terms)]
        return {
            "score": (
                _sigmoid(self.curve[0] * votes + self.curve[1]) if self.curve else votes
            ),
            "vote": votes,
            "terms": group_values_by_row(
                rows[order], len(texts), self.terms.take(term_ids[order])
            ),
            "neighbours": neighbours,
        }

    def _vote(
        self, term_ids: np.ndarray, weights: np.ndarray
    ) -> tuple[float, list[tuple]]:
        nearest, cosines = self.index.search(term_ids, weights, self.neighbours)
        toxic = self.toxic[nearest]
        similarities = np.append(cosines, weights[-1])
        vote_weights = similarities / (1 - similarities + _MIN_DISTANCE)
        vote_weights[-1] *= self.neighbours / 2
        vote = np.average(np.append(toxic, self.prior), weights=vote_weights)
        return vote, list(zip(self.doc_ids[nearest].tolist(), toxic.tolist(), cosines))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 10,
    min_odds_ratio: float | None = 6.0,
    limits: ModelLimits = ModelLimits(),
) -> ToxicityModel:
    """Fit and calibrate a model on a sample of the documents in ``labels`` (doc_id, toxic).

    A lowercased word is selected as a term if its whole confidence interval puts the odds of a
    toxic label ``min_odds_ratio`` times higher or lower; ``None`` disables this filter. At most
    ``limits.examples`` documents are sampled, by hash. Exact duplicates and most near-duplicates
    are removed, as their rare words would otherwise appear discriminative. Calibration uses a
    held-out quarter of the examples, scored against the rest.

    Null labels and labels without a document are ignored. Conflicting labels resolve to toxic, and
    the maximum text is used if an id has several. Without toxic examples every score is 0. If the
    holdout set lacks either class, the raw vote is used as the score.
    """
    with scratch_scope(docs.sparkSession):
        examples = stored(_sample_examples(docs, labels, limits.examples))
        is_holdout = F.pmod(F.xxhash64("family"), _NUM_FOLDS) == 0
        fold_model = _build_knn_model(
            examples.filter(~is_holdout), neighbours, min_odds_ratio, limits
        )
        votes = (
            examples.filter(is_holdout)
            .select(fold_model.report()["vote"].alias("vote"), "toxic")
            .toArrow()
        )
        curve = _fit_platt_scaling(
            *(column.to_numpy() for column in votes.sort_by("vote").columns)
        )
        return replace(
            _build_knn_model(examples, neighbours, min_odds_ratio, limits), curve=curve
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, into: str = "toxicity"
) -> DataFrame:
    """Add the struct column ``into`` with the calibrated ``score``, raw ``vote`` and evidence.

    The evidence is the matched ``terms``, by descending weight, and the ``neighbours``
    (doc_id, toxic, cosine), nearest first with ties broken by index order. A text with no matched
    terms, including a null or empty one, has no neighbours and is scored from the prior. The score
    depends only on the full text, so identical texts get identical scores. No shuffle is needed.
    """
    return docs.withColumn(into, model.report())


def _tokenize(texts: Sequence[bytes]) -> Words:
    """Split texts into lowercase tokens of Unicode letters and digits."""
    lowered = pc.utf8_lower(pa.array(texts, pa.binary()).view(pa.string()))
    cleaned = pc.replace_substring_regex(lowered, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return Words.of(
        cleaned.view(pa.binary()).to_numpy(zero_copy_only=False), ALPHANUMERIC_TABLE
    )


def _profile_texts(texts: Sequence[bytes]) -> dict:
    words = _tokenize(texts)
    rows, codes, counts = count_pairs(words.rows, words.codes)
    shingle_sets = words.shingle_sets(_MINHASH_SHINGLE_WIDTH)
    return {
        # MinHash: two texts share a minimum hash with probability equal to their Jaccard similarity.
        "family": [
            int(shingles[0]) if len(shingles) else 0 for shingles in shingle_sets
        ],
        "n_words": words.counts,
        "term": group_values_by_row(rows, len(texts), words.vocabulary.take(codes)),
        "count": group_values_by_row(rows, len(texts), counts.astype(np.int32)),
    }


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sample = stored(
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
        .join(docs, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    schema = "family long, n_words long, term array<string>, count array<int>"
    rank = F.row_number().over(Window.partitionBy("family", "toxic").orderBy("doc_id"))
    return (
        docs.join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("profile", map_text_batches(_profile_texts, schema, whole_text()))
        .select("doc_id", "toxic", "text", "profile.*")
        .withColumn("rank", rank)
        .filter("rank = 1")
    )


def _build_knn_model(
    examples: DataFrame,
    neighbours: int,
    min_odds_ratio: float | None,
    limits: ModelLimits,
) -> ToxicityModel:
    n_examples, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    postings = examples.selectExpr(
        "doc_id", "toxic", "n_words", "inline(arrays_zip(term, count))"
    )
    terms, doc_freqs = _select_discriminative_terms(
        postings, n_toxic / max(n_examples, 1), min_odds_ratio, limits
    )
    term_lookup = pa.table({"term": terms, "id": np.arange(len(terms))})
    matched = (
        postings.join(
            F.broadcast(examples.sparkSession.createDataFrame(term_lookup)), "term"
        )
        .select("doc_id", "toxic", "n_words", "id", "count")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("id", "ascending")])
    )
    posting_doc_ids, labels, n_words, term_ids, counts = (
        column.to_numpy() for column in matched.columns
    )
    doc_ids, doc_starts, rows = np.unique(
        posting_doc_ids, return_index=True, return_inverse=True
    )
    idf = 1 + np.log((1 + n_examples) / (1 + np.append(doc_freqs, n_examples)))
    # Cluster examples by their top term so they share blocks, keeping the block-max bounds tight.
    order = np.argsort(
        term_ids[np.lexsort((-idf[term_ids], -counts, rows))[doc_starts]], kind="stable"
    )
    rows, term_ids, weights = _build_unit_vectors(
        rows, term_ids, counts, n_words[doc_starts], idf
    )
    index = BlockMaxIndex.of(np.argsort(order)[rows], term_ids, weights, len(idf))
    prior = (n_toxic - labels[doc_starts].sum()) / max(n_examples - len(doc_ids), 1)
    return ToxicityModel(
        terms,
        idf,
        index,
        doc_ids[order],
        labels[doc_starts][order],
        neighbours,
        float(prior),
    )


def _select_discriminative_terms(
    postings: DataFrame,
    base_rate: float,
    min_odds_ratio: float | None,
    limits: ModelLimits,
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the selected terms, most discriminative first, and their document frequencies."""
    n = F.col("n")
    toxic = F.col("toxic")
    z2 = _CONFIDENCE_Z_SCORE**2
    term_stats = postings.groupBy("term").agg(
        F.count("*").alias("n"), F.count_if(toxic).alias("toxic")
    )
    if min_odds_ratio is not None:
        # Wilson score interval for the toxic rate among examples containing the term.
        midpoint = (toxic + z2 / 2) / (n + z2)
        margin = F.sqrt(z2 * (toxic * (n - toxic) / n + z2 / 4)) / (n + z2)
        high, low = (
            r * base_rate / (r * base_rate + 1 - base_rate)
            for r in (min_odds_ratio, 1 / min_odds_ratio)
        )
        term_stats = term_stats.filter(
            (midpoint - margin > high) | (midpoint + margin < low)
        )
    significance = F.abs(toxic - base_rate * n) / F.sqrt(n)
    top_terms = (
        term_stats.orderBy(significance.desc(), "term").limit(limits.terms).toArrow()
    )
    doc_freqs = top_terms["n"].to_numpy()
    cutoff = np.searchsorted(np.cumsum(doc_freqs), limits.postings, side="right")
    return top_terms["term"].combine_chunks()[:cutoff], doc_freqs[:cutoff]


def _build_unit_vectors(
    rows: np.ndarray,
    term_ids: np.ndarray,
    counts: np.ndarray,
    n_words: np.ndarray,
    idf: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF entries (row, term id, weight) for rows with at least one term.

    The last entry of each row represents its out-of-vocabulary words.
    """
    nonempty_rows = np.unique(rows)
    oov_counts = (n_words - np.bincount(rows, counts, len(n_words)))[nonempty_rows]
    ends = np.searchsorted(rows, nonempty_rows, side="right")
    rows = np.insert(rows, ends, nonempty_rows)
    term_ids = np.insert(term_ids, ends, len(idf) - 1)
    weights = (1 + np.log(np.insert(counts, ends, np.maximum(oov_counts, 1)))) * idf[
        term_ids
    ]
    return rows, term_ids, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_platt_scaling(
    votes: np.ndarray, toxic: np.ndarray
) -> tuple[float, float] | None:
    """Fit Platt scaling with clipped Newton steps. Return ``None`` unless the slope is positive."""
    positives, negatives = toxic.sum(), (~toxic).sum()
    if not positives or not negatives or votes.min() == votes.max():
        return None
    targets = np.where(toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        fitted = _sigmoid(features @ coefficients)
        hessian = (features.T * fitted * (1 - fitted)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - fitted))
        coefficients += step / max(1.0, np.abs(step).max())
    slope, intercept = coefficients.round(6).tolist()
    return (slope, intercept) if slope > 0 else None
