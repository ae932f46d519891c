"""Jobs that run each operator on a full corpus table and return a per-row report."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.llm.corpus import Corpus
from verdictflow.llm.decontamination import find_benchmark_overlap
from verdictflow.llm.frames import stored
from verdictflow.llm.jaccard import cluster_near_duplicates
from verdictflow.llm.licence_templates import COMMON_NAMES, TEMPLATES
from verdictflow.llm.licences import scan_licences
from verdictflow.llm.line_dedup import dedupe_lines
from verdictflow.llm.mixing import assign_round_robin_weights, mix_sources, word_count
from verdictflow.llm.pii import pseudonymize
from verdictflow.llm.quality import judge_quality
from verdictflow.llm.token_counts import Tokenizer, apply_edits, count_tokens
from verdictflow.llm.toxicity import fit_toxicity, score_toxicity
from verdictflow.llm.warc import WarcLayout, read_warc, write_warc
from verdictflow.runtime.folders import resolve_job_folder

PSEUDONYM_SECRET_CONF = "spark.verdictflow.pseudonymSecret"
_INSECURE_DEFAULT_KEY = "a key that everybody knows"


def toxicity_scores(
    spark: SparkSession, data_dir: str, cutoff: float = 0.3
) -> DataFrame:
    """Score every document for toxicity, with the terms and examples that explain the score.

    A quarter of the documents, marked ``held_out``, have their labels excluded from training so
    they can be used for evaluation. ``predicted`` is 1 when the score is at least ``cutoff``.
    """
    corpus = Corpus(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(corpus.documents(), corpus.labels().filter(~held_out))
    return score_toxicity(corpus.documents(), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= cutoff).cast("int").alias("predicted"),
        F.array_join("toxicity.terms", ",").alias("terms"),
        F.array_join(
            F.col("toxicity.neighbours.doc_id").cast("array<string>"), ","
        ).alias("neighbour_ids"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mix with the corpus's word count, using round-robin source weights 1, 2 and 3.

    Returns each document's ``size`` in words, its source's size and ``target``, and the number of
    words sampled (``taken``), including repeats. Upsampling is capped at 3x per source.
    """
    docs = Corpus(spark, data_dir).documents()
    doc_sizes = stored(docs.select("doc_id", "source", word_count().alias("size")))
    return mix_sources(
        doc_sizes, assign_round_robin_weights(doc_sizes), size=F.col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.targets[0] target",
        "size * mix.copies[0] taken",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document as ``labels``, with the highest ``score``.

    The base columns cover only the names of the three most common licences: the match count, the
    starting word offsets of the first and last match, and the matched labels.
    """
    common_ids = [TEMPLATES.index(template) for template in COMMON_NAMES]
    return (
        scan_licences(Corpus(spark, data_dir).documents())
        .select("doc_id", "licences.*")
        .withColumn(
            "base",
            F.filter("matches", lambda match: match["template"].isin(common_ids)),
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.first_word) AS first_word",
            "array_max(base.first_word) AS last_word",
            "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
        )
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment_bytes: int = 2**14,
) -> DataFrame:
    """Write all pages to WARC files under ``output_dir``, then read back and list the records.

    A revisit record has the original payload's size and digest; ``refers_to`` is the original page.
    """
    warc_dir = f"{resolve_job_folder(spark, output_dir)}/warc"
    write_warc(Corpus(spark, data_dir).pages(), warc_dir, WarcLayout(segment_bytes))
    return read_warc(spark, warc_dir).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id refers_to",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's five-word shingle count and cluster at a Jaccard threshold of 0.75."""
    docs = Corpus(spark, data_dir).documents()
    return cluster_near_duplicates(docs).select("doc_id", "duplicates.*")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    edits: str | None = None,
    ranks: str | None = None,
) -> DataFrame:
    """Return the documents with ``tokens``: the token count and a tree for incremental updates.

    ``edits`` is the path to a Parquet table of edits (doc_id, start, deleted, inserted) to apply.
    ``ranks`` is the path to a ``.tiktoken`` vocabulary.
    """
    tokenizer = Tokenizer.load(ranks)
    with_counts = count_tokens(Corpus(spark, data_dir).documents(), tokenizer)
    return (
        apply_edits(with_counts, spark.read.parquet(edits), tokenizer)
        if edits
        else with_counts
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, distances to the nearest language and keep/drop decision."""
    return judge_quality(Corpus(spark, data_dir).documents()).select(
        "doc_id", "quality.*"
    )


def pseudonymized_texts(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Pseudonymize the PII in each ``text``, and report the replacement count and PII ``kinds``.

    ``key`` defaults to the ``spark.verdictflow.pseudonymSecret`` setting. If neither is set, the
    job warns and falls back to a publicly known key, which is only suitable for testing.
    """
    key = key or spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_SECRET_CONF} is not set: anyone can undo the pseudonyms",
            stacklevel=2,
        )
    return pseudonymize(
        Corpus(spark, data_dir).documents(), key or _INSECURE_DEFAULT_KEY
    ).selectExpr(
        "doc_id",
        "pii.text",
        "bigint(size(pii.replaced)) AS n_replaced",
        "array_join(array_sort(array_distinct(pii.replaced.kind)), ',') AS kinds",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and the items matched."""
    corpus = Corpus(spark, data_dir)
    return find_benchmark_overlap(corpus.documents(), corpus.benchmark()).selectExpr(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        "bigint(size(overlap.item_ids)) AS n_items",
        "sha2(array_join(overlap.item_ids, ','), 256) AS items_sha256",
        "overlap.n_hit > 0 AS contaminated",
    )


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that occur in ten or more documents, and hash the rest."""
    return dedupe_lines(Corpus(spark, data_dir).documents()).selectExpr(
        "doc_id",
        "lines.n_lines",
        "lines.n_dropped",
        "sha2(lines.text, 256) AS kept_sha256",
    )
