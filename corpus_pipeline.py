"""Build a training mix from raw documents in five stages, checkpointing the output of each.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last
preserve their input columns. Nulls, duplicate rows and empty tables are handled as documented by
each operator in ``verdictflow.llm``, and extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.llm.corpus import Corpus
from verdictflow.llm.decontamination import drop_contaminated
from verdictflow.llm.frames import make_unique_name
from verdictflow.llm.jaccard import drop_near_duplicates
from verdictflow.llm.line_dedup import drop_frequent_lines
from verdictflow.llm.mixing import assign_round_robin_weights, build_mixed_corpus
from verdictflow.llm.quality import drop_low_quality
from verdictflow.runtime.folders import (
    exists,
    resolve_job_folder,
    write_text_if_absent,
    scratch_scope,
    write_once,
)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short (including null or empty), repetitive or not natural text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents. Rows are kept even if left empty."""
    return drop_frequent_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Keep null and empty texts."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, indexed by an appended ``copy`` column.

    Sources are assigned weights 1, 2 and 3 round-robin. Documents with no words are never sampled.
    """
    copy_col = make_unique_name(*docs.columns, wanted="copy")
    return build_mixed_corpus(docs, assign_round_robin_weights(docs), into=copy_col)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the final stage's stored output.

    Each stage is written as Parquet under ``output_dir``, which defaults to a new subdirectory of
    the shared directory. Rerunning with the same ``output_dir`` resumes after the last completed
    stage. A directory initialized for another corpus is rejected, since its checkpoints would be
    mistaken for this corpus's.
    """
    job_dir = output_dir or resolve_job_folder(spark)
    corpus_dir = sf_dir.rstrip("/")
    docs = Corpus(spark, sf_dir).documents()
    if (
        recorded_corpus_dir := write_text_if_absent(
            spark, f"{job_dir}/_corpus", corpus_dir
        )
    ) != corpus_dir:
        raise FileExistsError(
            f"{job_dir} holds the stages of {recorded_corpus_dir}, not of {corpus_dir}"
        )
    for name, stage in STAGES:
        path = f"{job_dir}/{name}"
        if not exists(spark, path):
            with scratch_scope(spark):
                write_once(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
