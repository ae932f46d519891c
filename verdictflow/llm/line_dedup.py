"""Remove boilerplate by dropping every occurrence of lines that appear in many documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.llm.batches import whole_text
from verdictflow.llm.frames import (
    add_lookup_column,
    let,
    row_key,
    stored,
    materialize_with_cleanup,
    make_unique_name,
)
from verdictflow.operators.joins import lookup_join


def dedupe_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, into: str = "lines"
) -> DataFrame:
    """Add a struct column ``into``: the cleaned ``text``, original ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds. Lines are normalized by trimming ASCII whitespace and lowercasing
    A-Z. A normalized line with at least ``min_chars`` code points that occurs in at least
    ``min_docs`` documents is removed everywhere. The remaining lines keep their order.

    A null or empty text counts as one empty line and yields an empty text. Rows with the same
    ``doc_id`` (including null) and text count as one document, and each gets the result. Repeated
    lines count once per document. Cost is linear in text length.

    Aggregations and joins use only 128-bit hashes and positions; very common lines are salted.
    """
    drop_positions = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_frequent_line_positions(docs, min_docs, min_chars),
    )
    # The lookup grows with the corpus, so never broadcast it. A hash join avoids sorting the texts.
    return add_lookup_column(
        docs, into, row_key(), drop_positions.hint("shuffle_hash"), _reassemble_text
    )


def drop_frequent_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1
) -> DataFrame:
    """Remove frequent lines from ``text``, preserving all rows and columns."""
    temp_col = make_unique_name(*docs.columns)
    deduped = dedupe_lines(docs, min_docs, min_chars, into=temp_col)
    return deduped.withColumn("text", F.col(temp_col)["text"]).drop(temp_col)


def _split_lines() -> Column:
    return F.split(whole_text(), "\n")


def _lower_ascii(line: Column) -> Column:
    """Lowercase A-Z only.

    ``lower`` is much faster than ``translate``, but is only safe to use on all-ASCII lines.
    """
    translated = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        translated
    )


def _find_frequent_line_positions(
    docs: DataFrame, min_docs: int, min_chars: int
) -> DataFrame:
    line_hashes = stored(
        docs.select(row_key().alias("doc"), _split_lines().alias("lines"))
        .select("doc", F.posexplode("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(string.whitespace)))
        .filter(F.length("line") >= min_chars)
        .select(
            "doc", "position", F.unhex(F.md5(_lower_ascii(F.col("line")))).alias("key")
        )
    )
    frequent_keys = stored(
        line_hashes.groupBy("key")
        .agg(F.count_distinct("doc").alias("docs"))
        .filter(F.col("docs") >= min_docs)
        .select("key")
    )
    return (
        lookup_join(
            line_hashes,
            frequent_keys,
            "key",
            "left_semi",
            spread_by=["doc", "position"],
        )
        .groupBy("doc")
        .agg(F.collect_set("position").alias("positions"))
    )


def _reassemble_text(dropped: Column) -> Column:
    def build_result(lines: Column) -> Column:
        keep_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped
        )
        cleaned_text = F.array_join(
            F.transform(keep_positions, lambda i: lines[i]), "\n"
        )
        return F.struct(
            F.when(dropped.isNull(), whole_text())
            .otherwise(cleaned_text)
            .alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
        )

    return let(_split_lines(), build_result)
