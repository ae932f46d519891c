"""Compute the document frequency of each shingle in a single compact shuffle.

Most shingles occur in only one text and cannot contribute to an overlap. Shingles are
hash-partitioned into buckets as packed arrays, and only shared ones are expanded back into rows.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.llm.batches import map_text_batches, group_values_by_row, slices
from verdictflow.llm.words import LOWERCASE_TABLE, Words, lookup_word_ids
from verdictflow.runtime import sizing

_SHINGLES_PER_BUCKET = 1_000_000
_PACKED_BYTES = 4 * 2**20
# Caps the hot-shingle table sent to every task (16 bytes per entry).
_MAX_HOT_SHINGLES = 500_000
_MIN_HOT_REPEATS = 200


def summarize_shingles(text: Column, width: int) -> Column:
    """Return a struct with a text's shingle count (``size``) and repeated shingles (``echoes``).

    ``echoes`` lists the shingles already seen in an earlier text of the same batch slice. Frequent
    shingles repeat more often, so these repeats identify hot keys without a shuffle.
    """
    return map_text_batches(
        partial(_summarize_batch, width), "size long, echoes array<long>", text
    )


def find_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return a (node, shingle, frequency) row for each shingle a text shares with another text.

    ``texts`` must have ``node``, ``text`` and the fields from :func:`summarize_shingles`.
    ``frequency`` is the number of texts containing the shingle. To avoid skew, hot shingles are
    salted by node across all buckets, and their frequency is estimated from ``echoes``.
    """
    n_shingles = texts.agg(F.sum("size")).first()[0] or 0
    n_partitions = sizing.shuffle_partitions(texts.sparkSession)
    buckets = n_partitions * max(
        1, math.ceil(n_shingles / _SHINGLES_PER_BUCKET / n_partitions)
    )
    hot = (
        texts.select(F.explode("echoes").alias("shingle"))
        .groupBy("shingle")
        .count()
        .filter(
            F.col("count")
            >= min(_MIN_HOT_REPEATS, sizing.slice_rows(texts.sparkSession))
        )
        .orderBy(F.desc("count"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )
    return (
        texts.select("node", F.col("text").cast("binary"))
        .mapInArrow(
            partial(_partition_shingles, width, buckets, hot),
            "bucket int, nodes binary, shingles binary",
        )
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda packed: _count_shingle_frequencies(hot, packed),
            "node long, shingle long, frequency long",
        )
    )


def _extract_shingles(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    shingle_sets = Words.of(texts, LOWERCASE_TABLE).shingle_sets(width)
    return np.array([len(shingles) for shingles in shingle_sets]), np.concatenate(
        shingle_sets
    )


def _summarize_batch(width: int, texts: Sequence[bytes]) -> dict:
    sizes, shingles = _extract_shingles(texts, width)
    # Dictionary codes follow order of first appearance, so only new shingles raise the running max.
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    repeat_indices = np.flatnonzero(
        np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    )
    rows = np.searchsorted(np.cumsum(sizes), repeat_indices, side="right")
    return {
        "size": sizes,
        "echoes": group_values_by_row(rows, len(texts), shingles[repeat_indices]),
    }


def _partition_shingles(
    width: int, buckets: int, hot: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in slices(batch["text"], _PACKED_BYTES):
            sizes, shingles = _extract_shingles(texts, width)
            nodes = np.repeat(batch["node"][rows].to_numpy(), sizes)
            salts = np.where(
                lookup_word_ids(pa.array(shingles), hot["shingle"]) >= 0, nodes, 0
            )
            bucket_ids = ((shingles + salts) % buckets).astype(
                np.min_scalar_type(buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            nonempty_buckets, counts = np.unique(bucket_ids, return_counts=True)
            yield pa.record_batch(
                {
                    "bucket": pa.array(nonempty_buckets, pa.int32()),
                    "nodes": _pack_values(nodes[order], counts),
                    "shingles": _pack_values(shingles[order], counts),
                }
            )


def _count_shingle_frequencies(hot: pa.Table, packed: pa.Table) -> pa.Table:
    nodes = _unpack_values(packed["nodes"])
    shingles = _unpack_values(packed["shingles"])
    unique_shingles, counts = np.unique(shingles, return_counts=True)
    # Hot shingles take precedence in the lookup, so their frequency is the same in every bucket.
    shared_shingles = np.append(hot["shingle"].to_numpy(), unique_shingles[counts > 1])
    frequencies = np.append(hot["count"].to_numpy() + 1, counts[counts > 1])
    indices = lookup_word_ids(pa.array(shingles), pa.array(shared_shingles))
    matched = np.flatnonzero(indices >= 0)
    return pa.table(
        {
            "node": nodes[matched],
            "shingle": shingles[matched],
            "frequency": frequencies[indices[matched]],
        }
    )


def _pack_values(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    ends = np.cumsum(counts)
    return pa.array(
        [values[a:b].tobytes() for a, b in zip(ends - counts, ends)], pa.binary()
    )


def _unpack_values(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), np.int64)
