"""Shared DataFrame helpers for materializing results and avoiding column name collisions."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.operators.joins import lookup_join
from verdictflow.runtime.folders import materialize, scratch_scope

_MATERIALIZE_CONF = {
    # Materialized results are never recomputed, so shuffle cleanup doesn't need to wait for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    changed_keys = [key for key in values if original_values[key] != values[key]]
    for key in changed_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original_values[key])


def stored(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` to shared storage to survive executor loss, and free shuffle files."""
    with settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows, partition_by)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate results it wrote."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(stored, build_fn())


def make_unique_name(*existing_names: str, wanted: str = "_result") -> str:
    """Append underscores to ``wanted`` until it is not in ``existing_names``, ignoring case."""
    while wanted.lower() in map(str.lower, existing_names):
        wanted += "_"
    return wanted


def row_key() -> Column:
    """Build a document key that tolerates null or reused ``doc_id``. Duplicate rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark would re-evaluate it in lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def add_lookup_column(
    docs: DataFrame,
    into: str,
    join_key: Column,
    lookup_df: DataFrame,
    result_fn: Callable[[Column], Column] = lambda value: value,
    spread_by: Column | None = None,
) -> DataFrame:
    """Left join ``lookup_df`` (key, value) on ``join_key`` and add ``result_fn(value)`` as ``into``.

    The value is null for unmatched keys. If the join key may be skewed, pass ``spread_by``, a
    column that distinguishes rows with the same key, to spread hot keys across partitions.
    """
    temp_cols = [f"column_{i}" for i in range(len(docs.columns))]
    lookup_df = lookup_df.toDF("key", "value")
    if spread_by is None:
        joined_df = (
            docs.select("*", join_key)
            .toDF(*temp_cols, "key")
            .join(lookup_df, "key", "left")
        )
    else:
        keyed_df = docs.select("*", join_key, spread_by).toDF(
            *temp_cols, "key", "spread"
        )
        joined_df = lookup_join(keyed_df, lookup_df, "key", spread_by=["spread"])
    value_col = make_unique_name(into, *docs.columns)
    renamed_df = joined_df.select(*temp_cols, "value").toDF(*docs.columns, value_col)
    return renamed_df.withColumn(into, result_fn(F.col(value_col))).drop(value_col)


def filter_by_operator(
    docs: DataFrame,
    operator: Callable[..., DataFrame],
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Keep rows whose ``operator`` result satisfies ``predicate``, with only the input columns."""
    result_col = make_unique_name(*docs.columns)
    return (
        operator(docs, into=result_col)
        .filter(predicate(F.col(result_col)))
        .drop(result_col)
    )
