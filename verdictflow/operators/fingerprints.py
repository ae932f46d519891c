"""A compact approximate membership filter for a set of strings.

Members are hashed into buckets of about 16, each stored as a two-byte fingerprint from a second
hash. This takes 2.5 bytes per member, with no false negatives and about 1 false positive in 2,000.
As a table, it is built and probed in parallel even where a Bloom filter would not fit one machine.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.operators.joins import lookup_join
from verdictflow.runtime.folders import list_child_names

_MEMBERS_PER_BUCKET = 16
_SCHEMA = "bucket int, prints binary"


def _bucket(column: str, num_buckets: int) -> Column:
    return F.expr(f"CAST(pmod(xxhash64({column}), {num_buckets}) AS int)")


def _fingerprint(column: str) -> Column:
    return F.expr(f"unhex(lpad(hex(xxhash64('print', {column}) & 65535), 4, '0'))")


def write_fingerprints(members: DataFrame, column: str, path: str) -> None:
    """Write fingerprints for a column of distinct strings to one ``buckets=<n>`` subdirectory."""
    num_buckets = max(1, math.ceil(members.count() / _MEMBERS_PER_BUCKET))
    (
        members.groupBy(_bucket(column, num_buckets).alias("bucket"))
        .agg(F.listagg(_fingerprint(column)).alias("prints"))
        .hint("rebalance")
        .write.parquet(f"{path}/buckets={num_buckets}")
    )


def filter_by_fingerprint(df: DataFrame, column: str, path: str) -> DataFrame:
    """Return rows that are probably in the stored set. Expects distinct values in ``column``."""
    spark = df.sparkSession
    (subdir,) = list_child_names(spark, path)
    fingerprints = spark.read.schema(_SCHEMA).parquet(f"{path}/{subdir}")
    bucketed_df = df.withColumn(
        "bucket", _bucket(column, int(subdir.partition("=")[2]))
    )
    return (
        lookup_join(bucketed_df, fingerprints, "bucket", "inner", spread_by=[column])
        .filter(F.contains("prints", _fingerprint(column)))
        .select(*df.columns)
    )
