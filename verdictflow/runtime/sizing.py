"""Size checks for choosing between a standard plan and a skew-aware plan that splits hot keys.

Both plans return the same rows. Two session settings control the thresholds:

``spark.verdictflow.singleTaskBytes``
    Input up to this size is not split, since a single task can process all of it.
``spark.verdictflow.sliceRows``
    The row count above which a key is hot, and the target minimum size of each hot key slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.log import POSITION_COLUMNS
from verdictflow.runtime.folders import materialize

SINGLE_TASK_BYTES = "spark.verdictflow.singleTaskBytes"
SLICE_ROWS = "spark.verdictflow.sliceRows"

SAMPLES_PER_SLICE = 20

_DEFAULTS = {SINGLE_TASK_BYTES: 8 * 2**20, SLICE_ROWS: 10_000}
_SLICES_PER_PARTITION = 16
_MAX_SLICES = 100_000
_MIN_TASK_BYTES = 128 * 2**10
_ROW_GROUP_BYTES = 128 * 2**20


def _get_int_setting(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def input_bytes(rows: DataFrame) -> int:
    """Estimate a plan's total input size from file listings, without running a Spark job.

    This bounds the output of filters, aggregations and lookups, but not of plans that explode rows.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the plan's whole input is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return input_bytes(rows) <= threshold


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the plan's total input is small enough that no key can overload a task."""
    return input_bytes(rows) <= _get_int_setting(rows.sparkSession, SINGLE_TASK_BYTES)


def fits_hash_join(rows: DataFrame) -> bool:
    """Return whether the plan's input, if evenly partitioned, fits in per-task hash tables."""
    spark = rows.sparkSession
    return input_bytes(rows) <= _get_int_setting(
        spark, SINGLE_TASK_BYTES
    ) * shuffle_partitions(spark)


def required_splits(rows: DataFrame, max_splits: int) -> int:
    """Return the smallest power of two that yields task-sized splits, capped at ``max_splits``."""
    total_bytes = input_bytes(rows)
    task_bytes = _get_int_setting(rows.sparkSession, SINGLE_TASK_BYTES)
    num_splits = 1
    while num_splits < max_splits and num_splits * task_bytes < total_bytes:
        num_splits *= 2
    return min(num_splits, max_splits)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_rows(spark: SparkSession) -> int:
    """Return the row count threshold for hot keys."""
    return _get_int_setting(spark, SLICE_ROWS)


def slice_limit(spark: SparkSession) -> int:
    """Return the maximum slice count: several per task, so that hashing distributes them evenly.

    This bounds the broadcast hot key metadata. At the limit, slices grow; no rows are dropped.
    """
    return min(_SLICES_PER_PARTITION * shuffle_partitions(spark), _MAX_SLICES)


def in_sample(id_columns: Sequence[str], rows_per_slice: int) -> Column:
    """Build a filter sampling about ``SAMPLES_PER_SLICE`` rows per slice, stable on task retry."""
    sample_interval = max(1, rows_per_slice // SAMPLES_PER_SLICE)
    return F.pmod(F.xxhash64(*id_columns, F.lit("sample")), F.lit(sample_interval)) == 0


def spread(messages: DataFrame) -> DataFrame:
    """Repartition a topic dump that Spark cannot split, to parallelize JSON processing.

    Parquet splits only at row group boundaries, and one row group can hold a million messages. The
    input is returned unchanged if its scan already uses most cores.
    """
    total_bytes = input_bytes(messages)
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(num_cores, total_bytes // _MIN_TASK_BYTES)
    if target_partitions <= 1 or total_bytes > num_cores * _ROW_GROUP_BYTES:
        return messages
    if not fits_one_task(messages):
        non_empty_partitions = (
            messages.select(F.spark_partition_id()).distinct().count()
        )
        if 2 * non_empty_partitions > target_partitions:
            return messages
    return messages.repartition(target_partitions, *POSITION_COLUMNS)


def reused(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is read multiple times, unless it is cheaper to recompute."""
    return rows if fits_one_task(rows) else materialize(rows)
