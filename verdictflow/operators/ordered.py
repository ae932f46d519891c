"""Ordered per-key computations that stay parallel under key skew.

A window function sorts all rows of a key in one task. Here, hot keys are range-partitioned into
slices at sampled boundaries. Each slice gets its own window, combined with the aggregate of all
preceding slices. Boundaries follow the data, so even a burst at a single timestamp is split.
Other keys form one slice and cost one shuffle, like a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from verdictflow.functions.log import LOG_ORDER
from verdictflow.runtime import sizing
from verdictflow.runtime.folders import materialize

# Below this many slices, computing boundaries is slower than processing all rows in one task.
_MIN_SLICES = 10


class RunningAggregate(NamedTuple):
    """An aggregate that can be computed per slice and merged. ``combine`` must ignore nulls."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column | str) -> RunningAggregate:
    """Return a running maximum of ``value``, which is null if there are no non-null values."""
    return RunningAggregate(value, F.max, F.greatest)


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum of ``value``, which is 0 if there are no non-null values."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def with_earlier(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    stored: bool = False,
    **running: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the strictly preceding rows with the same ``keys``.

    ``order`` lists ascending sort columns that must uniquely identify a row within its key. With no
    keys, all rows form one group. Large inputs are read several times, so they are materialized
    first unless ``stored`` indicates that they already are.
    """
    if not keys:
        single_key_df = rows.withColumn("_whole", F.lit(0))
        return with_earlier(
            single_key_df, ["_whole"], order, stored=stored, **running
        ).drop("_whole")
    row_count = 0
    if stored or not sizing.fits_one_task(rows):
        rows = rows if stored else materialize(rows)
        row_count = rows.count()
    if row_count <= _MIN_SLICES * sizing.slice_rows(rows.sparkSession):
        return _scan(rows, keys, order, running)

    sliced_df = _with_slices(rows, keys, order, row_count)
    if sliced_df is None:
        return _scan(rows, keys, order, running)
    # Lead with a hash: a high-cardinality first column sorts faster, and most rows have no slice.
    hashed_df = sliced_df.withColumn("_lead", F.xxhash64("_slice", *keys))
    windowed_df = _scan(hashed_df, ["_lead", "_slice", *keys], order, running)
    windowed_df = windowed_df.withColumn("_group", F.struct(*keys))
    prefix_aggs = F.broadcast(_slice_prefix_aggregates(sliced_df, keys, running))
    return windowed_df.join(prefix_aggs, ["_slice", "_group"], "left").select(
        *rows.columns,
        *(agg.combine(F.col(n), F.col(f"_{n}")).alias(n) for n, agg in running.items()),
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = _preceding_rows_window(keys, order)
    return rows.withColumns(
        {
            name: combine(aggregate(value).over(window), F.lit(None))
            for name, (value, aggregate, combine) in running.items()
        }
    )


def _with_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], row_count: int
) -> DataFrame | None:
    """Add a ``_hot`` flag and, for hot keys, a ``_slice`` index. Return None if no key is hot.

    Slice size scales with the input, keeping the total at about ``slice_limit`` boundaries. This
    bounds the sample, the boundaries and the prefix aggregates, whichever keys are hot.
    """
    spark = rows.sparkSession
    max_slices = sizing.slice_limit(spark)
    rows_per_slice = max(sizing.slice_rows(spark), row_count // max_slices)
    step = sizing.SAMPLES_PER_SLICE
    sort_key = F.struct(*order)

    # Keys with colliding hashes share boundaries. This is safe: boundaries don't affect the result.
    hashed_df = rows.withColumns({"_hash": F.xxhash64(*keys), "_place": sort_key})
    sample = F.sort_array(F.collect_list("_place"))
    boundaries = materialize(
        hashed_df.filter(sizing.in_sample([*keys, *order], rows_per_slice))
        .groupBy("_hash")
        .agg(F.filter(sample, lambda _, index: index % step == step - 1).alias("_cuts"))
        .filter("size(_cuts) > 0")
    )
    if boundaries.isEmpty():
        return None
    sliced_df = hashed_df.join(F.broadcast(boundaries), "_hash", "left").withColumn(
        "_slice", F.expr("if(_cuts IS NULL, NULL, 0)")
    )
    # Binary search for the number of boundaries below the row, unrolled to allow code generation.
    for stride in (1 << bit for bit in reversed(range(max_slices.bit_length()))):
        is_past_boundary = f"get(_cuts, _slice + {stride - 1}) < _place"
        sliced_df = sliced_df.withColumn(
            "_slice", F.expr(f"if({is_past_boundary}, _slice + {stride}, _slice)")
        )
    return sliced_df.selectExpr(
        "* EXCEPT (_hash, _place, _cuts)", "_cuts IS NOT NULL AS _hot"
    )


def _slice_prefix_aggregates(
    sliced_df: DataFrame, keys: Sequence[str], running: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return one row per slice of a hot key, with each aggregate over the preceding slices."""
    window = _preceding_rows_window(keys, ["_slice"])
    return (
        sliced_df.filter("_hot")
        .groupBy("_slice", *keys)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in running.items()))
        .select(
            "_slice",
            F.struct(*keys).alias("_group"),
            *(
                agg.aggregate(n).over(window).alias(f"_{n}")
                for n, agg in running.items()
            ),
        )
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *columns: str
) -> DataFrame:
    """Add ``previous``: ``order`` and ``columns`` of the key's preceding row, or null if none."""
    return with_earlier(
        rows, keys, order, previous=running_max(F.struct(*order, *columns))
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key as ``output_col``."""
    counted_df = with_earlier(rows, keys, order, **{output_col: total(F.lit(1))})
    return counted_df.withColumn(output_col, F.col(output_col) + 1)


def asof_join(
    rows: DataFrame,
    versions: DataFrame,
    on: str,
    time_col: str,
    output_col: str,
    stored: bool = False,
) -> DataFrame:
    """Add the latest version of each row's key at or before ``time_col``, as struct ``output_col``.

    Both sides need ``on``, ``time_col`` and a log position. Ties go to the last version in log
    order. The sides are unioned into one sequence, so cost scales with rows plus versions rather
    than rows times versions. Large ``rows`` are materialized unless already ``stored``.
    """
    stored = stored and not sizing.fits_one_task(rows)
    versions = sizing.reused(versions) if stored else versions
    order = [time_col, *LOG_ORDER]
    payload_cols = [column for column in versions.columns if column not in (on, *order)]
    version_rows = versions.select(
        on,
        *order,
        F.lit(False).alias("_asks"),
        F.struct(*order, *payload_cols).alias("_mark"),
    )
    combined_df = rows.withColumn("_asks", F.lit(True)).unionByName(
        version_rows, allowMissingColumns=True
    )
    latest_version = {output_col: running_max("_mark")}
    windowed_df = with_earlier(
        combined_df,
        [on],
        [time_col, "_asks", *LOG_ORDER],
        stored=stored,
        **latest_version,
    )
    return windowed_df.filter("_asks").drop("_asks", "_mark")


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``up_to``, the inclusive cumulative count, and ``out_of``, the key's total count.

    ``histogram`` has one row per key and non-null ``value_col``, with its ``count``.
    """
    histogram = sizing.reused(histogram)
    # Each key's total sorts first, so the running max propagates it to all rows without a join.
    totals = histogram.groupBy(*keys).agg(F.sum("count").alias("_all"))
    combined_df = histogram.unionByName(totals, allowMissingColumns=True)
    return (
        with_earlier(
            combined_df,
            keys,
            [value_col],
            up_to=total("count"),
            out_of=running_max("_all"),
        )
        .filter("_all IS NULL")
        .withColumn("up_to", F.expr("up_to + count"))
        .drop("_all")
    )


def nearest_rank(value_col: str, percentile: int) -> Column:
    """Return a nearest-rank percentile aggregate over :func:`with_cumulative_counts` output.

    Selects the value at rank ``ceil(percentile * n / 100)``.
    """
    return F.expr(
        f"min({value_col}) FILTER (WHERE 100 * up_to >= {percentile} * out_of)"
    )
