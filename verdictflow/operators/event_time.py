"""Derive event time from an activity's date, falling back to partition time if it is missing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictflow.functions.instants import floor_to, parse_instant
from verdictflow.functions.log import POSITION_COLUMNS
from verdictflow.operators.joins import lookup_join
from verdictflow.operators.ordered import running_max, with_earlier
from verdictflow.runtime import sizing
from verdictflow.runtime.folders import materialize

# Offset range of a block, in slices. One task can sort a block however dense the offsets are.
_SLICES_PER_BLOCK = 10


def with_date(activities: DataFrame) -> DataFrame:
    """Parse ``date_text`` into ``date_ms`` (null if invalid); flag missing dates as ``undated``."""
    return activities.withColumns(
        {"date_ms": parse_instant("date_text"), "undated": F.isnull("date_text")}
    )


def filter_dated(activities: DataFrame) -> DataFrame:
    """Return activities with a valid date, parsed into ``date_ms``."""
    # The generator blocks predicate pushdown, which would parse the date a second time.
    date_ms = F.explode_outer(F.array(parse_instant("date_text")))
    return activities.withColumn("date_ms", date_ms).filter("date_ms IS NOT NULL")


def with_partition_time(
    activities: DataFrame, prior_state: DataFrame | None = None
) -> DataFrame:
    """Add ``partition_ms``: the maximum ``date_ms`` over lower offsets in the same partition.

    ``prior_state`` holds the ``partition_ms`` of each ``src_partition`` from earlier batches.
    """
    partition_time_df = with_earlier(
        activities,
        ["src_partition"],
        ["src_offset"],
        partition_ms=running_max("date_ms"),
    )
    if prior_state is None:
        return partition_time_df
    prior_state = prior_state.selectExpr("src_partition", "partition_ms AS carried_ms")
    return (
        lookup_join(partition_time_df, prior_state, "src_partition")
        .withColumn("partition_ms", F.greatest("partition_ms", "carried_ms"))
        .drop("carried_ms")
    )


def with_event_time(
    activities: DataFrame, prior_state: DataFrame | None = None
) -> DataFrame:
    """Add ``event_ms`` and ``time_source`` to the output of :func:`with_date`.

    The source is ``own`` for a valid date and ``partition`` when a missing date falls back to
    partition time. It is ``none`` if no fallback exists and ``invalid`` if the date cannot be
    parsed; in both cases the event time is null.

    Large inputs are materialized, and the few rows without a valid date are handled separately.
    Only those rows are shuffled in full; the rest contribute just positions and dates to the sort.
    """
    if sizing.fits_one_task(activities):
        return _resolve_event_time(with_partition_time(activities, prior_state))

    materialized_df = materialize(activities)
    dated_df = materialized_df.filter("date_ms IS NOT NULL").selectExpr(
        "* EXCEPT (undated)", "date_ms AS event_ms", "'own' AS time_source"
    )
    return dated_df.unionByName(
        materialize(
            _resolve_event_time(
                _undated_with_partition_time(materialized_df, prior_state)
            )
        )
    )


def _undated_with_partition_time(
    activities: DataFrame, prior_state: DataFrame | None
) -> DataFrame:
    """Return the rows of :func:`with_partition_time` whose ``date_ms`` is null.

    Each offset block is sorted independently, seeded with the partition time at its start.
    """
    block_offset = floor_to(
        "src_offset", _SLICES_PER_BLOCK * sizing.slice_rows(activities.sparkSession)
    )
    blocks = activities.groupBy("src_partition", block_offset.alias("src_offset"))
    block_max_dates = materialize(blocks.agg(F.max("date_ms").alias("date_ms")))
    seed_rows = with_partition_time(block_max_dates, prior_state).selectExpr(
        "src_partition", "src_offset AS _block", "partition_ms AS date_ms"
    )
    undated_row = F.when(F.isnull("date_ms"), F.struct(*activities.columns))
    dates = activities.select(
        *POSITION_COLUMNS,
        block_offset.alias("_block"),
        "date_ms",
        undated_row.alias("_row")
    )
    block_window = Window.partitionBy("_block", "src_partition").orderBy("src_offset")
    partition_time = F.max("date_ms").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        dates.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("partition_ms", partition_time)
        .filter("_row IS NOT NULL")
        .select("_row.*", "partition_ms")
    )


def _resolve_event_time(activities: DataFrame) -> DataFrame:
    return activities.selectExpr(
        "* EXCEPT (partition_ms, undated)",
        "if(undated, partition_ms, date_ms) AS event_ms",
        """CASE WHEN date_ms IS NOT NULL THEN 'own'
                WHEN NOT undated THEN 'invalid'
                WHEN partition_ms IS NOT NULL THEN 'partition'
                ELSE 'none'
           END AS time_source""",
    )
