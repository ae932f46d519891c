"""Replay an archived topic as a live stream."""

import json
import math
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow import schemas
from verdictflow.runtime.folders import list_child_names, make_folder, move
from verdictflow.runtime.sizing import fits_one_task, shuffle_partitions, spread
from verdictflow.sources.topics import Topic

MIN_SEGMENTS = 3
ROWS_PER_TASK = 5_000_000

# A segment of a sorted dump spans few files, and Spark splits files only at row group boundaries.
# Dictionary encoding does not pay off for row groups this small.
_SPLITTABLE_PARQUET_OPTIONS = {
    "parquet.block.size": 2**20,
    "parquet.enable.dictionary": False,
}


def segment_by_log_order(df: DataFrame, num_segments: int) -> Column:
    """Return a segment ID column that splits the log into contiguous, roughly equal ranges."""
    # Increases in log order: the fraction breaks ties between partitions at the same offset.
    position = "src_offset + src_partition / (src_partition + 1D)"
    probs = [step / num_segments for step in range(1, num_segments)]
    bounds = (
        df.select(F.percentile_approx(F.expr(position), probs)).first()[0]
        if probs
        else None
    )
    if not bounds:
        return F.lit(0)
    cases = " ".join(
        f"WHEN {position} <= {bound!r}D THEN {i}" for i, bound in enumerate(bounds)
    )
    return F.expr(f"CASE {cases} ELSE {len(bounds)} END")


def segment_by_arrival_time(df: DataFrame, times_ms: Sequence[int]) -> Column:
    """Return a segment ID column: the index of the first time by which each message has arrived.

    ``times_ms`` must be ascending. A message arrives at its timestamp, but never before a lower
    offset in its partition. The last segment also includes all later arrivals. Only one offset per
    partition and time is collected to the driver.
    """
    aggs = (
        F.min(F.when(F.col("record_ms") > ms, F.col("src_offset")))
        for ms in times_ms[:-1]
    )
    boundary_offsets = dict(df.groupBy("src_partition").agg(F.array(*aggs)).collect())
    bounds_map = F.from_json(
        F.lit(json.dumps(boundary_offsets)), "map<string, array<bigint>>"
    )
    partition_bounds = bounds_map[F.col("src_partition").cast("string")]
    return F.size(
        F.filter(partition_bounds, lambda bound: bound <= F.col("src_offset"))
    )


class Replay:
    """Splits a topic dump into contiguous segments in log order and releases them one at a time.

    Released segments appear in the file-backed ``topic``. ``segments`` is either a segment count
    or a column of segment IDs. By default, the count keeps each batch within ``ROWS_PER_TASK`` rows
    per shuffle partition. Each segment is written and read in parallel.
    """

    def __init__(
        self, df: DataFrame, folder: str, segments: int | Column | None = None
    ):
        self._spark = df.sparkSession
        self._waiting = f"{folder}/waiting"
        self.topic = Topic(f"{folder}/released", schema=df.schema)

        if not isinstance(segments, Column):
            segments = segment_by_log_order(df, segments or self._segments_for(df))
        segmented_df = spread(df).withColumn("segment", segments)
        self._layout = segmented_df.schema
        segmented_df.write.options(**_SPLITTABLE_PARQUET_OPTIONS).partitionBy(
            "segment"
        ).parquet(self._waiting)
        make_folder(self._spark, self.topic.location)

    def _segments_for(self, df: DataFrame) -> int:
        if fits_one_task(df):
            return MIN_SEGMENTS
        rows_per_batch = ROWS_PER_TASK * shuffle_partitions(self._spark)
        return max(MIN_SEGMENTS, math.ceil(df.count() / rows_per_batch))

    def progress_marks(self, folder: str) -> "Replay":
        """Build a replay of this source's progress marks. Call before the first release.

        Each segment has one mark per partition. The last segment's marks signal end of stream.
        """
        stats = defaultdict(dict)
        messages_df = self._spark.read.schema(self._layout).parquet(self._waiting)
        grouped = messages_df.groupBy("src_partition", "segment")
        stats_df = grouped.agg(F.max("src_offset"), F.min("record_ms"))
        for partition, segment, *segment_bounds in stats_df.collect():
            stats[partition][segment] = segment_bounds
        segments = sorted(
            {segment for bounds in stats.values() for segment in bounds}
        ) or [0]
        marks = [
            {
                "src_offset": max(
                    (end for s, (end, _) in bounds.items() if s <= segment), default=-1
                ),
                "src_partition": partition,
                "complete_before_ms": min(
                    (ms for s, (_, ms) in bounds.items() if s > segment),
                    default=schemas.MAX_TIMESTAMP_MS,
                ),
                "turn": segment,
            }
            for partition, bounds in (stats or {0: {}}).items()
            for segment in segments
        ]
        schema = f"{schemas.PROGRESS_MARK_SCHEMA}, turn int"
        marks_df = self._spark.createDataFrame(pa.Table.from_pylist(marks), schema)
        return Replay(marks_df.coalesce(1), folder, F.col("turn"))

    def upcoming(self) -> int | None:
        """Return the ID of the next non-empty segment, or None if none remain."""
        names = list_child_names(self._spark, self._waiting)
        return min((int(name.partition("=")[2]) for name in names), default=None)

    def release(self) -> bool:
        """Move the next segment into the topic. Return False if there is none to release."""
        if (segment := self.upcoming()) is None:
            return False
        name = f"segment={segment}"
        move(self._spark, f"{self._waiting}/{name}", f"{self.topic.location}/{name}")
        return True


class ClockedReplay:
    """Synchronizes replays split by :func:`segment_by_arrival_time` on a simulated clock.

    The clock starts at the first timestamp and skips timestamps with no messages. ``played_ms``
    records the time of each release so far.
    """

    def __init__(self, times_ms: Sequence[int], *replays: Replay):
        self._times_ms = times_ms
        self._replays = replays
        self.played_ms: list[int] = []

    def now_ms(self) -> int:
        """Return the time of the latest release, or the start time if there has been none."""
        return self.played_ms[-1] if self.played_ms else self._times_ms[0]

    def release(self) -> bool:
        """Advance the clock and release the next segments due. Return False if there are none."""
        next_segments = [replay.upcoming() for replay in self._replays]
        if (earliest_segment := min(set(next_segments) - {None}, default=None)) is None:
            return False
        self.played_ms.append(self._times_ms[earliest_segment])
        for replay, segment in zip(self._replays, next_segments):
            if segment == earliest_segment:
                replay.release()
        return True
