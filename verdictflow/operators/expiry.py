"""Cache expiry: TTL is measured from an entry's timestamp and enforced by periodic sweeps.

Reads never check an entry's age, so it is served until the first sweep after its TTL elapses.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdictflow.functions.instants import HOUR_MS, MINUTE_MS, ceil_to, floor_to

_NEVER_CACHED = -(2**63)


@dataclass(frozen=True)
class Expiry:
    """Cache TTL and sweep interval. Sweeps run at multiples of ``sweep_ms``."""

    ttl_ms: int = HOUR_MS
    sweep_ms: int = 30 * MINUTE_MS

    def __post_init__(self) -> None:
        if self.ttl_ms <= 0 or self.sweep_ms <= 0:
            raise ValueError("ttl_ms and sweep_ms must be positive")

    def due(self, timestamp_ms: Column) -> Column:
        """Return the time of the first sweep at or after the end of the entry's TTL."""
        return ceil_to(timestamp_ms + self.ttl_ms, self.sweep_ms)

    def removal(self, timestamp_ms: Column, inserted_ms: Column) -> Column:
        """Return the eviction time. An entry inserted past its TTL lasts until the next sweep."""
        return F.greatest(
            self.due(timestamp_ms), self.period(inserted_ms) + self.sweep_ms
        )

    def period(self, timestamp_ms: Column | str) -> Column:
        """Return the start of the sweep period containing the timestamp."""
        return floor_to(timestamp_ms, self.sweep_ms)


def sweep(cache: DataFrame, now_ms: int, ttl_ms: int) -> DataFrame:
    """Add ``age_ms`` and ``evicted`` based on ``record_ms``. Future entries are not evicted."""
    age = F.lit(now_ms) - F.col("record_ms")
    return cache.withColumns({"age_ms": age, "evicted": age >= ttl_ms})


def with_cache_fills(
    visits: DataFrame,
    keys: Sequence[str],
    order: str,
    *payload_cols: str,
    cached_until: str = "NULL"
) -> DataFrame:
    """Add ``fill``: ``expires_ms`` and ``payload_cols`` of the miss that loaded the visit's entry.

    Visits look up their key at ``clock_ms``, in the given ``order``. If the entry has expired, the
    visit is a miss and fills the cache with an entry valid until its own ``expires_ms``.
    ``cached_until`` names the expiry of a pre-existing entry; hits on it have a null ``fill``.

    Each miss depends on the previous one, which a window function cannot express, so the sorted
    visits stream through a Python loop with constant time and memory per row. Entries are only
    evicted at sweeps, so callers pre-aggregate to one visit per key and sweep period to avoid skew.
    """

    def assign_fills(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_expiry, last_fill = _NEVER_CACHED, None
        for batch in filter(len, batches):
            columns = ("_first", "_until", "clock_ms", "expires_ms")
            rows = zip(
                *(
                    batch[name].to_numpy(zero_copy_only=False).tolist()
                    for name in columns
                )
            )
            fill_index, fill_indices = 0, []
            for row_index, (
                is_first,
                initial_expiry,
                clock_ms,
                expires_ms,
            ) in enumerate(rows, 1):
                if is_first:
                    current_expiry, fill_index = initial_expiry, None
                if clock_ms >= current_expiry:
                    current_expiry, fill_index = expires_ms, row_index
                fill_indices.append(fill_index)
            candidates = pa.concat_arrays(
                [last_fill or batch["fill"][:1], batch["fill"]]
            )
            fills = candidates.take(pa.array(fill_indices, pa.int64()))
            last_fill = fills[-1:]
            yield batch.drop_columns(["fill", "_first", "_until"]).append_column(
                "fill", fills
            )

    candidates_df = visits.withColumn("fill", F.struct("expires_ms", *payload_cols))
    state_cols = {
        "_first": F.row_number().over(Window.partitionBy(*keys).orderBy(order)) == 1,
        "_until": F.coalesce(F.expr(cached_until), F.lit(_NEVER_CACHED)),
    }
    return candidates_df.withColumns(state_cols).mapInArrow(
        assign_fills, candidates_df.schema.toNullable()
    )
