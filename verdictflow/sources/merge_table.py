"""A keyed, merge-on-read Parquet table with versioned upserts."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.instants import DAY_MS
from verdictflow.operators.joins import lookup_join
from verdictflow.runtime.folders import (
    list_child_names,
    folder_bytes,
    materialize,
    write_new_table,
)
from verdictflow.runtime.sizing import fits_one_task, input_bytes, required_splits

SEED_VERSION = -1

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_SINCE = "since"
_BUCKETS = 512
# Sentinel bucket ID for writes that are too small to benefit from bucketing.
_UNBUCKETED = -1
# Full-scan thresholds: the minimum batch size and the maximum table-to-batch size ratio.
_LARGE_BATCH_BYTES = 2**20
_MAX_BATCH_SIZE_RATIO = 4


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    return (
        spark.range(0)
        .select(F.from_json(F.lit("{}"), schema).alias("row"))
        .select("row.*")
    )


def by_day(column: str) -> str:
    """Return a ``bucket_by`` expression that groups an epoch-millisecond column by day."""
    return f"{column} div {DAY_MS}"


def keep_all(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. Used as the merge function for append-only tables."""
    return rows


def _bucket_count(bucket: int) -> int:
    """Infer the number of buckets in a part from one of its bucket IDs.

    IDs start at 0 in a part with ``_BUCKETS`` buckets. With ``n`` buckets, a smaller power of two,
    they start at ``_BUCKETS + n``. Any bucket directory name therefore identifies the layout.
    """
    if bucket == _UNBUCKETED:
        return 1
    return (
        _BUCKETS if bucket < _BUCKETS else 1 << ((bucket - _BUCKETS).bit_length() - 1)
    )


def _coarsen_bucket(count: int, fine_bucket: Column | int) -> Column | int:
    """Map a bucket ID from the full ``_BUCKETS`` layout to a layout with ``count`` buckets."""
    return fine_bucket if count == _BUCKETS else _BUCKETS + count + fine_bucket % count


@dataclass(frozen=True)
class MergeTable:
    """A versioned table that persists keyed state across batches.

    ``merge`` reduces rows of ``schema`` to one per key. Its result must not depend on how the input
    is split, as with sum, min, max or latest by log order. An upsert writes a delta with only its
    own keys, and reads merge the deltas with the latest snapshot. Once a read spans
    ``snapshot_every`` parts (snapshot plus deltas), the next upsert compacts the newest parts along
    with older ones of similar size. The full table is therefore rewritten only when the deltas
    reach half its size.

    ``bucket_by`` is a SQL expression over key columns that hash-partitions large parts into bucket
    directories. The bucket count scales with part size, since the driver must list and track every
    file. If ``history`` is set, the writer deletes versions it wrote that are not needed to read
    the last ``history`` versions. A table has a single writer, which tracks versions in memory to
    avoid directory listings.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 10
    bucket_by: str | None = None
    history: int | None = None
    _kinds: dict[int, str] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _own: dict[int, Callable] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(self._stored(afresh=True))

    def upsert(
        self, rows: DataFrame, version: int, retain: Column | None = None
    ) -> DataFrame:
        """Upsert ``rows`` as ``version`` and return the stored part, which includes their keys.

        Idempotent: an existing version is left unchanged. Rows that do not satisfy ``retain`` are
        dropped if this upsert writes a snapshot.
        """
        stored = self._stored()
        if version in stored:
            return self._scan([version])
        if stored and version < max(stored):
            raise ValueError(
                f"{self.path} is at version {max(stored)}; {version} comes too late"
            )
        parts = self._parts(before=version)
        to_compact = (
            self._worth_folding(parts) if len(parts) >= self.snapshot_every else []
        )
        merged_df = self.merge(
            self._scan(to_compact).unionByName(rows) if to_compact else rows
        )
        if to_compact == parts:
            return self.replace(
                merged_df if retain is None else merged_df.filter(retain), version
            )
        return self._write(
            merged_df, f"{_SINCE}{to_compact[0]}" if to_compact else _CHANGES, version
        )

    def replace(self, rows: DataFrame, version: int) -> DataFrame:
        """Write ``rows`` as a full snapshot at ``version``, unless that version already exists."""
        return self._write(rows, _SNAPSHOT, version)

    def read(
        self, before: int | None = None, covering: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or the state prior to version ``before``.

        ``covering`` holds the key values that the caller needs. For a large table, only matching
        buckets are scanned and other keys are filtered out before the merge.
        """
        parts = self._parts(before)
        df = self._scan(parts)
        if covering is not None and not fits_one_task(df):
            keys_df = materialize(covering.distinct())
            if self.bucket_by:
                key_buckets = keys_df.agg(F.collect_set(self._bucket())).first()[0]
                df = self._scan(parts, self._buckets_holding(key_buckets, parts))
            df = lookup_join(
                df, keys_df, keys_df.columns, "left_semi", df.columns, unique=True
            )
        return self.merge(df) if len(parts) > 1 else df

    def is_better_read_whole(
        self, batch_df: DataFrame, before: int | None = None
    ) -> bool:
        """Return whether a full scan is cheaper than filtering to the keys in ``batch_df``.

        Filtering shuffles both sides, and a batch close to the table's size needs much of the
        table anyway. Always False when the table is much larger than the batch.
        """
        if (batch_bytes := input_bytes(batch_df)) < _LARGE_BATCH_BYTES:
            return False
        return (
            input_bytes(self._scan(self._parts(before)))
            <= _MAX_BATCH_SIZE_RATIO * batch_bytes
        )

    def _bucket(self) -> Column:
        return F.expr(f"pmod(hash({self.bucket_by}), {_BUCKETS})")

    def _buckets_holding(self, fine_buckets: list[int], parts: list[int]) -> list[int]:
        counts = {
            _bucket_count(int(name.partition("=")[2]))
            for version in parts
            for name in list_child_names(self.spark, self._folder(version))[:1]
        }
        return sorted(
            {
                _coarsen_bucket(n, bucket)
                for n in counts - {1}
                for bucket in fine_buckets
            }
        )

    def _worth_folding(self, parts: list[int]) -> list[int]:
        if len(parts) <= 2:
            return parts
        sizes = [folder_bytes(self.spark, self._folder(version)) for version in parts]
        start = len(parts) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return parts[start:]

    def _write(self, rows: DataFrame, kind: str, version: int) -> DataFrame:
        if version not in self._stored():
            if self.bucket_by and fits_one_task(rows):
                rows = rows.withColumn("bucket", F.lit(_UNBUCKETED))
            elif self.bucket_by:
                bucket = _coarsen_bucket(
                    required_splits(rows, _BUCKETS), self._bucket()
                )
                rows = rows.withColumn("bucket", bucket).hint("rebalance", "bucket")
            path = f"{self.path}/{kind}={version}"
            partition_by = ["bucket"] if self.bucket_by else []
            delete_version = write_new_table(rows, path, partition_by=partition_by)
            self._kinds[version] = kind
            if self.history:
                self._own[version] = delete_version
                self._retire()
        return self._scan([version])

    def _retire(self) -> None:
        recent = sorted(self._kinds)[-self.history :]
        for version in self._own.keys() - {*recent, *self._parts(before=recent[0])}:
            self._own.pop(version)()
            del self._kinds[version]

    def _stored(self, afresh: bool = False) -> dict[int, str]:
        if afresh or not self._kinds:
            names = (
                name.partition("=") for name in list_child_names(self.spark, self.path)
            )
            self._kinds.update({int(version): kind for kind, _, version in names})
        return self._kinds

    def _parts(self, before: int | None) -> list[int]:
        """Return the versions that make up the table: the latest snapshot and later deltas."""
        parts: list[int] = []
        for version, kind in sorted(self._stored(afresh=before is None).items()):
            if before is not None and version >= before:
                break
            if kind == _SNAPSHOT:
                parts.clear()
            elif kind.startswith(_SINCE):
                parts = [
                    part for part in parts if part < int(kind.removeprefix(_SINCE))
                ]
            parts.append(version)
        return parts

    def _folder(self, version: int) -> str:
        return f"{self.path}/{self._kinds[version]}={version}"

    def _scan(self, parts: list[int], buckets: list[int] | None = None) -> DataFrame:
        if not parts:
            return empty_table(self.spark, self.schema)
        if not self.bucket_by:
            return self.spark.read.schema(self.schema).parquet(
                *map(self._folder, parts)
            )
        # Without this option, partition discovery rejects bucket directories under multiple roots.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        df = reader.schema(f"{self.schema}, bucket int").parquet(
            *map(self._folder, parts)
        )
        if buckets is not None:
            df = df.filter(
                f"bucket IN ({', '.join(map(str, [_UNBUCKETED, *buckets]))})"
            )
        return df.drop("bucket")


def stream_state(
    spark: SparkSession,
    path: str,
    schema: str,
    merge: Callable[[DataFrame], DataFrame],
    **options,
) -> MergeTable:
    """Create a state table with short retention, since a stream reprocesses at most one batch."""
    return MergeTable(spark, path, schema, merge, history=5, **options)
