"""Start, stop and replay ``foreachBatch`` streaming queries."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import count
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from verdictflow.runtime.folders import materialize, scratch_scope
from verdictflow.session import STATE_STORE_CONF
from verdictflow.sources.replay import ClockedReplay, Replay

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (``rows``) and the handler called with each micro-batch and its ID.

    Spark reprocesses the uncommitted batch after a crash, so ``handle`` must be idempotent.
    Streaming aggregations use ``update`` or ``complete`` mode, and their batches are materialized.
    """

    rows: DataFrame
    handle: Callable[[DataFrame, int], object]
    state_dir: str
    output_mode: str = "append"
    name: str | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start from the checkpoint in ``state_dir``, passing ``trigger`` through to Spark.

        Streaming aggregations set the session's state store to RocksDB unless one is configured.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Evaluating a batch updates Spark's state, so it must be evaluated exactly once. This
            # includes a retried batch, whose outputs already exist and would not trigger a read.
            is_stateful = self.output_mode != "append"
            with scratch_scope(batch_df.sparkSession):
                self.handle(
                    materialize(batch_df) if is_stateful else batch_df, batch_id
                )

        conf = self.rows.sparkSession.conf
        for name, value in STATE_STORE_CONF.items():
            if self.output_mode != "append" and conf.get(name, None) is None:
                conf.set(name, value)
        writer = self.rows.writeStream.foreachBatch(process_batch)
        return (writer.trigger(**trigger) if trigger else writer).start(
            outputMode=self.output_mode,
            queryName=self.name,
            checkpointLocation=f"{self.state_dir}/progress",
        )

    def run(
        self, stop_event: Event, restarts: int = 0, pause_s: float = 5, **trigger
    ) -> None:
        """Run until the query ends, or until ``stop_event`` is set and the current batch commits.

        A failed query is restarted after ``pause_s`` seconds, up to ``restarts`` consecutive times.
        Completing a batch resets the failure count.
        """
        failures = 0

        def reset_failures(_batch_id: int) -> None:
            nonlocal failures
            failures = 0

        while not stop_event.is_set():
            query = self.followed_by(reset_failures).start(**trigger)
            try:
                while not (query.awaitTermination(1) or stop_event.is_set()):
                    pass
                _await_current_batch(query)
                return
            except StreamingQueryException:
                failures += 1
                if failures > restarts:
                    raise
                log.exception("The stream failed; restart %d of %d", failures, restarts)
            finally:
                query.stop()
            stop_event.wait(pause_s)

    def followed_by(self, callback: Callable[[int], None]) -> "StreamJob":
        """Return a copy of this job that runs ``callback`` between each batch's writes and commit."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.handle(batch_df, batch_id)
            callback(batch_id)

        return replace(self, handle=process_batch)

    def play(
        self, *replays: Replay | ClockedReplay, batches: int | None = None
    ) -> None:
        """Run until the replayed topics are exhausted, or for ``batches`` batches, then stop.

        Each batch releases the next segments before it ends. Spark is not listing files then, so it
        never sees a partial release and only runs out of input once the replay is complete.
        """
        release_counter = count() if batches is None else iter(range(batches))

        def release_next_segments(_batch_id: int | None = None) -> None:
            if next(release_counter, None) is not None:
                for replay in replays:
                    replay.release()

        release_next_segments()
        query = self.followed_by(release_next_segments).start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()


def _await_current_batch(query: StreamingQuery) -> None:
    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return None if progress is None else progress.batchId

    initial_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_batch_id
    ):
        time.sleep(0.02)


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union named streams so they share micro-batches and a checkpoint; see :func:`part`."""
    merged, *others = (
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )
    for other in others:
        merged = merged.unionByName(other, allowMissingColumns=True)
    return merged


def part(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Extract one stream's rows from a micro-batch produced by :func:`union_streams`."""
    return batch_df.filter(f"{stream_name} IS NOT NULL").select(f"{stream_name}.*")
