"""Reputation service lookups as DataFrame transformations from domains to replies."""

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verdictflow.functions.text import DOMAIN_PLACEHOLDER, request_body
from verdictflow.runtime.sizing import reused
from verdictflow.sources import clients

# Pickle the client module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(clients)

PLAIN_TEMPLATE = f'{{"domain":"{DOMAIN_PLACEHOLDER}"}}'


class ReputationService(Protocol):
    """Interface for domain reputation lookups."""

    def ask(self, domains_df: DataFrame, only: str = "true") -> DataFrame:
        """Add ``status``, ``body`` and ``error`` columns. Input must be unique by ``domain``.

        Rows for which the SQL predicate ``only`` is false skip the lookup and get nulls. Every
        action on the result repeats the lookups, so materialize it before use.
        """


@dataclass(frozen=True)
class RecordedService:
    """Serves lookups from a table with one reply per domain. Unmatched domains get an error."""

    replies: DataFrame

    def ask(self, domains_df: DataFrame, only: str = "true") -> DataFrame:
        replies = self.replies.selectExpr(
            "domain", "status", "body", "error", "true AS recorded"
        )
        return domains_df.join(replies, "domain", "left").selectExpr(
            *domains_df.columns,
            f"if({only}, status, NULL) AS status",
            f"if({only}, body, NULL) AS body",
            f"if({only}, if(recorded, error, '{clients.NOT_RECORDED}'), NULL) AS error",
        )


@dataclass(frozen=True)
class TimeVaryingService:
    """Serves lookups from recorded replies, with ``changes`` applied as of the lookup time."""

    replies: DataFrame
    changes: DataFrame
    now_ms: Callable[[], int]

    def ask(self, domains_df: DataFrame, only: str = "true") -> DataFrame:
        changes_df = self.changes.filter(F.col("from_ms") <= self.now_ms())
        return RecordedService(latest_replies(self.replies, changes_df)).ask(
            domains_df, only
        )


@dataclass(frozen=True)
class RemoteService:
    """Sends one request per domain from the executors. Failed requests produce error rows.

    ``connect`` creates one :class:`~verdictflow.sources.clients.Client` per task and holds the
    credentials. ``requests_per_second`` is a rate limit across all tasks, provided speculative
    execution is disabled. ``context`` has one row per domain, which is passed to the client with
    the request.
    """

    connect: Callable[[], clients.Client] = field(repr=False)
    template: str = PLAIN_TEMPLATE
    requests_per_second: float | None = None
    tasks: int | None = None
    context: DataFrame | None = None

    def __post_init__(self) -> None:
        if DOMAIN_PLACEHOLDER not in self.template:
            raise ValueError(f"the request template has no {DOMAIN_PLACEHOLDER}")
        if self.requests_per_second is not None and self.requests_per_second <= 0:
            raise ValueError("requests_per_second must be positive")
        if self.tasks is not None and self.tasks < 1:
            raise ValueError("tasks must be positive")

    def ask(self, domains_df: DataFrame, only: str = "true") -> DataFrame:
        domains_df = reused(domains_df)
        replies = self._call(domains_df.filter(only))
        return replies.unionByName(
            domains_df.filter(f"NOT ({only})"), allowMissingColumns=True
        )

    def _call(self, df: DataFrame) -> DataFrame:
        schema = StructType(list(df.schema))
        schema.add("status", "integer").add("body", "string").add("error", "string")
        # Requests are small but slow, so data size is no guide to the parallelism needed.
        num_tasks = self.tasks or df.sparkSession.sparkContext.defaultParallelism
        interval_s = 0.0
        if self.requests_per_second is not None:
            num_tasks, interval_s = split_rate_limit(
                self.requests_per_second, num_tasks
            )
        fetch = partial(
            clients.call_service, connect=self.connect, interval_s=interval_s
        )
        return (
            self._with_requests(df)
            .repartition(num_tasks, "domain")
            .mapInArrow(fetch, schema)
        )

    def _with_requests(self, df: DataFrame) -> DataFrame:
        columns = df.columns
        request_fields = ["domain", request_body(self.template, "domain").alias("body")]
        if self.context is not None:
            context_df = self.context.select("domain", F.struct("*").alias("context"))
            df = df.join(context_df, "domain", "left")
            request_fields.append("context")
        return df.select(*columns, F.struct(*request_fields).alias("request"))


def split_rate_limit(requests_per_second: float, max_tasks: int) -> tuple[int, float]:
    """Convert a global rate limit into a task count and a per-task request interval in seconds.

    Tasks cannot coordinate, so each gets a whole number of requests per second. This keeps every
    second within the limit, even if all tasks send simultaneously.
    """
    if requests_per_second < 1:
        return 1, 1 / requests_per_second
    rate_per_task = math.ceil(math.floor(requests_per_second) / max_tasks)
    return math.floor(requests_per_second) // rate_per_task, 1 / rate_per_task


def latest_replies(replies_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return each domain's latest change by time, then ID, falling back to its recorded reply."""
    combined_df = changes_df.withColumn("changed", F.lit(True)).unionByName(
        replies_df.withColumn("changed", F.lit(False)), allowMissingColumns=True
    )
    # The window leaves rows partitioned and sorted by domain, as the downstream join requires.
    newest_first = (F.desc(column) for column in ("changed", "from_ms", "change_id"))
    newer = F.lag("changed").over(Window.partitionBy("domain").orderBy(*newest_first))
    latest_df = combined_df.withColumn("newer", newer).filter("newer IS NULL")
    return latest_df.select("domain", "status", "body", "error")


def build_simulated_service(
    replies_df: DataFrame, template: str = PLAIN_TEMPLATE
) -> RemoteService:
    """Build a service that runs the full request path, including templating, on recorded replies."""
    return RemoteService(clients.RecordedClient, template, context=replies_df)
