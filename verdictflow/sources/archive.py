"""Access to the archive, a directory of topic dumps and reputation service logs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from verdictflow import schemas
from verdictflow.runtime.sizing import fits_one_task, spread
from verdictflow.sources.topics import Topic

# Default reporting period: 1 March 2024 up to 15 March 2024, in UTC.
HISTORY_START_MS = 1_709_251_200_000
HISTORY_END_MS = 1_710_460_800_000
# The raw changelog extends three days past the reporting period.
CHANGELOG_END_MS = 1_710_720_000_000

TABLES = {
    "activity_messages": schemas.MESSAGE,
    "verdict_messages": schemas.MESSAGE,
    "verdict_updates": schemas.MESSAGE,
    "enriched_messages": schemas.MESSAGE,
    "retry_messages": schemas.MESSAGE,
    "activity_history": schemas.ACTIVITY,
    "verdict_history": schemas.CHANGELOG_SCHEMA,
    "service_replies": schemas.REPLY_SCHEMA,
    "reply_changes": schemas.REPLY_CHANGE_SCHEMA,
    "lookup_calls": schemas.CALL_SCHEMA,
    "request_templates": schemas.TEMPLATE_SCHEMA,
    "batch_clock": schemas.BATCH_TIME_SCHEMA,
}


@dataclass(frozen=True)
class Archive:
    """Reads tables stored at ``<folder>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    folder: str

    def topic(self, name: str) -> Topic:
        """Expose a table as a topic, for jobs that take their inputs from settings."""
        return Topic(f"{self.folder}/{name}.parquet", schema=TABLES[name])

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.topic(name).read(self.spark)

    def activities(self) -> DataFrame:
        """Read the typed activities, repartitioning large unsplittable input across all cores."""
        activities_df = self.table("activity_history")
        return activities_df if fits_one_task(activities_df) else spread(activities_df)

    def history(self) -> tuple[DataFrame, DataFrame]:
        """Return the typed activities and the typed verdict changelog for the same period."""
        return self.activities(), self.table("verdict_history")

    def request_templates(self) -> dict[str, str]:
        """Return the request templates keyed by name.

        Safe to collect: templates are configuration and do not grow with traffic.
        """
        return dict(self.table("request_templates").collect())

    def batch_times(self) -> list[int]:
        """Return the batch start times of a recorded run in ascending order.

        Safe to collect: the number of batches does not grow with traffic.
        """
        return sorted(row.clock_ms for row in self.table("batch_clock").collect())
