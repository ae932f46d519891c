"""Message topics backed by Kafka or a directory of files."""

from collections.abc import Container, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verdictflow import schemas
from verdictflow.runtime import folders
from verdictflow.runtime.actions import run_concurrently

KAFKA = "kafka"
FORMATS = ("parquet", "orc", "json", KAFKA)


@dataclass(frozen=True)
class Topic:
    """A log of keyed messages.

    ``location`` is a directory, or a topic name if ``format`` is ``kafka``. ``options`` are passed
    to the Spark reader and, for Kafka, also to the writer. A file-backed topic stores each
    published batch in its own subdirectory.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | StructType = field(default=schemas.MESSAGE, repr=False)
    _end_by_size: dict[int, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not self.location:
            raise ValueError("a topic needs a location")
        if self.format not in FORMATS:
            raise ValueError(
                f"topic format {self.format!r} is none of {', '.join(FORMATS)}"
            )

    def create(self, spark: SparkSession) -> "Topic":
        """Create a file-backed topic's directory so it is readable before the first batch.

        Kafka topics are provisioned externally.
        """
        if self.format != KAFKA:
            folders.make_folder(spark, self.location)
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return self._load(spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        return self._load(spark.readStream)

    def read_batch(self, spark: SparkSession, batch: str) -> DataFrame:
        """Read one named batch from a file-backed topic."""
        return replace(self, location=f"{self.location}/{batch}").read(spark)

    def has_batch(self, spark: SparkSession, batch: str) -> bool:
        """Return whether the batch exists. Always False for Kafka, which does not track batches."""
        return self.format != KAFKA and folders.exists(
            spark, f"{self.location}/{batch}"
        )

    def _load(self, reader) -> DataFrame:
        if self.format == KAFKA:
            required_options = {"subscribe": self.location, "includeHeaders": "true"}
            options = {
                "startingOffsets": "earliest",
                **self.options,
                **required_options,
            }
            return from_kafka_records(reader.load(format=KAFKA, **options))
        options = {"recursiveFileLookup": "true", **self.options}
        return reader.load(self.location, self.format, self.schema, **options)

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Publish one batch of messages, named by a :class:`~verdictflow.runtime.writers.Writer`.

        File-backed writes are idempotent per batch name and preserve source partitions and offsets.
        Kafka assigns its own and provides at-least-once delivery.
        """
        if self.format == KAFKA:
            options = {**self.options, "topic": self.location}
            to_kafka_records(messages).write.save(
                format=KAFKA, mode="append", **options
            )
        else:
            folders.write_once(messages, f"{self.location}/{batch}", self.format)

    def append(self, messages: DataFrame, batch: str) -> None:
        """Publish a batch at offsets after all existing messages, preserving changelog order.

        A file-backed topic caches its end offset, keyed by directory size. Existing messages are
        therefore scanned only on the first append or after another writer has added data.
        """
        spark = messages.sparkSession
        path = f"{self.location}/{batch}"
        if self.format == KAFKA or folders.exists(spark, path):
            self.publish(messages, batch)
            return
        size_bytes = folders.folder_bytes(spark, self.create(spark).location)
        end = self._end_by_size.get(size_bytes)
        if end is None:
            end = (
                self.read(spark)
                .selectExpr("coalesce(max(src_offset) + 1, 0)")
                .first()[0]
            )
        bounds_df = messages.selectExpr(
            "nvl(min(src_offset), 0)", "nvl(max(src_offset), -1)"
        )
        low, high = bounds_df.first()
        self.publish(
            messages.withColumn("src_offset", F.col("src_offset") + (end - low)), batch
        )
        self._end_by_size.clear()
        self._end_by_size[size_bytes + folders.folder_bytes(spark, path)] = (
            end + high - low + 1
        )


def fan_out(
    messages: DataFrame,
    by: str,
    topics: Mapping[str, Topic],
    batch: str,
    narrower: Container[Topic] = (),
) -> None:
    """Route each message to the topic named in column ``by``, evaluating ``messages`` only once.

    Messages are staged in a scratch table partitioned by ``by``. For a Parquet topic on the same
    file system, the partition directory is moved into place; other topics receive a copy. Topics in
    ``narrower`` always receive a copy, projected to their own schema. Nothing is computed if every
    topic already has the batch.
    """
    spark = messages.sparkSession
    schema = messages.drop(by).schema
    if all(topic.has_batch(spark, batch) for topic in topics.values()):
        return

    def publish_partition(source: str, topic: Topic) -> None:
        target = f"{topic.location}/{batch}"
        can_move = topic.format == "parquet" and folders.same_file_system(
            spark, source, target
        )
        if topic in narrower or not (can_move and folders.exists(spark, source)):
            read_schema = topic.schema if topic in narrower else schema
            topic.publish(
                Topic(source, schema=read_schema).create(spark).read(spark), batch
            )
        elif not folders.exists(spark, target):
            folders.make_folder(spark, target.rpartition("/")[0])
            folders.move(spark, source, target)

    with folders.scratch_scope(spark):
        staging_dir = folders.write_scratch(messages, partition_by=[by])
        routes = {f"{staging_dir}/{by}={name}": topic for name, topic in topics.items()}
        run_concurrently(
            spark, *(partial(publish_partition, *route) for route in routes.items())
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema.

    Spark's Kafka sink cannot set a record's timestamp, so a ``record_ms`` header takes precedence.
    """
    header_timestamp = "NULL"
    if "headers" in records_df.columns:
        header = "get(filter(headers, header -> header.key = 'record_ms'), 0).value"
        header_timestamp = f"try_cast(CAST({header} AS string) AS bigint)"
    return records_df.selectExpr(
        "`offset` AS src_offset",
        "`partition` AS src_partition",
        f"coalesce({header_timestamp}, unix_millis(`timestamp`)) AS record_ms",
        "CAST(key AS string) AS msg_key",
        "CAST(value AS string) AS value",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink rows. Columns other than key and value become headers."""
    headers = [
        f"struct('{name}' AS key, CAST(CAST(`{name}` AS string) AS binary) AS value)"
        for name in messages.columns
        if name not in ("msg_key", "value")
    ]
    return messages.selectExpr(
        "msg_key AS key", "value", f"array({', '.join(headers)}) AS headers"
    )
