"""SparkSession configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streaming state grows with the data, so it must be stored off-heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Workload tuning only; these settings do not affect results.
DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a call site per expression slows down plans that are rebuilt every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch exceeds the default cache of 100 classes and would recompile them every time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Batch output is partitioned by route; concurrent writers avoid sorting by route first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    **STATE_STORE_CONF,
}


def build_session(
    app_name: str = "verdictflow", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set master, memory and shuffle partitions via ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULTS, **(conf or {})})
        .getOrCreate()
    )
