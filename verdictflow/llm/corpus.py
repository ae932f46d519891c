"""Readers for a corpus directory of documents, labels, raw pages and benchmark items."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from verdictflow.runtime.sizing import input_bytes

_MIN_TASK_BYTES = 2**19
_ROW_GROUP_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Corpus:
    """Corpus tables, each stored at ``<folder>/<name>.parquet`` as a file or a directory."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._dealt_out("documents", "doc_id")

    def pages(self) -> DataFrame:
        """Read the raw pages: ``page_id``, ``url`` and ``html``."""
        return self._dealt_out("pages", "page_id")

    def labels(self) -> DataFrame:
        """Read ``doc_id``, ``quality`` and ``toxic`` (0 or 1) for the labelled subset."""
        return self._table("labels")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items (``item_id``, ``text``) that must be excluded from training."""
        return self._table("benchmark")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def _dealt_out(self, name: str, partition_key: str) -> DataFrame:
        """Read a table, repartitioning it if needed for parallelism.

        A single file of up to one row group would otherwise be processed by only one core.
        """
        df = self._table(name)
        size_bytes = input_bytes(df)
        n_partitions = min(
            self.spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
        )
        if (
            n_partitions <= 1
            or size_bytes > _ROW_GROUP_BYTES
            or len(df.inputFiles()) > 1
        ):
            return df
        return df.repartition(n_partitions, partition_key)
