"""Shared storage utilities: job output directories, idempotent writes and scratch tables.

Existing data is never overwritten. Only tables written by this process are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch: ContextVar[list[str] | None] = ContextVar(
    "scoped_scratch", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted non-hidden entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under a directory, using file system metadata."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> str:
    """Write a small text file if it does not exist, and return the file's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        staging_path = f"{path}.unfinished-{uuid.uuid4().hex}"
        with closing(
            fs.create(_resolve_hadoop_path(spark, staging_path)[1], False)
        ) as stream:
            stream.write(text.encode())
        move(spark, staging_path, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def same_file_system(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether both paths are on the same file system, as :func:`move` requires."""
    return (
        _resolve_hadoop_path(spark, one)[0]
        .getUri()
        .equals(_resolve_hadoop_path(spark, other)[0].getUri())
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, so that its files become visible to readers atomically."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="verdictflow-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_job_folder(spark: SparkSession, chosen: str | None = None) -> str:
    """Return the job output directory: ``chosen`` (must be empty), or a new shared path if None."""
    if chosen is None:
        return _new_path(spark, "job")
    if list_child_names(spark, chosen):
        raise FileExistsError(f"output folder {chosen} is not empty")
    return chosen


def _new_path(spark: SparkSession, kind: str) -> str:
    return f"{shared_folder(spark).rstrip('/')}/verdictflow/{kind}-{uuid.uuid4().hex}"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_once(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write a table unless an earlier attempt committed it, and read it back.

    Rows are staged in a hidden sibling directory that is renamed to ``path`` on completion. A crash
    exposes no partial output and a rerun is a no-op, so batches are safe to retry.
    """
    spark = rows.sparkSession
    if not exists(spark, path):
        write_new_table(rows, path, file_format)
    return spark.read.load(path, file_format, rows.schema)


def write_new_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> Callable[[], object]:
    """Atomically write a table to a new ``path``. Only the returned callback can delete it."""
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    staging_path = f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    rows.write.save(staging_path, file_format, partitionBy=list(partition_by) or None)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} was written by someone else")
    move(rows.sparkSession, staging_path, path)
    return lambda: fs.delete(hadoop_path, True)


def write_scratch(rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
    """Write a Parquet table to a new path in the shared directory, and return that path.

    It is deleted when the enclosing :func:`scratch_scope` ends, or on Spark exit if there is none.
    """
    path = _new_path(rows.sparkSession, "scratch")
    try:
        rows.write.parquet(path, partitionBy=list(partition_by) or None)
    finally:
        scratch_paths = _scoped_scratch.get()
        if scratch_paths is None:
            fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
            fs.deleteOnExit(hadoop_path)
        else:
            scratch_paths.append(path)
    return path


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Truncate lineage by writing a scratch table to shared storage, which survives executor loss.

    Unlike a checkpoint, the table gives later plans accurate size statistics and column pruning.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(
        write_scratch(rows, partition_by)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit, so streaming jobs do not accumulate them."""
    scratch_paths: list[str] = []
    token = _scoped_scratch.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
