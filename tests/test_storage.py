"""Tests for filesystem helpers, topics, merge tables and replays."""

import re
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tests.support import make_dataframe, topic, values
from verdictflow import schemas
from verdictflow.runtime import folders, sizing
from verdictflow.runtime.actions import run_concurrently
from verdictflow.sources.merge_table import MergeTable, keep_all, stream_state
from verdictflow.sources.replay import Replay
from verdictflow.sources.topics import (
    Topic,
    fan_out,
    from_kafka_records,
    to_kafka_records,
)


def test_write_once_is_atomic_and_does_not_overwrite(spark, out):
    with pytest.raises(Exception, match="half way"):
        folders.write_once(
            spark.range(1).select(F.raise_error("half way").cast("int")), f"{out}/t"
        )
    assert folders.list_child_names(spark, out) == []
    assert folders.write_once(spark.range(3), f"{out}/t").count() == 3
    assert folders.write_once(spark.range(9), f"{out}/t").count() == 3


def test_job_rejects_non_empty_output_folder(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(FileExistsError):
        folders.resolve_job_folder(spark, str(tmp_path))


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with folders.scratch_scope(spark):
        (scratch_df,) = run_concurrently(
            spark, lambda: folders.materialize(spark.range(3))
        )
        file = Path(urlsplit(scratch_df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlsplit(folders.shared_folder(spark)).path
        )
    assert not file.parent.exists()


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_file_topic_append_is_idempotent_and_assigns_sequential_offsets(
    spark, out, file_format
):
    def make_batch(*payloads):
        return make_dataframe(
            spark, topic(*({"value": payload} for payload in payloads)), schemas.MESSAGE
        )

    file_topic = Topic(out, file_format)
    file_topic.append(make_batch('é"\n', None), "batch=0")
    file_topic.append(make_batch("", "last"), "batch=1")
    file_topic.append(make_batch("again"), "batch=1")
    expected = list(enumerate(['é"\n', None, "", "last"]))
    assert values(file_topic.read(spark), "src_offset", "value") == expected


def test_fan_out_writes_exactly_once_to_topics_of_any_format(spark, out):
    def send(*routes):
        rows = topic(*({"value": route, "route": route} for route in routes))
        fan_out(
            make_dataframe(spark, rows, f"{schemas.MESSAGE}, route string"),
            "route",
            topics,
            "batch=0",
        )

    formats = {"moved": "parquet", "copied": "json", "idle": "parquet"}
    topics = {
        name: Topic(f"{out}/{name}", file_format)
        for name, file_format in formats.items()
    }
    send("moved", "copied", "moved")
    send("moved", "copied", "idle")
    offsets_by_topic = {
        name: values(sink.read(spark), "src_offset") for name, sink in topics.items()
    }
    assert offsets_by_topic == {"moved": [0, 2], "copied": [1], "idle": []}
    for name in ("moved", "idle"):
        written_df = spark.read.parquet(f"{out}/{name}/batch=0")
        assert written_df.columns == [*schemas.ENVELOPE_COLUMNS, "value"]


def test_kafka_round_trip_preserves_message_timestamp(spark):
    sent_df = to_kafka_records(
        make_dataframe(spark, topic({"record_ms": 7}), schemas.MESSAGE)
    )
    no_headers_df = sent_df.withColumn("headers", F.lit(None))
    records_df = sent_df.union(no_headers_df).selectExpr(
        "*",
        "0L AS `offset`",
        "0 AS `partition`",
        "timestamp_millis(9000) AS `timestamp`",
    )
    assert sorted(values(from_kafka_records(records_df), "record_ms")) == [7, 9000]


def test_kafka_records_map_to_messages_and_back(spark):
    records_df = spark.createDataFrame(
        [
            (
                "é".encode(),
                None,
                "t",
                2,
                2**33,
                datetime(1970, 1, 1, 0, 0, 5, tzinfo=UTC),
            )
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = from_kafka_records(records_df)
    assert (
        messages_df.dtypes == make_dataframe(spark, topic({}), schemas.MESSAGE).dtypes
    )
    key, value, headers = to_kafka_records(messages_df).first()
    assert (key, value) == ("é", None)
    assert dict(headers) == {
        "src_offset": b"8589934592",
        "src_partition": b"2",
        "record_ms": b"5000",
    }


def test_merge_table_upsert_is_idempotent_and_retains_old_versions(any_spark, out):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    def upsert(version, *keys):
        table.upsert(
            make_dataframe(any_spark, [(key, 1) for key in keys], table.schema), version
        )

    table = MergeTable(
        any_spark, out, "k string, n bigint", sum_by_key, snapshot_every=2
    )
    assert table.read().collect() == []
    for version in (0, 1, 1, 9, 10, 0):
        upsert(version, "each", f"only{version}")
    versions = folders.list_child_names(any_spark, out)
    assert versions == ["changes=1", "changes=10", "snapshot=0", "snapshot=9"]
    assert dict(table.read(before=9).collect()) == {"each": 2, "only0": 1, "only1": 1}
    lookup_keys_df = make_dataframe(any_spark, [("each",)], "k string")
    assert dict(table.read(covering=lookup_keys_df).collect())["each"] == 4
    with pytest.raises(ValueError, match="too late"):
        upsert(5, "each")


def test_merge_table_reader_sees_upserts_from_writer(spark, out):
    writer, reader = (MergeTable(spark, out, "id bigint", keep_all) for _ in range(2))
    for version in range(3):
        writer.upsert(spark.range(1), version)
        assert reader.read().count() == version + 1


def test_replay_preserves_log_order_when_offsets_tie(spark, out):
    rows = [
        {"src_offset": 2**33, "src_partition": n, "record_ms": 9 - n} for n in (2, 0, 1)
    ]
    messages_df = make_dataframe(spark, rows, schemas.MESSAGE)
    replay = Replay(messages_df, out)
    watermarks = replay.progress_marks(f"{out}/marks")
    for expected_partitions, watermark_ms in (
        ([0], 7),
        ([0, 1], 7),
        ([0, 1, 2], schemas.MAX_TIMESTAMP_MS),
    ):
        assert replay.release() and watermarks.release()
        latest_df = (
            watermarks.topic.read(spark)
            .groupBy("src_partition")
            .max("complete_before_ms")
        )
        assert min(ms for _, ms in latest_df.collect()) == watermark_ms
        assert values(replay.topic.read(spark), "src_partition") == expected_partitions
    assert not replay.release()


def test_small_upserts_do_not_rewrite_or_scan_large_table(
    spark, split_spark, out, capsys
):
    def open_table(session):
        return stream_state(
            session, out, "id bigint, noise bigint", keep_all, bucket_by="id % 4"
        )

    open_table(split_spark).upsert(
        split_spark.range(100_000).withColumn("noise", F.xxhash64("id")), 0
    )
    writer = open_table(spark)
    for version in range(1, 31):
        writer.upsert(make_dataframe(spark, [(version, 0)], writer.schema), version)
    versions = folders.list_child_names(spark, out)
    assert len(versions) <= 15
    assert [name for name in versions if "snapshot" in name] == ["snapshot=0"]
    assert (
        writer.read().count() == 100_030 and writer.read(before=30).count() == 100_029
    )

    pruned_df = open_table(split_spark).read(covering=split_spark.range(7, 8))
    assert pruned_df.count() == 2
    pruned_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: \[bucket#\d+ IN \(-1,\d+\)\]", capsys.readouterr().out
    )


def test_partition_count_per_version_scales_with_data_size(spark, out):
    session = spark.newSession()
    table = stream_state(session, out, "id bigint", keep_all, bucket_by="id")
    df = folders.materialize(session.range(40))
    size_bytes = sizing.input_bytes(df)
    for version, bytes_per_task in enumerate(
        (size_bytes, size_bytes - 1, size_bytes // 3, -1)
    ):
        session.conf.set(sizing.SINGLE_TASK_BYTES, bytes_per_task)
        table.upsert(df, version)
    version_dirs = ("snapshot=0", "changes=1", "changes=2")
    assert [
        len(folders.list_child_names(session, f"{out}/{name}")) for name in version_dirs
    ] == [1, 2, 4]

    reader = stream_state(session, out, "id bigint", keep_all, bucket_by="id")
    for key in range(4):
        assert (
            reader.read(covering=session.range(key, key + 1)).collect() == [(key,)] * 4
        )


def test_repeated_fan_out_does_not_recompute_input(spark, out):
    topics = {name: Topic(f"{out}/{name}") for name in ("busy", "idle")}
    df = make_dataframe(
        spark,
        topic({"value": "v", "route": "busy"}),
        f"{schemas.MESSAGE}, route string",
    )
    fan_out(df, "route", topics, "batch=0")
    failing_df = df.withColumn("value", F.raise_error("computed again").cast("string"))
    fan_out(failing_df, "route", topics, "batch=0")
    assert [values(sink.read(spark), "value") for sink in topics.values()] == [
        ["v"],
        [],
    ]
