"""Tests that streaming enrichment at recorded batch times matches a pure-Python reference model."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    CLEAN_BODY,
    MATCH_BODY,
    START,
    activity_message,
    assert_same_rows,
    make_dataframe,
    make_reply,
    topic,
    values,
    verdict_message,
)
from verdictflow import schemas
from verdictflow.functions.instants import HOUR_MS, MINUTE_MS
from verdictflow.plans.batch import CACHE_ENTRY_SCHEMA, newest_entries
from verdictflow.runtime import sizing
from verdictflow.runtime.folders import store
from verdictflow.settings import SettingsError
from verdictflow.sources.merge_table import MergeTable, keep_all
from verdictflow.sources.replay import Replay, segment_by_arrival_time
from verdictflow.sources.service import latest_replies
from verdictflow.streaming.clocked import enrich_stream_by_clock

SWEEP_MS = 30 * MINUTE_MS
# The first and fourth batches are empty. One batch time coincides with an eviction sweep.
BATCH_TIMES_MS = [
    START + minutes * MINUTE_MS for minutes in (-500, 29, 90, 91, 140, 200)
]
DOMAINS = [f"d{i}.test" for i in range(25)]


def messages(rng, count, make_message):
    """Generate messages in two partitions, with roughly increasing timestamps past the last batch."""
    return [
        {
            "src_offset": i // 2,
            "src_partition": i % 2,
            **make_message(
                START + (i * 24 // count - rng.randrange(4)) * 10 * MINUTE_MS
            ),
        }
        for i in range(count)
    ]


def get_rows_due_at(batch_ms, rows):
    max_ts_by_partition = {}
    for row in rows:
        partition = row["src_partition"]
        max_ts_by_partition[partition] = max(
            max_ts_by_partition.get(partition, 0), row["record_ms"]
        )
        if batch_ms == next(
            (ts for ts in BATCH_TIMES_MS if ts >= max_ts_by_partition[partition]),
            BATCH_TIMES_MS[-1],
        ):
            yield row


def compute_expected_ledger(
    activity_messages, verdict_messages, verdict_updates, service_replies, reply_changes
):
    cache, ledger = {}, []

    def upsert_entry(domain, suspect, record_ms, batch_ms):
        eviction_ms = (
            max(-(-(record_ms + HOUR_MS) // SWEEP_MS), batch_ms // SWEEP_MS + 1)
            * SWEEP_MS
        )
        cache[domain] = suspect, eviction_ms

    def apply_verdicts(rows, batch_ms):
        for row in rows:
            suspect = row["value"] and json.loads(row["value"])["suspect"]
            upsert_entry(row["msg_key"], suspect, row["record_ms"], batch_ms)

    apply_verdicts(verdict_messages, BATCH_TIMES_MS[0])
    for batch_ms in BATCH_TIMES_MS:
        apply_verdicts(get_rows_due_at(batch_ms, verdict_updates), batch_ms)
        changes = sorted(
            reply_changes, key=lambda row: (row["from_ms"], row["change_id"])
        )
        replies = [
            *service_replies,
            *(row for row in changes if row["from_ms"] <= batch_ms),
        ]
        service_verdicts = {
            row["domain"]: {CLEAN_BODY: False, MATCH_BODY: True}.get(row["body"])
            for row in replies
        }
        fetch_times = {}
        for row in get_rows_due_at(batch_ms, activity_messages):
            domain, record_ms = json.loads(row["value"])["DOMAIN"], row["record_ms"]
            suspect, eviction_ms = cache.get(domain, (None, batch_ms))
            if not (cache_hit := suspect is not None and batch_ms < eviction_ms):
                if (suspect := service_verdicts.get(domain)) is not None:
                    fetch_times[domain] = max(fetch_times.get(domain, 0), record_ms)
            route = "retry" if suspect is None else "dest"
            position = row["src_partition"], row["src_offset"]
            ledger.append(
                (*position, batch_ms, route, domain, record_ms, suspect, cache_hit)
            )
        for domain, record_ms in fetch_times.items():
            upsert_entry(domain, service_verdicts[domain], record_ms, batch_ms)
    return ledger


def test_updates_evictions_and_reply_changes_match_reference_model(spark, archive):
    rng = random.Random(11)

    def make_random_verdict(ts):
        return verdict_message(
            rng.choice([*DOMAINS, None]), rng.choice([True, False, None]), ts
        )

    def make_random_reply(domain):
        return make_reply(domain, rng.choice([CLEAN_BODY, CLEAN_BODY, MATCH_BODY, ""]))

    tables = {
        "activity_messages": messages(
            rng, 400, lambda ts: activity_message(rng.choice(DOMAINS), ts)
        ),
        "verdict_messages": messages(rng, 20, make_random_verdict),
        "verdict_updates": messages(rng, 30, make_random_verdict),
        "service_replies": [make_random_reply(domain) for domain in DOMAINS[3:]],
        "reply_changes": [
            {
                "change_id": -n,
                "from_ms": rng.choice(BATCH_TIMES_MS),
                **make_random_reply(rng.choice(DOMAINS)),
            }
            for n in range(40)
        ],
    }
    archive_dir = archive(
        batch_clock=[(ts,) for ts in reversed(BATCH_TIMES_MS)], **tables
    )
    rows = enrich_stream_by_clock(spark, archive_dir).collect()
    assert_same_rows(rows, compute_expected_ledger(**tables))
    assert len({row.clock_ms for row in rows}) == len(BATCH_TIMES_MS) - 2
    assert len({(row.suspect, row.cache_hit) for row in rows}) == 5


def test_empty_input_returns_no_rows_and_missing_batch_times_raise(spark, archive):
    assert (
        enrich_stream_by_clock(spark, archive(batch_clock=[(START,)])).collect() == []
    )
    with pytest.raises(SettingsError, match="no batch times"):
        enrich_stream_by_clock(spark, archive())


def test_small_cache_has_bounded_file_count(spark, archive, out):
    session = spark.newSession()
    session.conf.set(sizing.SINGLE_TASK_BYTES, 2_000)
    archive_dir = archive(
        activity_messages=topic(activity_message("7.test")),
        verdict_messages=topic(
            *(verdict_message(f"{n}.test", n == 7) for n in range(200))
        ),
        batch_clock=[(START,)],
    )
    assert values(enrich_stream_by_clock(session, archive_dir, out), "suspect") == [
        True
    ]
    assert 1 < len(list(Path(out, "state/cache").rglob("*.parquet"))) <= 32


def test_batch_from_single_file_of_sorted_dump_is_split_across_partitions(
    spark, tmp_path
):
    num_files = spark.sparkContext.defaultParallelism
    rows_per_file = 80_000
    messages_df = spark.range(
        num_files * rows_per_file, numPartitions=num_files
    ).selectExpr(
        "id AS src_offset",
        "0 AS src_partition",
        "id AS record_ms",
        "sha2(string(id), 256) value",
    )
    dump_df = store(messages_df, f"{tmp_path}/dump")
    batch_times = [rows_per_file - 1, num_files * rows_per_file]
    replay = Replay(
        dump_df, f"{tmp_path}/source", segment_by_arrival_time(dump_df, batch_times)
    )
    replay.release()
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    rows_per_partition = dict(
        replay.topic.read(session).groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(rows_per_partition.values()) == rows_per_file
    assert max(rows_per_partition.values()) < rows_per_file / 2


def test_cache_merge_does_not_sort(spark, capsys):
    tombstone = ("a.test", None, None, None, 1)
    active_entry = ("b.test", False, 9, 3, 0)
    entries = [
        ("a.test", True, 5, 2, -1),
        tombstone,
        ("a.test", False, 7, 4, 0),
        active_entry,
    ]
    merged_df = newest_entries(make_dataframe(spark, entries, CACHE_ENTRY_SCHEMA))
    merged_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert_same_rows(merged_df.collect(), [tombstone, active_entry])


def test_latest_replies_applies_changes_with_single_sort(split_spark, capsys):
    replies_df = make_dataframe(
        split_spark, [make_reply("a.test"), make_reply("b.test")], schemas.REPLY_SCHEMA
    )
    timeout_change = {
        "change_id": 1,
        "from_ms": START,
        **make_reply("a.test", None, None, "timeout"),
    }
    latest_df = latest_replies(
        replies_df,
        make_dataframe(split_spark, [timeout_change], schemas.REPLY_CHANGE_SCHEMA),
    )
    latest_df.explain()
    assert capsys.readouterr().out.count("Sort") == 1
    expected = [("a.test", None, None, "timeout"), ("b.test", 200, CLEAN_BODY, None)]
    assert_same_rows(latest_df.collect(), expected)


def test_prefers_full_scan_only_when_batch_size_is_close_to_state_size(spark, tmp_path):
    def write_keys(count):
        keys_df = spark.range(count).selectExpr("sha2(string(id), 256) AS key")
        return store(keys_df, f"{tmp_path}/keys-{count}")

    table = MergeTable(spark, f"{tmp_path}/table", "key string", keep_all)
    table.upsert(write_keys(40_000), 0)
    table.upsert(write_keys(200_000), 1)
    batch_df = write_keys(20_000)
    assert table.is_better_read_whole(batch_df, before=1)
    assert not table.is_better_read_whole(write_keys(100), before=1)
    assert not table.is_better_read_whole(batch_df)
