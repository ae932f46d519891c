"""Tests for recovery job outputs. The malformed values are synthetic."""

import json

from tests.support import (
    MATCH_BODY,
    START,
    activity,
    activity_message,
    make_reply,
    read_parquet_rows,
    topic,
    values,
    verdict_message,
)
from verdictflow.plans import recovery


def keys(output_dir):
    return [row["msg_key"] for row in read_parquet_rows(output_dir)]


def test_replay_routes_each_activity_to_one_output(spark, archive, out):
    def make_retry_message(key, domain):
        return activity_message(domain, ACTIVITYID=key, DATE="not checked") | {
            "msg_key": key
        }

    retries = topic(
        make_retry_message("a", "down.test"),
        make_retry_message("a", "up.test"),
        make_retry_message("b", "down.test"),
        make_retry_message("c", ""),
        make_retry_message("d", "up.test"),
        {"msg_key": "d", "value": "{cut"},
    )
    archive_dir = archive(
        retry_messages=retries, service_replies=[make_reply("up.test")]
    )
    recovery.retry_replay(spark, archive_dir, out)
    outputs = ("dest", "retry", "dlq", "rejects", "verdicts")
    assert [keys(f"{out}/{name}") for name in outputs] == [
        ["a"],
        ["b"],
        ["c"],
        ["d"],
        ["up.test"],
    ]


def test_retries_stop_once_domain_is_resolved(spark, archive, out):
    replies = [
        make_reply("slow.test", status=503),
        make_reply("slow.test", MATCH_BODY),
        make_reply("slow.test"),
    ]
    calls = [
        reply | {"call_id": n, "called_ms": START} for n, reply in enumerate(replies)
    ]
    archive_dir = archive(
        retry_messages=topic(
            activity_message("slow.test", ACTIVITYID="a"),
            activity_message("dead.test", ACTIVITYID="b"),
        ),
        lookup_calls=[calls[0], *calls],
    )
    result_df = recovery.retry_until_drained(spark, archive_dir, out, attempts=3)
    assert values(result_df, "resolved", "rounds", "suspect") == [
        (True, 2, True),
        (False, 3, None),
    ]
    assert [row["domain"] for row in read_parquet_rows(f"{out}/answers/attempt=3")] == [
        "dead.test"
    ]
    assert (keys(f"{out}/dest"), keys(f"{out}/retry")) == (["a"], ["b"])
    assert json.loads(read_parquet_rows(f"{out}/dest")[0]["value"])["SUSPECT"] is True


def test_repairs_only_incomplete_messages_with_cached_domain(spark, archive, out):
    def make_enriched_message(key, domain, complete):
        value = {
            "ACTIVITY": {"DOMAIN": domain},
            "SUSPECT": False,
            "lookup_complete": complete,
        }
        return {"msg_key": key, "value": json.dumps(value)}

    archive_dir = archive(
        enriched_messages=topic(
            make_enriched_message("lost", "bad.test", False),
            make_enriched_message("done", "bad.test", True),
            make_enriched_message("open", "new.test", False),
            {"msg_key": "junk", "value": "[]"},
        ),
        verdict_messages=topic(verdict_message("bad.test", True)),
    )
    recovery.repair_lost_verdicts(spark, archive_dir, out)
    assert (keys(f"{out}/repaired"), keys(f"{out}/quarantine")) == (["lost"], ["junk"])
    assert json.loads(read_parquet_rows(f"{out}/repaired")[0]["value"]) == {
        "ACTIVITY": {"DOMAIN": "bad.test"},
        "SUSPECT": True,
        "lookup_complete": True,
    }


def test_dead_letters_with_url_are_written_for_replay(spark, archive, out):
    history = topic(
        activity(" ", message="see https://found.test/page", msg_key="linked"),
        activity(" ", message="no link", msg_key="bare"),
        activity("named.test", message="http://other.test"),
    )
    recovery.dead_letter_recovery(spark, archive(activity_history=history), out)
    outputs = {
        name: [
            (r["msg_key"], json.loads(r["value"])["DOMAIN"])
            for r in read_parquet_rows(f"{out}/{name}")
        ]
        for name in ("rescued", "dlq")
    }
    assert outputs == {"rescued": [("linked", "found.test")], "dlq": [("bare", " ")]}
