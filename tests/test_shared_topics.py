"""Tests that multiple jobs append to shared file-based topics without data loss or duplicates."""

from collections import Counter
from dataclasses import replace

import pytest

from tests.support import (
    MATCH_BODY,
    activity_message,
    make_dataframe,
    make_reply,
    topic,
    values,
    verdict_message,
)
from verdictflow import schemas
from verdictflow.plans.enrichment import enrich_with_hit_rule, run_backlog
from verdictflow.plans.recovery import run_retries
from verdictflow.runtime.writers import ForeignStateError
from verdictflow.settings import Settings, Topics
from verdictflow.sources.service import RecordedService, latest_replies
from verdictflow.sources.topics import Topic
from verdictflow.streaming.archiving import copy_topic
from verdictflow.streaming.enrichment import EnrichmentService


def make_populated_topic(spark, topic_dir, *rows):
    Topic(topic_dir).publish(
        make_dataframe(spark, topic(*rows), schemas.MESSAGE), "batch=0"
    )
    return Topic(topic_dir)


def serve(spark, settings):
    service = EnrichmentService(spark, settings, follow_lookup=True)
    service.job().start(availableNow=True).awaitTermination()
    return service.state.ledger()


def test_each_job_delivers_exactly_once_and_rejects_foreign_state(spark, out):
    lookup = Topic(f"{out}/lookup")
    old_topic = make_populated_topic(
        spark, f"{out}/old", verdict_message("known", True)
    )
    copy_topic(spark, old_topic, lookup, f"{out}/copy").start(
        availableNow=True
    ).awaitTermination()
    jobs = {"enrich": run_backlog, "retry": run_retries, "serve": serve}
    service = RecordedService(
        make_dataframe(spark, [make_reply(name) for name in jobs], schemas.REPLY_SCHEMA)
    )
    settings, delivery_counts = {}, Counter()
    for name, job in jobs.items():
        rows = [
            activity_message(domain, ACTIVITYID=name + domain)
            for domain in (name, "known")
        ]
        source = make_populated_topic(
            spark, f"{out}/{name}_source", *(row | {"msg_key": None} for row in rows)
        )
        topics = replace(Topics.writing_to(out, source, lookup), writeback=lookup)
        settings[name] = Settings(topics, f"{out}/{name}_state", service)
        delivery_counts.update(
            values(job(spark, settings[name]).filter("route = 'dest'"), "out_key")
        )
    for name, job in jobs.items():
        job(spark, settings[name])

    assert Counter(values(topics.dest.read(spark), "msg_key")) == delivery_counts
    assert list(delivery_counts.values()) == [1] * 6
    assert values(lookup.read(spark), "src_offset", "msg_key") == list(
        enumerate(["known", *jobs])
    )
    with pytest.raises(ForeignStateError):
        run_retries(spark, settings["enrich"])
    with pytest.raises(ForeignStateError):
        run_backlog(spark, replace(settings["enrich"], topics=topics))


def test_append_rescans_topic_only_after_another_writer_appends(
    spark, out, monkeypatch
):
    main_writer = Topic(out)
    scans = []
    original_read = Topic.read
    monkeypatch.setattr(
        Topic,
        "read",
        lambda self, spark: scans.append(self) or original_read(self, spark),
    )
    for batch_id, writer in enumerate(
        [main_writer, main_writer, main_writer, Topic(out), main_writer, main_writer]
    ):
        writer.append(
            make_dataframe(spark, topic({}), schemas.MESSAGE), f"batch={batch_id}"
        )
    assert [writer is main_writer for writer in scans] == [True, False, True]
    assert values(main_writer.read(spark), "src_offset") == list(range(6))


def test_verdict_rejected_by_hit_rule_is_refetched_and_not_used_as_fallback(
    spark, archive
):
    visits = [
        ("turned", "LOGIN"),
        ("turned", " login"),
        ("turned", None),
        ("down", "upload"),
    ]
    visits.append(("bad", "login"))
    archive_dir = archive(
        activity_messages=topic(
            *(activity_message(domain, ACTION=action) for domain, action in visits)
        ),
        verdict_messages=topic(
            *(
                verdict_message(domain, domain == "bad")
                for domain in ("turned", "down", "bad")
            )
        ),
        service_replies=[make_reply("turned", MATCH_BODY), make_reply("bad")],
    )
    ledger_df = enrich_with_hit_rule(spark, archive_dir)
    assert values(ledger_df, "route", "suspect", "cached", "cache_hit") == [
        ("dest", True, True, False),
        ("dest", False, True, True),
        ("dest", False, True, True),
        ("retry", None, True, False),
        ("dest", True, True, True),
    ]


def test_latest_change_replaces_entire_reply(spark):
    replies_df = make_dataframe(
        spark, [make_reply("a"), make_reply("same")], schemas.REPLY_SCHEMA
    )
    changes = [
        (9, 1, "a", 500),
        (1, 2, "a", 501),
        (2, 2, "a", None),
        (3, 0, "new", 502),
    ]
    latest_df = latest_replies(
        replies_df, make_dataframe(spark, changes, schemas.REPLY_CHANGE_SCHEMA)
    )
    assert dict(latest_df.select("domain", "status").collect()) == {
        "a": None,
        "same": 200,
        "new": 502,
    }
