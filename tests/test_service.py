"""Tests for the reputation service client. No test opens a connection; keys and URLs are fake."""

import http.client
import json
import time
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.support import MATCH_BODY, assert_same_rows, make_dataframe, make_reply
from verdictflow import schemas
from verdictflow.sources.clients import IncompleteResponseError, HttpClient
from verdictflow.sources.service import (
    RecordedService,
    RemoteService,
    build_simulated_service,
    split_rate_limit,
)


def make_logging_client(log_dir):
    """Return a client class that logs requests and close() to files and times out on one domain."""

    class LoggingClient:
        def send(self, request):
            with open(f"{log_dir}/requests", "a") as log_file:
                log_file.write(json.dumps([time.time(), request["body"]]) + "\n")
            if request["domain"] == "broken.test":
                raise TimeoutError("too slow")
            return 200, "{}"

        def close(self):
            Path(log_dir, "closed").touch()

    return LoggingClient


def read_logged_requests(log_dir):
    return sorted(map(json.loads, Path(log_dir, "requests").read_text().splitlines()))


def test_requests_each_selected_domain_once_and_returns_errors_as_rows(spark, tmp_path):
    rows = [('a"b.test', True), ("broken.test", True), ("cached.test", False)]
    service = RemoteService(make_logging_client(str(tmp_path)), '{"url":\n"%DOMAIN%"}')
    replies_df = service.ask(
        make_dataframe(spark, rows, "domain string, missed boolean"), only="missed"
    )
    assert_same_rows(
        replies_df.drop("missed").collect(),
        [
            ('a"b.test', 200, "{}", None),
            ("broken.test", None, None, "TimeoutError: too slow"),
            ("cached.test", None, None, None),
        ],
    )
    bodies = sorted(body for _, body in read_logged_requests(tmp_path))
    assert bodies == ['{"url":"a\\"b.test"}', '{"url":"broken.test"}']
    assert (tmp_path / "closed").exists()


def test_rate_limit_is_enforced_across_tasks(spark, tmp_path):
    service = RemoteService(
        make_logging_client(str(tmp_path)), requests_per_second=12, tasks=4
    )
    service.ask(spark.range(30).selectExpr("CAST(id AS string) AS domain")).collect()
    timestamps = [sent_at for sent_at, _ in read_logged_requests(tmp_path)]
    assert len(timestamps) == 30
    # Timestamps are recorded just after throttling, so scheduling delays can shorten the gaps.
    assert (
        min(later - earlier for earlier, later in zip(timestamps, timestamps[12:]))
        > 0.9
    )


@pytest.mark.parametrize("rate", [0.25, 1, 7.9, 10, 1000])
@pytest.mark.parametrize("wanted_tasks", [1, 8, 4000])
def test_combined_task_rate_never_exceeds_rate_limit(rate, wanted_tasks):
    num_tasks, interval_s = split_rate_limit(rate, wanted_tasks)
    assert 1 <= num_tasks <= wanted_tasks
    assert rate / 2 <= num_tasks / interval_s <= rate


def test_simulated_service_returns_recorded_replies(spark):
    recorded_replies = [
        make_reply("a.test", MATCH_BODY),
        make_reply("cut.test", '{"mat', error="reset"),
        make_reply("n", None, None),
    ]
    replies_df = make_dataframe(spark, recorded_replies, schemas.REPLY_SCHEMA)
    domains_df = make_dataframe(
        spark, zip(["a.test", "cut.test", "n", "absent.test"]), "domain string"
    )
    assert_same_rows(
        build_simulated_service(replies_df).ask(domains_df).collect(),
        RecordedService(replies_df).ask(domains_df).collect(),
    )


def test_http_client_posts_json_and_omits_api_key_from_errors(monkeypatch):
    events = []

    class FakeConnection:
        def __init__(self, host, timeout):
            events.append((host, timeout))

        def request(self, method, target, body, headers):
            if body == b"fail":
                raise http.client.InvalidURL(target)
            events.append((method, target, body, headers))

        def getresponse(self):
            return SimpleNamespace(status=429, read=lambda: b"slow down")

        def close(self):
            events.append("closed")

    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    client = HttpClient(
        "https://service.test/check?key=made-up", {"X-Caller": "tests"}, 3
    )
    assert client.send({"body": "é"}) == (429, "slow down")
    with pytest.raises(IncompleteResponseError, match="^InvalidURL$"):
        client.send({"body": "fail"})
    headers = {"Content-Type": "application/json", "X-Caller": "tests"}
    assert events == [
        ("service.test", 3),
        ("POST", "/check?key=made-up", "é".encode(), headers),
        "closed",
    ]


def test_http_client_reconnects_once_after_remote_disconnect(monkeypatch):
    response = SimpleNamespace(status=200, read=lambda: b"{}")
    error = http.client.RemoteDisconnected()
    connection = Mock(
        **{"getresponse.side_effect": [error, response, error, error, response]}
    )
    monkeypatch.setattr(http.client, "HTTPConnection", Mock(return_value=connection))
    client = HttpClient("http://service.test")
    assert client.send({"body": "{}"}) == (200, "{}")
    with pytest.raises(IncompleteResponseError, match="RemoteDisconnected"):
        client.send({"body": "{}"})
