"""Executor-side lookup code: reputation service clients and the request loop."""

import http.client
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from typing import Any, Protocol
from urllib.parse import urlsplit, urlunsplit

import pyarrow as pa

NOT_RECORDED = "no recorded reply"


class Client(Protocol):
    """A per-task connection to the reputation service."""

    def send(self, request: Mapping[str, Any]) -> tuple[int | None, str | None]:
        """Return status and body for a request's ``domain``, ``body`` and optional ``context``."""

    def close(self) -> None:
        """Release the connection."""


class IncompleteResponseError(Exception):
    """Raised when a request fails to complete. Holds any status and body already received."""

    def __init__(
        self, message: str, status: int | None = None, body: str | None = None
    ):
        super().__init__(message)
        self.status = status
        self.body = body


class HttpClient:
    """Sends JSON POST requests over a persistent connection, reconnecting after a failure."""

    def __init__(
        self, url: str, headers: Mapping[str, str] | None = None, timeout_s: float = 10
    ):
        scheme, host, path, query, _ = urlsplit(url)
        conn_cls = (
            http.client.HTTPSConnection
            if scheme == "https"
            else http.client.HTTPConnection
        )
        self._connection = conn_cls(host, timeout=timeout_s)
        self._target = urlunsplit(("", "", path or "/", query, ""))
        self._headers = {"Content-Type": "application/json", **(headers or {})}

    def send(self, request: Mapping[str, Any]) -> tuple[int, str]:
        body = request["body"].encode()
        try:
            try:
                return self._post(body)
            except (ConnectionResetError, BrokenPipeError):
                # Servers close idle connections. Lookups are idempotent, so retry once.
                self._connection.close()
                return self._post(body)
        except (OSError, http.client.HTTPException) as error:
            self._connection.close()
            # Report only the exception type: the message may include the URL and leak an API key.
            raise IncompleteResponseError(type(error).__name__) from error

    def _post(self, body: bytes) -> tuple[int, str]:
        self._connection.request("POST", self._target, body, self._headers)
        response = self._connection.getresponse()
        return response.status, response.read().decode(errors="replace")

    def close(self) -> None:
        self._connection.close()


class RecordedClient:
    """Replays the recorded reply stored in each request's ``context``."""

    def send(self, request: Mapping[str, Any]) -> tuple[int | None, str | None]:
        reply = request["context"]
        if reply is None:
            raise IncompleteResponseError(NOT_RECORDED)
        if reply["error"] is not None:
            raise IncompleteResponseError(
                reply["error"], reply["status"], reply["body"]
            )
        return reply["status"], reply["body"]

    def close(self) -> None:
        pass


def throttle(items: Iterable, interval_s: float) -> Iterator:
    """Yield items at least ``interval_s`` seconds apart.

    The first item is also delayed, so the rate limit holds across consecutive tasks.
    """
    last_yield_time = time.monotonic()
    for item in items:
        if interval_s:
            time.sleep(max(0.0, last_yield_time + interval_s - time.monotonic()))
            last_yield_time = time.monotonic()
        yield item


def call_service(
    batches: Iterator[pa.RecordBatch], connect: Callable[[], Client], interval_s: float
) -> Iterator[pa.RecordBatch]:
    """Send each batch's requests, replacing ``request`` with ``status``, ``body`` and ``error``."""
    with closing(connect()) as client:
        for batch in batches:
            requests = throttle(batch.column("request").to_pylist(), interval_s)
            replies = [_send_request(client, request) for request in requests]
            yield (
                batch.drop_columns("request")
                .append_column(
                    "status", pa.array([reply[0] for reply in replies], pa.int32())
                )
                .append_column(
                    "body", pa.array([reply[1] for reply in replies], pa.string())
                )
                .append_column(
                    "error", pa.array([reply[2] for reply in replies], pa.string())
                )
            )


def _send_request(
    client: Client, request: Mapping[str, Any]
) -> tuple[int | None, str | None, str | None]:
    try:
        status, body = client.send(request)
    except IncompleteResponseError as error:
        return error.status, error.body, str(error)
    except Exception as unexpected_error:
        return None, None, f"{type(unexpected_error).__name__}: {unexpected_error}"
    return status, body, None
