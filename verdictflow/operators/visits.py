"""Projections of archived activities shared by several analyses."""

from pyspark.sql import DataFrame

from verdictflow.functions.instants import MINUTE_MS
from verdictflow.functions.log import LOG_ORDER
from verdictflow.functions.text import has_text
from verdictflow.operators.event_time import filter_dated
from verdictflow.operators.ordered import with_previous

TIME_ORDER = ("date_ms", *LOG_ORDER)
MOVE_MS = 5 * MINUTE_MS


def dated_visits(activities: DataFrame, *columns: str) -> DataFrame:
    """Select position, ``domain``, ``date_ms`` and ``columns`` of dated rows with a domain."""
    return filter_dated(activities.filter(has_text("domain"))).select(
        *TIME_ORDER, "domain", *columns
    )


def user_visits(activities: DataFrame) -> DataFrame:
    """Return the :func:`dated_visits` with a non-null ``user_id``, including that column."""
    return dated_visits(activities.filter("user_id IS NOT NULL"), "user_id")


def count_user_domain_visits(activities: DataFrame) -> DataFrame:
    """Return the row ``count`` for each pair of non-null ``user_id`` and non-blank ``domain``."""
    pairs = activities.filter("user_id IS NOT NULL").filter(has_text("domain"))
    return pairs.groupBy("user_id", "domain").count()


def moves(visits: DataFrame, *columns: str, within_ms: int = MOVE_MS) -> DataFrame:
    """Return visits where the user changed domain within ``within_ms`` of their previous visit.

    ``previous`` holds the previous visit's ``domain`` and ``columns``.
    """
    lagged = with_previous(visits, ["user_id"], TIME_ORDER, "domain", *columns)
    return lagged.filter(
        f"date_ms - previous.date_ms <= {within_ms} AND domain <> previous.domain"
    )
