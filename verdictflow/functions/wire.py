"""Serialize typed rows to the topics' JSON wire format. Null fields are omitted."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdictflow.schemas import ACTIVITY_JSON_KEYS

_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}

_LOCATION_EXPR = """
    CASE WHEN location IS NOT NULL THEN struct(
        location.city AS CITY,
        location.state AS STATE,
        coalesce(location.latitude, 0D) AS LATITUDE,
        coalesce(location.longitude, 0D) AS LONGITUDE)
    END"""

_ACTIVITY_EXPR = "struct({})".format(
    ", ".join(
        f"{_LOCATION_EXPR if column == 'location' else column} AS `{json_key}`"
        for column, json_key in ACTIVITY_JSON_KEYS.items()
    )
)


def serialize_activity() -> Column:
    """Serialize the row's activity columns as activity JSON."""
    return F.to_json(F.expr(_ACTIVITY_EXPR), _IGNORE_NULLS_OPTIONS)


def serialize_enriched(activity_json: Column | str) -> Column:
    """Build enriched JSON from activity JSON and the ``suspect`` and ``lookup_complete`` flags."""
    flags_expr = """concat(',"SUSPECT":', suspect, ',"lookup_complete":', lookup_complete, '}')"""
    return F.concat(F.lit('{"ACTIVITY":'), activity_json, F.expr(flags_expr))


def serialize_verdict() -> Column:
    """Serialize the row's ``domain``, ``suspect`` and ``fetched_text`` as verdict JSON."""
    verdict_expr = "struct(domain, coalesce(suspect, false) AS suspect, fetched_text AS `timestamp`)"
    return F.to_json(F.expr(verdict_expr), _IGNORE_NULLS_OPTIONS)
