"""Decode raw messages into typed rows. Supports batch and streaming DataFrames.

A value is valid if it is exactly one JSON object. Field names are case-sensitive and may be
unquoted, unknown fields are ignored, and quoted numbers and booleans are cast to their types.
Decoding never fails or drops a message: an invalid one gets a ``reason`` and null fields.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.wire import serialize_verdict
from verdictflow.schemas import ACTIVITY_FIELDS, ACTIVITY_JSON_KEYS, ENVELOPE_COLUMNS

LENIENT_JSON = {"allowUnquotedFieldNames": "true"}

# Read leaf fields as strings and cast later, because producers may quote numbers and booleans.
_LOCATION_SCHEMA = (
    "LOCATION: struct<CITY: string, STATE: string, LATITUDE: string, LONGITUDE: string>"
)
_VERDICT_SCHEMA = "domain: string, suspect: string, `timestamp`: string"

_NO_VALUE = "no value"
_RECORD = "_items[0]"
_IS_FULLY_PARSED = "size(_items) = 2 AND _end = xxhash64(value)"


def _parse(
    messages: DataFrame, record_schema: str, validation_expr: str = "NULL"
) -> DataFrame:
    """Add the error ``reason`` and, where it is null, the parsed ``_record``.

    ``validation_expr`` returns the rejection reason for a parsed value, or null if it is valid.
    """
    # The parser stops at the closing brace, so wrap the value in an array to reject trailing text.
    # A value that closes the array itself cannot forge the end marker, which is its own hash.
    wrapped_json = F.expr(
        """concat('{"_items":[', value, ',null],"_end":', xxhash64(value), '}')"""
    )
    parsed = F.from_json(
        wrapped_json,
        f"_items array<struct<{record_schema}>>, _end bigint, _corrupt string",
        {**LENIENT_JSON, "columnNameOfCorruptRecord": "_corrupt"},
    )
    reason_expr = rf"""
        CASE WHEN _corrupt IS NULL AND {_IS_FULLY_PARSED} AND {_RECORD} IS NOT NULL THEN {validation_expr}
             WHEN value IS NULL OR value RLIKE r'\A([ \t\r\n]*null[ \t\r\n]*)?\z' THEN '{_NO_VALUE}'
             WHEN value NOT RLIKE r'\A\s*[{{]' THEN 'not a JSON object'
             WHEN {_IS_FULLY_PARSED} THEN 'member is not an object'
             ELSE 'malformed JSON'
        END AS reason"""
    # The generator blocks predicate pushdown, so downstream filters do not parse the value again.
    return (
        messages.select("*", F.inline_outer(F.array(parsed)))
        .selectExpr("*", reason_expr)
        .withColumn("_record", F.expr(f"if(reason IS NULL, {_RECORD}, NULL)"))
        .drop("_items", "_end", "_corrupt")
    )


def _boolean_expr(field: str) -> str:
    return f"if(reason IS NULL, lower({field}) <=> 'true', NULL)"


def _activity_json_schema(fields: Sequence[str]) -> str:
    """Build the JSON schema for ``fields``. Always includes location, which affects validation."""
    string_fields = [
        f"`{ACTIVITY_JSON_KEYS[field]}`: string"
        for field in fields
        if field != "location"
    ]
    return ", ".join([*string_fields, _LOCATION_SCHEMA])


def _coordinate_expr(activity_col: str, field: str) -> str:
    return f"try_cast(coalesce({activity_col}.LOCATION.{field}, '0') AS double)"


def _coordinate_check(activity_col: str) -> str:
    # The cast alone would also accept Java numeric literals such as 45d and 0x1p3.
    is_valid = " AND ".join(
        f"abs({_coordinate_expr(activity_col, field)}) < double('infinity')"
        f" AND coalesce({activity_col}.LOCATION.{field} NOT RLIKE '[dDfFxX]', true)"
        for field in ("LATITUDE", "LONGITUDE")
    )
    return f"if({is_valid}, NULL, 'coordinate is not a number')"


def _activity_columns(activity_col: str, fields: Sequence[str]) -> list[str]:
    location_expr = f"""
        CASE WHEN {activity_col}.LOCATION IS NOT NULL THEN struct(
            {activity_col}.LOCATION.CITY AS city,
            {activity_col}.LOCATION.STATE AS state,
            {_coordinate_expr(activity_col, "LATITUDE")} AS latitude,
            {_coordinate_expr(activity_col, "LONGITUDE")} AS longitude)
        END AS location"""
    return [
        (
            location_expr
            if field == "location"
            else f"{activity_col}.`{ACTIVITY_JSON_KEYS[field]}` AS {field}"
        )
        for field in fields
    ]


def decode_activities(
    messages: DataFrame, fields: Sequence[str] = ACTIVITY_FIELDS
) -> DataFrame:
    """Add ``reason`` and the activity's ``fields``. Selecting fewer fields speeds up parsing."""
    parsed = _parse(messages, _activity_json_schema(fields), _coordinate_check(_RECORD))
    return parsed.selectExpr(
        "* EXCEPT (_record)", *_activity_columns("_record", fields)
    )


def decode_enriched(
    messages: DataFrame, fields: Sequence[str] = ACTIVITY_FIELDS
) -> DataFrame:
    """Add ``reason``, ``suspect``, ``lookup_complete`` and the nested activity's ``fields``."""
    record_schema = f"ACTIVITY: struct<{_activity_json_schema(fields)}>, SUSPECT: string, lookup_complete: string"
    return _parse(
        messages, record_schema, _coordinate_check(f"{_RECORD}.ACTIVITY")
    ).selectExpr(
        "* EXCEPT (_record)",
        f"{_boolean_expr('_record.SUSPECT')} AS suspect",
        f"{_boolean_expr('_record.lookup_complete')} AS lookup_complete",
        *_activity_columns("_record.ACTIVITY", fields),
    )


def decode_verdicts(messages: DataFrame) -> DataFrame:
    """Add ``reason`` and the changelog columns. Null or empty values are tombstones, not errors."""
    return _parse(messages, _VERDICT_SCHEMA).selectExpr(
        "* EXCEPT (_record, reason)",
        f"nullif(reason, '{_NO_VALUE}') AS reason",
        "_record.domain AS domain",
        f"{_boolean_expr('_record.suspect')} AS suspect",
        "_record.`timestamp` AS fetched_text",
        f"reason <=> '{_NO_VALUE}' AS deleted",
    )


def select_valid(decoded: DataFrame) -> DataFrame:
    """Return the typed rows of messages with no error ``reason``."""
    return decoded.filter("reason IS NULL").drop("value", "reason")


def select_quarantined(decoded: DataFrame) -> DataFrame:
    """Return invalid messages in their raw form, with the error ``reason``."""
    return decoded.filter("reason IS NOT NULL").select(
        *ENVELOPE_COLUMNS, "value", "reason"
    )


def flatten_location(activities: DataFrame) -> DataFrame:
    """Flatten ``location`` into ``city``, ``state``, ``latitude`` and ``longitude``."""
    return activities.select(
        *("location.*" if c == "location" else c for c in activities.columns)
    )


def encode_verdicts(changelog: DataFrame) -> DataFrame:
    """Serialize changelog rows as messages. Deletes become tombstones with a null value."""
    value = F.when(~F.col("deleted"), serialize_verdict())
    return changelog.select(*ENVELOPE_COLUMNS, value.alias("value"))
