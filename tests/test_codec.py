"""Tests for the activity, verdict and enriched message codecs. Corrupt values are synthetic."""

import json

from tests.support import (
    activity,
    make_dataframe,
    read_parquet_rows,
    topic,
    values,
    verdict,
)
from verdictflow import schemas
from verdictflow.analytics import quality
from verdictflow.operators import changelog, codec
from verdictflow.plans import export, ingest


def messages(spark, *payloads):
    return make_dataframe(
        spark, topic(*({"value": payload} for payload in payloads)), schemas.MESSAGE
    )


def wire_form(row):
    """Convert an archived activity row to its expected JSON object without using Spark."""
    fields = {name: row[column] for column, name in schemas.ACTIVITY_JSON_KEYS.items()}
    if row["location"] is not None:
        location_fields = {
            k.upper(): v for k, v in row["location"].items() if v is not None
        }
        fields["LOCATION"] = {"LATITUDE": 0.0, "LONGITUDE": 0.0} | location_fields
    return {name: value for name, value in fields.items() if value is not None}


def test_invalid_activities_have_error_reason_and_null_fields(spark):
    reasons = {
        None: "no value",
        "": "no value",
        " null\n": "no value",
        '[{"DOMAIN":"a"}]': "not a JSON object",
        "relay restarted": "not a JSON object",
        '{"DOMAIN":"a"': "malformed JSON",
        '{"DOMAIN":"a"} and more': "malformed JSON",
        '{"DOMAIN":"a"},{"DOMAIN":"b"}': "malformed JSON",
        '{"DOMAIN":"a","LOCATION":"upstairs"}': "member is not an object",
        '{"DOMAIN":"a","LOCATION":[]}': "member is not an object",
        '{"DOMAIN":"a","LOCATION":{"LATITUDE":"north"}}': "coordinate is not a number",
        '{"DOMAIN":"a","LOCATION":{"LONGITUDE":true}}': "coordinate is not a number",
        '{"DOMAIN":"a","LOCATION":{"LONGITUDE":"NaN"}}': "coordinate is not a number",
    }
    for fields in (schemas.ACTIVITY_FIELDS, ["domain"]):
        decoded_df = codec.decode_activities(messages(spark, *reasons), fields)
        assert values(decoded_df, "reason", "domain") == [
            (reason, None) for reason in reasons.values()
        ]


def test_decode_activities_parses_json_leniently(spark):
    raw_df = messages(
        spark,
        "{}",
        '{"domain":"lower case","LOCATION":null,"_corrupt":"x"}',
        '\n{ROOMNUMBER:201,"EXTRA":{"DOMAIN":"inner"}} ',
        '{"DOMAIN":"\\u00e9\\n","LOCATION":{"LATITUDE":"1.5"}}',
    )
    decoded_df = codec.decode_activities(raw_df)
    assert values(decoded_df, "reason", "domain", "room_number", "location") == [
        (None, None, None, None),
        (None, None, None, None),
        (None, None, "201", None),
        (None, "é\n", None, (None, None, 1.5, 0.0)),
    ]


def test_distinguishes_verdicts_tombstones_and_malformed_values(spark):
    raw_df = messages(
        spark, '{"suspect":"true"}', "{}", None, "", "null", '{"suspect":tr', "[]"
    )
    decoded_df = codec.decode_verdicts(raw_df).selectExpr(
        "*", "reason IS NOT NULL AS unreadable"
    )
    assert values(decoded_df, "suspect", "deleted", "unreadable") == [
        (True, False, False),
        (False, False, False),
        *[(None, True, False)] * 3,
        *[(None, False, True)] * 2,
    ]


def test_enriched_flags_default_to_false(spark):
    enriched_df = messages(
        spark,
        "{}",
        '{"ACTIVITY":{"DOMAIN":"a"},"SUSPECT":"true"}',
        '{"ACTIVITY":"text"}',
    )
    assert values(
        codec.decode_enriched(enriched_df), "domain", "suspect", "lookup_complete"
    ) == [
        (None, False, False),
        ("a", True, False),
        (None, None, None),
    ]


def test_filter_on_decoded_fields_does_not_reparse_json(spark, sample_archive):
    raw_df = spark.read.parquet(f"{sample_archive}/activity_messages.parquet")
    decoded_df = codec.decode_activities(raw_df)
    plan = (
        codec.select_valid(decoded_df)
        .filter("domain > 'a'")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.toString().count("from_json") == 1


def test_field_profile_handles_json_syntax_inside_strings(spark):
    edge_case_fields = {
        'a":"b': 'c":"d\\',
        ":": ":",
        "count": -1.5e-9,
        "quoted": '7":8',
        "list": ["x", ":", {"inner": "y"}],
        "nothing": None,
    }
    raw_df = messages(
        spark,
        json.dumps(edge_case_fields),
        """{'single':'x":"y',bare:true,"last":{}}""",
    )
    assert {
        row.member_name: row.json_type
        for row in quality.profile_message_fields(raw_df).collect()
    } == {
        **dict.fromkeys(['a":"b', ":", "quoted", "single"], "string"),
        "count": "number",
        "list": "array",
        "nothing": "null",
        "bare": "boolean",
        "last": "object",
    }


def test_field_profile_count_matches_valid_message_count(spark):
    valid_json = (
        '{"ID":1,"CN": "a\\u00e9\\n","LOCATION":{"LATITUDE":"1.5","LONGITUDE":-0.25}}'
    )
    mutated_payloads = [
        valid_json[:i] + replacement + valid_json[i + 1 :]
        for i in range(len('{"ID":1,'), len(valid_json))
        for replacement in ("", '"', "\\", "'", "\t", "0", "x", ":")
    ]
    raw_df = messages(spark, *mutated_payloads)
    valid_count = codec.select_valid(codec.decode_activities(raw_df)).count()
    assert 0 < valid_count < len(mutated_payloads)
    assert (
        quality.profile_message_fields(raw_df)
        .filter("member_name = 'ID'")
        .first()
        .messages
        == valid_count
    )


def test_ingest_writes_typed_table_and_quarantines_invalid_rows(spark, archive, out):
    raw_messages = topic(
        {"value": '{"LOCATION":{"CITY":"A"}}'}, {"value": "{cut", "msg_key": "k"}
    )
    ingest.ingest_activities(spark, archive(activity_messages=raw_messages), out)
    (typed_row,), (quarantined_row,) = read_parquet_rows(
        f"{out}/activities"
    ), read_parquet_rows(f"{out}/quarantine")
    assert typed_row["location"] == {
        "city": "A",
        "state": None,
        "latitude": 0.0,
        "longitude": 0.0,
    }
    assert quarantined_row == raw_messages[1] | {"reason": "malformed JSON"}


def test_incremental_load_is_idempotent(spark, out):
    def make_batch(offset, suspect):
        value = json.dumps({"ACTIVITY": {"ACTIVITYID": "a"}, "SUSPECT": suspect})
        rows = topic({"src_offset": offset, "value": value}, {"value": "{}"})
        return make_dataframe(spark, rows, schemas.MESSAGE)

    table = ingest.EnrichedTable(spark, out)
    table.load(make_batch(9, True), 0)
    table.load(make_batch(5, False), 1)
    table.load(make_batch(9, True), 0)
    assert values(table.read(), "suspect", "src_offset", "deliveries") == [(True, 9, 2)]
    assert [row["reason"] for row in read_parquet_rows(f"{out}/quarantine")] == [
        "no activity id"
    ] * 2


def test_exported_activities_match_source_rows(spark, awkward_archive):
    exported = values(
        export.export_activities(spark, awkward_archive), "msg_key", "value"
    )
    rows = read_parquet_rows(f"{awkward_archive}/activity_history.parquet")
    expected = [(row["msg_key"], wire_form(row)) for row in rows]
    assert [(key, json.loads(value)) for key, value in exported] == expected
    assert not any("\n" in value for _, value in exported)


def test_export_enriched_includes_only_cache_hits(any_spark, archive):
    archive_dir = archive(
        activity_history=topic(
            activity("bad.test", activity_id="a", location={"city": "A"}),
            activity("good.test"),
            activity("unknown.test"),
            activity(" "),
        ),
        verdict_history=topic(
            verdict("bad.test", True), verdict("good.test", False), verdict(" ", True)
        ),
    )
    exported = values(
        export.export_enriched(any_spark, archive_dir), "out_key", "suspect", "value"
    )
    suspect_activity, clean_activity, *_ = map(
        wire_form, read_parquet_rows(f"{archive_dir}/activity_history.parquet")
    )
    assert [(key, suspect, json.loads(value)) for key, suspect, value in exported] == [
        (
            "a",
            True,
            {"ACTIVITY": suspect_activity, "SUSPECT": True, "lookup_complete": True},
        ),
        (
            None,
            False,
            {"ACTIVITY": clean_activity, "SUSPECT": False, "lookup_complete": True},
        ),
    ]


def test_compacted_changelog_restores_same_cache(spark, archive, out):
    history = topic(
        verdict("older.test", True, at=200),
        verdict("older.test", False, at=100, fetched_text="then") | {"domain": "other"},
        verdict("gone.test", True),
        verdict("gone.test", None),
        verdict("unset.test", None, deleted=False),
        verdict(None, True),
    )
    compacted_df = export.export_compacted_verdicts(
        spark, archive(verdict_history=history), out
    )
    assert [
        (key, json.loads(value))
        for key, value in values(compacted_df, "msg_key", "value")
    ] == [
        ("older.test", {"domain": "other", "suspect": False, "timestamp": "then"}),
        ("unset.test", {"suspect": False}),
    ]
    written_df = spark.read.parquet(f"{out}/verdicts")
    round_trip_df = codec.encode_verdicts(
        changelog.latest_per_key(changelog.parse_changelog(written_df))
    )
    assert values(round_trip_df, *written_df.columns) == values(
        written_df, *written_df.columns
    )
