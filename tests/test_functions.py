"""Edge-case tests for the column expressions."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import MATCH_BODY, make_dataframe, format_iso_timestamp
from verdictflow.functions import geo, instants, text
from verdictflow.functions.replies import (
    Rules,
    parse_reply_verdict,
    extract_threat_types,
)


def assert_expression_results(spark, schema, expression, expected):
    """Check ``expression`` against ``expected``, a map of input values or tuples to results."""
    inputs = [key if isinstance(key, tuple) else (key,) for key in expected]
    results = make_dataframe(spark, inputs, schema).select(expression).collect()
    assert dict(zip(expected, (row[0] for row in results))) == expected


def test_parse_instant_accepts_only_strict_iso_timestamps(spark):
    valid = {
        "2022-03-15T12:12:00Z": 1647346320000,
        "2022-03-15T12:12:00.123999999Z": 1647346320123,
        "2022-03-15T12:12:00.5+01:00": 1647342720500,
        "2024-02-29T00:00:00-18:00": 1709229600000,
        "1970-01-01T00:00:00Z": 0,
        "1969-12-31T23:30:00-01:00": 1800000,
    }
    invalid = [
        *(None, "", "2022-03-15", "2022-03-15 12:12:00Z", "2022-03-15T12:12:00"),
        *(" 2022-03-15T12:12:00Z", "2022-03-15T12:12:00Z\n", "2022-03-15t12:12:00z"),
        *("2022-02-30T00:00:00Z", "2022-03-15T24:00:00Z", "2016-12-31T23:59:60Z"),
        *(
            "2022-03-15T12:12:00.Z",
            "2022-03-15T12:12:00.1234567890Z",
            "2022-03-15T12:12:00+18:01",
        ),
        *(
            "1969-12-31T23:59:59.9999Z",
            "1970-01-01T00:30:00+01:00",
            "２０２２-03-15T12:12:00Z",
        ),
    ]
    assert_expression_results(
        spark, "t string", instants.parse_instant("t"), valid | dict.fromkeys(invalid)
    )


def test_format_instant_uses_utc(spark):
    dst_transition_ms = 1710037800007
    timestamps = [0, -1, 1709280300000, dst_transition_ms]
    assert_expression_results(
        spark,
        "ms bigint",
        instants.format_instant("ms"),
        {ms: format_iso_timestamp(ms) for ms in timestamps},
    )


def test_rounding_preserves_multiples_and_handles_negative_timestamps(spark):
    bounds = F.array(instants.floor_to("ms", 10), instants.ceil_to("ms", 10))
    assert_expression_results(
        spark, "ms bigint", bounds, {0: [0, 0], 1: [0, 10], 20: [20, 20], -1: [-10, 0]}
    )


def test_has_text_requires_code_point_above_ascii_space(spark):
    blank = dict.fromkeys([None, "", " ", "\t\n", "\x00"], False)
    non_blank = dict.fromkeys([" a", "\xa0", "\x7f", "\U0001f600"], True)
    assert_expression_results(spark, "d string", text.has_text("d"), blank | non_blank)


def test_domain_normalization_changes_only_ascii(spark):
    expected = {
        "\t A.Test.. \n": "a.test",
        "É.test": "É.test",
        "a .": "a ",
        "\xa0a": "\xa0a",
        ".": "",
    }
    assert_expression_results(spark, "d string", text.normal_domain("d"), expected)


def test_parent_domains_must_contain_a_dot(spark):
    expected = {
        "a.b.c.test": ["b.c.test", "c.test"],
        "c.test": None,
        "a..": ["."],
        "x": None,
    }
    assert_expression_results(
        spark, "d string", text.extract_parent_domains("d"), expected
    )


def test_extracts_domain_from_first_valid_url(spark):
    expected = {
        "http:// https://A-1.test/x http://b.test": "A-1.test",
        "HTTP://a.test": None,
        None: None,
    }
    assert_expression_results(
        spark, "m string", text.extract_linked_domain("m"), expected
    )


def test_domain_round_trips_through_request_body(spark):
    domains = [
        "a$1",
        "a\\b",
        'a"b',
        "%DOMAIN%",
        "line\nbreak\x1f",
        "é\U0001f600 ",
        '"]',
    ]
    body_expr = text.request_body(
        '{\r\n "url": "%DOMAIN%",\n "cost": "$1 %domain%"}', "d"
    )
    bodies = [
        row[0]
        for row in make_dataframe(spark, zip(domains), "d string")
        .select(body_expr)
        .collect()
    ]
    assert [json.loads(body)["url"] for body in bodies] == domains
    assert bodies[4] == '{ "url": "line\\nbreak\\u001F", "cost": "$1 %domain%"}'


@pytest.mark.parametrize("rules", Rules)
def test_parses_reply_verdicts_under_each_rule_set(spark, rules):
    # Reply -> (legacy verdict, corrected verdict). The malformed bodies are synthetic.
    verdicts = {
        (200, "{}\n", None): (False, False),
        (299, MATCH_BODY, None): (True, True),
        (200, " { }", None): (True, False),
        (200, '{"a":null,"a":1}', None): (True, True),
        (200, "{} trailing", None): (False, None),
        (200, '{"a":1},{"b":2}', None): (True, None),
        (200, '{"a":1}]', None): (True, None),
        (200, "{'a':1}", None): (True, None),
        (200, "{a:1}", None): (True, None),
        (200, '{"a":NaN}', None): (True, None),
        (200, '{"matches":[{"thr', None): (True, None),
        (200, "[]", None): (True, None),
        (200, "", None): (True, None),
        (204, None, None): (True, None),
        (429, "{}", None): (True, None),
        (None, "{}", None): (None, None),
        (200, "{}", "reset"): (None, None),
    }
    expected = {
        reply: pair[rules == Rules.CORRECTED] for reply, pair in verdicts.items()
    }
    assert_expression_results(
        spark,
        "status int, body string, error string",
        parse_reply_verdict(rules),
        expected,
    )


def test_threat_types_are_distinct_strings(spark):
    expected = {
        '{"matches":[{"threatType":"A"},7,{"threatType":5},null,{"threatType":"A"}]}': [
            "A"
        ],
        '{"matches":[]}': ["UNKNOWN"],
        '{"matches":{"threatType":"A"}}': ["UNKNOWN"],
        '{"other":1}': ["UNKNOWN"],
    }
    assert_expression_results(
        spark, "body string", extract_threat_types("body"), expected
    )


def test_computes_great_circle_distance(spark):
    origin = F.expr("struct(10D AS latitude, 20D AS longitude)")
    distance = F.round(geo.distance_km(origin, F.struct("latitude", "longitude")))
    expected = {(10.0, 20.0): 0, (90.0, 0.0): 8896, (-10.0, -160.0): 20015}
    assert_expression_results(
        spark, "latitude double, longitude double", distance, expected
    )
