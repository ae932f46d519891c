"""Generate a small synthetic archive of the edge cases that the table schemas allow.

The data is skewed: a third of the rows share one user and one domain, and a tenth are duplicates of
one activity. Timestamps fall on and next to hour, sweep and session boundaries. Offsets tie across
partitions, arrival times are out of order across midnight, any column may be null, and some values
are deliberately malformed.
"""

import json
import random

from tests.support import (
    CLEAN_BODY,
    MATCH_BODY,
    START,
    format_iso_timestamp,
    make_reply,
)
from verdictflow.functions.instants import DAY_MS, MINUTE_MS
from verdictflow.schemas import ACTIVITY_JSON_KEYS

HOT_DOMAIN = "hot.test"
HOT_USER = "gateway"
DOMAIN_VALUES = [
    *(f"site{n}.test" for n in range(24)),
    *(
        "HOT.test",
        " hot.test",
        "hot.test..",
        "hoot.test",
        "ht.test",
        "h\U0001d428t.test",
    ),
    *(
        "a.b.site1.test",
        "b.site1.test",
        "x.site2.test",
        ".site3.test",
        "site4..test",
        "ann",
        ".",
    ),
    *(
        'q"uote\\.test',
        "$1%DOMAIN%",
        "tab\t\x1f\x7f.test",
        "\xa0",
        "Ａ.test",
        "\U0001f600.test",
    ),
]
BLANK_VALUES = [None, "", " ", "\t\n", "\x00"]
USERS = [*(f"user{n}" for n in range(14)), "ann", "", None]
BAD_DATES = ["", "2024-03-10 10:00:00Z", "2024-02-30T00:00:00Z", "1969-12-31T23:59:59Z"]
COORDINATES = [
    (0.0, 0.0),
    (48.1, 11.5),
    (48.2, 11.6),
    (-48.1, -168.5),
    (91.0, 0.0),
    (None, 7.0),
]
MALFORMED_MESSAGES = [
    None,
    "",
    "null",
    "[{}]",
    "not json",
    '{"DOMAIN":"cut',
    '{"a":1}{"b":2}',
]
REPLIES = [
    *[(CLEAN_BODY, 200, None)] * 4,
    *[(MATCH_BODY, 200, None)] * 3,
    (
        '{"matches":[{"threatType":"A"},{"threatType":"A"},{},{"threatType":5},7]}',
        299,
        None,
    ),
    ('{"matches":"none"}', 200, None),
    ("\n{ }", 200, None),
    ("{} and more", 200, None),
    ("{}", 429, None),
    ("[]", 200, None),
    (None, 204, None),
    (CLEAN_BODY, None, None),
    (CLEAN_BODY, 200, "reset"),
]


def generate_edge_case_tables(seed, size=600):
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp(progress):
        """Return a timestamp in a two-day range that roughly increases with ``progress``."""
        steps = (
            int(progress * 16) * 36
            + rng.randrange(7)
            + choice([0] * 8 + [-12, -60, 150])
        )
        return (
            START
            + 9 * DAY_MS
            + max(0, steps) * 5 * MINUTE_MS
            + choice([0, 0, 0, 1, 299_999])
        )

    def random_domain():
        return (
            HOT_DOMAIN if rng.random() < 1 / 3 else choice(DOMAIN_VALUES + BLANK_VALUES)
        )

    def make_topic_rows(count, make_row, tail_overrides=()):
        positions = sorted(
            rng.sample([(o, p) for o in range(count) for p in range(4)], count)
        )
        rows = [
            {
                "src_offset": 2**33 + 3 * o,
                "src_partition": p,
                "record_ms": random_timestamp(n / count),
            }
            | make_row(n / count)
            for n, (o, p) in enumerate(positions)
        ]
        for row, override in zip(rows[count - len(tail_overrides) :], tail_overrides):
            row |= override
        return rng.sample(rows, count)

    def random_activity(progress):
        latitude, longitude = choice(COORDINATES)
        location = {"city": choice(["A", "B", None]), "state": choice(["S", "T", None])}
        return {
            "activity_id": choice([None, *[f"id{rng.randrange(size)}"] * 9]),
            "user_id": HOT_USER if rng.random() < 1 / 3 else choice(USERS),
            "room_number": choice(["1", "2", None]),
            "email": choice(["a@x.test", "b@x.test", "", None]),
            "domain": random_domain(),
            "location": choice(
                [None, *[location | {"latitude": latitude, "longitude": longitude}] * 5]
            ),
            "message": choice(
                [None, "", "http:// https://site1.test/x", "HTTP://hot.test", "é\n\x01"]
            ),
            "date_text": choice(
                [
                    None,
                    choice(BAD_DATES),
                    *[format_iso_timestamp(random_timestamp(progress))] * 12,
                ]
            ),
            "action": choice(["view", "VIEW", "post", "login", "İ", None]),
        }

    duplicate_activity = random_activity(0.5) | {
        "user_id": HOT_USER,
        "domain": HOT_DOMAIN,
    }
    duplicate_activity |= {
        "activity_id": "copied",
        "date_text": format_iso_timestamp(random_timestamp(0.5)),
    }

    def make_activity(progress):
        draw = rng.random()
        if draw < 0.04:
            periodic_time = format_iso_timestamp(
                START + 9 * DAY_MS + int(progress * 14) * 10 * MINUTE_MS
            )
            return random_activity(progress) | {
                "user_id": "pulse",
                "domain": "ann",
                "date_text": periodic_time,
            }
        return duplicate_activity if draw < 0.14 else random_activity(progress)

    def make_payload(row):
        payload = {ACTIVITY_JSON_KEYS[column]: value for column, value in row.items()}
        if row["location"]:
            payload["LOCATION"] = {
                name.upper(): value for name, value in row["location"].items()
            }
        schema_mismatches = [
            {"LOCATION": "upstairs"},
            {"LOCATION": {"LATITUDE": "north"}},
            {"ROOMNUMBER": 201},
        ]
        return payload | choice(
            [*schema_mismatches, {"EXTRA": [1], "domain": True}, *[{}] * 30]
        )

    def make_message(key, record):
        value = (
            choice(MALFORMED_MESSAGES) if rng.random() < 0.08 else json.dumps(record)
        )
        return {"msg_key": key, "value": value}

    def make_activity_message(progress):
        row = make_activity(progress)
        return make_message(row["activity_id"], make_payload(row))

    def random_flag():
        return choice([True, True, False, False, "true", "false", None])

    def make_enriched_message(progress):
        payload = choice([None, *[make_payload(make_activity(progress))] * 15])
        return make_message(
            "k",
            {
                "ACTIVITY": payload,
                "SUSPECT": random_flag(),
                "lookup_complete": random_flag(),
            },
        )

    def random_cached_domain():
        return (
            HOT_DOMAIN
            if rng.random() < 1 / 3
            else choice([*DOMAIN_VALUES[1::2], None, " "])
        )

    def make_verdict(_progress):
        key = random_cached_domain()
        flags = {
            "suspect": choice([True, True, False, None]),
            "deleted": rng.random() < 0.12,
        }
        return {"msg_key": key, "domain": choice([key, "other", None]), **flags}

    redirects = [
        {
            "user_id": user,
            "domain": domain,
            "date_text": format_iso_timestamp(START + 5 * MINUTE_MS * i),
        }
        for user in ("user0", HOT_USER)
        for i, domain in enumerate(["site0.test", HOT_DOMAIN, "site3.test"])
    ]
    final_verdicts = [
        {"msg_key": key, "suspect": suspect, "deleted": False}
        for key, suspect in ((HOT_DOMAIN, False), ("site3.test", True))
    ]
    suspect_domains = ("site7.test", "site13.test")
    suspect_verdicts = [
        {"msg_key": domain, "value": json.dumps({"suspect": True})}
        for domain in suspect_domains
    ]
    suspect_visits = [
        {
            "value": json.dumps(
                {
                    "USERID": HOT_USER,
                    "DOMAIN": domain,
                    "DATE": format_iso_timestamp(START + offset_ms),
                }
            )
        }
        for domain in suspect_domains
        for offset_ms in (0, 10 * MINUTE_MS - 1, 10 * MINUTE_MS)
    ]
    lookup_domains = [HOT_DOMAIN, *DOMAIN_VALUES, " "]
    burst_start_ms = random_timestamp(0.3)
    calls = [
        make_reply(
            choice([HOT_DOMAIN, choice(lookup_domains), choice(lookup_domains)]),
            *choice(REPLIES),
        )
        | {"call_id": call_id, "latency_ms": choice([None, 0, 5, 2**31 - 1])}
        | {
            "called_ms": choice(
                [
                    burst_start_ms + 500 * rng.randrange(5),
                    *[random_timestamp(rng.random())] * 2,
                ]
            )
        }
        for call_id in range(size // 2)
    ]
    return {
        "activity_history": make_topic_rows(
            size, make_activity, tail_overrides=redirects
        ),
        "activity_messages": make_topic_rows(
            size, make_activity_message, tail_overrides=suspect_visits
        ),
        "retry_messages": make_topic_rows(size // 4, make_activity_message),
        "enriched_messages": make_topic_rows(size // 2, make_enriched_message),
        "verdict_history": make_topic_rows(
            size // 2, make_verdict, tail_overrides=final_verdicts
        ),
        "verdict_messages": make_topic_rows(
            size // 3,
            lambda _: make_message(
                random_cached_domain(), {"suspect": random_flag(), "domain": "other"}
            ),
            tail_overrides=suspect_verdicts,
        ),
        "service_replies": [make_reply(HOT_DOMAIN)]
        + [make_reply(d, *choice(REPLIES)) for d in lookup_domains[4:]],
        "lookup_calls": calls + calls[::9],
        "request_templates": [
            ("two", '{\r\n "a": "%DOMAIN%",\n "b": "$1 %domain% %DOMAIN%"}\n')
        ],
    }
