"""Test that unparseable messages are quarantined unchanged. The malformed values are synthetic."""

import pytest

from tests.support import read_parquet_rows, topic
from verdictflow.plans import ingest
from verdictflow.streaming.verdicts import verdict_cache_stream

MALFORMED_MESSAGES = {
    '{"DOMAIN":"a"': "malformed JSON",
    '{"DOMAIN":"a"},null]} junk': "malformed JSON",
    '{"DOMAIN":"a"},null],"_end":0} junk': "malformed JSON",
    "[1]": "not a JSON object",
}
INVALID_NUMBER_MESSAGES = [
    f'{{"LOCATION":{{"LATITUDE":"{text}"}}}}' for text in ("45d", "12F", "0x1p3")
]


@pytest.mark.parametrize(
    ("job", "located"),
    [
        (ingest.ingest_activities, INVALID_NUMBER_MESSAGES),
        (
            ingest.ingest_enriched,
            [f'{{"ACTIVITY":{text}}}' for text in INVALID_NUMBER_MESSAGES],
        ),
        (ingest.ingest_verdicts, []),
        (verdict_cache_stream, []),
    ],
)
def test_quarantines_invalid_messages_with_reason(spark, archive, out, job, located):
    reasons = MALFORMED_MESSAGES | dict.fromkeys(located, "coordinate is not a number")
    valid_payload = '{"LOCATION":{"LATITUDE":"-4.5e1"}}'
    rows = topic(
        *({"msg_key": "k", "value": text} for text in (valid_payload, *reasons))
    )
    job(
        spark,
        archive(activity_messages=rows, enriched_messages=rows, verdict_messages=rows),
        out,
    )
    quarantined = [
        (row["msg_key"], row["value"], row["reason"])
        for row in read_parquet_rows(f"{out}/quarantine")
    ]
    assert quarantined == [("k", *entry) for entry in reasons.items()]
