"""Topic and table schemas, and wire-format field names."""

ENVELOPE_SCHEMA = (
    "src_offset bigint, src_partition int, record_ms bigint, msg_key string"
)
ENVELOPE_COLUMNS = ("src_offset", "src_partition", "record_ms", "msg_key")

MESSAGE = f"{ENVELOPE_SCHEMA}, value string"
QUARANTINED_MESSAGE_SCHEMA = f"{MESSAGE}, reason string"

ACTIVITY = (
    f"{ENVELOPE_SCHEMA}, activity_id string, user_id string, common_name string, room_number string,"
    " email string, ip string, domain string,"
    " location struct<city: string, state: string, latitude: double, longitude: double>,"
    " message string, date_text string, action string"
)
CHANGELOG_SCHEMA = f"{ENVELOPE_SCHEMA}, domain string, suspect boolean, fetched_text string, deleted boolean"

# Source watermark: after this offset, the partition has no timestamp before complete_before_ms.
PROGRESS_MARK_SCHEMA = "src_offset bigint, src_partition int, complete_before_ms bigint"
MAX_TIMESTAMP_MS = 2**63 - 1

REPLY_SCHEMA = "domain string, status int, body string, error string"
REPLY_CHANGE_SCHEMA = f"change_id bigint, from_ms bigint, {REPLY_SCHEMA}"
CALL_SCHEMA = (
    "call_id bigint, domain string, called_ms bigint, latency_ms int,"
    " status int, body string, error string"
)
TEMPLATE_SCHEMA = "template_name string, template_text string"
BATCH_TIME_SCHEMA = "clock_ms bigint"

# Maps each activity column to its JSON key.
ACTIVITY_JSON_KEYS = {
    "activity_id": "ACTIVITYID",
    "user_id": "USERID",
    "common_name": "CN",
    "room_number": "ROOMNUMBER",
    "email": "EMAIL",
    "ip": "IP",
    "domain": "DOMAIN",
    "location": "LOCATION",
    "message": "MESSAGE",
    "date_text": "DATE",
    "action": "ACTION",
}
ACTIVITY_FIELDS = tuple(ACTIVITY_JSON_KEYS)
