"""Expressions for epoch-millisecond timestamps, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Validate the format first: Spark's cast also accepts bare dates, padding and a space for the T.
_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"
)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_instant(text: Column | str) -> Column:
    """Parse a strict ISO-8601 instant, truncated to epoch ms; null if malformed or before 1970."""
    text = _to_column(text)
    epoch_ms = F.when(
        text.rlike(_ISO_INSTANT_PATTERN), F.unix_millis(text.try_cast("timestamp"))
    )
    # Unlike a CASE, this references the parsed value only once, which avoids parsing it twice.
    return F.nullif(F.greatest(epoch_ms, F.lit(-1)), F.lit(-1))


def format_instant(epoch_ms: Column | str) -> Column:
    """Format epoch milliseconds as ISO-8601 in UTC, e.g. ``2024-03-01T08:05:00.000Z``."""
    ms_of_day = F.pmod(epoch_ms, F.lit(DAY_MS))
    return F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        utc_day(epoch_ms).cast("string"),
        F.floor(ms_of_day / HOUR_MS),
        F.floor(ms_of_day % HOUR_MS / MINUTE_MS),
        F.floor(ms_of_day % MINUTE_MS / SECOND_MS),
        ms_of_day % SECOND_MS,
    )


def floor_to(epoch_ms: Column | str, step_ms: int) -> Column:
    """Round ``epoch_ms`` down to a multiple of ``step_ms``."""
    epoch_ms = _to_column(epoch_ms)
    return epoch_ms - F.pmod(epoch_ms, F.lit(step_ms))


def ceil_to(epoch_ms: Column | str, step_ms: int) -> Column:
    """Round ``epoch_ms`` up to a multiple of ``step_ms``."""
    epoch_ms = _to_column(epoch_ms)
    return epoch_ms + F.pmod(-epoch_ms, F.lit(step_ms))


def utc_day(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(_to_column(epoch_ms) / DAY_MS).cast("int"))
