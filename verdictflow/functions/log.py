"""Expressions for ordering a topic's messages by offset and partition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_COLUMNS = ("src_partition", "src_offset")
LOG_ORDER = ("src_offset", "src_partition")


def log_position() -> Column:
    """Return the sort key for log order: offset, then partition."""
    return F.struct(*LOG_ORDER)


def first_in_log(value: Column | str) -> Column:
    """Aggregate function: return ``value`` from the group's first message in log order."""
    return F.min_by(value, log_position())


def last_in_log(value: Column | str) -> Column:
    """Aggregate function: return ``value`` from the group's last message in log order."""
    return F.max_by(value, log_position())
