"""Route each message to an output topic and build its output key and value."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.log import LOG_ORDER, POSITION_COLUMNS
from verdictflow.functions.replies import Rules
from verdictflow.functions.text import has_text
from verdictflow.functions.wire import serialize_activity, serialize_enriched
from verdictflow.operators.codec import decode_activities
from verdictflow.operators.event_time import with_date, with_event_time
from verdictflow.runtime.folders import materialize
from verdictflow.runtime.sizing import fits_one_task
from verdictflow.schemas import ACTIVITY_FIELDS

DEST = "dest"
RETRY = "retry"
DLQ = "dlq"
REJECT = "reject"


@dataclass(frozen=True)
class Routing:
    """Per-deployment routing options, each a SQL expression.

    ``lookup_key`` is the key for cache and service lookups, such as ``lower(domain)``; activities
    with a null or blank key go to the DLQ. ``output_key`` is the key of dest and retry messages.
    ``trusted`` filters the cache entries that count as hits: ``NOT suspect`` forces a new lookup
    for every suspect domain. ``hit_rule`` is the per-activity equivalent, evaluated on its fields
    and the cached ``suspect`` flag: ``suspect OR action <> 'login'``. Null is treated as false.
    """

    lookup_key: str = "domain"
    output_key: str = "activity_id"
    trusted: str = "true"
    hit_rule: str | None = None


DEFAULT_ROUTING = Routing()


def _with_lookup_key(decoded: DataFrame, keys: Routing) -> DataFrame:
    key = F.expr(keys.lookup_key)
    return decoded.withColumn(
        "lookup_key", F.when(F.isnull("reason") & has_text(key), key)
    )


def _serialize_activities(decoded: DataFrame, keys: Routing) -> DataFrame:
    """Replace all activity fields but ``domain`` with a lookup key, output key and JSON payload."""
    output_columns = {
        "activity_key": F.expr(keys.output_key),
        "activity": serialize_activity(),
    }
    if keys.hit_rule:
        # Evaluate the rule for both verdicts so the fields can be dropped before the cache join.
        for name, flag in {"takes_suspect": True, "takes_clean": False}.items():
            accepted = F.expr(keys.hit_rule).eqNullSafe(True)
            decoded = decoded.withColumn("suspect", F.lit(flag)).withColumn(
                name, accepted
            )
        decoded = decoded.drop("suspect")
    fields_to_drop = (field for field in ACTIVITY_FIELDS if field != "domain")
    return (
        _with_lookup_key(decoded, keys)
        .withColumns(output_columns)
        .drop(*fields_to_drop)
    )


def _require_event_time(
    decoded: DataFrame, carried: DataFrame | None = None
) -> DataFrame:
    reason = """
        coalesce(reason, CASE time_source WHEN 'invalid' THEN 'invalid date'
                                          WHEN 'none' THEN 'no date and no partition time' END)"""
    null_if_rejected = {
        column: F.expr(f"if(reason IS NULL, {column}, NULL)")
        for column in ("event_ms", "lookup_key")
    }
    timestamped = with_event_time(decoded, carried).withColumn("reason", F.expr(reason))
    return timestamped.withColumns(null_if_rejected).drop("time_source")


def admit(
    messages: DataFrame,
    keys: Routing = DEFAULT_ROUTING,
    carried: DataFrame | None = None,
    between: DataFrame | None = None,
) -> DataFrame:
    """Parse activity messages once into a columnar scratch table for downstream steps.

    Messages that are malformed or have no event time get a ``reason`` and keep their raw ``value``.
    The others get an ``event_ms`` and, unless they are dead letters, a ``lookup_key``. ``carried``
    holds the partition times of earlier batches, and ``between`` the position and ``date_ms`` of
    messages from other batches whose offsets interleave with this one.
    """
    serialized = _serialize_activities(with_date(decode_activities(messages)), keys)
    pruned = serialized.withColumn("value", F.expr("if(date_ms IS NULL, value, NULL)"))
    if between is not None:
        pruned = pruned.unionByName(between, allowMissingColumns=True)
    validated = _require_event_time(pruned, carried)
    if between is not None:
        validated = validated.filter("record_ms IS NOT NULL")
    # Large batches were already materialized during event time assignment.
    return materialize(validated) if fits_one_task(pruned) else validated


def admit_retries(retries: DataFrame, keys: Routing = DEFAULT_ROUTING) -> DataFrame:
    """Parse retry messages like :func:`admit`, using the record timestamp as the event time."""
    return materialize(
        _serialize_activities(decode_activities(retries), keys).selectExpr(
            "* EXCEPT (value)",
            "if(reason IS NULL, NULL, value) AS value",
            "if(reason IS NULL, record_ms, NULL) AS event_ms",
        )
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Compute only position, ``reason``, ``event_ms`` and ``lookup_key``, as in :func:`admit`."""
    decoded = with_date(decode_activities(messages, ["domain", "date_text"]))
    keyed = _with_lookup_key(decoded, DEFAULT_ROUTING)
    projected = keyed.select(
        *POSITION_COLUMNS, "reason", "lookup_key", "date_ms", "undated"
    )
    return _require_event_time(projected).drop("date_ms")


def route(activities: DataFrame, rules: Rules = Rules.CORRECTED) -> DataFrame:
    """Assign each activity its ``route``, ``out_key`` and output ``value``.

    Expects the output of :func:`admit` joined with the cache results. The first matching route
    applies: ``reject`` if there is a rejection reason, ``dlq`` without a lookup key, ``retry``
    without a verdict, and otherwise ``dest``.
    """
    route_expr = F.expr(f"""
        CASE WHEN reason IS NOT NULL THEN '{REJECT}'
             WHEN lookup_key IS NULL THEN '{DLQ}'
             WHEN verdict IS NULL THEN '{RETRY}'
             ELSE '{DEST}'
        END""")
    verdict_applied = "cache_hit" if rules == Rules.AS_IS else "true"
    is_dest = F.expr(f"route = '{DEST}'")
    value = F.when(is_dest, serialize_enriched("activity")).otherwise(F.col("activity"))
    return (
        activities.withColumn("route", route_expr)
        .selectExpr(
            "*",
            f"if(route = '{DEST}', verdict AND {verdict_applied}, NULL) AS suspect",
            f"if(route = '{DEST}', {verdict_applied}, NULL) AS lookup_complete",
        )
        .withColumn("value", value)
        .selectExpr(
            *POSITION_COLUMNS,
            "record_ms",
            "route",
            f"if(route IN ('{DEST}', '{RETRY}'), activity_key, msg_key) AS out_key",
            f"if(route = '{REJECT}', NULL, domain) AS domain",
            "event_ms",
            "suspect",
            "lookup_complete",
            f"if(route IN ('{DEST}', '{RETRY}'), cache_hit, NULL) AS cache_hit",
            f"if(route = '{DEST}', verdict, NULL) AS verdict",
            f"if(route = '{DEST}', expires_ms, NULL) AS expires_ms",
            "reason",
            "value",
        )
    )


def to_output_messages(routed: DataFrame) -> DataFrame:
    """Convert non-rejected rows to messages timestamped with event time, keeping ``route``."""
    return routed.filter("reason IS NULL").selectExpr(
        *LOG_ORDER, "event_ms AS record_ms", "out_key AS msg_key", "value", "route"
    )
