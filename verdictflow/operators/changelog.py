"""Current-state and point-in-time views of the verdict changelog.

The domain comes from the message key, never the value, and rows with a null key are ignored. Rows
for the same key are ordered by log position, since timestamps can repeat or be out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.log import LOG_ORDER, first_in_log, last_in_log
from verdictflow.operators.codec import select_valid, decode_verdicts
from verdictflow.operators.ordered import asof_join, running_max, with_earlier
from verdictflow.runtime.sizing import fits_one_task, reused, spread


def parse_changelog(messages: DataFrame) -> DataFrame:
    """Parse raw changelog messages into verdicts and deletes, dropping malformed messages."""
    return select_valid(decode_verdicts(messages))


def latest_per_key(changelog: DataFrame) -> DataFrame:
    """Return the latest row for each key in log order, including deletes."""
    value_columns = [column for column in changelog.columns if column != "msg_key"]
    return (
        changelog.filter("msg_key IS NOT NULL")
        .groupBy("msg_key")
        .agg(last_in_log(F.struct(*value_columns)).alias("last"))
        .select("msg_key", "last.*")
    )


def entries(latest: DataFrame, *columns: str) -> DataFrame:
    """Drop deletes from :func:`latest_per_key` output; select ``domain``, ``suspect``, ``columns``."""
    return latest.filter("NOT deleted").selectExpr(
        "msg_key AS domain", "coalesce(suspect, false) AS suspect", *columns
    )


def current_verdicts(changelog: DataFrame, *columns: str) -> DataFrame:
    """Return one row per cached ``domain`` with ``suspect`` and ``columns`` from its latest row."""
    required_columns = dict.fromkeys(
        ["msg_key", "suspect", "deleted", *LOG_ORDER, *columns]
    )
    return entries(latest_per_key(changelog.select(*required_columns)), *columns)


def build_cache(messages: DataFrame, *columns: str) -> DataFrame:
    """Compute :func:`current_verdicts` from all messages in a raw changelog topic."""
    return current_verdicts(parse_changelog(spread(messages)), *columns)


def suspect_domains(changelog: DataFrame) -> DataFrame:
    """Return each currently suspect ``domain``, materialised if the changelog is large."""
    return reused(current_verdicts(changelog).filter("suspect").select("domain"))


def changes(changelog: DataFrame) -> DataFrame:
    """Select log position, ``domain``, ``record_ms`` and ``suspect`` (null only for deletes)."""
    return changelog.filter("msg_key IS NOT NULL").selectExpr(
        *LOG_ORDER,
        "msg_key AS domain",
        "record_ms",
        "if(deleted, NULL, coalesce(suspect, false)) AS suspect",
    )


def _versions_with_previous(changelog: DataFrame, stored: bool = False) -> DataFrame:
    """Return :func:`versions` with the ``previous`` version and its start time ``previous_ms``."""
    return with_earlier(
        changes(changelog),
        ["domain"],
        LOG_ORDER,
        stored=stored and not fits_one_task(changelog),
        previous=running_max(F.struct(*LOG_ORDER, "record_ms", "suspect")),
        previous_ms=running_max("record_ms"),
    ).withColumn("from_ms", F.greatest("previous_ms", "record_ms"))


def versions(changelog: DataFrame, stored: bool = False) -> DataFrame:
    """Return :func:`changes` with each row's effective time, ``from_ms``.

    This is the running maximum of ``record_ms`` per key, so a row never takes effect before earlier
    rows in the log. Set ``stored`` to skip the scratch copy when a large changelog is read directly
    from a table.
    """
    return _versions_with_previous(changelog, stored).drop("previous", "previous_ms")


def with_verdict_as_of(
    df: DataFrame, history: DataFrame, time_column: str, stored: bool = False
) -> DataFrame:
    """Add ``in_force``, the :func:`versions` row in effect for the ``domain`` at ``time_column``.

    It is null if there is no such row or the row is a delete; a delete never restores an older
    verdict. Set ``stored`` to skip a second copy when a large ``df`` is read directly from a
    scratch table.
    """
    verdicts = history.withColumnsRenamed({"record_ms": "stamp_ms"}).withColumnRenamed(
        "from_ms", time_column
    )
    joined = asof_join(df, verdicts, "domain", time_column, "in_force", stored)
    return joined.withColumn(
        "in_force", F.expr("if(in_force.suspect IS NULL, NULL, in_force)")
    )


def spans(changelog: DataFrame) -> DataFrame:
    """Return each verdict that took effect, valid from ``from_ms`` to ``to_ms`` (null if current)."""
    superseded = (
        _versions_with_previous(changelog)
        .filter("from_ms > previous_ms")
        .selectExpr(
            "domain", "previous AS held", "previous_ms AS from_ms", "from_ms AS to_ms"
        )
    )
    latest = last_in_log(F.struct(*LOG_ORDER, "record_ms", "suspect")).alias("held")
    current = (
        changes(changelog)
        .groupBy("domain")
        .agg(latest, F.max("record_ms").alias("from_ms"))
    )
    return (
        superseded.unionByName(current, allowMissingColumns=True)
        .select("domain", "held.record_ms", "held.suspect", "from_ms", "to_ms")
        .filter("suspect IS NOT NULL")
    )


def build_verdict_periods(changelog: DataFrame) -> DataFrame:
    """Merge each domain's consecutive identical verdicts into suspect or clean periods."""
    transitions = (
        _versions_with_previous(changelog)
        .groupBy("domain", F.expr("-from_ms AS countdown"))
        .agg(
            first_in_log("previous.suspect").alias("was"),
            last_in_log("suspect").alias("suspect"),
        )
        .filter("NOT suspect <=> was")
    )
    # In descending time order, the preceding transition marks the end of each period.
    return (
        with_earlier(
            transitions, ["domain"], ["countdown"], ended=running_max("countdown")
        )
        .filter("suspect IS NOT NULL")
        .selectExpr(
            "domain", "-countdown AS valid_from_ms", "-ended AS valid_to_ms", "suspect"
        )
    )
