"""Exposure to suspect domains by user, day, location and threat type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictflow.functions.instants import utc_day
from verdictflow.functions.log import LOG_ORDER, POSITION_COLUMNS, first_in_log
from verdictflow.functions.replies import parse_reply_verdict, extract_threat_types
from verdictflow.functions.text import ascii_lower, has_text
from verdictflow.operators import changelog
from verdictflow.operators.event_time import with_date
from verdictflow.operators.joins import lookup_join
from verdictflow.operators.lookup import with_cached_verdict
from verdictflow.operators.visits import dated_visits, user_visits
from verdictflow.runtime.sizing import reused
from verdictflow.sources.archive import Archive


def _filter_visits_by_domain(activities: DataFrame, domains: DataFrame) -> DataFrame:
    visits = activities.select(*POSITION_COLUMNS, "user_id", "domain", "date_text")
    return lookup_join(visits, domains, "domain", "left_semi")


def find_unflagged_visits(activities: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count visits per currently suspect domain and user, made while it was clean or unknown."""
    suspects = changelog.suspect_domains(verdicts)
    suspect_keys = suspects.withColumnRenamed("domain", "msg_key")
    history = changelog.versions(
        lookup_join(verdicts, suspect_keys, "msg_key", "left_semi")
    )
    visits = user_visits(_filter_visits_by_domain(activities, suspects))
    return (
        changelog.with_verdict_as_of(visits, history, "date_ms")
        .filter("in_force.suspect IS NOT TRUE")
        .groupBy("domain", "user_id")
        .agg(
            F.expr("count_if(in_force IS NOT NULL) AS while_clean"),
            F.expr("count_if(in_force IS NULL) AS while_unknown"),
            F.expr("min(date_ms) AS first_ms"),
            F.expr("max(date_ms) AS last_ms"),
        )
    )


def retro_hunt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who visited a currently suspect domain before it was flagged."""
    return find_unflagged_visits(*Archive(spark, data_dir).history())


def compute_exposure_by_user(activities: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Aggregate visits to suspect and unknown domains per user, with their latest email address.

    Activities are deduplicated by ``activity_id``, keeping the first row in log order. Rows with a
    null ID are all kept.
    """
    visits = with_date(
        activities.filter("user_id IS NOT NULL").filter(has_text("domain"))
    )
    columns = [*LOG_ORDER, "user_id", "domain", "date_ms", "email"]
    deduped = (
        visits.filter("activity_id IS NOT NULL")
        .groupBy("activity_id")
        .agg(first_in_log(F.struct(*columns)).alias("first"))
        .select("first.*")
    )
    all_visits = reused(
        deduped.unionByName(visits.filter("activity_id IS NULL").select(*columns))
    )
    return (
        with_cached_verdict(all_visits, changelog.current_verdicts(verdicts))
        .groupBy("user_id", F.expr("if(suspect, domain, NULL) AS suspect_domain"))
        .agg(
            F.max(F.when(F.col("email") != "", F.struct(*LOG_ORDER, "email"))).alias(
                "contact"
            ),
            F.expr("count(*) AS visits"),
            F.expr("count_if(suspect) AS suspect_visits"),
            F.expr("count_if(NOT lookup_complete) AS unknown_visits"),
            F.expr("max(date_ms) FILTER (WHERE suspect) AS last_ms"),
        )
        .groupBy("user_id")
        .agg(
            F.expr("max(contact).email AS email"),
            F.expr("sum(visits) AS activities"),
            F.expr("sum(suspect_visits) AS suspect_activities"),
            F.expr("sum(unknown_visits) AS unknown_activities"),
            F.expr("count(suspect_domain) AS suspect_domains"),
            F.expr("sum(suspect_visits) / sum(visits) AS suspect_share"),
            F.expr("max(last_ms) AS last_suspect_ms"),
        )
    )


def user_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's exposure to suspect domains, with a contact email address."""
    return compute_exposure_by_user(*Archive(spark, data_dir).history())


def rank_suspect_domains(
    activities: DataFrame, verdicts: DataFrame, top_n: int
) -> DataFrame:
    """Return the daily top suspect domains by user count; ``new_users`` are first-time visitors."""
    visits = dated_visits(
        _filter_visits_by_domain(activities, changelog.suspect_domains(verdicts)),
        "user_id",
    )
    # Each (domain, user) window partition has one row per day, so it stays small.
    first_day = F.min("event_day").over(Window.partitionBy("domain", "user_id"))
    daily_counts = (
        visits.groupBy("domain", "user_id", utc_day("date_ms").alias("event_day"))
        .count()
        .withColumn("is_new", F.col("event_day") == first_day)
        .groupBy("event_day", "domain")
        .agg(
            F.expr("count(user_id) AS users"),
            F.expr("count(user_id) FILTER (WHERE is_new) AS new_users"),
            F.expr("sum(count) AS activities"),
        )
    )
    # Spark also applies the rank limit before the shuffle, so no task gets all of a day's domains.
    rank_order = [F.desc("users"), F.desc("activities"), "domain"]
    rank_window = Window.partitionBy("event_day").orderBy(*rank_order)
    return (
        daily_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .select("event_day", "place", "domain", "users", "new_users", "activities")
    )


def top_suspect_domains_daily(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Report the top ``places`` suspect domains per day, ranked by user count."""
    return rank_suspect_domains(*Archive(spark, data_dir).history(), places)


def compute_exposure_by_location(
    activities: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Roll up suspect traffic by room, city, state and overall.

    ``grain`` distinguishes subtotal rows from rows with a null location value.
    """
    location_columns = ("state", "city", "room_number")
    visits = activities.filter(has_text("domain")).select(
        *POSITION_COLUMNS,
        "domain",
        "user_id",
        "location.state",
        "location.city",
        "room_number",
    )
    # A rollup over empty input has no grand total, so add a zero-count row.
    zero_row = activities.sparkSession.sql("SELECT 0L AS visits, 0L AS suspect_visits")
    return (
        with_cached_verdict(
            visits, changelog.current_verdicts(verdicts).filter("suspect")
        )
        .groupBy(
            *location_columns, F.expr("if(suspect, user_id, NULL) AS exposed_user")
        )
        .agg(
            F.expr("count(*) AS visits"), F.expr("count_if(suspect) AS suspect_visits")
        )
        .unionByName(zero_row, allowMissingColumns=True)
        .rollup(*location_columns)
        .agg(
            F.expr(
                "elt(bit_count(grouping_id()) + 1, 'room', 'city', 'state', 'all') AS grain"
            ),
            F.expr("sum(visits) AS activities"),
            F.expr("sum(suspect_visits) AS suspect_activities"),
            F.expr("count(DISTINCT exposed_user) AS exposed_users"),
            F.expr("try_divide(sum(suspect_visits), sum(visits)) AS suspect_rate"),
        )
        .filter("activities > 0 OR grain = 'all'")
        .selectExpr("grain", "* EXCEPT (grain)")
    )


def suspect_rate_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report suspect traffic by state, city and room, with subtotals."""
    return compute_exposure_by_location(*Archive(spark, data_dir).history())


def compute_exposure_by_threat(activities: DataFrame, replies: DataFrame) -> DataFrame:
    """Aggregate activities by action and the threat types the service reports for their domain."""
    threats = replies.filter(has_text("domain") & parse_reply_verdict()).select(
        "domain", F.explode_outer(extract_threat_types("body")).alias("threat_type")
    )
    visits = activities.select(*POSITION_COLUMNS, "domain", "user_id", "action")
    return (
        lookup_join(visits, threats, "domain", "inner")
        .groupBy(
            "threat_type",
            F.coalesce(ascii_lower("action"), F.lit("none")).alias("action"),
        )
        .agg(
            F.count("*").alias("activities"),
            F.count_distinct("domain").alias("domains"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def threat_type_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user exposure by threat type and action."""
    archive = Archive(spark, data_dir)
    return compute_exposure_by_threat(
        archive.table("activity_history"), archive.table("service_replies")
    )
