"""Data quality reports on producer messages: lateness, completeness and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.geo import has_valid_coordinates
from verdictflow.functions.instants import parse_instant, utc_day
from verdictflow.functions.log import POSITION_COLUMNS, first_in_log
from verdictflow.functions.text import has_text
from verdictflow.operators.codec import LENIENT_JSON, decode_activities
from verdictflow.operators.event_time import filter_dated, with_partition_time
from verdictflow.operators.ordered import nearest_rank, with_cumulative_counts
from verdictflow.runtime.sizing import spread
from verdictflow.schemas import ACTIVITY_JSON_KEYS
from verdictflow.sources.archive import Archive


def compute_lateness(activities: DataFrame) -> DataFrame:
    """Compute exact delay percentiles and out-of-order counts per partition and arrival day.

    Delay is arrival time minus event time, for rows with a valid date. A row is out of order if a
    lower offset in the same partition has a later event time.
    """
    delays = (
        with_partition_time(
            filter_dated(activities).select(*POSITION_COLUMNS, "record_ms", "date_ms")
        )
        .groupBy(
            "src_partition",
            utc_day("record_ms").alias("arrival_day"),
            F.expr("record_ms - date_ms AS delay_ms"),
        )
        .agg(
            F.expr("count(*) AS count"),
            F.expr("count_if(date_ms < partition_ms) AS overtaken"),
        )
    )
    group_keys = ["src_partition", "arrival_day"]
    return (
        with_cumulative_counts(delays, group_keys, "delay_ms")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("activities"),
            F.sum("overtaken").alias("out_of_order"),
            nearest_rank("delay_ms", 50).alias("p50_delay_ms"),
            nearest_rank("delay_ms", 99).alias("p99_delay_ms"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and out-of-order counts for the archived activities."""
    return compute_lateness(Archive(spark, data_dir).activities())


def count_validation_failures(activities: DataFrame) -> DataFrame:
    """Count failing rows per arrival day and validation check. A row may fail several checks."""
    checks = {
        "no_activity_id": F.isnull("activity_id"),
        "no_user_id": F.isnull("user_id"),
        "no_date": F.isnull("date_text"),
        "no_location": F.isnull("location"),
        "blank_domain": ~has_text("domain"),
        "invalid_date": F.isnotnull("date_text") & F.isnull(parse_instant("date_text")),
        "bad_coordinates": F.isnotnull("location")
        & ~has_valid_coordinates(F.col("location")),
    }
    arrivals = activities.withColumn("arrival_day", utc_day("record_ms"))
    failures = arrivals.groupBy("arrival_day").agg(
        F.count("*").alias("activities"),
        *(F.count_if(failed).alias(name) for name, failed in checks.items()),
    )
    # Duplicates are rows with an ID minus first occurrences, which avoids a row-level join.
    new_id_counts = (
        arrivals.filter("activity_id IS NOT NULL")
        .groupBy("activity_id")
        .agg(first_in_log("arrival_day").alias("arrival_day"))
        .groupBy("arrival_day")
        .agg(F.count("*").alias("new_ids"))
    )
    return (
        failures.join(new_id_counts, "arrival_day", "left")
        .withColumn(
            "repeated_id", F.expr("activities - no_activity_id - coalesce(new_ids, 0)")
        )
        .unpivot(
            ["arrival_day", "activities"],
            [*checks, "repeated_id"],
            "check_name",
            "failing",
        )
        .selectExpr(
            "arrival_day",
            "check_name",
            "activities",
            "failing",
            "failing / activities AS failing_share",
        )
    )


def activity_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many archived activities fail each validation check per day."""
    return count_validation_failures(Archive(spark, data_dir).table("activity_history"))


def _mask_json_values(value: Column) -> Column:
    """Replace well-formed string and number field values with an empty string and 0.

    Field names and types are preserved, and the result is decodable if and only if the original
    message is. Quoted coordinates are not masked, because their content can make decoding fail.
    """
    # A quote after a word character ends a key, unless it is inside a single-quoted string.
    key_end_pattern = r'":(?<=\w":) ?'
    string_pattern = r'(?<!TUDE":)(?<!TUDE": )"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
    number_pattern = r"-?(?:0|[1-9]\d{0,20})(?:\.\d{1,20})?(?=[,}\s])"
    masked = F.regexp_replace(value, key_end_pattern + string_pattern, '":""')
    masked = F.regexp_replace(masked, key_end_pattern + number_pattern, '":0')
    is_single_quoted = value.contains("'") & value.rlike(r"[{\[,:]\s*'")
    return F.when(is_single_quoted, value).otherwise(masked)


def _parse_json_fields(value: Column) -> Column:
    """Parse the top-level fields of a JSON object into ``key`` and variant ``value`` entries.

    Variant parsing rejects duplicate keys in nested objects. Such messages are parsed again with
    a unique index prefix on every key, which is then stripped from the top-level keys.
    """

    def parse_entries(text: Column) -> Column:
        return F.map_entries(F.from_json(text, "map<string, variant>", LENIENT_JSON))

    def add_key_prefix(token: Column, index: Column) -> Column:
        prefixed = F.regexp_replace(
            token, F.lit("^[\"']?"), F.format_string("$0n%d_", index)
        )
        return F.when(token.endswith(":"), prefixed).otherwise(token)

    def strip_key_prefix(entry: Column) -> Column:
        return entry.withField("key", F.regexp_replace(entry["key"], r"\An\d+_", ""))

    token_pattern = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|[^\s"'{}\[\],:]++"""
    tokens = F.regexp_extract_all(
        value, F.lit(rf"(?s)(?:{token_pattern})(?:\s*+:)?|."), 0
    )
    fallback_entries = parse_entries(
        F.array_join(F.transform(tokens, add_key_prefix), "")
    )
    return F.coalesce(
        parse_entries(value), F.transform(fallback_entries, strip_key_prefix)
    )


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level field names and JSON types of decodable activity messages.

    Unlike the decoder, this includes unknown and null fields. That requires a much slower parse,
    so messages are first grouped by masked payload and each distinct payload is parsed once.
    """
    explode_fields_sql = """
        inline(array_distinct(transform(members, member -> struct(
            member.key AS member_name,
            CASE substring_index(schema_of_variant(member.value), '<', 1)
                WHEN 'STRING' THEN 'string'
                WHEN 'OBJECT' THEN 'object'
                WHEN 'ARRAY' THEN 'array'
                WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'VOID' THEN 'null'
                ELSE 'number'
            END AS json_type))))"""
    aggregations = [
        F.expr("sum(messages) AS messages"),
        F.expr("min(first_ms) AS first_ms"),
        F.expr("max(last_ms) AS last_ms"),
    ]
    masked_payloads = (
        messages.selectExpr(
            "*", "1L AS messages", "record_ms AS first_ms", "record_ms AS last_ms"
        )
        .groupBy(_mask_json_values(F.col("value")).alias("value"))
        .agg(*aggregations)
    )
    in_schema = F.col("member_name").isin(*ACTIVITY_JSON_KEYS.values())
    return (
        decode_activities(masked_payloads, fields=[])
        .filter("reason IS NULL")
        .withColumn("members", _parse_json_fields(F.col("value")))
        .selectExpr(explode_fields_sql, "messages", "first_ms", "last_ms")
        .groupBy("member_name", "json_type", in_schema.alias("in_schema"))
        .agg(*aggregations)
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types on the activity topic, including those the decoder drops."""
    return profile_message_fields(
        spread(Archive(spark, data_dir).table("activity_messages"))
    )
