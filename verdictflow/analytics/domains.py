"""Analytics on domain names and the users who visit them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.instants import utc_day
from verdictflow.functions.text import has_text, normal_domain, extract_parent_domains
from verdictflow.operators import changelog, fingerprints
from verdictflow.operators.joins import lookup_join
from verdictflow.operators.lookup import find_uncached_domains, count_visits_per_domain
from verdictflow.operators.similarity import one_edit_pairs, find_similar_sets
from verdictflow.operators.visits import count_user_domain_visits
from verdictflow.runtime.folders import resolve_job_folder, materialize
from verdictflow.runtime.sizing import reused
from verdictflow.sources.archive import Archive

# 2^14 buckets per sketch keeps the standard error below 1%.
_HLL_PRECISION = 14


def find_spelling_variants(activities: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Find domains visited under multiple spellings, each of which is a separate cache key."""
    return (
        count_visits_per_domain(activities, "visits")
        .join(changelog.current_verdicts(verdicts), "domain", "left")
        .groupBy(normal_domain("domain").alias("normal_domain"))
        .agg(
            F.expr("count(*) AS spellings"),
            F.expr("sum(visits) AS activities"),
            F.expr("count(suspect) AS cached_spellings"),
            F.expr("coalesce(min(suspect) <> max(suspect), false) AS conflicting"),
            F.expr(
                "if(count(suspect) > 0, sum(if(suspect IS NULL, visits, 0)), 0) AS avoidable_misses"
            ),
        )
        .filter("spellings > 1")
    )


def domain_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report domains whose cache keys differ only by case, whitespace or a trailing dot."""
    return find_spelling_variants(*Archive(spark, data_dir).history())


def inherit_parent_verdicts(activities: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each uncached visited domain with its longest cached parent and the parent's verdict."""
    cache = reused(changelog.current_verdicts(verdicts))
    candidate_parents = reused(
        find_uncached_domains(activities, cache, "activities")
    ).withColumn("parent_domain", F.explode_outer(extract_parent_domains("domain")))
    parent_verdicts = cache.withColumnRenamed("domain", "parent_domain")
    nearest_parent_expr = (
        "max_by(struct(parent_domain, suspect), length(parent_domain))"
    )
    return (
        lookup_join(
            candidate_parents, parent_verdicts, "parent_domain", spread_by=["domain"]
        )
        .groupBy("domain", "activities")
        .agg(
            F.expr(
                f"{nearest_parent_expr} FILTER (WHERE suspect IS NOT NULL) AS nearest"
            )
        )
        .select("domain", "nearest.*", "activities")
    )


def parent_domain_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive provisional verdicts for uncached subdomains from their nearest cached parent."""
    return inherit_parent_verdicts(*Archive(spark, data_dir).history())


def find_lookalike_domains(
    activities: DataFrame, verdicts: DataFrame, trusted_from: int
) -> DataFrame:
    """Find domains at edit distance 1 from a trusted domain that has more users.

    A domain is trusted if it has a clean verdict and at least ``trusted_from`` users. Spelling
    variants that normalize to the trusted domain are excluded.
    """
    domains = materialize(
        activities.filter(has_text("domain"))
        .groupBy("domain")
        .agg(F.count_distinct("user_id").alias("users"))
        .join(changelog.current_verdicts(verdicts), "domain", "left")
    )
    trusted_domains = domains.filter(
        f"users >= {trusted_from} AND NOT suspect"
    ).selectExpr("domain AS trusted_domain", "users AS trusted_users")
    return (
        one_edit_pairs(trusted_domains, "trusted_domain", domains, "domain")
        .filter("users < trusted_users")
        .filter(normal_domain("domain") != normal_domain("trusted_domain"))
        .select("trusted_domain", "domain", "trusted_users", "users", "suspect")
    )


def lookalike_domains(
    spark: SparkSession, data_dir: str, trusted_from: int = 10
) -> DataFrame:
    """Report possible typosquatting: visited domains one edit away from a popular clean domain."""
    return find_lookalike_domains(*Archive(spark, data_dir).history(), trusted_from)


def find_similar_audiences(
    activities: DataFrame, verdicts: DataFrame, min_users: int, min_similarity: float
) -> DataFrame:
    """Pair suspect domains with other domains whose user sets meet ``min_similarity`` (Jaccard)."""
    members = reused(
        count_user_domain_visits(activities).selectExpr(
            "domain AS set_id", "user_id AS member"
        )
    )
    suspects = changelog.suspect_domains(verdicts).selectExpr(
        "domain AS set_id", "true AS marked"
    )
    audiences = (
        members.groupBy("set_id")
        .agg(F.count("*").alias("size"))
        .filter(f"size >= {min_users}")
        .join(suspects, "set_id", "left")
        .fillna({"marked": False})
    )
    return find_similar_sets(members, audiences, min_similarity, min_users).selectExpr(
        "marked_id AS suspect_domain",
        "set_id AS domain",
        "shared AS shared_users",
        "similarity",
    )


def similar_audience_domains(
    spark: SparkSession, data_dir: str, min_users: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Report unflagged domains whose users largely overlap with those of a suspect domain."""
    return find_similar_audiences(
        *Archive(spark, data_dir).history(), min_users, min_similarity
    )


def prescreen_domains(
    activities: DataFrame, verdicts: DataFrame, fingerprints_path: str
) -> DataFrame:
    """Write fingerprints of the suspect domains and filter the traffic against the stored copy.

    There are no false negatives. ``confirmed`` is false for the few false positives.
    """
    suspects = changelog.suspect_domains(verdicts)
    fingerprints.write_fingerprints(suspects, "domain", fingerprints_path)
    return (
        fingerprints.filter_by_fingerprint(
            reused(count_visits_per_domain(activities)), "domain", fingerprints_path
        )
        .join(suspects.withColumn("confirmed", F.lit(True)), "domain", "left")
        .fillna({"confirmed": False})
    )


def suspect_prescreen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report visited domains that match a portable set of suspect domain fingerprints."""
    fingerprints_path = f"{resolve_job_folder(spark, output_dir)}/summary"
    return prescreen_domains(*Archive(spark, data_dir).history(), fingerprints_path)


def estimate_distinct_counts(activities: DataFrame) -> DataFrame:
    """Estimate distinct domains and users for each arrival day and its trailing 7-day window.

    The input is scanned once: weekly counts come from merging the daily HyperLogLog sketches.
    """
    metric_columns = {"domains": "domain", "users": "user_id"}
    # Sketches ignore empty strings, so prefix each value to count an empty user id as a user.
    daily_sketches = (
        activities.filter(has_text("domain"))
        .groupBy(utc_day("record_ms").alias("day"))
        .agg(
            *(
                F.expr(f"hll_sketch_agg('.' || {column}, {_HLL_PRECISION}) AS {metric}")
                for metric, column in metric_columns.items()
            )
        )
    )
    period_filters = {"day": "day = arrival_day", "week": "true"}
    return (
        daily_sketches.withColumn(
            "arrival_day", F.expr("explode(transform(sequence(0, 6), n -> day + n))")
        )
        .groupBy("arrival_day")
        .agg(
            F.expr("bool_or(day = arrival_day) AS active"),
            *(
                F.expr(
                    f"hll_sketch_estimate(hll_union_agg({metric}) FILTER (WHERE {predicate}))"
                ).alias(f"{period}_{metric}")
                for period, predicate in period_filters.items()
                for metric in metric_columns
            ),
        )
        .filter("active")
        .drop("active")
    )


def approx_distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct domains and users per day and trailing week, for cache and quota sizing."""
    return estimate_distinct_counts(Archive(spark, data_dir).table("activity_history"))
