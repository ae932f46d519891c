"""Models trained on the enrichment pipeline's records."""

from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictflow.functions.instants import DAY_MS, HOUR_MS, floor_to, utc_day
from verdictflow.functions.log import POSITION_COLUMNS
from verdictflow.functions.text import ascii_lower, has_text
from verdictflow.operators import changelog
from verdictflow.operators.event_time import filter_dated
from verdictflow.operators.joins import lookup_join
from verdictflow.operators.lookup import with_cached_verdict
from verdictflow.runtime.actions import persisted, run_concurrently
from verdictflow.runtime.folders import resolve_job_folder, materialize
from verdictflow.sources.archive import HISTORY_END_MS, Archive

ACTIONS = ("view", "search", "login", "download", "upload", "post")
BEHAVIOUR_FEATURES = ("hour", "place", "action", "domain")

_NUM_NAME_FEATURES = 2**15
# Maps vowels, consonants and digits to the symbols of a name's character-class pattern.
_CHARACTER_CLASSES = {
    **dict.fromkeys("aeiou", "a"),
    **dict.fromkeys("bcdfghjklmnpqrstvwxyz", "b"),
    **dict.fromkeys("0123456789", "0"),
}
_KMEANS_RESTARTS = 6
# Weight of the population prior when smoothing a user's history, as a pseudo-count of activities.
_PRIOR_WEIGHT = 5


def _with_name_features(domains: DataFrame) -> DataFrame:
    """Add ``features``: hashed trigrams of the name and 4-grams of its character-class pattern."""

    def ngrams_sql(column: str, n: int) -> str:
        starts = f"sequence(1, greatest(length({column}) - {n - 1}, 1))"
        return f"transform({starts}, i -> substring({column}, i, {n}))"

    name = F.concat(F.lit("^"), ascii_lower("domain"), F.lit("$"))
    pattern = F.translate(
        "_name", "".join(_CHARACTER_CLASSES), "".join(_CHARACTER_CLASSES.values())
    )
    normalized = domains.withColumn("_name", name).withColumn("_pattern", pattern)
    tokens = normalized.selectExpr(
        *domains.columns,
        f"concat({ngrams_sql('_name', 3)}, {ngrams_sql('_pattern', 4)}) AS _tokens",
    )
    hashing_tf = HashingTF(
        inputCol="_tokens",
        outputCol="features",
        numFeatures=_NUM_NAME_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(tokens).drop("_tokens")


def train_name_model(examples: DataFrame, path: str) -> None:
    """Fit and save a logistic regression that predicts the boolean ``label`` from ``domain``."""
    labelled = examples.selectExpr("domain", "CAST(label AS double)")
    # One empty-name example per class keeps the fit well defined if the cache has only one class.
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "''", "CAST(id AS double)"
    )
    regression = LogisticRegression(
        regParam=0.01, standardization=False, maxIter=25, tol=1e-4
    )
    with persisted(
        _with_name_features(labelled.union(prior)).drop("domain")
    ) as training:
        regression.fit(training).write().save(path)


def score_names(domains: DataFrame, path: str) -> DataFrame:
    """Add ``score``, the saved model's predicted probability that ``domain`` is suspect."""
    scored = LogisticRegressionModel.load(path).transform(_with_name_features(domains))
    return scored.select(
        *domains.columns, vector_to_array(scored["probability"])[1].alias("score")
    )


def compute_name_risk(
    activities: DataFrame, verdicts: DataFrame, model_path: str
) -> DataFrame:
    """Score every cached or visited domain by its name alone.

    A quarter of the cached domains, selected by MD5 hash, is held out from training as the
    ``test`` split for evaluating the model.
    """
    domains = materialize(
        activities.select("domain")
        .distinct()
        .join(changelog.current_verdicts(verdicts), "domain", "full")
        .filter(has_text("domain"))
        .selectExpr(
            "domain",
            "suspect AS label",
            """CASE WHEN suspect IS NULL THEN 'unlabelled'
                    WHEN md5(domain) < '4' THEN 'test'
                    ELSE 'train'
               END AS data_split""",
        )
    )
    train_name_model(domains.filter("data_split = 'train'"), model_path)
    return score_names(domains, model_path)


def learn_domain_name_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each domain's risk from its name, as a fallback when the service is unavailable."""
    return compute_name_risk(
        *Archive(spark, data_dir).history(),
        f"{resolve_job_folder(spark, output_dir)}/model",
    )


def forecast_hourly_calls(calls: DataFrame, from_ms: int, hours: int) -> DataFrame:
    """Forecast hourly call counts starting at ``from_ms``, alongside the actual counts.

    The forecast is a daily level times an hour-of-day seasonal factor, both estimated from all
    days with calls before ``from_ms``. The level is the median, computed separately for weekdays
    and weekends.
    """
    end_ms = from_ms + hours * HOUR_MS
    hourly_counts = (
        calls.filter(f"called_ms < {end_ms}")
        .groupBy(
            (floor_to(F.col("called_ms") - from_ms, HOUR_MS) + from_ms).alias("hour_ms")
        )
        .agg(F.count_distinct("call_id").alias("calls"))
    )
    # From here on, each day with calls has one row per hour, regardless of call volume.
    first_hour = floor_to("hour_ms", DAY_MS) + from_ms % HOUR_MS
    day_hours = F.sequence(first_hour, first_hour + DAY_MS - HOUR_MS, F.lit(HOUR_MS))
    hourly_grid = (
        hourly_counts.select("*", F.explode(day_hours).alias("id"))
        .filter(f"id < {end_ms}")
        .selectExpr("id AS hour_ms", "if(id = hour_ms, calls, 0) AS calls")
        .union(
            calls.sparkSession.range(from_ms, end_ms, HOUR_MS, 1).selectExpr("id", "0L")
        )
        .groupBy("hour_ms", utc_day("hour_ms").alias("day"))
        .agg(F.sum("calls").alias("actual_calls"))
        .selectExpr("*", f"if(hour_ms < {from_ms}, actual_calls, NULL) AS seen")
    )
    day_window = Window.partitionBy("day")
    day_type_window = Window.partitionBy(F.weekday("day") >= 5)
    hour_window = Window.partitionBy(F.pmod("hour_ms", F.lit(DAY_MS)))
    return (
        hourly_grid.withColumn(
            "day_level", F.nullifzero(F.avg("seen").over(day_window))
        )
        .withColumn("level", F.median("day_level").over(day_type_window))
        .withColumn("exposure", F.expr("if(seen IS NULL, NULL, day_level)"))
        .withColumns(
            {
                "shape": F.try_divide(
                    F.sum("seen").over(hour_window), F.sum("exposure").over(hour_window)
                ),
                "any_level": F.avg("day_level").over(hour_window),
            }
        )
        .filter(f"hour_ms >= {from_ms}")
        .selectExpr(
            "hour_ms",
            "actual_calls",
            "coalesce(level, any_level, 0D) * coalesce(shape, 1D) AS predicted_calls",
        )
    )


def forecast_lookup_load(
    spark: SparkSession,
    data_dir: str,
    from_ms: int = HISTORY_END_MS - 2 * DAY_MS,
    hours: int = 48,
) -> DataFrame:
    """Forecast hourly reputation service calls for quota planning, two days ahead by default."""
    calls = Archive(spark, data_dir).table("lookup_calls")
    return forecast_hourly_calls(calls, from_ms, hours)


def cluster_users(
    activities: DataFrame, verdicts: DataFrame, num_segments: int
) -> DataFrame:
    """Cluster users by their action distribution, using k-means with several seeded restarts.

    ``suspect_share`` is included in the output but is not a clustering feature.
    """
    user_activities = activities.filter("user_id IS NOT NULL").select(
        *POSITION_COLUMNS, "user_id", "domain", ascii_lower("action").alias("action")
    )
    shares_sql = ", ".join(
        f"count_if(action = '{action}') / count(*)" for action in ACTIONS
    )
    users = materialize(
        with_cached_verdict(
            user_activities.filter(F.col("action").isin(*ACTIONS)),
            changelog.current_verdicts(verdicts).filter("suspect"),
        )
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS activities"),
            F.expr("count_if(suspect) / count(*) AS suspect_share"),
            F.expr(f"array({shares_sql}) AS profile"),
        )
    )
    # K-means fails with fewer than two distinct profiles.
    if not users.selectExpr("min(profile) < max(profile)").first()[0]:
        return users.drop("profile").withColumn("segment", F.lit(0))
    profiles = users.withColumn("features", array_to_vector(users["profile"])).drop(
        "profile"
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, predictionCol="segment")
        for seed in range(_KMEANS_RESTARTS)
    ]
    with persisted(profiles.select("features")) as features:
        models = run_concurrently(
            users.sparkSession,
            *(partial(kmeans.fit, features) for kmeans in estimators),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).drop("features")


def learn_user_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Segment users by behaviour to compare exposure to suspect domains across segments."""
    return cluster_users(*Archive(spark, data_dir).history(), segments)


def score_daily_anomalies(activities: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute an anomaly score per user and day, relative to the user's baseline behaviour.

    For each feature (three-hour time bucket, location, action, domain), the baseline is the
    distribution of its values on the user's other days, smoothed towards the population
    distribution. A feature's score is the day's mean log ratio of population probability to
    baseline probability: negative for typical behaviour, positive for anomalous. ``score`` is the
    sum of the feature scores, shrunk for days with few activities. A user active on only one day
    scores 0.
    """
    visits = filter_dated(activities.filter("user_id IS NOT NULL")).select(
        *POSITION_COLUMNS,
        "user_id",
        utc_day("date_ms").alias("event_day"),
        F.expr(f"CAST(pmod(date_ms, {DAY_MS}) DIV {3 * HOUR_MS} AS string) AS hour"),
        F.expr("nullif(concat_ws('/', location.state, location.city), '') AS place"),
        ascii_lower("action").alias("action"),
        F.when(has_text("domain"), F.col("domain")).alias("domain"),
    )
    # Treat missing values as their own category so that every feature counts each activity once.
    stack_args = ", ".join(
        f"'{feature}', coalesce({feature}, '')" for feature in BEHAVIOUR_FEATURES
    )
    counts = materialize(
        with_cached_verdict(
            visits, changelog.current_verdicts(verdicts).filter("suspect")
        )
        .selectExpr(
            "*", f"stack({len(BEHAVIOUR_FEATURES)}, {stack_args}) AS (habit, value)"
        )
        .groupBy("user_id", "event_day", "habit", "value")
        .agg(F.expr("count(*) AS n"), F.expr("count_if(suspect) AS suspect_n"))
    )
    single_feature_counts = counts.filter(f"habit = '{BEHAVIOUR_FEATURES[0]}'")
    population = counts.groupBy("habit", "value").agg(
        (F.sum("n") / single_feature_counts.selectExpr("sum(n)").scalar()).alias(
            "common"
        )
    )
    # Both windows below have one row per day in each partition.
    daily_totals = (
        single_feature_counts.groupBy("user_id", "event_day")
        .agg(
            F.sum("n").alias("activities"),
            F.sum("suspect_n").alias("suspect_activities"),
        )
        .withColumn("all_days", F.sum("activities").over(Window.partitionBy("user_id")))
    )
    feature_weights = (
        lookup_join(
            counts, population, ["habit", "value"], "inner", ["user_id", "event_day"]
        )
        .withColumn(
            "own", F.sum("n").over(Window.partitionBy("user_id", "habit", "value"))
        )
        .withColumn(
            "weight", F.expr(f"n * log1p((own - n) / ({_PRIOR_WEIGHT} * common))")
        )
        .groupBy("user_id", "event_day")
        .agg(
            *(
                F.expr(f"sum(weight) FILTER (WHERE habit = '{feature}') AS {feature}")
                for feature in BEHAVIOUR_FEATURES
            )
        )
    )
    log_normalizer = f"log1p((all_days - activities) / {_PRIOR_WEIGHT})"
    score_columns = [f"{feature}_score" for feature in BEHAVIOUR_FEATURES]
    return (
        daily_totals.join(feature_weights, ["user_id", "event_day"])
        .selectExpr(
            "user_id",
            "event_day",
            "activities",
            "suspect_activities",
            *(
                f"{log_normalizer} - {feature} / activities AS {feature}_score"
                for feature in BEHAVIOUR_FEATURES
            ),
        )
        .withColumn(
            "score",
            F.expr(f"({' + '.join(score_columns)}) * activities / (activities + 1)"),
        )
    )


def user_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily anomaly scores per user to help detect compromised accounts."""
    return score_daily_anomalies(*Archive(spark, data_dir).history())
