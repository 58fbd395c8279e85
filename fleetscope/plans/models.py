"""Statistical and learned jobs: vehicle anomaly scores, a hired-state classifier for pings without a roof-light
signal, and next-hour pickup forecasts per grid cell.

All fitting runs on Spark (grouped aggregates for the fleet norms, Spark ML estimators for the models). Train and test
rows are split by a hash of the vehicle or by time, never by sampling rows, so evaluations are repeatable.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.geo import great_circle_km
from fleetscope.functions.timeparse import epoch_to_ntz
from fleetscope.operators import daily as D
from fleetscope.operators.clean import LAYOUT, TRAJECTORY_ORDER, stored_metro, vehicle_key
from fleetscope.operators.features import enrich
from fleetscope.plans.stages import enriched
from fleetscope.profile import DEFAULT_PROFILE, Profile
from fleetscope.sources.feeds import folder_date, folder_is_valid, raw_reports, read_table, standardize_feed
from fleetscope.sources.storage import checkpointed

ANOMALY_FEATURES = (
    "daily_ping_count",
    "daily_total_distance_km",
    "daily_avg_speed",
    "daily_max_speed",
    "daily_utilization_rate",
    "daily_empty_rate",
    "daily_night_ratio",
    "irregular_share",
    "mismatch_share",
)


def vehicle_day_features(pings: DataFrame) -> DataFrame:
    """Per (vehicle, local day): the daily statistics plus the irregular-cadence and speed-mismatch shares."""
    frame = pings.withColumn("is_in_bmr", F.lit(1))
    days = D.vehicle_day_stats(frame).withColumn("_vk", vehicle_key(F.col("vehicle_id")))
    quality = pings.groupBy(vehicle_key(F.col("vehicle_id")).alias("_vk"), "date_only").agg(
        F.avg((F.col("data_quality_flag") == "irregular").cast("double")).alias("irregular_share"),
        F.avg((F.col("speed_validation_flag") == "mismatch").cast("double")).alias("mismatch_share"),
    )
    return days.join(quality, ["_vk", "date_only"])


def anomaly_scores(days: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per vehicle: how far its days depart from the fleet on the same day.

    Each feature is standardised against that day's fleet mean and standard deviation (z = 0 when the fleet does not
    vary); a day's score is the root mean square of its z values. The fleet norms are one small row per day.
    """
    norms = days.groupBy("date_only").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in ANOMALY_FEATURES],
        *[F.stddev_pop(c).alias(f"_s_{c}") for c in ANOMALY_FEATURES],
    )
    scored = days.join(norms, "date_only")
    z = {
        c: F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0))
        for c in ANOMALY_FEATURES
    }
    scored = scored.withColumns({f"z_{c}": e for c, e in z.items()})
    squares = sum((F.col(f"z_{c}") * F.col(f"z_{c}") for c in ANOMALY_FEATURES), F.lit(0.0))
    worst = F.array_max(
        F.array(*[F.struct(F.abs(F.col(f"z_{c}")).alias("z"), F.lit(c).alias("feature")) for c in ANOMALY_FEATURES])
    )
    scored = scored.withColumns(
        {"day_score": F.sqrt(squares / len(ANOMALY_FEATURES)), "_worst": worst}
    )
    return scored.groupBy("_vk", "vehicle_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("day_score").alias("mean_score"),
        F.max("day_score").alias("max_score"),
        F.count_if(F.col("day_score") > threshold).alias("anomalous_days"),
        F.max_by(F.col("_worst.feature"), F.col("day_score")).alias("worst_feature"),
        F.max_by(F.col("date_only"), F.col("day_score")).alias("worst_day"),
    ).drop("_vk")


def vehicle_anomaly_scores(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return anomaly_scores(vehicle_day_features(enriched(spark, path, profile)))


#: How the taxi drives around a ping: over the pings up to DRIVING_SPAN before and after it.
MOTION_INPUTS = ("mean_speed", "moving_share", "mean_turn", "straightness")
DRIVING_SPAN = 6
CLASSIFIER_INPUTS = (
    "speed",
    "is_moving",
    "engine_on",
    "hour_sin",
    "hour_cos",
    "is_weekend",
    "is_rush_hour",
    "distance_to_nearest_center_km",
    "distance_from_first_centre_km",
    "is_near_tourist_hub",
    "airport_km",
    "stop_duration_min",
    "calculated_speed_kmh",
    *MOTION_INPUTS,
)


def pilot_pings(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Metro pings of the pilot feed with every feature; the feed has no folders, so each report's own day stands for one."""
    raw = read_table(spark, path, "pings_fw3")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("timestamp") / 86400).cast("int"))
    raw = standardize_feed(raw.withColumn("date", day.cast("string")), "pings_fw3")
    return add_driving(enrich(stored_metro(raw, profile), profile))


def add_driving(pings: DataFrame) -> DataFrame:
    """Add MOTION_INPUTS; the neighbours of a ping are looked for within its slice of the trajectory."""
    order = Window.partitionBy(*LAYOUT).orderBy(*TRAJECTORY_ORDER)
    near = order.rowsBetween(-DRIVING_SPAN, DRIVING_SPAN)
    turned = F.coalesce(F.abs(F.pmod(F.col("heading") - F.lag("heading").over(order) + 540, F.lit(360)) - 180), F.lit(0))
    across = great_circle_km(F.first("lat").over(near), F.first("lon").over(near), F.last("lat").over(near), F.last("lon").over(near))
    driven = F.sum("distance_traveled_km").over(near)
    return pings.withColumn("_turn", turned.cast("double")).withColumns({
        "mean_speed": F.avg("speed").over(near),
        "moving_share": F.avg("is_moving").over(near),
        "mean_turn": F.avg("_turn").over(near),
        "straightness": F.when(driven > 0, F.least(F.lit(1.0), across / driven)).otherwise(0.0),
    }).drop("_turn")


def classifier_frame(pings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Features that do not read the roof light, the label (hired when the light is known) and a stable split key."""
    hour = F.col("hour").cast("double") * (2 * 3.141592653589793 / 24)
    first = profile.centres[0].name
    return pings.select(
        "vehicle_id", "timestamp", "lat", "lon",
        F.col("speed"),
        F.col("is_moving").cast("double").alias("is_moving"),
        F.coalesce(F.col("engine_acc"), F.lit(0)).cast("double").alias("engine_on"),
        F.sin(hour).alias("hour_sin"),
        F.cos(hour).alias("hour_cos"),
        F.col("is_weekend").cast("double").alias("is_weekend"),
        F.col("is_rush_hour").cast("double").alias("is_rush_hour"),
        "distance_to_nearest_center_km",
        F.col(f"distance_from_{first}_km").alias("distance_from_first_centre_km"),
        F.col("is_near_tourist_hub").cast("double").alias("is_near_tourist_hub"),
        F.least(*[F.col(f"distance_to_{a}_km") for a in profile.airports]).alias("airport_km"),
        (F.col("stop_duration") / 60.0).alias("stop_duration_min"),
        F.coalesce("calculated_speed_kmh", F.lit(0.0)).alias("calculated_speed_kmh"),
        *MOTION_INPUTS,
        F.when(F.col("for_hire_light").isNotNull(), F.col("is_hired").cast("double")).alias("label"),
        (F.pmod(F.xxhash64(vehicle_key(F.col("vehicle_id"))), F.lit(5)) == 0).alias("held_out"),
    )


def fit_hired_classifier(frame: DataFrame):
    """Gradient-boosted trees on the rows with a known light that are not held out."""
    assembler = VectorAssembler(inputCols=list(CLASSIFIER_INPUTS), outputCol="features")
    train = assembler.transform(frame.where(F.col("label").isNotNull() & ~F.col("held_out")))
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=5, seed=42).fit(train)
    return assembler, model


def hired_classifier_evaluation(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Held-out accuracy and area under ROC on pilot taxis kept out of training, beside the majority-class accuracy."""
    frame = checkpointed(spark, classifier_frame(pilot_pings(spark, path, profile), profile))
    assembler, model = fit_hired_classifier(frame)
    test = model.transform(assembler.transform(frame.where(F.col("label").isNotNull() & F.col("held_out"))))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    stats = test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("hired_share"),
    )
    return stats.select(
        "test_rows", "accuracy", F.greatest("hired_share", 1 - F.col("hired_share")).alias("majority_accuracy"),
        F.lit(auc).alias("auc"),
    )


def hired_state_classifier(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Predicted hire state of every metro ping of the pilot feed whose roof-light signal is missing."""
    frame = checkpointed(spark, classifier_frame(pilot_pings(spark, path, profile), profile))
    assembler, model = fit_hired_classifier(frame)
    missing = model.transform(assembler.transform(frame.where(F.col("label").isNull())))
    return missing.select(
        "vehicle_id", "timestamp", "lat", "lon",
        vector_to_array("probability")[1].alias("p_hired"),
        F.col("prediction").cast("int").alias("predicted_hired"),
    )


FORECAST_SCHEMA = (
    "grid_cell string, hour_start timestamp_ntz, actual_pickups bigint, forecast_pickups double, "
    "baseline_pickups double"
)
#: Hours back from which a cell's own pickups are taken; the last three average the same hour of earlier weeks.
LAGS = (1, 24, 168, 336, 504)
FORECAST_INPUTS = ("lag_1h", "lag_24h", "lag_168h", "mean_same_hour", "mean_cell", "hour_sin", "hour_cos", "weekend")


def hourly_pickups(pings: DataFrame) -> DataFrame:
    """Trip starts per (grid cell, local hour ``h`` since the epoch); hours without any have no row."""
    starts = pings.where("trip_start = 1").withColumn("h", F.floor(F.col("local_s") / 3600))
    return starts.groupBy("grid_cell", "h").agg(F.count(F.lit(1)).alias("pickups"))


def forecast_frame(counts: DataFrame, first: int, last: int) -> DataFrame:
    """Every cell with a pickup at any time, at every hour from ``first`` to ``last``, with its lags and calendar.

    Each count is sent to the hours that look back at it, so a lone pickup at a far-off time of a broken clock costs a
    few rows and stretches nothing. ``mean_cell`` is a cell's mean over the four weeks before ``first``.
    """
    sent = counts.select("grid_cell", "pickups", "h", F.explode(F.array(F.lit(0), *map(F.lit, LAGS))).alias("lag"))
    sent = sent.withColumn("h", F.col("h") + F.col("lag")).where(F.col("h").between(first, last))
    at = {lag: F.sum(F.when(F.col("lag") == lag, F.col("pickups"))) for lag in (0, *LAGS)}
    seen = sent.groupBy("grid_cell", "h").agg(*[total.alias(f"at_{lag}") for lag, total in at.items()])
    recent = F.col("h").between(first - 4 * 168, first - 1)
    cells = counts.groupBy("grid_cell").agg((F.coalesce(F.sum(F.when(recent, F.col("pickups"))), F.lit(0)) / (4.0 * 168)).alias("mean_cell"))
    hours = cells.withColumn("h", F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(last).cast("bigint"))))
    frame = hours.join(seen, ["grid_cell", "h"], "left").fillna(0, [f"at_{lag}" for lag in (0, *LAGS)])
    angle = F.pmod(F.col("h"), 24).cast("double") * (2 * 3.141592653589793 / 24)
    return frame.select(
        "grid_cell",
        "h",
        F.col("at_0").cast("double").alias("pickups"),
        F.col("at_1").cast("double").alias("lag_1h"),
        F.col("at_24").cast("double").alias("lag_24h"),
        F.col("at_168").cast("double").alias("lag_168h"),
        ((F.col("at_168") + F.col("at_336") + F.col("at_504")) / 3.0).alias("mean_same_hour"),
        "mean_cell",
        F.sin(angle).alias("hour_sin"),
        F.cos(angle).alias("hour_cos"),
        F.pmod(F.floor(F.col("h") / 24) + 4, F.lit(7)).isin(0, 6).cast("double").alias("weekend"),
    )


def demand_forecast_cells(
    spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE, test_days: int = 7, train_days: int = 14
) -> DataFrame:
    """Next-hour trip starts of every grid cell that ever had one, for the last ``test_days`` days and the hour to come.

    The last hour is the one in which the newest folder's UTC day ends; a linear model is fitted on the ``train_days``
    before the test. Each row has the actual count (null for the hour to come), the forecast and the count of the same
    hour a week earlier.
    """
    pings = enriched(spark, path, profile)
    counts = checkpointed(spark, hourly_pickups(pings))
    newest = read_newest_folder(spark, path, profile)
    if newest is None or counts.isEmpty():
        return spark.createDataFrame([], FORECAST_SCHEMA)
    coming = (newest + 1) * 24 + profile.utc_offset_hours
    cut = coming - 24 * test_days
    assembler = VectorAssembler(inputCols=list(FORECAST_INPUTS), outputCol="features")
    train = assembler.transform(forecast_frame(counts, cut - 24 * train_days, cut - 1))
    model = LinearRegression(featuresCol="features", labelCol="pickups", regParam=1e-4).fit(train)
    test = model.transform(assembler.transform(forecast_frame(counts, cut, coming)))
    return test.select(
        "grid_cell",
        epoch_to_ntz(F.col("h") * 3600).alias("hour_start"),
        F.when(F.col("h") < coming, F.col("pickups").cast("bigint")).alias("actual_pickups"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_pickups"),
        F.col("lag_168h").alias("baseline_pickups"),
    )


def read_newest_folder(spark: SparkSession, path: str, profile: Profile) -> int | None:
    """Date of the newest valid folder of either feed, in days since the epoch."""
    folders = raw_reports(spark, path).where(folder_is_valid(F.col("date"), profile))
    return folders.agg(F.max(F.unix_date(folder_date(F.col("date"))))).first()[0]
