"""Per-ride predictions. Both models train on aggregates, so the trips are read only once."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    sin,
    struct,
    when,
    zeroifnull,
)

from spokehouse.functions.dates import hour_of_day, is_weekend, start_of_day, utc_day
from spokehouse.operators.rows import all_not_null
from spokehouse.plans.trips import dedup_trips, parse_end_station_id, is_round_trip
from spokehouse.session import checkpoint, checkpoint_and_measure, new_work_folder

TRAIN_BEFORE = date(2023, 1, 1)

HASHED_FEATURES = 1 << 15
# Pseudo-count of zero-residual rides that shrinks each group's duration effect toward zero.
PRIOR_RIDES = 2


def round_trip_probabilities(
    trips: DataFrame, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the round-trip ``probability`` of each ride starting on or after ``train_before``.

    Fits a logistic regression on features known at departure: station, hour, weekend, bike type
    and rider type. Rides with identical features are aggregated into weighted training examples
    and share one prediction.
    """
    features = {
        "station": col("start_station_id").cast("string"),
        "hour": hour_of_day("start_time"),
        "weekend": is_weekend(utc_day("start_time")),
        "bike_type": col("bike_type"),
        "rider_type": col("rider_type"),
    }
    is_training = col("is_training")
    rides, n_training = checkpoint_and_measure(
        trips.select(
            "trip_id",
            is_round_trip().alias("is_round_trip"),
            (col("start_time") < start_of_day(train_before)).alias("is_training"),
            struct([value.alias(name) for name, value in features.items()]).alias(
                "traits"
            ),
        ).filter(all_not_null("is_round_trip", "is_training")),
        count_if(is_training),
    )
    rides_to_score = rides.filter(~is_training)
    if not n_training:
        return rides_to_score.select(
            "trip_id", "is_round_trip", lit(0.5).alias("probability")
        )

    examples = checkpoint(
        rides.filter(is_training).groupBy("traits", "is_round_trip").count()
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=2 / n_training,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    training_data = examples.withColumn("label", col("is_round_trip").cast("double"))
    # Save and reload the model so it can be serialized; the fitted one references the session.
    model_path = new_work_folder(trips.sparkSession, "round-trip-model")
    regression.setFamily("binomial").fit(_with_features(training_data)).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(_with_features(rides_to_score.select("traits").distinct()))
    probabilities = scored.select(
        "traits", vector_to_array(col("probability"))[1].alias("probability")
    )
    predictions = rides_to_score.join(checkpoint(probabilities), "traits")
    return predictions.select("trip_id", "is_round_trip", "probability")


def _with_features(rows: DataFrame) -> DataFrame:
    """Hash ``traits`` into a feature vector, so null and unseen values contribute nothing."""
    angle = col("hour") * (2 * math.pi / 24)
    fourier_terms = {
        f"{fn.__name__}_{n}": fn(n * angle) for fn in (sin, cos) for n in (1, 2)
    }
    hasher = FeatureHasher(
        inputCols=["station", "weekend", "bike_type", "rider_type", *fourier_terms],
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    return hasher.transform(rows.select("*", "traits.*").withColumns(fourier_terms))


def predict_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at departure whether a ride will end at its start station."""
    return round_trip_probabilities(dedup_trips(spark, data_dir))


def estimate_durations(
    trips: DataFrame, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Return ``estimated_minutes`` for rides since ``train_before`` or without a positive duration.

    Log duration is modeled as the global mean plus one effect per grouping, from the coarsest
    down to the station pair. Each effect is the shrunken mean residual left by the coarser
    groupings, so rare or unseen routes fall back to their station effects.
    """
    start = col("start")
    end = col("end")
    duration = col("duration_minutes")
    is_same_station = (start == end).alias("kind")
    group_keys = [
        struct(is_same_station),
        struct(is_same_station, "rider_type", "bike_type"),
        struct(is_same_station, start),
        struct(is_same_station, end),
        struct(
            is_same_station,
            least(start, end).alias("low"),
            greatest(start, end).alias("high"),
        ),
    ]
    is_training = (col("start_time") < start_of_day(train_before)) & (duration > 0)
    rides, global_mean = checkpoint_and_measure(
        trips.filter(col("start_time").isNotNull()).select(
            "trip_id",
            "duration_minutes",
            "rider_type",
            "bike_type",
            col("start_station_id").alias("start"),
            parse_end_station_id().alias("end"),
            when(is_training, log(duration)).alias("observed"),
        ),
        zeroifnull(avg("observed")),
    )
    training_stats = checkpoint(
        rides.filter(col("observed").isNotNull())
        .groupBy("start", "end", "rider_type", "bike_type")
        .agg(count("*").alias("n_rides"), avg("observed").alias("observed"))
    ).withColumn("fitted", lit(global_mean))
    rides_to_score = rides.filter(col("observed").isNull()).withColumn(
        "fitted", lit(global_mean)
    )

    residual_sum = F.sum(col("n_rides") * (col("observed") - col("fitted")))
    effect = (residual_sum / (F.sum("n_rides") + PRIOR_RIDES)).alias("effect")
    for group_key in group_keys:
        effects = checkpoint(
            training_stats.groupBy(group_key.alias("group")).agg(effect)
        )
        training_stats, rides_to_score = (
            df.join(effects, group_key == col("group"), "left")
            .withColumn("fitted", col("fitted") + zeroifnull("effect"))
            .drop("group", "effect")
            for df in (training_stats, rides_to_score)
        )
    return rides_to_score.select(
        "trip_id", "duration_minutes", exp("fitted").alias("estimated_minutes")
    )


def predict_trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ride durations to impute missing or invalid values that understate daily usage."""
    return estimate_durations(dedup_trips(spark, data_dir))
