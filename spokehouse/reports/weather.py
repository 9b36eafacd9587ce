"""Reports on the relationship between usage and temperature."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lit,
    pmod,
    regr_intercept,
    regr_r2,
    regr_slope,
)

from spokehouse.functions.dates import is_weekend
from spokehouse.operators.ordered import median_bounds
from spokehouse.operators.rows import all_not_null
from spokehouse.plans.enrichment import enrich_snapshot
from spokehouse.session import checkpoint


def temperature_bands(enriched: DataFrame, width: int = 5) -> DataFrame:
    """Aggregate days, bikes and minutes by temperature band of ``width`` degrees and day type."""
    keys = ["band_from", "is_weekend"]
    degrees = floor("temperature").cast("bigint")
    binned = checkpoint(
        enriched.filter(all_not_null("temperature", "minutes_in_use")).select(
            (degrees - pmod(degrees, lit(width))).alias("band_from"),
            is_weekend("date").alias("is_weekend"),
            "date",
            "bike_id",
            "minutes_in_use",
        )
    )
    totals = binned.groupBy(keys).agg(
        count_distinct("date").alias("n_days"),
        count_distinct("bike_id").alias("n_bikes"),
        F.sum("minutes_in_use").alias("minutes"),
    )
    return totals.join(median_bounds(binned, keys, "minutes_in_use"), keys).select(
        *totals.columns,
        (col("minutes") / col("n_days")).alias("minutes_per_day"),
        (col("lower") / 2 + col("upper") / 2).alias("median_minutes"),
    )


def usage_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare usage across five-degree temperature bands, separately for weekdays and weekends."""
    return temperature_bands(enrich_snapshot(spark, data_dir))


def fit_temperature_regression(enriched: DataFrame, min_rows: int = 10) -> DataFrame:
    """Fit a linear regression of minutes on temperature for each station where both vary."""
    minutes, degrees = (
        col(name).cast("double") for name in ("minutes_in_use", "temperature")
    )

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    return (
        enriched.filter(all_not_null("station_id", "temperature", "minutes_in_use"))
        .groupBy("station_id")
        .agg(
            count("*").alias("n_rows"),
            regr_slope(minutes, degrees).alias("slope"),
            regr_intercept(minutes, degrees).alias("intercept"),
            regr_r2(minutes, degrees).alias("r_squared"),
            (has_variance("temperature") & has_variance("minutes_in_use")).alias(
                "both_vary"
            ),
        )
        .filter(col("both_vary") & (col("n_rows") >= min_rows))
        .drop("both_vary")
    )


def temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in a bike's daily ride minutes per degree, for each station."""
    return fit_temperature_regression(enrich_snapshot(spark, data_dir))
