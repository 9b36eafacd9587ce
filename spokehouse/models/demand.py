"""Forecast daily departures per station.

Each forecast is the station's recent demand level times a daily factor shared by all stations.
The factor is fitted on system-wide data, because a small station has too few rides to estimate
weekend and temperature effects.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    datediff,
    desc,
    exp,
    last,
    lit,
    log,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from spokehouse.functions.dates import is_weekend, start_of_day, utc_day
from spokehouse.operators.calendar import date_spine, for_each_day
from spokehouse.plans.gap_filling import interpolate_temperatures
from spokehouse.schemas import TRIPS, WEATHER
from spokehouse.session import checkpoint, checkpoint_and_measure
from spokehouse.settings import CITY, DayRange
from spokehouse.sources.snapshot import read_input, read_stored

HORIZON = DayRange(date(2023, 1, 11), date(2023, 1, 24))


def _day_features() -> dict[str, Column]:
    scaled_temp = col("temperature") / 10
    return {
        "weekend": is_weekend("date").cast("double"),
        "warmth": scaled_temp,
        "heat": scaled_temp * scaled_temp,
    }


def _build_temperature_calendar(
    weather: DataFrame, city: str, days: DayRange
) -> DataFrame:
    """Return a temperature for every day, filling gaps by interpolation or the nearest value."""
    interpolated = interpolate_temperatures(weather.filter(col("city") == city))
    temperature = col("temperature").cast("double")
    fill_values = [
        last(temperature, ignorenulls=True).over(Window.orderBy(direction("date")))
        for direction in (asc, desc)
    ]
    return (
        date_spine(weather.sparkSession, days)
        .join(interpolated, "date", "left")
        .select("date", coalesce(*fill_values, lit(0.0)).alias("temperature"))
    )


def _fit_day_factor(history: DataFrame, calendar: DataFrame) -> Column:
    """Regress log departures on daily features, with both mean-centered within each month.

    Centering keeps system growth and seasonality from confounding the temperature effect.
    """
    features = _day_features()
    month_window = Window.partitionBy(trunc("date", "month"))
    weight = col("n_trips")
    centered_columns = {
        name: value
        - F.sum(value * weight).over(month_window) / F.sum(weight).over(month_window)
        for name, value in {**features, "label": log(weight)}.items()
    }
    daily_totals = (
        history.groupBy("date")
        .agg(F.sum("n_trips").alias("n_trips"))
        .join(calendar, "date")
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LinearRegression(weightCol="n_trips", regParam=1e-3, solver="normal")
    model = regression.fit(
        assembler.transform(checkpoint(daily_totals.withColumns(centered_columns)))
    )
    return exp(
        sum(float(c) * value for c, value in zip(model.coefficients, features.values()))
    )


def forecast_demand(
    trips: DataFrame,
    weather: DataFrame,
    horizon: DayRange = HORIZON,
    city: str = CITY,
    half_life_days: float = 14,
) -> DataFrame:
    """Return ``forecast_trips`` and ``actual_trips`` per horizon day for each station with history.

    Only trips before the horizon are used for training. Station demand levels are exponentially
    weighted with a half-life of ``half_life_days``.
    """
    is_historical = col("date") < horizon.first
    is_before_horizon_end = col("start_time") < start_of_day(
        horizon.last + timedelta(days=1)
    )
    demand, first_day = checkpoint_and_measure(
        trips.filter(col("start_station_id").isNotNull() & is_before_horizon_end)
        .groupBy(
            col("start_station_id").alias("station_id"),
            utc_day("start_time").alias("date"),
        )
        .agg(count("*").alias("n_trips")),
        F.min(when(is_historical, col("date"))),
    )
    history = demand.filter(is_historical)
    all_days = DayRange(first_day or horizon.first, horizon.last)
    calendar = checkpoint(_build_temperature_calendar(weather, city, all_days))
    day_factor = _fit_day_factor(history, calendar) if first_day else lit(1.0)

    decay_weight = F.pow(
        lit(0.5), datediff(lit(horizon.first), "date") / half_life_days
    )
    exposure = (
        calendar.filter(is_historical).agg(F.sum(decay_weight * day_factor)).scalar()
    )
    station_levels = history.groupBy("station_id").agg(
        F.sum(decay_weight * col("n_trips")).alias("recent")
    )
    return (
        for_each_day(station_levels, horizon)
        .join(calendar, "date")
        .join(demand.filter(~is_historical), ["station_id", "date"], "left")
        .select(
            "station_id",
            "date",
            zeroifnull("n_trips").alias("actual_trips"),
            zeroifnull(try_divide(col("recent") * day_factor, exposure)).alias(
                "forecast_trips"
            ),
        )
    )


def forecast_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of departures per station from history, weekday and temperature."""
    trips = read_input(spark, data_dir, TRIPS)
    return forecast_demand(trips, read_stored(spark, data_dir, WEATHER))
