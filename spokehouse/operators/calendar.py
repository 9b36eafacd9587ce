"""Gap filling for daily series. Inputs have one row per series and day, bounding window sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from spokehouse.functions.dates import days_between
from spokehouse.functions.numbers import interpolate
from spokehouse.settings import DayRange


def date_spine(spark: SparkSession, days: DayRange) -> DataFrame:
    """Return one ``date`` row for each day in the range."""
    offsets = spark.range(max((days.last - days.first).days + 1, 0))
    return offsets.select(
        date_add(lit(days.first), col("id").cast("int")).alias("date")
    )


def for_each_day(rows: DataFrame, days: DayRange, step: int = 1) -> DataFrame:
    """Repeat every row for each ``date`` in the range, at intervals of ``step`` days."""
    dates = days_between(lit(days.first), lit(days.last), step)
    return rows.withColumn("date", explode(dates))


def carry_forward(
    observations: DataFrame, series_cols: Sequence[str], until: Column | None = None
) -> DataFrame:
    """Forward-fill missing days in each series, keeping the original ``date`` as ``known_date``.

    The last row of a series is filled through ``until`` if given, and is not extended otherwise.
    """
    next_date = lead("known_date").over(
        Window.partitionBy(*series_cols).orderBy("known_date")
    )
    end_date = col("known_date") if until is None else greatest(until, "known_date")
    return (
        observations.withColumnRenamed("date", "known_date")
        .withColumn("_next", next_date)
        .withColumn("_last", coalesce(date_sub("_next", 1), end_date))
        .withColumn("date", explode(sequence("known_date", "_last")))
        .drop("_next", "_last")
    )


def interpolate_gaps(
    observations: DataFrame, series_cols: Sequence[str], value_col: str, decimals: int
) -> DataFrame:
    """Linearly interpolate the days between observations and flag them as ``estimated``."""
    next_row = lead(struct("date", value_col)).over(
        Window.partitionBy(*series_cols).orderBy("date")
    )
    step = col("_step")
    n_steps = coalesce(datediff("_next.date", "date"), lit(1))
    estimate = interpolate(
        col(value_col), col("_next")[value_col], step, n_steps, decimals
    )
    return (
        observations.withColumn("_next", next_row)
        .withColumn("_step", explode(sequence(lit(0), n_steps - 1)))
        .select(
            *series_cols,
            date_add("date", step).alias("date"),
            when(step == 0, col(value_col)).otherwise(estimate).alias(value_col),
            (step > 0).alias("estimated"),
        )
    )


def missing_spans(
    observations: DataFrame, series_cols: Sequence[str], days: DayRange
) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` of each gap per series within the date range.

    Covers every series in ``observations``, even those with no rows in the range. The input may
    contain duplicates.
    """
    end_sentinel = date_add(lit(days.last), 1)
    boundary_dates = array(when(days.contains(col("date")), col("date")), end_sentinel)
    boundaries = observations.select(
        *series_cols, explode(array_compact(boundary_dates)).alias("date")
    ).distinct()
    previous_date = lag("date").over(Window.partitionBy(*series_cols).orderBy("date"))
    return boundaries.select(
        *series_cols,
        coalesce(date_add(previous_date, 1), lit(days.first)).alias("first_day"),
        date_sub("date", 1).alias("last_day"),
    ).filter(col("first_day") <= col("last_day"))
