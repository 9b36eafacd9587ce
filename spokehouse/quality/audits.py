"""Audits of the stored tables and of how loads and enrichment affect their rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    trunc,
    when,
    zeroifnull,
)

from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.rows import all_not_null, union_by_name
from spokehouse.plans.enrichment import Dimensions
from spokehouse.plans.trips import latest_versions
from spokehouse.plans.usage import filter_eligible_trips, daily_usage
from spokehouse.schemas import (
    AUDIT_COLUMNS,
    BIKES,
    LOADED_TABLES,
    PRICE_LINES,
    RATE_SHEETS,
    RATES,
    STATIONS,
    TRIPS,
    USAGE,
    WEATHER,
    TableSpec,
)
from spokehouse.settings import FEED_DAYS, DayRange, UsageRules
from spokehouse.sources.price_lists import latest_prices
from spokehouse.sources.rate_sheets import latest_rates
from spokehouse.sources.snapshot import read_input, read_stored, stored_name
from spokehouse.sources.weather import archived_weather_docs, latest_weather


def key_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return keys that are duplicated or contain a null, with total and distinct row counts."""
    return (
        rows.groupBy(*spec.minus(*AUDIT_COLUMNS).columns)
        .count()
        .groupBy(*spec.key)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_variants"))
        .withColumn("has_null_key", ~all_not_null(*spec.key))
        .filter(col("has_null_key") | (col("n_rows") > 1))
    )


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the four stored tables for violations of their declared but unenforced keys."""

    def audit_table(spec: TableSpec) -> DataFrame:
        (text_key,) = (name for name in spec.key if spec.columns[name] == "string")
        return (
            key_violations(read_stored(spark, data_dir, spec), spec)
            .withColumnRenamed(text_key, "text_key")
            .withColumn("table_name", lit(stored_name(spec)))
        )

    return union_by_name(*map(audit_table, LOADED_TABLES)).select(
        "table_name",
        "date",
        "station_id",
        "text_key",
        "has_null_key",
        "n_rows",
        "n_variants",
    )


def preview_merge(staged: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Dry-run a merge of ``staged`` into ``stored``; return one row of counts by outcome."""
    keys = union_by_name(
        staged.select(*spec.key, lit(True).alias("is_staged")),
        stored.select(*spec.key, lit(True).alias("is_stored")),
    )
    n_staged = col("in_staged")
    n_stored = col("in_stored")
    key_not_null = all_not_null(*spec.key)
    is_rejected = key_not_null & (n_staged > 1)
    is_matched = key_not_null & ~is_rejected & (n_stored > 0)
    counts = {
        "n_staged": n_staged,
        "n_rejected": when(is_rejected, n_staged),
        "n_matched": when(is_matched, n_staged),
        "n_new": when(~is_rejected & ~is_matched, n_staged),
        "n_stored": n_stored,
    }
    return (
        keys.groupBy(*spec.key)
        .agg(
            count("is_staged").alias("in_staged"), count("is_stored").alias("in_stored")
        )
        .agg(
            *(zeroifnull(F.sum(n_rows)).alias(name) for name, n_rows in counts.items())
        )
    )


def load_row_counts(
    spark: SparkSession, data_dir: str, days: DayRange = FEED_DAYS
) -> DataFrame:
    """Dry-run the four loads: count the rows each would stage, reject, match and insert."""
    sheets = read_input(spark, data_dir, RATE_SHEETS).filter(
        days.contains(col("request_date"))
    )
    staged = {
        BIKES: latest_prices(read_input(spark, data_dir, PRICE_LINES)),
        RATES: latest_rates(sheets),
        WEATHER: latest_weather(archived_weather_docs(spark, data_dir), days),
        USAGE: daily_usage(spark, data_dir),
    }

    def preview_load(spec: TableSpec) -> DataFrame:
        counts = preview_merge(staged[spec], read_stored(spark, data_dir, spec), spec)
        return counts.select(lit(f"load_{spec.name}").alias("load_name"), "*")

    return union_by_name(*map(preview_load, staged))


def count_enrichment_losses(usage: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count the usage that ``enrich`` drops each day, by cause: missing bike, rate or weather."""
    bikes = dimensions.bikes.select("bike_id", lit(True).alias("known")).distinct()
    is_unknown_bike = col("known").isNull()
    daily = (
        usage.join(broadcast_if_small(bikes), "bike_id", "left")
        .groupBy("date")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_unknown_bike).alias("n_unknown_bike"),
            F.sum("minutes_in_use").alias("minutes"),
            F.sum(when(is_unknown_bike, col("minutes_in_use"))).alias(
                "unknown_minutes"
            ),
        )
    )
    flags = {
        "has_rate": dimensions.daily_rates,
        "has_weather": dimensions.daily_weather,
    }
    for flag, days in flags.items():
        daily = daily.join(
            days.select("date", lit(True).alias(flag)).distinct(), "date", "left"
        )
    is_covered = col("has_rate") & col("has_weather")
    minutes_lost = when(is_covered, col("unknown_minutes")).otherwise(col("minutes"))
    return daily.fillna(False, list(flags)).select(
        "date",
        "n_rows",
        *flags,
        "n_unknown_bike",
        when(is_covered, col("n_unknown_bike"))
        .otherwise(col("n_rows"))
        .alias("n_lost"),
        zeroifnull(minutes_lost).alias("minutes_lost"),
    )


def enrichment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much usage the enrichment's inner joins silently drop each day."""
    usage = read_stored(spark, data_dir, USAGE)
    return count_enrichment_losses(usage, Dimensions.of_snapshot(spark, data_dir))


def reconcile_usage(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return the non-null keys where two usage tables differ, using one aggregation and no join."""
    is_fresh = col("is_fresh")
    minutes = col("minutes_in_use")
    combined = union_by_name(
        stored.withColumn("is_fresh", lit(False)),
        fresh.withColumn("is_fresh", lit(True)),
    )
    stored_minutes = F.sum(when(~is_fresh, minutes))
    fresh_minutes = F.sum(when(is_fresh, minutes))
    mismatch_type = (
        when(bool_and(is_fresh), "missing")
        .when(~bool_or(is_fresh), "obsolete")
        .when(~stored_minutes.eqNullSafe(fresh_minutes), "changed")
    )
    return (
        combined.filter(all_not_null(*USAGE.key))
        .groupBy(*USAGE.key)
        .agg(
            mismatch_type.alias("finding"),
            stored_minutes.alias("stored_minutes"),
            fresh_minutes.alias("fresh_minutes"),
        )
        .filter(col("finding").isNotNull())
    )


def usage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored usage with recomputed usage; merges never delete obsolete rows."""
    return reconcile_usage(
        read_stored(spark, data_dir, USAGE), daily_usage(spark, data_dir)
    )


def measure_usage_inflation(
    trips: DataFrame, stations: DataFrame, rules: UsageRules = UsageRules()
) -> DataFrame:
    """Split each month's loaded usage minutes into deduplicated minutes and two kinds of overcount.

    ``resent_minutes`` come from superseded trip versions, and ``relisted_minutes`` from stations
    listed more than once in ``stations``.
    """
    month = trunc("date", "month").alias("month")
    eligible_trips = filter_eligible_trips(trips, stations, rules)
    loaded_trips = eligible_trips.select(month, col("minutes").alias("loaded"))
    deduped_trips = filter_eligible_trips(latest_versions(trips), stations, rules)
    loaded_minutes, weighted_minutes, true_minutes = (
        zeroifnull(F.sum(name)) for name in ("loaded", "minutes", "duration_minutes")
    )
    return (
        union_by_name(
            loaded_trips, deduped_trips.select(month, "minutes", "duration_minutes")
        )
        .groupBy("month")
        .agg(
            loaded_minutes.alias("loaded_minutes"),
            true_minutes.alias("true_minutes"),
            (loaded_minutes - weighted_minutes).alias("resent_minutes"),
            (weighted_minutes - true_minutes).alias("relisted_minutes"),
        )
    )


def usage_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much re-sent trips and duplicate stations overstate daily usage."""
    trips, stations = (read_input(spark, data_dir, spec) for spec in (TRIPS, STATIONS))
    return measure_usage_inflation(trips, stations)
