"""Test the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spokehouse import jobs
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.upsert import merge_rows
from spokehouse.plans.enrichment import enrich_snapshot
from spokehouse.plans.trips import trips_starting_on
from spokehouse.schemas import TRIPS
from spokehouse.session import checkpoint
from spokehouse.settings import DayRange
from spokehouse.sources.rate_sheets import read_rate_sheets
from spokehouse.sources.snapshot import read_input
from tests.support import get_physical_plan, sample_dir

SHUFFLE_COUNTS = {
    "repair_delimited_rows": 0,
    "dedup_trips": 1,
    "approx_trip_profile": 1,
    "approx_duration_quantiles": 1,
    "daily_usage": 2,
    "trip_filter_funnel": 2,
    "top_bikes_per_station": 2,
    "usage_split_at_midnight": 2,
    "fill_weather_gaps": 2,
}


@pytest.fixture
def plan_of(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    return lambda job: get_physical_plan(job(spark, sample_dir("sf0.001")))


@pytest.fixture
def tiny_thresholds(configure):
    """Disable auto-broadcast and lower AQE thresholds so a few megabytes trigger skew handling."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )


@pytest.fixture
def hot_rows(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(0, 200_000, numPartitions=8)
    return df.select(key.alias("key"), F.hash("id").alias("value"))


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(plan_of, name):
    plan = plan_of(getattr(jobs, name))
    assert len(re.findall(r"\bExchange ", plan)) == SHUFFLE_COUNTS[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_daily_usage_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(jobs.daily_usage)
    assert "GreaterThanOrEqual(start_time" in plan
    for pushed_filter in ("EqualTo(bike_type,electric)", "EqualTo(status,active)"):
        assert pushed_filter in plan
    assert not re.search("rider_type|landed_at|trip_id", plan)


def test_enrichment_never_shuffles_usage_by_date(plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        re.findall(r"hashpartitioning\((\w+)", plan_of(enrich_snapshot))
        == ["bike_id"] * 2
    )


def test_trips_are_partially_deduplicated_before_shuffle(plan_of):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of(jobs.dedup_trips)
    )


def test_trips_are_aggregated_per_bike_before_join(plan_of):
    plan = plan_of(jobs.unmatched_bike_ids)
    assert re.search(
        r"partial_count\(1\).*\n(?:.*(?:Filter|Project) .*\n)*.*trips\.parquet", plan
    )


def test_incremental_read_pushes_down_date_range(plan_of):
    def read_two_days(spark, data_dir):
        days = [date(2023, 1, 5), date(2023, 1, 9)]
        return trips_starting_on(read_input(spark, data_dir, TRIPS), days)

    assert re.search(
        r"GreaterThanOrEqual\(start_time.*LessThan\(start_time", plan_of(read_two_days)
    )


def test_read_rate_sheets_prunes_files_by_date(spark, tmp_path):
    for day in range(1, 10):
        (tmp_path / f"2023-01-0{day}_{day}.txt").write_text("sheet")
    sheets_df = read_rate_sheets(
        spark, str(tmp_path), DayRange(date(2023, 1, 2), date(2023, 1, 3))
    )
    assert len(sheets_df.collect()) == 2
    scan = sheets_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 2


@pytest.mark.usefixtures("tiny_thresholds")
def test_merge_uses_skew_join_for_hot_target_key(spark, hot_rows):
    source_df = checkpoint(
        spark.range(1000).select(col("id").alias("key"), lit(1).alias("value"))
    )
    merged_df = merge_rows(hot_rows, source_df, ["key"]).agg(F.sum("value"))
    merged_df.collect()
    assert "skew=true" in get_physical_plan(merged_df)


@pytest.mark.usefixtures("tiny_thresholds")
def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(hot_rows):
    lookup_df = broadcast_if_small(hot_rows.groupBy("key").count(), max_bytes=0)
    joined_df = hot_rows.join(lookup_df, "key", "left").agg(
        F.sum("value"), F.sum("count")
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.usefixtures("tiny_thresholds")
def test_merge_uses_at_most_five_exchanges(hot_rows):
    merged_df = merge_rows(checkpoint(hot_rows), checkpoint(hot_rows.limit(1)), ["key"])
    assert len(re.findall(r"\bExchange ", get_physical_plan(merged_df))) <= 5
