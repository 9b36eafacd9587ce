"""Test operators against brute-force results on skewed data spread over multiple partitions."""

import random
import statistics
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from spokehouse.operators.calendar import date_spine, for_each_day, missing_spans
from spokehouse.operators.dedup import keep_latest_per_key, split_duplicate_keys
from spokehouse.operators.joins import broadcast_if_small, join_as_of
from spokehouse.operators.ordered import (
    median_bounds,
    with_previous,
    with_running_total,
)
from spokehouse.operators.rows import partition_by_range, union_by_name
from spokehouse.operators.sessions import merge_sessions
from spokehouse.operators.upsert import merge_rows, upsert
from spokehouse.settings import DayRange
from tests.support import assert_rows, frame, get_physical_plan, collect_tuples, utc

pytestmark = pytest.mark.usefixtures("many_partitions")

THEN, NOW = utc("2023-01-01"), utc("2024-01-01")
KEYED_SCHEMA = "id string, value int"
AUDITED_SCHEMA = f"{KEYED_SCHEMA}, created_at timestamp, updated_at timestamp"


def day(day_of_month: int) -> date:
    return date(2023, 1, day_of_month)


@pytest.fixture(scope="module")
def groups() -> dict:
    """Return the ordered values for each group, with most rows under one hot key."""
    rng = random.Random(1)
    sizes = {"hot": 400, None: 90, "pair": 2, "single": 1, "z": 75}
    return {
        name: [rng.randrange(-20, 50) for _ in range(size)]
        for name, size in sizes.items()
    }


@pytest.fixture
def grouped(spark, groups):
    rows = [
        (name, *entry) for name, values in groups.items() for entry in enumerate(values)
    ]
    random.Random(2).shuffle(rows)
    return frame(spark, "name string, place int, value bigint", rows)


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark):
    target_rows = [
        ("same", 1),
        ("cleared", 2),
        ("twice", 3),
        ("twice", 4),
        ("only", 5),
        (None, 6),
    ]
    target_df = frame(
        spark, AUDITED_SCHEMA, [(*row, THEN, THEN) for row in target_rows]
    )
    source_rows = [("same", 1), ("cleared", None), ("twice", 9), ("new", 7), (None, 6)]
    source_df = frame(spark, KEYED_SCHEMA, source_rows)
    assert_rows(
        upsert(target_df, source_df, ["id"], NOW),
        [
            ("same", 1, THEN, NOW),
            ("cleared", None, THEN, NOW),
            ("twice", 9, THEN, NOW),
            ("twice", 9, THEN, NOW),
            ("only", 5, THEN, THEN),
            (None, 6, THEN, THEN),
            ("new", 7, NOW, NOW),
            (None, 6, NOW, NOW),
        ],
    )


def test_upsert_handles_empty_source_or_target(spark):
    target_df = frame(spark, AUDITED_SCHEMA, [("a", 1, THEN, THEN)])
    source_df = frame(spark, KEYED_SCHEMA, [("a", 2)])
    assert_rows(
        upsert(target_df, source_df.limit(0), ["id"], NOW), [("a", 1, THEN, THEN)]
    )
    assert_rows(
        upsert(target_df.limit(0), source_df, ["id"], NOW), [("a", 2, NOW, NOW)]
    )


def test_versioned_merge_ignores_older_rows(spark):
    schema = f"{KEYED_SCHEMA}, version int"
    target_df = frame(spark, schema, [("a", 1, 5), ("b", 1, 5), ("c", 1, None)])
    source_df = frame(spark, schema, [("a", 2, 4), ("b", 2, 6), ("c", 2, 0)])
    merged_df = merge_rows(target_df, source_df, ["id"], version=["version"])
    assert_rows(merged_df, [("a", 1, 5), ("b", 2, 6), ("c", 2, 0)])


def test_keep_latest_per_key_returns_entire_row(grouped, groups):
    expected = [(name, len(values) - 1, values[-1]) for name, values in groups.items()]
    assert_rows(keep_latest_per_key(grouped, ["name"], ["place"]), expected)


def test_null_keys_are_not_duplicates(spark):
    df = frame(
        spark, KEYED_SCHEMA, [("a", 1), ("a", 1), ("b", 1), (None, 1), (None, 1)]
    )
    unique_df, duplicates_df = split_duplicate_keys(df, ["id"])
    assert_rows(unique_df, [("b", 1), (None, 1), (None, 1)])
    assert_rows(duplicates_df, [("a", 1), ("a", 1)])


def test_running_total_crosses_partition_boundaries(grouped, groups):
    expected = [
        (name, index, values[index], total, sum(values))
        for name, values in groups.items()
        for index, total in enumerate(accumulate(values))
    ]
    assert_rows(with_running_total(grouped, ["name"], ["place"], "value"), expected)


def test_running_total_without_groups(spark):
    totals_df = with_running_total(spark.range(200), [], ["id"], "id")
    assert_rows(totals_df, [(n, n * (n + 1) // 2, 19_900) for n in range(200)])


@pytest.mark.parametrize("rows_per_task", [0, 80, 1000])
def test_with_previous_crosses_partition_boundaries(grouped, groups, rows_per_task):
    expected = [
        (name, index, values[index - 1] if index else None)
        for name, values in groups.items()
        for index in range(len(values))
    ]
    lagged_df = with_previous(
        grouped, ["name"], ["place"], struct("value"), rows_per_task
    )
    assert_rows(lagged_df.select("name", "place", "previous.value"), expected)


def test_median_bounds_are_exact(grouped, groups):
    expected = [
        (name, statistics.median_low(values), statistics.median_high(values))
        for name, values in groups.items()
    ]
    assert_rows(median_bounds(grouped, ["name"], "value"), expected)


def test_range_partitioning_spreads_identical_keys(spark):
    df = spark.range(0, 8000, numPartitions=8).select((col("id") * 0).alias("same"))
    sizes_df = partition_by_range(df, ["same"]).groupBy(spark_partition_id()).count()
    assert max(size for _, size in collect_tuples(sizes_df)) <= 2000


def test_broadcast_depends_on_measured_size(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts_df = spark.range(100)
    lookup_df = spark.range(10).withColumn("text", lit("x" * 1000))
    broadcast_df = facts_df.join(broadcast_if_small(lookup_df, max_bytes=20_000), "id")
    shuffled_df = facts_df.join(broadcast_if_small(lookup_df, max_bytes=5000), "id")
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert broadcast_df.count() == shuffled_df.count() == 10


def test_as_of_join_ignores_future_events(spark):
    facts = [("a", day(n)) for n in (1, 2, 2, 9)] + [("a", None), (None, day(9))]
    events = [("a", day(2), 5), ("a", day(3), 4), ("a", day(10), 8), (None, day(1), 1)]
    joined_df = join_as_of(
        frame(spark, "id string, date date", facts),
        frame(spark, "id string, date date, value int", events),
        "id",
        "date",
        col("value"),
        "found",
    )
    assert_rows(
        joined_df,
        [(*fact, value) for fact, value in zip(facts, [None, 5, 5, 5, None, None])],
    )


@pytest.mark.parametrize(("last", "n_days"), [(20, 16), (5, 1), (4, 0), (1, 0)])
def test_date_range_is_inclusive_and_empty_when_reversed(spark, last, n_days):
    days = DayRange(day(5), day(last))
    expected = [(day(5 + offset),) for offset in range(n_days)]
    assert_rows(date_spine(spark, days), expected)
    assert_rows(for_each_day(spark.range(1), days).drop("id"), expected)


def test_missing_spans_match_date_gaps(spark):
    existing_rows = [("a", day(n)) for n in (1, 5, 5, 6, 8, 30)] + [("none", None)]
    existing_rows += [("full", day(n)) for n in range(3, 11)]
    series_df = frame(spark, "id string, date date", existing_rows)
    spans_df = missing_spans(series_df, ["id"], DayRange(day(3), day(10)))
    expected = [("a", 3, 4), ("a", 7, 7), ("a", 9, 10), ("none", 3, 10)]
    assert_rows(
        spans_df, [(name, day(first), day(last)) for name, first, last in expected]
    )


def test_union_by_name_aligns_columns(spark):
    first_df = frame(spark, "a int, b int", [(1, 2), (1, 2)])
    second_df = frame(spark, "c int, a int", [(3, 4)])
    assert_rows(
        union_by_name(first_df, second_df), [(1, 2, None), (1, 2, None), (4, None, 3)]
    )


def test_batch_and_incremental_sessionization_match_sequential_reference(spark):
    rng, spans = random.Random(6), []
    for _ in range(300):
        start = THEN + timedelta(
            minutes=10 * rng.randrange(900), microseconds=rng.randrange(2)
        )
        key = rng.choice("aab")
        duration = timedelta(minutes=rng.choice([0, 10, 90]))
        spans.append((key, start, start + duration, 1))
    expected = []
    for key, start, end, _ in sorted(spans):
        previous = expected[-1] if expected else None
        if (
            previous
            and previous[0] == key
            and start <= previous[2] + timedelta(minutes=30)
        ):
            expected[-1] = (key, previous[1], max(previous[2], end), previous[3] + 1)
        else:
            expected.append((key, start, end, 1))

    def sessionize(df):
        return merge_sessions(df, "key", ["n"], gap_minutes=30)

    schema = "key string, session_start timestamp, session_end timestamp, n bigint"
    initial_df = frame(spark, schema, spans[:150])
    increment_df = frame(spark, schema, spans[150:])
    assert_rows(sessionize(initial_df.union(increment_df)), expected)
    assert_rows(sessionize(sessionize(initial_df).union(increment_df)), expected)
