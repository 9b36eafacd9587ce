"""Upserts for table formats that do not support MERGE."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from spokehouse.operators.days import partition_by_days, estimate_day_sizes
from spokehouse.operators.dedup import exclude_matching_keys
from spokehouse.operators.rows import all_not_null, has_hot_key, partition_by_range
from spokehouse.schemas import AUDIT_COLUMNS


def with_matching_row(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    day_sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Union both sides and range-partition by key in one shuffle. ``_is_new`` flags source rows.

    ``_partner`` holds the maximum struct of ``columns`` among the other side's matching rows, if
    any. Keys containing nulls never match, so they are salted and may span several partitions.
    If the combined ``day_sizes`` of both sides are given, partitions are contiguous date ranges.
    """
    is_source = col("_is_new")
    key_not_null = all_not_null(*key)
    combined = (
        target.withColumn("_is_new", lit(False))
        .unionByName(source.select(*target.columns, lit(True).alias("_is_new")))
        .withColumn("_spread", when(~key_not_null, spark_partition_id()))
    )
    if day_sizes:
        combined = partition_by_days(combined, [*key, "_spread"], day_sizes)
        key_window = Window.partitionBy(*key, "_spread", "_task")
    else:
        combined = combined.repartitionByRange(*key, "_spread")
        key_window = Window.partitionBy(*key, "_spread")
    source_row, target_row = (
        F.max(when(side_filter & key_not_null, struct(*columns))).over(key_window)
        for side_filter in (is_source, ~is_source)
    )
    matching_row = when(is_source, target_row).otherwise(source_row)
    return combined.withColumn("_partner", matching_row).drop("_spread", "_task")


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    keep: Sequence[str] = (),
    version: Sequence[str] = (),
    always: Sequence[str] = (),
    source_days: Mapping[int, int] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target``. Non-null keys must be unique in ``source``.

    Matched target rows take the source's values, including nulls, except in the ``keep`` columns.
    With ``version`` columns, the update requires a greater source version, but ``always`` columns
    are updated regardless. Unmatched source rows are inserted and unmatched target rows are
    retained. Keys containing nulls never match.

    The result is range-partitioned by key, and each row is shuffled once. A target with a hot key
    uses two left joins instead, since Spark can split their skewed partitions but not those of a
    window or a full outer join.

    If the key starts with a date, pass the source's ``rows_per_day`` as ``source_days``. One scan
    of the target's dates then gives the range bounds and the days large enough to hold a hot key.
    """
    update_cols = [name for name in target.columns if name not in (*key, *keep)]
    matching_row = col("_partner")
    is_source = col("_is_new")
    should_update = matching_row.isNotNull()
    if version:
        should_update &= struct(
            [matching_row[name].alias(name) for name in version]
        ) > struct(*version)
    updates = {
        name: when(should_update, matching_row[name]).otherwise(col(name))
        for name in update_cols
    }
    updates |= {
        c: when(matching_row.isNotNull(), matching_row[c]).otherwise(col(c))
        for c in always
    }
    skew_candidates, day_sizes = estimate_day_sizes(target, key, source_days)
    if not has_hot_key(skew_candidates, key):
        rows = with_matching_row(target, source, key, update_cols, day_sizes)
        return (
            rows.filter(~is_source | matching_row.isNull())
            .withColumns(updates)
            .select(target.columns)
        )
    source_values = source.select(*key, struct(*update_cols).alias("_partner"))
    updated = (
        target.join(source_values, list(key), "left")
        .withColumns(updates)
        .select(target.columns)
    )
    inserted = exclude_matching_keys(source.select(target.columns), target, key)
    return partition_by_range(updated.unionByName(inserted), key)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    now: datetime,
    source_days: Mapping[int, int] | None = None,
) -> DataFrame:
    """Merge with audit columns: every match sets ``updated_at``; inserts set both timestamps."""
    timestamped = source.withColumns({name: lit(now) for name in AUDIT_COLUMNS})
    return merge_rows(
        target, timestamped, key, keep=["created_at"], source_days=source_days
    )
