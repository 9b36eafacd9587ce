"""Running totals and maxima, lags, row numbers and medians over groups of any size.

A plain window sends a whole group to one task. These operators range-partition the rows into slices
of roughly equal size, process each slice, and propagate one summary row between slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    first,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.rows import union_by_name
from spokehouse.session import checkpoint

ROWS_PER_TASK = 100_000


def _assign_range_slices(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add the range partition ID as ``_slice``. Checkpointing keeps the sampled bounds stable."""
    partitioned = rows.repartitionByRange(*group_cols, *order_cols)
    return checkpoint(partitioned.withColumn("_slice", spark_partition_id()))


def with_running_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``running_total`` and ``group_total`` of ``value_col``. ``order_cols`` must have no ties.

    In each slice, a group starts with a seed row holding its total from earlier slices.
    """
    sliced = _assign_range_slices(rows, group_cols, order_cols)
    group_window = Window.partitionBy(*group_cols)
    subtotal_sum = F.sum("_subtotal")
    seed_rows = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(zeroifnull(F.sum(value_col)).alias("_subtotal"))
        .withColumn(
            value_col,
            subtotal_sum.over(group_window.orderBy("_slice")) - col("_subtotal"),
        )
        .withColumn("_total", subtotal_sum.over(group_window))
    )
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(
        asc_nulls_last("_total"), *order_cols
    )
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        union_by_name(sliced, seed_rows)
        .withColumn("running_total", F.sum(value_col).over(running_window))
        .withColumn("group_total", first("_total").over(running_window))
        .filter(col("_total").isNull())
        .select(*rows.columns, "running_total", "group_total")
    )


def with_previous(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    payload: Column,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``previous``: the ``payload`` of the group's preceding row, or null for its first row.

    ``order_cols`` must have no ties. The rows cannot be pre-aggregated and slicing costs a shuffle,
    so only groups larger than ``rows_per_task`` are sliced.
    """
    rows = checkpoint(rows)
    key = struct(*group_cols)
    group_sizes = rows.groupBy(*group_cols).count()
    hot_keys = broadcast_if_small(
        group_sizes.filter(col("count") > rows_per_task).select(key.alias("_hot"))
    )
    sliced = rows.withColumns({"_slice": lit(0), "_lent": lit(False)})
    if not hot_keys.isEmpty():
        is_hot = key == col("_hot")
        hot_slices = _assign_overlapping_slices(
            rows.join(hot_keys, is_hot, "left_semi"), group_cols, order_cols
        )
        sliced = sliced.join(hot_keys, is_hot, "left_anti").unionByName(hot_slices)
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
    return (
        sliced.withColumn("previous", lag(payload).over(slice_window))
        .filter(~col("_lent"))
        .select(*rows.columns, "previous")
    )


def _assign_overlapping_slices(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Assign slices and copy the last row of each into the next, flagging the copy as ``_lent``."""
    sliced = _assign_range_slices(rows, group_cols, order_cols)
    other_cols = [
        name for name in rows.columns if name not in (*group_cols, *order_cols)
    ]
    next_slice = lead("_slice").over(Window.orderBy("_slice"))
    overlap_rows = (
        sliced.groupBy("_slice")
        .agg(F.max(struct(*group_cols, *order_cols, *other_cols)).alias("last"))
        .select("last.*", next_slice.alias("_slice"), lit(True).alias("_lent"))
    )
    return sliced.withColumn("_lent", lit(False)).unionByName(overlap_rows)


def with_preceding_max(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: Column
) -> DataFrame:
    """Add ``highest_before``: the maximum ``value`` over the group's preceding rows, or null.

    In each slice, a group starts with a seed row holding its maximum from earlier slices.
    """

    def preceding_max(window: WindowSpec) -> Column:
        return F.max("_value").over(window.rowsBetween(Window.unboundedPreceding, -1))

    sliced = _assign_range_slices(rows, group_cols, order_cols).withColumn(
        "_value", value
    )
    seed_rows = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(F.max("_value").alias("_value"), lit(True).alias("_opens"))
        .withColumn(
            "_value", preceding_max(Window.partitionBy(*group_cols).orderBy("_slice"))
        )
        .filter(col("_value").isNotNull())
    )
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(
        asc_nulls_last("_opens"), *order_cols
    )
    return (
        union_by_name(sliced, seed_rows)
        .withColumn("highest_before", preceding_max(slice_window))
        .filter(col("_opens").isNull())
        .select(*rows.columns, "highest_before")
    )


def number_in_file_order(
    scan: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Prepend a 1-based ``position`` to a Parquet scan, restarting per ``partition_cols`` value.

    The position is the row's index in its file plus the row counts of earlier files. Only those
    counts pass through a window, so any number of rows can be numbered without shuffling them.
    """
    indexed = scan.withColumns(
        {"_file": col("_metadata.file_path"), "_index": col("_metadata.row_index")}
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy("_file")
    )
    file_counts = indexed.groupBy(*partition_cols, "_file").count()
    offsets = file_counts.select(
        "_file", (running_count - col("count") + 1).alias("_start")
    )
    return indexed.join(broadcast_if_small(offsets), "_file").select(
        (col("_start") + col("_index")).alias("position"), *scan.columns
    )


def median_bounds(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's exact ``lower`` and ``upper`` median, which are equal for odd counts.

    Null values are ignored, and the data type is preserved.
    """
    counts = (
        rows.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    return median_bounds_from_counts(counts, group_cols, value_col)


def median_bounds_from_counts(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``median_bounds`` from rows pre-aggregated to one ``count`` per group and value."""
    twice_running_total = col("running_total") * 2
    total = col("group_total")
    return (
        with_running_total(counts, group_cols, [value_col], "count")
        .filter(twice_running_total >= total)
        .groupBy(*group_cols)
        .agg(
            F.min(value_col).alias("lower"),
            F.min(when(twice_running_total > total, col(value_col))).alias("upper"),
        )
    )
