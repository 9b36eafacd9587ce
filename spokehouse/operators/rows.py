"""General-purpose DataFrame helpers."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, spark_partition_id, struct

HOT_KEY_ROWS = 20_000
_SAMPLES_PER_HOT_KEY = 40


def all_not_null(*columns: str) -> Column:
    """Test that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def union_by_name(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def add_totals(
    totals: DataFrame,
    increments: DataFrame,
    key: Sequence[str],
    in_ranges: bool = False,
) -> DataFrame:
    """Sum all non-key columns by key. Null keys compare equal, and an all-null sum stays null.

    ``in_ranges`` range-partitions the result by key. It suits inputs with one row per key,
    because there is then no partial aggregation before the shuffle.
    """
    sums = [F.sum(name).alias(name) for name in totals.columns if name not in key]
    rows = totals.unionByName(increments)
    return (
        (rows.repartitionByRange(*key) if in_ranges else rows).groupBy(*key).agg(*sums)
    )


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the inputs. Nulls compare equal."""
    signed = left.withColumn("_surplus", lit(1)), right.withColumn("_surplus", lit(-1))
    return (
        add_totals(*signed, left.columns).filter(col("_surplus") != 0).drop("_surplus")
    )


def exclude_matching_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return rows with no match in ``existing`` across all their columns. Nulls compare equal.

    Uses range rather than hash partitioning so adjacent rows of a sorted table compress together.
    """
    combined = union_by_name(
        rows, existing.select(*rows.columns, lit(True).alias("_is_other"))
    )
    has_match = F.max("_is_other").over(Window.partitionBy(*rows.columns))
    flagged = combined.repartitionByRange(*rows.columns).withColumn(
        "_is_known", has_match
    )
    return flagged.filter(col("_is_known").isNull()).select(rows.columns)


def prevent_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown so downstream filters do not recompute expensive columns.

    Spark inlines a column's expression into every predicate that references it, but never pushes
    a predicate below a generator. The generator used here yields each row once.
    """
    return rows.select(inline(array(struct("*"))))


def task_count(scan: DataFrame) -> int:
    """Return the larger of a file scan's partition count and the cluster's default parallelism."""
    return max(
        scan.rdd.getNumPartitions(), scan.sparkSession.sparkContext.defaultParallelism
    )


def repartition_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work.

    A small file may be one row group that a single task reads, however it is split. Only a scan
    with fewer files and no more partitions than there are cores is shuffled, so large inputs never
    are.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    is_small = task_count(scan) == cores and len(scan.inputFiles()) < cores
    return scan.repartition(cores) if is_small else scan


def has_hot_key(rows: DataFrame, key: Sequence[str]) -> bool:
    """Estimate whether any fully non-null key exceeds ``HOT_KEY_ROWS``. For plan selection only."""
    keys = rows.select(*key).filter(all_not_null(*key))
    counts = (
        keys.sample(_SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, seed=0).groupBy(*key).count()
    )
    return not counts.filter(col("count") > _SAMPLES_PER_HOT_KEY).isEmpty()


def partition_by_range(rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_cols``, salted so that a hot key can span several partitions."""
    salted = rows.withColumn("_origin", spark_partition_id())
    return salted.repartitionByRange(*order_cols, "_origin").drop("_origin")
