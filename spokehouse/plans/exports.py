"""Sorted exports for consumers that read files sequentially and rely on row order."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.ordered import number_in_file_order
from spokehouse.operators.rows import partition_by_range
from spokehouse.plans.enrichment import ENRICHED, enrich_snapshot
from spokehouse.plans.usage import DAILY_USAGE
from spokehouse.schemas import USAGE
from spokehouse.session import new_work_folder
from spokehouse.sinks.table import ParquetTable
from spokehouse.sources.snapshot import read_stored

USAGE_ORDER = ("date", "station_name", "bike_id", "station_id", "minutes_in_use")
MONTHLY_EXPORT = replace(ENRICHED, sorted_by=ENRICHED.key)


def export_sorted(rows: DataFrame, sort_cols: Sequence[str], path: str) -> DataFrame:
    """Write rows to a new directory, globally sorted by ``sort_cols`` with nulls first.

    File name order follows the sort order. Returns the rows read back with a ``position`` column.
    """
    partition_by_range(rows, sort_cols).sortWithinPartitions(*sort_cols).write.parquet(
        path
    )
    return number_in_file_order(
        rows.sparkSession.read.schema(rows.schema).parquet(path)
    )


def sort_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full usage table sorted by date, station name and bike; return numbered rows."""
    usage = DAILY_USAGE.conform(read_stored(spark, data_dir, USAGE))
    return export_sorted(usage, USAGE_ORDER, new_work_folder(spark, "usage-export"))


def export_months(enriched: DataFrame, path: str) -> DataFrame:
    """Overwrite the month partitions present in ``enriched`` and read back the full export.

    Each month is sorted by date, station ID and bike. Rows with equal keys share a ``position``.
    """
    spark = enriched.sparkSession
    table = ParquetTable(spark, path, MONTHLY_EXPORT, period="month")
    table.replace_own_periods(enriched)
    exported = spark.read.schema(MONTHLY_EXPORT.plus(month="date").ddl).parquet(
        table.path
    )
    numbered = number_in_file_order(exported, ["month"]).withColumn(
        "key", struct(*ENRICHED.key)
    )
    duplicate_keys = (
        numbered.groupBy("key")
        .agg(F.min("position").alias("shared"), count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    return numbered.join(broadcast_if_small(duplicate_keys), "key", "left").select(
        "month", coalesce("shared", "position").alias("position"), *ENRICHED.columns
    )


def sort_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export enriched usage partitioned by month and sorted within each partition."""
    return export_months(
        enrich_snapshot(spark, data_dir), new_work_folder(spark, "monthly-export")
    )
