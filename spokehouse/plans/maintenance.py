"""Create the model tables and remove duplicate and obsolete rows left by merges."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.rows import all_not_null, union_by_name
from spokehouse.plans.loads import working_copy
from spokehouse.plans.usage import daily_usage
from spokehouse.schemas import (
    AUDIT_COLUMNS,
    LOADED_TABLES,
    MODEL_TABLES,
    USAGE,
    TableSpec,
    quote_identifier,
)
from spokehouse.session import checkpoint, run_concurrently
from spokehouse.settings import UsageRules
from spokehouse.sinks.catalog import catalog_name, declare_table, insert_with_defaults
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.snapshot import read_stored

log = logging.getLogger(__name__)

PURGED_USAGE = USAGE.named("usage_purged")


def declare_model(warehouse: Warehouse, database: str) -> None:
    """Register the database and the six model tables in the catalog if they do not exist."""
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION :folder",
        {"folder": f"{warehouse.root}/databases/{database}"},
    )
    for spec in MODEL_TABLES:
        declare_table(database, warehouse.table(spec))


def describe_model(warehouse: Warehouse, database: str) -> DataFrame:
    """Return the data type and non-null count of each column in the six catalog tables."""

    def describe_table(spec: TableSpec) -> DataFrame:
        df = warehouse.spark.table(catalog_name(database, warehouse.table(spec)))
        column_stats = [
            struct(
                lit(spec.name).alias("table_name"),
                lit(name).alias("column_name"),
                lit(dtype).alias("data_type"),
                count(name).alias("n_filled"),
            )
            for name, dtype in df.dtypes
        ]
        return df.agg(array(column_stats).alias("columns")).select(inline("columns"))

    return union_by_name(*map(describe_table, MODEL_TABLES))


def create_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the model tables with new audit timestamps; return column statistics."""
    warehouse = Warehouse.scratch(spark, "day")
    database = f"spokehouse_{uuid.uuid4().hex}"

    def populate_table(spec: TableSpec) -> None:
        df = read_stored(spark, data_dir, spec).drop(*AUDIT_COLUMNS)
        insert_with_defaults(database, warehouse.table(spec), df)

    declare_model(warehouse, database)
    try:
        run_concurrently(spark, populate_table, LOADED_TABLES)
        return checkpoint(describe_model(warehouse, database))
    finally:
        spark.sql(f"DROP DATABASE {quote_identifier(database)} CASCADE")


def deduplicate_usage(usage: DataFrame) -> DataFrame:
    """Keep the latest row per key with the earliest ``created_at``, treating null keys as equal."""
    latest = F.max(struct("updated_at", "created_at", "minutes_in_use", "station_name"))
    return (
        usage.groupBy(*USAGE.key)
        .agg(latest.alias("latest"), F.min("created_at").alias("created_at"))
        .select(
            "*", "latest.station_name", "latest.minutes_in_use", "latest.updated_at"
        )
        .select(*USAGE.columns)
    )


def compact_usage_table(warehouse: Warehouse) -> DataFrame:
    """Rewrite the usage table with one row per key. No data is lost if it is interrupted."""
    table = warehouse.table(USAGE).recovered()
    table.replace(deduplicate_usage(table.read()))
    return table.read()


def compact_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate usage rows, which accumulate because every merge reinserts null keys."""
    return compact_usage_table(working_copy(spark, data_dir, [USAGE]))


def purge_usage(
    warehouse: Warehouse, source: DataFrame, since: date, label: str
) -> DataFrame:
    """Move rows dated ``since`` or later whose key is absent from ``source`` to the purged table.

    Rows with a null key column cannot be matched and are retained. Purged rows are archived first,
    at most once per ``label``, so an interrupted purge is safe to retry with the same label.
    """
    table = warehouse.table(USAGE).recovered()
    key = list(USAGE.key)
    current_keys = broadcast_if_small(
        source.select(*key, lit(True).alias("is_current")).distinct()
    )
    is_obsolete = (
        all_not_null(*key) & (col("date") >= since) & col("is_current").isNull()
    )
    flagged = table.read().join(current_keys, key, "left")
    n_purged = warehouse.table(PURGED_USAGE).append(flagged.filter(is_obsolete), label)
    table.replace(flagged.filter(~is_obsolete), label=label)
    log.info("Purged %d obsolete usage rows", n_purged)
    return table.read()


def purge_obsolete_usage(
    spark: SparkSession, data_dir: str, rules: UsageRules = UsageRules()
) -> DataFrame:
    """Purge stored usage rows that no longer have source trips, since merges never delete rows."""
    warehouse = working_copy(spark, data_dir, [USAGE])
    return purge_usage(
        warehouse, daily_usage(spark, data_dir, rules), rules.since, "purge"
    )
