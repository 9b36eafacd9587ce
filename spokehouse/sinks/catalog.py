"""Register warehouse tables in the Spark catalog for SQL queries and inserts."""

from pyspark.sql import DataFrame

from spokehouse.filesystem import Folder
from spokehouse.schemas import AUDIT_COLUMNS, quote_identifier
from spokehouse.sinks.table import ParquetTable


def catalog_name(database: str, table: ParquetTable) -> str:
    return f"{quote_identifier(database)}.{quote_identifier(table.spec.name)}"


def declare_table(database: str, table: ParquetTable) -> None:
    """Create an external table at the table's path if it does not already exist.

    Its schema matches the spec exactly, so rows inserted with SQL land in the partitions a merge
    expects. Audit columns default to the insert time. Calling this again refreshes the catalog
    with any files and partitions written since.
    """
    if table.period and table.folder_column not in table.spec.columns:
        raise ValueError(
            f"{table.spec.name} must be stored by day to be declared in a catalog"
        )
    spark = table.spark
    name = catalog_name(database, table)
    defaults = dict.fromkeys(AUDIT_COLUMNS, "DEFAULT current_timestamp()")
    column_defs = [
        f"{quote_identifier(column)} {data_type} {defaults.get(column, '')}"
        for column, data_type in table.spec.columns.items()
    ]
    partition_clause = (
        f"PARTITIONED BY ({quote_identifier(table.folder_column)})"
        if table.period
        else ""
    )
    Folder(spark, table.path).create()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(column_defs)}) "
        f"USING parquet {partition_clause} LOCATION :folder",
        {"folder": table.path},
    )
    if table.period and table.periods():
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def insert_with_defaults(database: str, table: ParquetTable, rows: DataFrame) -> None:
    """Insert by column name, using the table's defaults for columns missing from ``rows``."""
    table.spark.sql(
        "INSERT INTO IDENTIFIER(:name) BY NAME SELECT * FROM {rows}",
        {"name": catalog_name(database, table)},
        rows=table.distribute(rows),
    )
