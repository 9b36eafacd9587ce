"""Run a user-supplied SQL file against Parquet tables and materialize the result as a table."""

from collections.abc import Mapping
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.dates import start_of_day
from spokehouse.schemas import STATIONS, TRIPS, TableSpec
from spokehouse.settings import UsageRules
from spokehouse.sinks.table import ParquetTable
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.snapshot import input_path

MONTHLY_RIDERSHIP = resources.files(__package__) / "monthly_ridership.sql"


def rebuild_from_sql(
    warehouse: Warehouse,
    name: str,
    sql_file: str | Path,
    tables: Mapping[str, str],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Overwrite ``<warehouse>/results/<name>`` with the result of a SQL statement and return it.

    The statement runs in a separate UTC session, with the Parquet paths in ``tables`` registered
    as temp views. Its ``:name`` markers are bound to ``parameters`` as values, which prevents SQL
    injection. The schema may differ from the previous result, which is left intact on failure.
    """
    session = warehouse.spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    for view, path in tables.items():
        session.read.parquet(path).createTempView(view)
    df = session.sql(Path(sql_file).read_text("utf-8"), dict(parameters or {}))
    spec = TableSpec(name, dict(df.dtypes))
    result_table = ParquetTable(warehouse.spark, f"{warehouse.root}/results", spec)
    result_table.replace(df)
    return result_table.read()


def scan_sql(
    spark: SparkSession, data_dir: str, rules: UsageRules = UsageRules()
) -> DataFrame:
    """Rebuild the monthly ridership table from its SQL file."""
    tables = {spec.name: input_path(data_dir, spec) for spec in (TRIPS, STATIONS)}
    parameters = {"status": rules.status, "since": start_of_day(rules.since)}
    with resources.as_file(MONTHLY_RIDERSHIP) as sql_file:
        return rebuild_from_sql(
            Warehouse.scratch(spark), "ridership", sql_file, tables, parameters
        )
