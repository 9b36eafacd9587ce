"""Build the currency dimension from the name and country fields that the rates load drops."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.operators.dedup import keep_latest_per_key
from spokehouse.plans.loads import Load
from spokehouse.schemas import CURRENCIES, RATE_SHEETS
from spokehouse.settings import FEED_DAYS, FIRST_RUN, SECOND_RUN
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.rate_sheets import QUOTE_ORDER, quote_lines
from spokehouse.sources.snapshot import read_input


def currencies_load(sheets: DataFrame) -> Load:
    """Build a load of each currency's latest name and country, even if its rate is unparseable."""
    latest = keep_latest_per_key(
        quote_lines(sheets), CURRENCIES.key, ["date", *QUOTE_ORDER]
    )
    return Load(CURRENCIES, lambda spark: latest, unique_keys=True)


def currency_dimension(
    spark: SparkSession, data_dir: str, cut_off: date = FEED_DAYS.first
) -> DataFrame:
    """Load the currency dimension from rate sheets before the cutoff, then upsert the rest."""
    warehouse = Warehouse.scratch(spark)
    sheets = read_input(spark, data_dir, RATE_SHEETS)
    is_before_cutoff = col("request_date") < cut_off
    currencies_load(sheets.filter(is_before_cutoff)).run(warehouse, FIRST_RUN)
    return currencies_load(sheets.filter(~is_before_cutoff)).run(warehouse, SECOND_RUN)
