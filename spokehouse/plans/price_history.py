"""Price history derived from the price lists; the bikes table keeps only current values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct, when

from spokehouse.functions.dates import utc_day
from spokehouse.operators.dedup import keep_latest_per_key
from spokehouse.operators.joins import join_as_of
from spokehouse.plans.enrichment import current_bikes
from spokehouse.schemas import BIKES, PRICE, PRICE_LINES, USAGE, TableSpec
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.price_lists import LIST_ORDER, latest_prices, parse_price_lines
from spokehouse.sources.snapshot import read_input, read_stored

LISTED_VALUES = ("manufacturer", "price_eur")

PRICE_HISTORY = TableSpec(
    "bike_price_history",
    {
        "bike_id": "string",
        "version_no": "int",
        "manufacturer": "string",
        "price_eur": PRICE,
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
    key=("bike_id", "version_no"),
)


def price_versions(lines: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per change in a bike's manufacturer or price between files.

    Only a bike's last line in each file is used, so its window has at most one row per file.
    """
    valid_lines = parse_price_lines(lines).filter(col("bike_id").isNotNull())
    bike_window = Window.partitionBy("bike_id").orderBy("file_name")
    values = struct(*LISTED_VALUES)
    return (
        keep_latest_per_key(valid_lines, ["bike_id", "file_name"], ["line_no"])
        .withColumn("changed", ~values.eqNullSafe(lag(values).over(bike_window)))
        .filter("changed")
        .select(
            "bike_id",
            row_number().over(bike_window).alias("version_no"),
            *LISTED_VALUES,
            col("landed_at").alias("valid_from"),
            lead("landed_at").over(bike_window).alias("valid_to"),
        )
    )


def bike_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each bike's manufacturer and price, with its validity period."""
    history = Warehouse.scratch(spark).table(PRICE_HISTORY)
    history.replace(price_versions(read_input(spark, data_dir, PRICE_LINES)))
    return history.read()


def with_listed_price(usage: DataFrame, lines: DataFrame) -> DataFrame:
    """As-of join each usage row to its bike's latest price line landed by the end of that day."""
    prices = parse_price_lines(lines).withColumn("date", utc_day("landed_at"))
    price_line = struct(*LIST_ORDER, *LISTED_VALUES)
    return join_as_of(usage, prices, "bike_id", "date", price_line, "line").select(
        *USAGE.key,
        "minutes_in_use",
        "line.manufacturer",
        "line.price_eur",
        "line.file_name",
    )


def usage_at_listed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage with point-in-time prices, so a new price list does not change history."""
    lines = read_input(spark, data_dir, PRICE_LINES)
    return with_listed_price(read_stored(spark, data_dir, USAGE), lines)


def price_changes(lines: DataFrame, bikes: DataFrame) -> DataFrame:
    """Return the bikes that are new, changed or missing in the price lists."""
    prices = latest_prices(lines).filter(col("bike_id").isNotNull())
    new = prices.select("bike_id", struct(*LISTED_VALUES).alias("new"))
    old = current_bikes(bikes).select("bike_id", struct(*LISTED_VALUES).alias("old"))
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "unlisted")
        .otherwise("update")
    )
    cols = [
        col(side)[c].alias(f"{side}_{c}")
        for side in ("old", "new")
        for c in LISTED_VALUES
    ]
    return (
        old.join(new, "bike_id", "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select("bike_id", change_type.alias("change_type"), *cols)
    )


def bike_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that merging the price lists would make to the bikes table."""
    lines = read_input(spark, data_dir, PRICE_LINES)
    return price_changes(lines, read_stored(spark, data_dir, BIKES))
