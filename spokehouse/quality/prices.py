"""Validation, repair and imputation of bike prices, and detection of mismatched bike ids."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from spokehouse.functions.text import plain_id
from spokehouse.operators.dedup import exclude_matching_keys
from spokehouse.operators.ordered import median_bounds
from spokehouse.schemas import BIKES, PRICE, PRICE_LINES, TRIPS, TableSpec
from spokehouse.session import checkpoint
from spokehouse.settings import PriceBounds
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.price_lists import LIST_ORDER, parse_price_lines
from spokehouse.sources.snapshot import read_input, read_stored

log = logging.getLogger(__name__)

VALIDATED_BIKES = TableSpec(
    "bikes_validated",
    {
        "bike_id": "string",
        "manufacturer": "string",
        "price_eur": PRICE,
        "file_name": "string",
        "line_no": "bigint",
        "n_rejected": "bigint",
    },
    key=("bike_id",),
)
QUARANTINED_LINES = PRICE_LINES.minus("landed_at").plus(reason="string")


def label_price_lines(
    lines: DataFrame, bounds: PriceBounds = PriceBounds()
) -> DataFrame:
    """Parse the price lines and label each with the first matching ``status``."""
    status = (
        when(col("n_fields") < 3, "short_row")
        .when(col("price_eur").isNull(), "bad_number")
        .when(~bounds.contains(col("price_eur")), "out_of_range")
        .when(col("price_text").contains(","), "repaired")
        .otherwise("ok")
    )
    return parse_price_lines(lines).withColumn("status", status)


def repair_delimited_rows(
    spark: SparkSession, data_dir: str, bounds: PriceBounds = PriceBounds()
) -> DataFrame:
    """Parse decimal commas as decimal points and report each price line's validation status."""
    labelled = label_price_lines(read_input(spark, data_dir, PRICE_LINES), bounds)
    return labelled.select(
        *LIST_ORDER, "bike_id", "manufacturer", "price_eur", "status"
    )


def _rejection_reason() -> Column:
    is_invalid = ~col("status").isin("ok", "repaired")
    return when(is_invalid, col("status")).when(col("bike_id").isNull(), "no_bike_id")


def build_validated_bikes(
    warehouse: Warehouse, lines: DataFrame, bounds: PriceBounds = PriceBounds()
) -> DataFrame:
    """Write each bike's last valid price line, and quarantine invalid lines with a reason."""
    labelled = label_price_lines(lines, bounds).withColumn(
        "reason", _rejection_reason()
    )
    quarantine = warehouse.rejected(QUARANTINED_LINES)
    bikes = warehouse.table(VALIDATED_BIKES)
    n_rejected = quarantine.replace(labelled.filter(col("reason").isNotNull()))
    log.info("Quarantined %d price lines; see %s", n_rejected, quarantine.path)

    line = struct(*LIST_ORDER, "manufacturer", "price_eur")
    valid_line = when(col("reason").isNull(), line)
    bikes.replace(
        labelled.groupBy("bike_id")
        .agg(F.max(valid_line).alias("last"), count("reason").alias("n_rejected"))
        .filter(col("last").isNotNull())
        .select("bike_id", "last.*", "n_rejected")
    )
    return bikes.read()


def load_bikes_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bikes table in which a later invalid line cannot overwrite a valid price."""
    return build_validated_bikes(
        Warehouse.scratch(spark), read_input(spark, data_dir, PRICE_LINES)
    )


def conflicting_lines(lines: DataFrame) -> DataFrame:
    """Summarize each bike whose price lines have more than one distinct manufacturer or price.

    Every step is an aggregation, so skewed bike ids are partially aggregated before each shuffle.
    """
    variants = checkpoint(
        parse_price_lines(lines)
        .filter(col("bike_id").isNotNull())
        .groupBy("bike_id", "manufacturer", "price_eur")
        .agg(count("*").alias("n_lines"), F.max(struct(*LIST_ORDER)).alias("last_line"))
    )
    manufacturer = col("manufacturer")
    by_frequency = when(manufacturer.isNotNull(), struct(-col("n_lines"), manufacturer))
    manufacturer_stats = (
        variants.groupBy("bike_id", manufacturer)
        .agg(F.sum("n_lines").alias("n_lines"), F.max("last_line").alias("last_line"))
        .groupBy("bike_id")
        .agg(
            F.min(by_frequency)["manufacturer"].alias("usual_maker"),
            max_by(manufacturer, "last_line").alias("last_maker"),
            F.sum("n_lines").alias("n_lines"),
            count(manufacturer).alias("n_makers"),
        )
    )
    price_stats = variants.groupBy("bike_id").agg(
        count_distinct("price_eur").alias("n_prices"),
        F.min("price_eur").alias("min_price"),
        F.max("price_eur").alias("max_price"),
    )
    count_cols = ("n_lines", "n_makers", "n_prices")
    maker_cols = ("usual_maker", "last_maker")
    return (
        manufacturer_stats.join(price_stats, "bike_id")
        .filter((col("n_makers") > 1) | (col("n_prices") > 1))
        .select("bike_id", *count_cols, *maker_cols, "min_price", "max_price")
    )


def price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bikes with conflicting price lines, so the last line can be reviewed manually."""
    return conflicting_lines(read_input(spark, data_dir, PRICE_LINES))


def propose_prices(bikes: DataFrame, bounds: PriceBounds = PriceBounds()) -> DataFrame:
    """Impute null or out-of-range prices with the manufacturer's lower median, else the fleet's."""
    in_range = bounds.contains(col("price_eur"))
    # Each price counts once for its manufacturer and once for the fleet (null manufacturer).
    groups = explode(array_distinct(array("manufacturer", lit(None)))).alias(
        "manufacturer"
    )
    prices = bikes.filter(in_range).select(groups, "price_eur")
    medians = checkpoint(median_bounds(prices, ["manufacturer"], "price_eur"))
    fleet_median = medians.filter(col("manufacturer").isNull()).select("lower").scalar()
    return (
        bikes.filter(col("price_eur").isNull() | ~in_range)
        .join(medians, "manufacturer", "left")
        .select(
            "bike_id",
            "manufacturer",
            "price_eur",
            coalesce("lower", fleet_median).alias("proposed_eur"),
            when(col("lower").isNotNull(), "maker").otherwise("fleet").alias("basis"),
        )
    )


def impute_bike_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a price for each stored bike whose price is null or out of range."""
    return propose_prices(read_stored(spark, data_dir, BIKES))


def suggest_bike_ids(trips: DataFrame, bikes: DataFrame) -> DataFrame:
    """Return bike ids in ``trips`` but not ``bikes``, with suggested matches by normalized id."""
    by_bike = trips.filter(col("bike_id").isNotNull()).groupBy("bike_id")
    candidates = (
        bikes.select("bike_id")
        .distinct()
        .groupBy(plain_id("bike_id").alias("plain"))
        .agg(count("*").alias("n_candidates"), F.min("bike_id").alias("suggested_id"))
        .filter(col("plain") != "")
    )
    return (
        exclude_matching_keys(
            by_bike.agg(count("*").alias("n_trips")), bikes, ["bike_id"]
        )
        .withColumn("plain", plain_id("bike_id"))
        .join(candidates, "plain", "left")
        .withColumn("n_candidates", zeroifnull("n_candidates"))
        .drop("plain")
    )


def unmatched_bike_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bike ids that enrichment would drop, and stored ids that match after normalization."""
    return suggest_bike_ids(
        read_input(spark, data_dir, TRIPS), read_stored(spark, data_dir, BIKES)
    )
