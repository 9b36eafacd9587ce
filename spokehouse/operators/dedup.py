"""Deduplication and duplicate key detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.rows import all_not_null


def keep_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by ``order_cols``. Nulls sort lowest; null keys compare equal.

    Spark plans this as a group limit on both sides of the shuffle, so every task sends at most
    one row per key, however many rows a hot key has.
    """
    latest_first = Window.partitionBy(*key).orderBy([desc(name) for name in order_cols])
    ranked = rows.withColumn("_rank", row_number().over(latest_first))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def split_duplicate_keys(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with unique keys and rows with duplicate keys. Keys with nulls are unique."""
    counts = rows.filter(all_not_null(*key)).groupBy(*key).count()
    duplicate_keys = broadcast_if_small(counts.filter(col("count") > 1).select(*key))
    unique, duplicates = (
        rows.join(duplicate_keys, list(key), how) for how in ("left_anti", "left_semi")
    )
    return unique.select(rows.columns), duplicates.select(rows.columns)


def exclude_matching_keys(
    rows: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``existing``. Expects one row per key; nulls never match.

    Uses an outer join because Spark may push an anti join below the aggregation that deduplicated
    the keys, and would then shuffle every raw row of a hot key to one task.
    """
    existing_keys = existing.select(*key).distinct().withColumn("_known", lit(True))
    return (
        rows.join(existing_keys, list(key), "left")
        .filter(col("_known").isNull())
        .select(rows.columns)
    )
