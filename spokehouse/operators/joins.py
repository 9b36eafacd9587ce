"""Size-checked broadcasts and a date-based as-of join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct

from spokehouse.session import checkpoint_and_measure

BROADCAST_BYTES = 64 * 1024 * 1024
# Row size is estimated as its string length plus this overhead for each value's slot and padding.
_BYTES_PER_VALUE = 16


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = BROADCAST_BYTES, scratch_dir: str | None = None
) -> DataFrame:
    """Materialise one side of a join and add a broadcast hint if it fits within ``max_bytes``.

    Spark estimates a filtered or aggregated side at the size of its input, and only corrects this
    after shuffling the other side too. Measuring first avoids shuffling the large side.
    Above ``max_bytes`` both sides are reshuffled, which lets Spark split skewed partitions;
    it cannot do so when one side is already partitioned by its own aggregation.
    """
    checkpointed, n_bytes = _checkpoint_and_estimate_size(rows, scratch_dir)
    return broadcast(checkpointed) if n_bytes <= max_bytes else checkpointed


def broadcast_or_none(rows: DataFrame) -> DataFrame | None:
    """Broadcast ``rows``, or return None if too large. For joins that only help when broadcast."""
    checkpointed, n_bytes = _checkpoint_and_estimate_size(rows)
    return broadcast(checkpointed) if n_bytes <= BROADCAST_BYTES else None


def _checkpoint_and_estimate_size(
    rows: DataFrame, scratch_dir: str | None = None
) -> tuple[DataFrame, int]:
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_VALUE * len(
        rows.columns
    )
    checkpointed, n_bytes = checkpoint_and_measure(rows, F.sum(row_bytes), scratch_dir)
    return checkpointed, n_bytes or 0


def join_as_of(
    facts: DataFrame,
    events: DataFrame,
    key: str,
    date_col: str,
    payload: Column,
    output_col: str,
) -> DataFrame:
    """Add to each fact the maximum ``payload`` of its key's events on or before its date.

    Both sides are first aggregated to one row per key and date, so each window is bounded by the
    number of days and no fact matches more than one event. Null keys and dates never match.
    """
    probes = facts.select(key, date_col, lit(True).alias("_asked"))
    daily_values = (
        events.select(key, date_col, payload.alias(output_col))
        .unionByName(probes, allowMissingColumns=True)
        .filter(col(key).isNotNull() & col(date_col).isNotNull())
        .groupBy(key, date_col)
        .agg(F.max(output_col).alias(output_col), F.max("_asked").alias("_asked"))
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lookup = (
        daily_values.withColumn(output_col, F.max(output_col).over(running_window))
        .filter("_asked")
        .drop("_asked")
    )
    return facts.join(lookup, [key, date_col], "left")
