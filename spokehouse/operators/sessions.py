"""Gap-based sessionisation of time intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, struct, unix_seconds

from spokehouse.functions.dates import add_minutes
from spokehouse.operators.rows import has_hot_key


def merge_sessions(
    intervals: DataFrame, key: str, sum_cols: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Merge a key's intervals that start at most ``gap_minutes`` after the latest preceding end.

    Rows need ``session_start``, a ``session_end`` at or after it, and ``sum_cols``. The result
    has the same columns, so stored sessions can be merged incrementally with new intervals.

    Intervals that start in the same ``gap_minutes`` time bucket always share a session. If there
    is a hot key, they are pre-aggregated in a separate shuffle, so each window is bounded by the
    number of buckets rather than the key's row count. Otherwise all steps reuse one shuffle by key.
    """
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    if gap_minutes < 1:
        raise ValueError("The gap must be at least one minute")
    if not has_hot_key(intervals.select(struct(key).alias(key)), [key]):
        intervals = intervals.repartition(key)
    time_bucket = floor(unix_seconds("session_start") / (60 * gap_minutes))
    key_window = Window.partitionBy(key).orderBy("_slot")
    latest_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(key, time_bucket.alias("_slot"))
        .agg(*aggregations)
        .withColumn(
            "_opens", col("session_start") > add_minutes(latest_end, gap_minutes)
        )
        .withColumn("_session", count_if("_opens").over(key_window))
        .groupBy(key, "_session")
        .agg(*aggregations)
        .drop("_session")
    )
