"""Partition rows into contiguous date ranges using precomputed daily row counts.

``repartitionByRange`` also co-locates adjacent rows, which improves compression and limits the
directories each task writes to, but it needs an extra scan of all input columns to find the bounds.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    unix_date,
    xxhash64,
    zeroifnull,
)

from spokehouse.operators.rows import HOT_KEY_ROWS
from spokehouse.schemas import TableSpec

MAX_COUNTED_DAYS = 100 * 366
# Smaller partitions do not justify the overhead of a separate task and output files.
MIN_ROWS_PER_TASK = 10_000

_DAY_OFFSETS = TableSpec(
    "places", {"_day": "int", "_n_before": "bigint", "_n_rows": "bigint"}
)


def epoch_day(date_col: str) -> Column:
    """Convert a date column to days since the Unix epoch. Null dates map to day 0."""
    return zeroifnull(unix_date(col(date_col).cast("date")))


def rows_per_day(date_col: str) -> Column:
    """Return an aggregate of row counts per ``epoch_day`` that can be observed during a write."""
    max_days = lit(MAX_COUNTED_DAYS)
    return call_function("approx_top_k", epoch_day(date_col), max_days, max_days)


def estimate_day_sizes(
    target: DataFrame, key: Sequence[str], source_days: Mapping[int, int] | None
) -> tuple[DataFrame, Mapping[int, int] | None]:
    """Return target rows from days large enough to hold a hot key, and combined daily row counts.

    The counts include ``source_days``. Only the date column, the first in ``key``, is scanned.
    Without ``source_days``, skip the scan and return ``(target, None)``.
    """
    if not source_days:
        return target, None
    day_expr = epoch_day(key[0])
    day_sizes = Counter(dict(target.groupBy(day_expr).count().collect()))
    large_days = [day for day, n_rows in day_sizes.items() if n_rows > HOT_KEY_ROWS]
    return target.filter(day_expr.isin(large_days)), day_sizes + Counter(source_days)


def partition_by_days(
    rows: DataFrame, key: Sequence[str], day_sizes: Mapping[int, int]
) -> DataFrame:
    """Repartition rows into balanced date ranges, adding the partition ID as ``_task``.

    ``key`` must start with the date column. A day that spans several partitions is split by a hash
    of the full key. Equal keys are always co-located: wrong or missing ``day_sizes`` entries only
    make the partitions less balanced.
    """
    spark = rows.sparkSession
    days = sorted(day_sizes)
    total_rows = sum(day_sizes.values())
    counts = [day_sizes[day] for day in days]
    offsets = _DAY_OFFSETS.frame(
        spark, zip(days, accumulate(counts, initial=0), counts)
    )
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(max(total_rows // MIN_ROWS_PER_TASK, 1), max_tasks)
    key_hash = xxhash64(*key)
    position = coalesce(
        col("_n_before") + pmod(key_hash, "_n_rows"), pmod(key_hash, lit(total_rows))
    )
    return (
        rows.join(broadcast(offsets), epoch_day(key[0]) == col("_day"), "left")
        .select(
            *rows.columns, (position * n_tasks / total_rows).cast("int").alias("_task")
        )
        .repartitionById(n_tasks, "_task")
    )
