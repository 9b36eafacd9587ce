"""Read offsets for incremental loads, based on each row's arrival timestamp.

All rows in a batch share one timestamp, and a run may see only some of them. An offset therefore
also stores the row count at its timestamp, and the whole batch is reread if that count has grown.
A batch must be complete before rows of a later batch appear.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when

from spokehouse.schemas import TableSpec
from spokehouse.sinks.table import ParquetTable

PROGRESS = TableSpec(
    "progress", {"input": "string", "last_micros": "bigint", "n_rows": "bigint"}
)


class ReadOffset(NamedTuple):
    last_micros: int
    n_rows: int


def read_offsets(table: ParquetTable) -> dict[str, ReadOffset]:
    return {name: ReadOffset(*offset) for name, *offset in table.read().collect()}


def save_positions(
    table: ParquetTable, offsets: Mapping[str, ReadOffset | None]
) -> int:
    rows = [(name, *offset) for name, offset in offsets.items() if offset]
    return table.replace(PROGRESS.frame(table.spark, rows))


def get_unread_rows(
    rows: DataFrame, arrival_col: str, offset: ReadOffset | None
) -> tuple[DataFrame | None, ReadOffset | None]:
    """Return the rows to read after ``offset`` (None if there are none) and the next offset."""
    arrival_ts = col(arrival_col)
    micros = unix_micros(arrival_col).alias("micros")
    last_micros = lit(offset.last_micros if offset else None).cast("bigint")
    unread_rows = (
        rows.filter(arrival_ts >= timestamp_micros(last_micros)) if offset else rows
    )
    latest_offset, n_rows_at_offset = (
        unread_rows.groupBy(micros)
        .count()
        .agg(
            F.max(struct("micros", "count")),
            F.sum(when(col("micros") == last_micros, col("count")).otherwise(0)),
        )
        .first()
    )
    if latest_offset is None or offset and tuple(latest_offset) <= offset:
        return None, offset
    if offset and n_rows_at_offset <= offset.n_rows:
        unread_rows = rows.filter(arrival_ts > timestamp_micros(last_micros))
    return unread_rows, ReadOffset(*latest_offset)
