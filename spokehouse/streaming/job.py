"""Building blocks for streaming jobs that read from a landing folder.

Input can arrive weeks late and must not be dropped, so no watermark could ever evict Spark's own
state. These jobs keep their state in tables instead, where a batch reads and rewrites only the
affected partitions. Each write is labelled with its batch, which makes replays idempotent.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    pmod,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from spokehouse.filesystem import Folder
from spokehouse.operators.rows import task_count
from spokehouse.schemas import TableSpec
from spokehouse.session import new_work_folder, temporary_checkpoints
from spokehouse.sinks.table import COMPRESSION
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.snapshot import read_input

REPLAY_BATCHES = 3

Source = Callable[[DataStreamReader, str], DataFrame]
BatchHandler = Callable[[Warehouse, DataFrame, str], None]


@dataclass(frozen=True)
class Landing:
    """A folder that receives fully written files, and the maximum number of files per batch."""

    folder: str
    files_per_batch: int = 1000

    @classmethod
    def in_batches(
        cls, spark: SparkSession, folder: str, n_batches: int = REPLAY_BATCHES
    ) -> "Landing":
        """Create a ``Landing`` that splits the folder's current files into about ``n_batches``."""
        n_files = spark.read.format("binaryFile").load(folder).count()
        return cls(folder, max(math.ceil(n_files / n_batches), 1))


@dataclass(frozen=True)
class StreamJob:
    """A target table, its source, and a handler that writes a labelled batch to the warehouse."""

    table: TableSpec
    source: Source
    fold: BatchHandler

    def start(
        self, warehouse: Warehouse, landing: Landing, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint at ``<warehouse>/streams/<table>``.

        The checkpoint must be kept with the table. ``every`` is the trigger interval; without it,
        the query stops after processing the files that were available when it started.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_checkpoints(warehouse.spark):
                self.fold(warehouse, batch, batch_label(batch_id))

        name = self.table.name
        checkpoint_root = Folder(warehouse.spark, f"{warehouse.root}/streams")
        table = warehouse.table(self.table).recovered()
        if not checkpoint_root.exists(name) and table.applied(batch_label(0)):
            raise RuntimeError(
                f"{name} has lost its position; new batches would pass for replays"
            )
        reader = warehouse.spark.readStream.option(
            "maxFilesPerTrigger", landing.files_per_batch
        )
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        stream = self.source(reader.option("maxFileAge", "36500d"), landing.folder)
        writer = stream.writeStream.foreachBatch(process_batch)
        if every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
        return writer.start(checkpointLocation=checkpoint_root / name)

    def catch_up(self, warehouse: Warehouse, landing: Landing) -> DataFrame:
        """Process all available input and return the table's contents."""
        self.start(warehouse, landing).awaitTermination()
        return warehouse.table(self.table).read()


def batch_label(batch_id: int) -> str:
    return f"batch-{batch_id}"


def parquet_source(spec: TableSpec) -> Source:
    """Create a Parquet source. Batches get no column pruning, so declare only needed columns."""
    return lambda reader, folder: reader.schema(spec.ddl).parquet(folder)


def land_rows(rows: DataFrame, folder: str, arrival_col: str, n_batches: int) -> None:
    """Append a scan's rows to a landing folder, in batches split by ranges of ``arrival_col``.

    Each batch is a filter on the scan, which avoids a shuffle. Rows exactly on a boundary are
    hash-distributed across the batches that share it. Rows with a null arrival time come first.
    """
    arrival_time = col(arrival_col)
    quantiles = [n / n_batches for n in range(n_batches)]
    n_rows, lower_bounds = rows.agg(
        count("*"),
        percentile_approx(unix_seconds(arrival_time), quantiles, accuracy=100),
    ).first()
    arrival_secs = unix_seconds(arrival_time)
    bounds = (lower_bounds or [])[1:]
    base_index = sum(
        (when(arrival_secs > bound, 1).otherwise(0) for bound in bounds), lit(0)
    )
    n_tied = sum(
        (when(arrival_secs == bound, 1).otherwise(0) for bound in bounds), lit(0)
    )
    tie_offset = when(n_tied > 0, pmod(xxhash64(*rows.columns), n_tied + 1)).otherwise(
        0
    )
    rows_per_file = math.ceil(n_rows / n_batches / task_count(rows))
    for batch_index in range(len(bounds) + 1):
        writer = rows.filter(base_index + tie_offset == batch_index).write.mode(
            "append"
        )
        writer.option("maxRecordsPerFile", rows_per_file).parquet(
            folder, compression=COMPRESSION
        )


def replay_snapshot_input(
    spark: SparkSession, data_dir: str, spec: TableSpec, arrival_col: str
) -> Landing:
    """Replay a snapshot input into a new landing folder, split into batches by ``arrival_col``."""
    rows = read_input(spark, data_dir, spec)
    folder = new_work_folder(spark, f"landing-{spec.name}")
    land_rows(rows, folder, arrival_col, REPLAY_BATCHES)
    return Landing.in_batches(spark, folder)
