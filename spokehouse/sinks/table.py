"""A plain Parquet table whose writes are staged and then committed by renaming."""

import json
import time
import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    size,
    spark_partition_id,
    trunc,
    xxhash64,
)

from spokehouse.filesystem import Folder
from spokehouse.functions.dates import utc_day
from spokehouse.operators.rows import partition_by_range
from spokehouse.schemas import TableSpec
from spokehouse.session import checkpoint, checkpoint_and_measure

PERIODS = ("month", "day")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
CHANGES_FOLDER = "_changes"
READER_PATIENCE_SECONDS = 30
COMPRESSION = "zstd"
MIN_ROWS_PER_FILE = 50_000
# Below this row count, a shuffle is cheap and produces one file per partition.
MIN_ARRANGED_ROWS = 10_000


class PathSwap(NamedTuple):
    """Table-relative paths to archive and staged paths to move in; ``""`` is the whole table."""

    stale: list[str]
    fresh: list[str]


class BatchStats(NamedTuple):
    """A batch's partition values, id range and distribution across tasks.

    The counts are estimates, used only to choose a plan. ``n_rows`` excludes rows with a null id.
    """

    periods: list[str]
    lowest: int | None
    highest: int | None
    n_rows: int
    n_tasks: int
    n_files: int


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


class WriteInProgress(RuntimeError):
    """A commit is only partially applied. The current or next writer will complete it."""


class ParquetTable:
    """A handle to the table at ``<layer>/<name>``, readable by any Parquet reader.

    Spark's built-in overwrite deletes before writing and cannot detect a replayed write. This
    class stages new rows outside the table and then renames directories into place. A failed write
    changes nothing, a commit interrupted between renames is completed by the next write, and a
    write whose ``label`` (its idempotency key) was already applied is skipped. Reads never modify
    the table; they wait for any commit in progress.

    Nothing is deleted: replaced directories are archived under ``<layer>/_changes/<name>/<label>``.
    A table supports one writer at a time and requires a file system with atomic directory renames.

    Rows are shuffled by partition column before writing. Set ``arranged`` to skip the shuffle when
    each task already holds only a few table partitions. This affects only the number of files.
    """

    def __init__(
        self, spark: SparkSession, layer: str, spec: TableSpec, period: str = "month"
    ):
        if period not in PERIODS:
            raise ValueError(f"The period must be one of {PERIODS}")
        self.spark = spark
        self.spec = spec
        self.period = "part" if spec.filed_by else period if spec.dated_by else None
        use_date_column = self.period == "day" and spec.columns[spec.dated_by] == "date"
        self.folder_column = spec.dated_by if use_date_column else self.period
        self._layer = Folder(spark, layer)
        self._changes = f"{CHANGES_FOLDER}/{spec.name}"
        self._pending = f"{self._changes}/_pending"
        self.path = self._layer / spec.name

    def period_of_row(self) -> Column:
        """Return the partition expression: ``filed_by`` if set, else the period's start date."""
        if self.spec.filed_by:
            return expr(self.spec.filed_by)
        date_col = self.spec.dated_by
        day = (
            col(date_col)
            if self.spec.columns[date_col] == "date"
            else utc_day(date_col)
        )
        return trunc(day, "month") if self.period == "month" else day

    def period_name(self) -> Column:
        """Return a row's partition value as it appears in the directory name."""
        return coalesce(self.period_of_row().cast("string"), lit(NULL_PARTITION))

    def observing(
        self, rows: DataFrame, id_column: str, observation: Observation
    ) -> DataFrame:
        """Attach ``observation`` to ``rows`` so the next action collects their ``BatchStats``.

        Spark cannot prune columns through an observation, so drop unused columns first.
        """
        tagged_df = rows.withColumns(
            {"_task": spark_partition_id(), "_of": self.period_name()}
        )
        return tagged_df.observe(
            observation,
            collect_set("_of").alias("periods"),
            F.min(id_column).alias("lowest"),
            F.max(id_column).alias("highest"),
            count(id_column).alias("n_rows"),
            approx_count_distinct("_task").alias("n_tasks"),
            approx_count_distinct(xxhash64("_task", "_of")).alias("n_files"),
        ).select(rows.columns)

    def footprint_of(self, rows: DataFrame, id_column: str) -> BatchStats:
        """Compute ``BatchStats`` in one scan, for ``periods_of`` and ``is_arranged`` to reuse."""
        observation = Observation()
        self.observing(rows, id_column, observation).write.format("noop").mode(
            "append"
        ).save()
        return BatchStats(**observation.get)

    def periods_of(self, rows: DataFrame | BatchStats) -> list[str] | None:
        """Return the partition values in ``rows`` (at most one per day); None if unpartitioned."""
        if not self.period:
            return None
        if isinstance(rows, BatchStats):
            return sorted(rows.periods)
        return sorted(rows.agg(collect_set(self.period_name())).first()[0])

    def periods(self) -> list[str]:
        """List the table's existing partition values."""
        self._await_renames()
        return [_parse_partition_value(folder) for folder in self._period_folders()]

    def written_at(self) -> dict[str, int]:
        """Return each partition's modification time in milliseconds, without opening any file."""
        self._await_renames()
        return {
            _parse_partition_value(name): mtime
            for name, mtime in self._layer.modified(self.spec.name).items()
        }

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read some or all partitions, valid until the next write. A missing table is empty."""
        self._await_renames()
        if periods is None:
            paths = [self.path] if self._layer.exists(self.spec.name) else []
        else:
            paths = [
                f"{self.path}/{folder}" for folder in self._period_folders(periods)
            ]
        if not paths:
            return self.spec.empty(self.spark)
        return self.spec.read(self.spark, *paths, basePath=self.path)

    def recovered(self) -> "ParquetTable":
        """Complete any pending commit and return the table. Only the writer may call this."""
        if self._layer.exists(self._pending):
            manifest = json.loads(self._layer.read_text(f"{self._pending}/moves.json"))
            for source, target in manifest["moves"]:
                if not self._layer.exists(target):
                    self._layer.move(source, target)
            self._layer.create(self.spec.name)
            self._layer.move(self._pending, f"{self._changes}/{manifest['label']}")
        return self

    def applied(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        self._await_renames()
        return self._layer.exists(f"{self._changes}/{label}")

    def replace(
        self,
        rows: DataFrame,
        periods: Collection[str] | None = None,
        label: str | None = None,
        arranged: bool = False,
    ) -> int:
        """Overwrite the given partitions, or the whole table; return the number of rows written."""

        def plan_swap(staged_dir: str) -> PathSwap:
            if periods is None:
                return PathSwap(
                    [""] if self._layer.exists(self.spec.name) else [], [""]
                )
            new_folders = self._layer.names(staged_dir)
            if not all(
                _parse_partition_value(folder) in periods for folder in new_folders
            ):
                raise ValueError(
                    f"Rows for {self.spec.name} lie outside the periods to replace"
                )
            return PathSwap(self._period_folders(periods), new_folders)

        return self._write(rows, plan_swap, label, arranged)

    def replace_own_periods(self, rows: DataFrame) -> int:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""

        def plan_swap(staged_dir: str) -> PathSwap:
            new_folders = self._layer.names(staged_dir)
            return PathSwap(
                [folder for folder in self._period_folders() if folder in new_folders],
                new_folders,
            )

        return self._write(rows, plan_swap, label=None)

    def rewrite(
        self,
        periods: Collection[str] | None,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Apply ``transform`` to the given partitions and overwrite them. No others are read."""
        self.replace(
            transform(self.recovered().read(periods)), periods, label, arranged
        )

    def fold_in(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
        arranged: bool = False,
    ) -> list[str] | None:
        """Merge ``rows`` using ``merge_fn(existing_df, rows)``; return the affected partitions."""
        rows = self.spec.conform(rows)
        if self.period:
            rows, periods = checkpoint_and_measure(
                rows, collect_set(self.period_name())
            )
        else:
            rows, periods = checkpoint(rows), None
        self.rewrite(
            periods, lambda existing_df: merge_fn(existing_df, rows), label, arranged
        )
        return periods

    def append(
        self, rows: DataFrame, label: str | None = None, arranged: bool = False
    ) -> int:
        """Append ``rows`` without modifying existing files; return the number of rows written."""

        def find_new_paths(staged_dir: str, path: str = "") -> list[str]:
            if not self._layer.exists(f"{self.spec.name}/{path}"):
                return [path]
            entries = self._layer.names(f"{staged_dir}/{path}")
            return [
                new_path
                for entry in entries
                for new_path in find_new_paths(staged_dir, f"{path}/{entry}")
            ]

        return self._write(
            rows,
            lambda staged_dir: PathSwap([], find_new_paths(staged_dir)),
            label,
            arranged,
        )

    def is_arranged(self, rows: DataFrame | BatchStats) -> bool:
        """Return whether ``rows`` can skip the shuffle without producing many small files."""
        if not self.period:
            return True
        if isinstance(rows, BatchStats):
            n_files = rows.n_files
            n_ideal = rows.n_tasks + len(rows.periods)
            n_rows = rows.n_rows
        else:
            file_keys = spark_partition_id().alias("task"), self.period_name().alias(
                "of"
            )
            aggregates = count("*"), size(collect_set("task")) + size(collect_set("of"))
            files_df = rows.select(*file_keys).groupBy("task", "of").count()
            n_files, n_ideal, n_rows = files_df.agg(*aggregates, F.sum("count")).first()
        if (n_rows or 0) < MIN_ARRANGED_ROWS:
            return False
        return n_files <= 4 * n_ideal or n_rows >= n_files * MIN_ROWS_PER_FILE

    def distribute(self, rows: DataFrame, arranged: bool = False) -> DataFrame:
        """Add the partition column and shuffle to avoid small files and split large partitions."""
        if self.period:
            rows = rows.withColumn(self.folder_column, self.period_of_row())
        if self.spec.sorted_by:
            return partition_by_range(rows, self.spec.sorted_by)
        return (
            rows.hint("rebalance", self.folder_column)
            if self.period and not arranged
            else rows
        )

    def _period_folders(self, periods: Collection[str] | None = None) -> list[str]:
        folders = self._layer.names(self.spec.name)
        if not all(folder.startswith(f"{self.folder_column}=") for folder in folders):
            raise ValueError(f"{self.spec.name} is not stored by {self.period}")
        return [
            folder
            for folder in folders
            if periods is None or _parse_partition_value(folder) in periods
        ]

    def _write(
        self,
        rows: DataFrame,
        plan_swap: Callable[[str], PathSwap],
        label: str | None,
        arranged: bool = False,
    ) -> int:
        """Stage and commit a write. The rename to ``_pending`` is the atomic commit point."""
        attempt_id = uuid.uuid4().hex
        label = label or attempt_id
        if self.recovered().applied(label):
            return 0
        attempt_dir = f"{self._changes}/_draft-{attempt_id}"
        name = self.spec.name
        n_rows = self._write_files(rows, self._layer / f"{attempt_dir}/new", arranged)
        old_paths, new_paths = plan_swap(f"{attempt_dir}/new")
        moves = [
            (f"{name}/{path}", f"{self._pending}/replaced/{path}") for path in old_paths
        ]
        moves += [
            (f"{self._pending}/new/{path}", f"{name}/{path}") for path in new_paths
        ]
        self._layer.write_text(
            f"{attempt_dir}/moves.json", json.dumps({"label": label, "moves": moves})
        )
        self._layer.move(attempt_dir, self._pending)
        self.recovered()
        return n_rows

    def _write_files(self, rows: DataFrame, path: str, arranged: bool) -> int:
        partition_columns = [self.folder_column] if self.period else []
        rows = self.spec.conform(rows)
        observation = Observation()
        rows = self.distribute(rows, arranged).observe(
            observation, count("*").alias("n")
        )
        if self.spec.sorted_by:
            rows = rows.sortWithinPartitions(*partition_columns, *self.spec.sorted_by)
        rows.write.parquet(path, partitionBy=partition_columns, compression=COMPRESSION)
        return observation.get["n"]

    def _await_renames(self) -> None:
        deadline = time.monotonic() + READER_PATIENCE_SECONDS
        while self._layer.exists(self._pending):
            if time.monotonic() >= deadline:
                raise WriteInProgress(
                    f"A write to {self.spec.name} is under way, or was stopped"
                )
            time.sleep(0.1)
