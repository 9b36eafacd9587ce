"""Storage layout of the warehouse tables."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from spokehouse.filesystem import Folder
from spokehouse.schemas import AUDIT_COLUMNS, TableSpec
from spokehouse.session import new_work_folder
from spokehouse.sinks.table import CHANGES_FOLDER, ParquetTable


@dataclass(frozen=True)
class Warehouse:
    """A root directory with ``tables``, ``staging`` and ``rejected`` layers.

    ``period`` is the date partition granularity, and so the smallest unit a merge rewrites.
    With ``"day"``, tables are partitioned by their own ``date`` column. Use ``"month"`` when a
    day's data does not fill a file and the tables do not need to be registered in a catalog.
    """

    spark: SparkSession
    root: str
    period: str = "day"

    @classmethod
    def scratch(cls, spark: SparkSession, period: str = "month") -> "Warehouse":
        """Return a new, empty warehouse under the checkpoint root."""
        return cls(spark, new_work_folder(spark, "warehouse"), period)

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/tables", spec, self.period)

    def staging(self, spec: TableSpec) -> ParquetTable:
        """Return the table of rows staged by the latest load."""
        return self._side_table("staging", spec)

    def rejected(self, spec: TableSpec) -> ParquetTable:
        """Return the table of rows rejected by the latest load."""
        return self._side_table("rejected", spec)

    def replaced_folders(self, before: datetime) -> Iterator[str]:
        """Yield directories archived before the given time, which no table uses any more.

        Their parent directories must be kept, because they are used to detect replayed writes.
        """
        for layer in ("tables", "staging", "rejected"):
            changes_dir = Folder(self.spark, f"{self.root}/{layer}/{CHANGES_FOLDER}")
            for table in changes_dir.names():
                for label, mtime_ms in sorted(changes_dir.modified(table).items()):
                    path = f"{table}/{label}/replaced"
                    if mtime_ms < before.timestamp() * 1000 and changes_dir.exists(
                        path
                    ):
                        yield changes_dir / path

    def _side_table(self, layer: str, spec: TableSpec) -> ParquetTable:
        undated_spec = spec.minus(*AUDIT_COLUMNS).undated()
        return ParquetTable(self.spark, f"{self.root}/{layer}", undated_spec)
