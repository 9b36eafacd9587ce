"""Run this package's Python code in Spark tasks without installing it on the executors."""

import io
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.filesystem import Folder
from spokehouse.session import new_work_folder

_ARCHIVE_NAME = "spokehouse-tasks.zip"
_contexts_with_package = WeakSet()
_ship_lock = Lock()


def _get_archive_dir(spark: SparkSession) -> str:
    """Return a new directory for the package archive.

    Local sessions use a system temp directory because they may outlive their work folders, and
    Spark fetches the archive repeatedly.
    """
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="spokehouse-")
    return new_work_folder(spark, "code")


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to all current and future executors, once per application."""
    with _ship_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        # If the package is running from an archive, it was already submitted with the application.
        if package_dir.is_dir():
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in package_dir.rglob("*.py"):
                    archive.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            folder = Folder(spark, _get_archive_dir(spark))
            folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
            spark.sparkContext.addPyFile(folder / _ARCHIVE_NAME)
        _contexts_with_package.add(spark.sparkContext)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema | StructType | str,
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(
        func, from_arrow_schema(schema) if isinstance(schema, pa.Schema) else schema
    )
