import uuid
from collections import defaultdict

import pytest

from spokehouse.schemas import STATIONS
from spokehouse.session import build_session
from spokehouse.sinks.table import ParquetTable
from spokehouse.sinks.warehouse import Warehouse
from tests.odd_snapshot import generate_edge_case_tables, write_snapshot
from tests.support import frame


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local SparkSession set far from UTC to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark SQL settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), period="month")


@pytest.fixture
def mounted_store(spark, tmp_path):
    """Yield a ViewFs directory URI that resolves only through the session's Hadoop config."""
    mount_table = uuid.uuid4().hex
    backing_dir = tmp_path / "backing"
    (backing_dir / "folder").mkdir(parents=True)
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./mount"
    spark.conf.set(link_key, backing_dir.as_uri())
    yield f"viewfs://{mount_table}/mount/folder"
    spark.conf.unset(link_key)


@pytest.fixture
def opened(monkeypatch):
    """Record the input files of every ParquetTable read, keyed by table name."""
    files_by_table = defaultdict(set)
    original_read = ParquetTable.read

    def spy_read(table, periods=None):
        df = original_read(table, periods)
        files_by_table[table.spec.name].update(df.inputFiles())
        return df

    monkeypatch.setattr(ParquetTable, "read", spy_read)
    return files_by_table


@pytest.fixture
def stations(spark):
    rows = [(1, "Main", "active"), (2, "Park", "active"), (3, "Old", "closed")]
    return frame(spark, STATIONS, rows)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})
