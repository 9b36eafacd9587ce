"""Test checkpoint directory handling and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from spokehouse.session import (
    checkpoint,
    run_concurrently,
    get_checkpoint_root,
    temporary_checkpoints,
)


class FakeSparkContext:
    def __init__(self, master: str):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, directory):
        self.folder = directory


def make_session_without_checkpoint_dir(master: str):
    return SimpleNamespace(conf={}, sparkContext=FakeSparkContext(master))


def test_checkpoint_writes_to_configured_directory(spark):
    assert get_checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir")
    files = checkpoint(spark.range(3)).inputFiles()
    assert files and all(
        file.startswith(f"file://{get_checkpoint_root(spark)}/") for file in files
    )


def test_checkpoint_root_falls_back_to_temp_directory_only_in_local_mode():
    local_session = make_session_without_checkpoint_dir("local[2]")
    assert get_checkpoint_root(local_session) == get_checkpoint_root(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_session_without_checkpoint_dir("yarn"))


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: counts.append(spark.range(6 // n).count()), [0, 2, 3]
        )
    assert sorted(counts) == [2, 3]


def test_temporary_checkpoints_deletes_only_checkpoints_created_in_scope(spark):
    def write_checkpoint(df) -> Path:
        return Path(checkpoint(df).inputFiles()[0].removeprefix("file:"))

    outer = write_checkpoint(spark.range(1))
    with temporary_checkpoints(spark):
        (inner,) = run_concurrently(spark, write_checkpoint, [spark.range(1)])
        assert inner.exists()
    assert (
        outer.exists()
        and write_checkpoint(spark.range(1)).exists()
        and not inner.exists()
    )
