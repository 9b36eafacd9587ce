"""Spark session setup, checkpointing to shared storage, and concurrent job submission."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_checkpoint_folder: ContextVar[str | None] = ContextVar(
    "checkpoint_folder", default=None
)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Feed responses are a few kilobytes each; the default cost packs only 32 files into a task.
    "spark.sql.files.openCostInBytes": "256k",
    # Keep some parallelism when a small shuffle is written to many table partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Streaming and iterative jobs repeat their plans, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_DEFAULTS = {
    # Listing a local directory on the driver is faster than launching a task to list it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # Sharing one class loader across sessions lets streams reuse previously generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a chmod process for every file it writes.
    LOCAL_DEFAULTS["spark.driver.defaultJavaOptions"] = (
        "-Djdk.lang.Process.launchMechanism=VFORK"
    )


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("spokehouse")
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_DEFAULTS)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which outlives any executor.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokehouse-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def _temporary_folder(spark: SparkSession) -> Iterator[str]:
    folder = new_work_folder(spark, "scratch")
    try:
        yield folder
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary checkpoint directory for a job with many large steps, deleted on exit.

    Inside the context, Spark cleans up each step's shuffle files as soon as the step is written,
    so the job only needs enough disk for its largest step.
    """
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(cleanup_key)
    spark.conf.set(cleanup_key, "true")
    try:
        with _temporary_folder(spark) as folder:
            yield folder
    finally:
        if previous_value != "true":
            spark.conf.set(cleanup_key, previous_value)


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete this context's checkpoints on exit. Use when all results are written to tables."""
    with _temporary_folder(spark) as folder:
        token = _checkpoint_folder.set(folder)
        try:
            yield
        finally:
            _checkpoint_folder.reset(token)


def checkpoint(rows: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage and read them back.

    Unlike ``DataFrame.checkpoint``, this allows column pruning and gives the planner accurate
    sizes. Propagated size estimates multiply with every join and eventually stall iterative jobs.
    """
    spark = rows.sparkSession
    scratch_dir = scratch_dir or _checkpoint_folder.get()
    path = (
        f"{scratch_dir}/{uuid.uuid4().hex}"
        if scratch_dir
        else new_work_folder(spark, "checkpoint")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_partitioned(
    rows: DataFrame, partition_column: str, compression: str
) -> DataFrame:
    """Checkpoint ``rows`` partitioned by a low-cardinality column to allow partition pruning."""
    spark = rows.sparkSession
    path = f"{_checkpoint_folder.get() or get_checkpoint_root(spark)}/checkpoint-{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_column, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_and_measure(
    rows: DataFrame, aggregate: Column, scratch_dir: str | None = None
) -> tuple[DataFrame, Any]:
    """Checkpoint ``rows`` and evaluate one aggregate over them in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, aggregate.alias("value")), scratch_dir
    )
    return checkpointed_df, observation.get["value"]


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool to submit independent Spark jobs concurrently.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
