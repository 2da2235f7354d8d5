"""Session settings, shared scratch space, and small helpers for running Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 16
MAX_LISTING_TASKS = 48
FILE_OPEN_COST_BYTES = 512 * 1024
SMALL_SPLIT_BYTES = 24 * 1024 * 1024
CACHED_FILE_OPEN_COST_BYTES = 128 * 1024

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"

# These settings affect performance only, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimise skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prevent checkpoints from accumulating in long-running jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default timestamp encoding (INT96) has no statistics, which prevents file skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing one period's site partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # One refresh generates more classes than the default codegen cache holds, forcing recompilation every time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "scalehouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Cap partition discovery parallelism unless already configured. By default, Spark runs one task per directory."""
    if spark.conf.get(_LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(_LISTING_TASKS_SETTING, MAX_LISTING_TASKS)


def configure_file_open_cost(spark: SparkSession) -> None:
    """Lower the file open cost from the 4 MB default so each task reads more small files, unless already configured."""
    if spark.conf.get(_FILE_OPEN_COST_SETTING, None) is None:
        spark.conf.set(_FILE_OPEN_COST_SETTING, FILE_OPEN_COST_BYTES)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Use smaller input splits for scans planned within the context, unless the split size is already configured."""
    is_configured = spark.conf.get(_SPLIT_SIZE_SETTING, None) is not None
    return (
        nullcontext()
        if is_configured
        else setting(spark, _SPLIT_SIZE_SETTING, str(SMALL_SPLIT_BYTES))
    )


@contextmanager
def splits_for_caching(spark: SparkSession) -> Iterator[None]:
    """Use small splits and a lower file open cost for scans that will be cached.

    Files are opened only once, but task overhead recurs on every pass, so more small files are packed into each split.
    """
    is_default = spark.conf.get(_FILE_OPEN_COST_SETTING, None) in (
        None,
        str(FILE_OPEN_COST_BYTES),
    )
    with use_small_splits(spark):
        with (
            setting(spark, _FILE_OPEN_COST_SETTING, str(CACHED_FILE_OPEN_COST_BYTES))
            if is_default
            else nullcontext()
        ):
            yield


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it is then given a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scalehouse-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/scalehouse-{uuid.uuid4().hex}"


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    # toDF assigns new attribute ids, so the result can be joined back to its source without ambiguity.
    return rows.toDF(*rows.columns).checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost cache blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Waits for all tasks to finish, then returns their results in input order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
