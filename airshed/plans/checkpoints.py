"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Up to this row count, scheduling shuffle stages takes longer than processing everything in a single task.
SINGLE_TASK_MAX_ROWS = 2_000

# Spark local property holding the output directory for `written`. Inherited by `run_concurrently` threads.
_SCOPE_PROPERTY = "airshed.scratchScope"

CheckpointFn = Callable[[DataFrame], DataFrame]


def _get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`. The setting is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and urlparse(configured_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _get_local_dir(sc.master))
    return sc.getCheckpointDir()


def _get_local_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="airshed-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{_get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so it can be reused without recomputation."""
    _get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


class CheckpointResult(NamedTuple):
    rows: DataFrame
    count: int
    figures: list


def checkpoint_with_count(rows: DataFrame, *aggregates: str) -> CheckpointResult:
    """Checkpoint a DataFrame, collecting its row count and any extra aggregates in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(observation, *map(expr, ("count(*)", *aggregates)))
    )
    count, *metrics = observation.get.values()
    return CheckpointResult(
        checkpointed.coalesce(1) if count <= SINGLE_TASK_MAX_ROWS else checkpointed,
        count,
        metrics,
    )


def written(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame to a scratch Parquet table and read it back.

    Use this instead of `checkpoint` in loops. A checkpoint inherits the size estimate of the plan it replaces,
    and those estimates multiply with every join, whereas a table's estimate comes from its file sizes.
    """
    scope_dir = rows.sparkSession.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return _materialise_to_parquet(
        scope_dir or _get_shared_dir(rows.sparkSession), rows
    )


def _materialise_to_parquet(parent_dir: str, rows: DataFrame) -> DataFrame:
    path = f"{parent_dir}/step-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _temporary_dir(spark: SparkSession) -> Iterator[str]:
    temp_dir = new_scratch_path(spark, "work")
    try:
        yield temp_dir
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory that `written` also uses inside the block. It is deleted on exit."""
    sc = spark.sparkContext
    previous_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with _temporary_dir(spark) as temp_dir:
        sc.setLocalProperty(_SCOPE_PROPERTY, temp_dir)
        try:
            yield temp_dir
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, previous_scope)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function like `written` whose tables are deleted on exit.

    Results needed after the block must be materialised with `written` inside it. Because every step is
    materialised, Spark is configured to delete shuffle files immediately instead of waiting for garbage collection.
    """
    with _temporary_dir(spark) as temp_dir, _eager_shuffle_cleanup(spark):
        yield lambda rows: _materialise_to_parquet(temp_dir, rows)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup. Threads may exit in any order; the last restores the original setting."""
    # Store this state on the session: module globals are serialised with task code, and a lock cannot be pickled.
    lock, previous_values = vars(spark).setdefault(
        "_airshed_cleanup", (threading.Lock(), [])
    )
    with lock:
        previous_values.append(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with lock:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_values.pop())
