"""Spark session setup and helpers for scratch storage, caching and concurrent jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job runs many queries that share generated code. By default, Spark caches only 100 classes
    # and recompiles them under a separate class loader for each streaming query.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

# Thresholds for ``repartition_small_input``: the minimum partition size, and the input size per
# core at which repartitioning is skipped.
MIN_BYTES_PER_TASK = 128 * 1024
SUFFICIENT_BYTES_PER_CORE = 64 * 1024 * 1024


def build_session(
    app_name: str = "tripline",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session with the configuration that the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with tasks in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return checkpoint_dir.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back.

    This truncates the lineage and survives executor loss. It also gives the optimizer accurate size
    statistics, so a small result can be broadcast in a join instead of shuffling the other side.
    """
    path = new_scratch_path(frame.sparkSession, "step")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_input(frame: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Spark splits files by size, so highly compressed text may be read as a single partition. Inputs
    that are large enough to use all cores are never shuffled.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(frame)
    num_partitions = min(size_bytes // MIN_BYTES_PER_TASK, num_cores)
    return (
        frame.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * SUFFICIENT_BYTES_PER_CORE
        else frame
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all actions to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_with_shared_cache(
    frame: DataFrame, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Like ``run_concurrently``, but cache an expensive DataFrame that all actions read.

    The first action runs alone to warm the cache; otherwise each would compute the DataFrame.
    """
    pending_actions = list(actions)
    with cached(frame):
        return [action() for action in pending_actions[:1]] + run_concurrently(
            frame.sparkSession, pending_actions[1:]
        )
