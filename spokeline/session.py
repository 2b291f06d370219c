"""Spark session setup and shared scratch storage for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokeline.sources.filesystem import resolve

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE optimize skewed joins even at the cost of an extra shuffle, and coalesce partitions of cached plans.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Micro-batches and iterations reuse plans whose generated classes exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_paths_in_scope: ContextVar[list[str]] = ContextVar("paths_in_scope")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("spokeline").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark):
        # In local mode, listing many files on the driver is faster than launching a Spark job.
        spark.conf.set(
            "spark.sql.sources.parallelPartitionDiscovery.threshold", "10000"
        )
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temporary directory."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that the whole cluster can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spokeline-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder and register it with the active `scratch_scope`, if any."""
    path = f"{get_shared_folder(spark)}/spokeline/{prefix}-{uuid.uuid4().hex}"
    _paths_in_scope.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch paths allocated inside the block and delete them on exit."""
    paths: list[str] = []
    token = _paths_in_scope.set(paths)
    try:
        yield
    finally:
        _paths_in_scope.reset(token)
        for path in paths:
            file_system, hadoop_path = resolve(spark, path)
            file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to the shared folder and read them back.

    This truncates lineage, protects against executor loss and gives the optimizer accurate size statistics.
    """
    path = scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also collect `metrics` and a row count (key "rows") in the same pass."""
    observation = Observation()
    metric_columns = (
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    )
    return (
        materialize(rows.observe(observation, *metric_columns), prefix),
        observation.get,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
