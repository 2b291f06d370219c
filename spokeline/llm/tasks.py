"""Helpers for running this package's array code in Spark's Python workers."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from spokeline.llm.arrays import lengths_to_offsets
from spokeline.session import get_shared_folder
from spokeline.sources.filesystem import resolve

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it was already submitted as an archive."""
    if spark.sparkContext in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    file_system, target = resolve(
        spark, f"{get_shared_folder(spark)}/spokeline-{uuid.uuid4().hex}.zip"
    )
    stream = file_system.create(target)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(target).toString())
    _contexts_with_library.add(spark.sparkContext)


def chunk_batches(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Split batches into chunks with at most `max_bytes` of text. A longer text gets its own chunk."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_in_chunks(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str, max_bytes: int
) -> DataFrame:
    """Apply `func` to each partition, passing rows in chunks so that memory use doesn't grow with partition size."""
    ship_library(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(chunk_batches(batches, max_bytes)), schema
    )
