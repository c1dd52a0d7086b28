"""Helpers for running the library's NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.sources.files import write_small_file
from leadledger.sources.workspace import create_work_dir

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per application, so that it need not be installed there.

    Skipped if the package was imported from an archive, since `--py-files` has already distributed it.
    """
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
        path = f"{create_work_dir(spark, 'source')}/{_PACKAGE_DIR.name}.zip"
        write_small_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)


def release_freed_memory() -> None:
    """Return unused Arrow memory to the OS.

    Arrow's pool retains freed memory and Spark reuses workers, so later tasks would inherit a task's peak usage.
    """
    pa.default_memory_pool().release_unused()


def map_arrow(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping the package first and releasing unused Arrow memory afterwards."""
    ship_package(df.sparkSession)

    def process_batches(batches: Batches) -> Batches:
        yield from func(batches)
        release_freed_memory()

    return df.mapInArrow(process_batches, schema)


def arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a vectorised UDF that calls `func` on each batch with one Arrow array per argument."""
    ship_package(spark)

    def process_arrays(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        release_freed_memory()
        return result

    return F.arrow_udf(process_arrays, return_type)
