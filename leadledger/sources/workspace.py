"""Working directories on storage shared by all executors, configured through `spark.checkpoint.dir`.

Intermediate results are materialized there as tables. Unlike cached blocks, they survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from leadledger.sources.files import ensure_folder, resolve_hadoop_path
from leadledger.sources.tables import store_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="leadledger-", ignore_cleanup_errors=True)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_process_temp_dir().name


def create_work_dir(spark: SparkSession, label: str) -> str:
    """Create a unique working directory that is deleted when the application exits."""
    work_dir = ensure_folder(
        spark, f"{get_checkpoint_root(spark)}/leadledger/{label}-{uuid.uuid4().hex}"
    )
    file_system, path = resolve_hadoop_path(spark, work_dir)
    file_system.deleteOnExit(path)
    return work_dir


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a working directory and delete it after the `with` block, invalidating any DataFrames that read from it."""
    work_dir = create_work_dir(spark, label)
    try:
        yield work_dir
    finally:
        file_system, path = resolve_hadoop_path(spark, work_dir)
        file_system.delete(path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to avoid recomputation and truncate its lineage."""
    return store_table(df, create_work_dir(df.sparkSession, label), label)
