"""File and directory helpers built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way outside Spark's readers."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist, and return its path."""
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return folder


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_marker(spark: SparkSession, path: str, note: str = "") -> None:
    """Write a marker file that records job progress."""
    write_small_file(spark, path, note.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a marker file's contents, or return an empty string if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def concat_files(
    spark: SparkSession, header: bytes, part_paths: Iterable[str], path: str
) -> None:
    """Concatenate `header` and the part files into `path`, replacing any existing file only once the copy completes."""
    hadoop = spark._jvm.org.apache.hadoop
    file_system, target_path = resolve_hadoop_path(spark, path)
    target_path = file_system.makeQualified(target_path)
    staging_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    rename_options = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    rename_options[0] = hadoop.fs.Options.Rename.OVERWRITE
    try:
        with closing(file_system.create(staging_path, False)) as output_stream:
            output_stream.write(header)
            for part_file_system, part_path in (
                resolve_hadoop_path(spark, part_path) for part_path in part_paths
            ):
                with closing(part_file_system.open(part_path)) as input_stream:
                    hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, _COPY_BUFFER_BYTES, False
                    )
        file_context = hadoop.fs.FileContext.getFileContext(
            file_system.getUri(), spark._jsc.hadoopConfiguration()
        )
        file_context.rename(staging_path, target_path, rename_options)
    finally:
        file_system.delete(staging_path, False)
