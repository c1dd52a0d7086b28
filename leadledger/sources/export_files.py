"""Convert export files to and from a table of numbered lines.

Files are matched to feeds by name prefix, as in `touches export (3).csv`. An export too large for one writer may
instead be a directory `feed=<feed>/file_name=<name>` of consecutive part files. Within a feed, `seq` follows the
natural sort order of the file paths.

Files are read as text rather than CSV because a rejected line must be reported verbatim, with its line number.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from leadledger.operators.joins import broadcast_if_small
from leadledger.sources.formats import FORMATS, expected_header
from leadledger.sources.schemas import LINES_SCHEMA
from leadledger.sources.tables import store_table, table_path

_PART_FILE_PATTERN = r"\A(.*/feed=[^/]*/file_name=([^/]*))/[^/]*\z"
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _unescape(text: Column) -> Column:
    """Decode a percent-encoded path, preserving `+` rather than decoding it as a space."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _natural_sort_key(path_col: str) -> Column:
    """Build a natural sort key, so that `(9)` sorts before `(10)`."""
    padded = regexp_replace(_unescape(col(path_col)), "([0-9]+)", "0" * 20 + "$1")
    return regexp_replace(padded, "0*([0-9]{20,})", "$1")


def scan_files(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    prefixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the lines of all feed files under `folder`, tagging each with its feed, path and file block offset.

    Args:
        reader: `spark.read` or `spark.readStream`.
        prefixes: File name prefix overrides by feed. The default prefix is the feed name.
    """
    path = col("_metadata.file_path")
    file_name = _unescape(col("_metadata.file_name"))
    feed_prefixes = {feed: feed for feed in FORMATS} | dict(prefixes or {})
    feeds_by_prefix_length = sorted(
        feed_prefixes, key=lambda feed: -len(feed_prefixes[feed])
    )
    feed_expr = coalesce(
        *(when(path.contains(f"/feed={feed}/"), feed) for feed in FORMATS),
        *(
            when(file_name.startswith(feed_prefixes[feed]), feed)
            for feed in feeds_by_prefix_length
        ),
    )
    return (
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
        .select(
            feed_expr.alias("feed"),
            path.alias("path"),
            col("_metadata.file_block_start").alias("block"),
            regexp_replace("value", r"\r\z", "").alias("line"),
        )
        .filter(col("feed").isNotNull())
    )


def _block_offsets(scanned_df: DataFrame) -> DataFrame:
    """Compute the offsets that convert a line's `position` to its `line_no` and `seq`, with one row per block."""
    blocks_df = scanned_df.groupBy("feed", "path", "block").agg(
        F.min("position").alias("first"), count("*").alias("lines")
    )
    is_part_file = col("path").rlike(_PART_FILE_PATTERN)
    partition_value = _unescape(
        _unescape(regexp_extract("path", _PART_FILE_PATTERN, 2))
    )
    file_blocks_df = blocks_df.withColumns(
        {
            "file": when(
                is_part_file, regexp_extract("path", _PART_FILE_PATTERN, 1)
            ).otherwise(col("path")),
            "file_name": when(
                ~is_part_file, _unescape(substring_index("path", "/", -1))
            )
            .when(partition_value == _EMPTY_PARTITION_VALUE, "")
            .otherwise(partition_value),
        }
    )

    def compute_offset(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            _natural_sort_key("file"), "file", _natural_sort_key("path"), "block"
        )
        return F.sum("lines").over(window) - col("lines") - col("first") + 1

    return file_blocks_df.select(
        "path",
        "block",
        "file_name",
        compute_offset("feed", "file").alias("line_offset"),
        compute_offset("feed").alias("seq_offset"),
    )


def number_lines(
    spark: SparkSession, scanned_df: DataFrame, scratch_dir: str
) -> DataFrame:
    """Assign line and sequence numbers to the output of `scan_files`, conforming it to `schemas.LINES_SCHEMA`.

    Large files are split across tasks, so a line's number is its position in its block plus the line count of all
    preceding blocks. Positions depend on the input splits, so they are materialized in `scratch_dir` first.
    """
    indexed_df = scanned_df.withColumn("position", monotonically_increasing_id())
    path = table_path(scratch_dir, "scanned")
    indexed_df.write.partitionBy("feed").parquet(path)
    staged_df = spark.read.schema(indexed_df.schema).parquet(path)
    offsets_df = store_table(_block_offsets(staged_df), scratch_dir, "offsets")
    numbering_exprs = {
        "seq": col("position") + col("seq_offset"),
        "line_no": col("position") + col("line_offset"),
    }
    return (
        staged_df.join(broadcast_if_small(offsets_df), ["path", "block"])
        .withColumns(numbering_exprs)
        .select(*LINES_SCHEMA.names)
    )


def read_export_files(
    spark: SparkSession,
    folder: str,
    scratch_dir: str,
    prefixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all export files under `folder` as numbered lines. The result is valid only while `scratch_dir` exists."""
    return number_lines(spark, scan_files(spark.read, folder, prefixes), scratch_dir)


def restore_export_files(lines_df: DataFrame, folder: str) -> None:
    """Write archived lines back to export files in `seq` order. Large exports are split into part files."""
    known_feeds_df = lines_df.filter(col("feed").isin(*FORMATS))
    headers_df = (
        known_feeds_df.select("feed", "file_name")
        .distinct()
        .withColumn("line", expected_header())
    )
    sorted_df = (
        known_feeds_df.filter(col("line_no") != 1)
        .unionByName(headers_df, allowMissingColumns=True)
        .orderBy("feed", "file_name", asc_nulls_first("seq"))
    )
    writer = (
        sorted_df.select("feed", "file_name", "line")
        .write.mode("append")
        .partitionBy("feed", "file_name")
    )
    writer.text(folder, lineSep="\r\n")
