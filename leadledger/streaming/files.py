"""Streaming ingestion of export files into the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamReader

from leadledger.concurrency import run_in_parallel
from leadledger.ingest.lines import (
    BAD_HEADER,
    QUARANTINE_TABLE,
    REJECTED_LINES_SCHEMA,
    is_data_line,
    parse_and_quarantine,
)
from leadledger.operators.joins import broadcast_if_small, union_by_name
from leadledger.sources.batches import BatchLog
from leadledger.sources.export_files import number_lines, scan_files
from leadledger.sources.files import ensure_folder
from leadledger.sources.formats import FORMATS, expected_header
from leadledger.sources.schemas import EVENT_FEEDS, SCHEMAS, TEXT
from leadledger.sources.tables import Sources, store_table
from leadledger.sources.workspace import scratch_folder
from leadledger.streaming.job import UNLIMITED_FILE_AGE_OPTIONS, StreamJob

# Size of the `seq` range reserved for each batch, so that `seq` preserves arrival order across batches.
SEQ_PER_BATCH = 2**40


class FeedIngest(StreamJob):
    """Ingests files from the five event feeds into their raw tables exactly once, quarantining invalid lines.

    A file must be complete when it appears: write it under a name that starts with `_` or `.`, then rename it.
    Fields are parsed by position, so all lines of a file with an unexpected header are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        prefixes: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, landing_dir, output_dir)
        self.prefixes = prefixes
        schemas = {
            feed: FORMATS[feed].raw_schema.add("file_name", TEXT)
            for feed in EVENT_FEEDS
        }
        schemas[QUARANTINE_TABLE] = REJECTED_LINES_SCHEMA
        self.tables = {
            name: BatchLog(spark, output_dir, name, schema)
            for name, schema in schemas.items()
        }

    def stream(self) -> DataFrame:
        return scan_files(
            self.reader(), ensure_folder(self.spark, self.landing_dir), self.prefixes
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark, "lines") as scratch_dir:
            lines_df = number_lines(
                self.spark, batch_df.filter(col("feed").isin(*EVENT_FEEDS)), scratch_dir
            )
            lines_df, join_keys = lines_df.withColumn(
                "seq", col("seq") + batch_id * SEQ_PER_BATCH
            ), ["feed", "file_name"]
            invalid_files_df = lines_df.filter(
                (col("line_no") == 1) & (col("line") != expected_header())
            ).select(*join_keys)
            invalid_files_df = broadcast_if_small(
                store_table(invalid_files_df, scratch_dir, "odd_files")
            )

            outputs = parse_and_quarantine(
                lines_df.join(invalid_files_df, join_keys, "left_anti"),
                EVENT_FEEDS,
                scratch_dir,
                "file_name",
            )
            rejected_df = lines_df.join(
                invalid_files_df, join_keys, "left_semi"
            ).filter(is_data_line())
            outputs[QUARANTINE_TABLE] = union_by_name(
                [
                    outputs[QUARANTINE_TABLE],
                    rejected_df.withColumn("reason", lit(BAD_HEADER)),
                ]
            )
            run_in_parallel(
                self.spark,
                outputs,
                lambda name: self.tables[name].append(batch_id, outputs[name]),
            )

    def sources(self, email_rates: DataFrame, sms_rates: DataFrame) -> Sources:
        """Build the mart's sources from the data ingested so far and the given rate cards."""
        feeds = {
            feed: self.tables[feed].read().select(*SCHEMAS[feed].names)
            for feed in EVENT_FEEDS
        }
        return Sources(**feeds, email_rates=email_rates, sms_rates=sms_rates)

    def result(self) -> DataFrame:
        """Return the loaded and rejected row counts per feed and file."""
        loaded_dfs = (
            self.tables[feed].read().select(lit(feed).alias("feed"), "file_name")
            for feed in EVENT_FEEDS
        )
        return (
            union_by_name([*loaded_dfs, self.tables[QUARANTINE_TABLE].read()])
            .groupBy("feed", "file_name")
            .agg(
                count_if(col("reason").isNull()).alias("loaded_rows"),
                count("reason").alias("rejected_rows"),
            )
        )


class MultipartFeedIngest(FeedIngest):
    """Ingests multipart exports. Only the first part file has a header, so all parts must be read in one batch."""

    def reader(self) -> DataStreamReader:
        return self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
