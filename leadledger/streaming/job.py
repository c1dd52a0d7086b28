"""Base classes for streaming jobs that read a landing directory and write tables and checkpoints to an output directory."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.batches import UpsertTable
from leadledger.sources.files import ensure_folder
from leadledger.sources.schemas import SCHEMAS
from leadledger.sources.tables import table_path

BATCH_BYTES_SETTING = "spark.leadledger.streamBatchBytes"
DEFAULT_BATCH_BYTES = 64 << 30
# By default Spark ignores files modified more than a week before the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class StreamJob(ABC):
    """A streaming job that merges each micro-batch into its output tables.

    On restart, Spark replays the unfinished batch to `store` with the same batch ID. The tables in
    `leadledger.sources.batches` commit each ID only once, so no rows are lost or duplicated.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self.spark = spark
        self.landing_dir = landing_dir
        self.output_dir = output_dir
        self.rules = rules

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def reader(self) -> DataStreamReader:
        """Return a reader that limits each micro-batch to about `spark.leadledger.streamBatchBytes` of input."""
        batch_bytes = self.spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        return self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, **UNLIMITED_FILE_AGE_OPTIONS
        )

    def landed(self, feed: str) -> DataFrame:
        """Stream the Parquet files in `<landing_dir>/<feed>.parquet` using the feed's schema."""
        feed_dir = ensure_folder(self.spark, table_path(self.landing_dir, feed))
        return self.reader().schema(SCHEMAS[feed]).parquet(feed_dir)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as `"1 minute"`. If omitted, process available files and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir.rstrip('/')}/_checkpoint")
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all files that have landed since the last run, blocking until the results are written."""
        self.start().awaitTermination()


class StatefulJob(StreamJob):
    """A streaming job that uses Spark's state store and maintains a single output table."""

    @property
    @abstractmethod
    def table(self) -> UpsertTable:
        """The job's output table."""

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.numbers():
            # The table already has this batch, but Spark only commits state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
