"""Read and write named Parquet tables, each stored as a file or directory at `<folder>/<name>.parquet`."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadledger.concurrency import run_in_parallel
from leadledger.functions.times import in_period
from leadledger.sources.files import resolve_hadoop_path
from leadledger.sources.schemas import EVENT_FEEDS, RATE_CARDS, SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, or any other table with its stored schema."""
    if name not in SCHEMAS:
        return spark.read.parquet(table_path(folder, name))
    return (
        spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name)).drop("day")
    )


def read_period(
    spark: SparkSession, folder: str, feed: str, start: date, end: date
) -> DataFrame:
    """Read a feed's rows in the range [start, end), pruning partitions if it is partitioned by day."""
    df = spark.read.schema(SCHEMAS[feed]).parquet(table_path(folder, feed))
    if "day" in df.columns:
        df = df.filter(in_period(col("day"), start, end)).drop("day")
    return df.filter(in_period(col(EVENT_FEEDS[feed].time), start, end))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def store_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Create or overwrite a table, and return a DataFrame backed by the written files.

    If the table exists, the rows are written to a staging path first, so a failed computation leaves it intact.
    """
    path = table_path(folder, name)
    reader = rows.sparkSession.read.schema(rows.schema)
    staging_path = table_path(folder, f"{name}.draft-{uuid.uuid4().hex}")
    file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
    if not file_system.exists(hadoop_path):
        rows.write.parquet(path)
        return reader.parquet(path)
    try:
        rows.write.parquet(staging_path)
        reader.parquet(staging_path).write.mode("overwrite").parquet(path)
    finally:
        file_system.delete(
            resolve_hadoop_path(rows.sparkSession, staging_path)[1], True
        )
    return reader.parquet(path)


def store_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write multiple tables in parallel with `store_table`."""
    return run_in_parallel(
        spark, tables, lambda name: store_table(tables[name], folder, name)
    )


@dataclass(frozen=True)
class Sources:
    """The mart's seven typed source tables. If `fx_rates` is set, SMS costs are converted at daily exchange rates."""

    touches: DataFrame
    messages: DataFrame
    conversions: DataFrame
    payouts: DataFrame
    ad_events: DataFrame
    email_rates: DataFrame
    sms_rates: DataFrame
    fx_rates: DataFrame | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        period: tuple[date, date] | None = None,
        daily_fx: bool = False,
    ) -> Sources:
        """Read the source tables from `folder`. If `period` is given, filter each event feed with `read_period`."""
        feeds = {
            feed: (
                read_period(spark, folder, feed, *period)
                if period
                else read_table(spark, folder, feed)
            )
            for feed in EVENT_FEEDS
        }
        rate_cards = {name: read_table(spark, folder, name) for name in RATE_CARDS}
        return cls(
            **feeds,
            **rate_cards,
            fx_rates=read_table(spark, folder, "fx_rates") if daily_fx else None,
        )
