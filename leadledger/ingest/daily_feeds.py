"""Read and write the five event feeds, each partitioned by its event date."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructField, StructType

from leadledger.functions.numbers import sum_money
from leadledger.functions.times import to_day, on_days
from leadledger.sources.daily_tables import (
    read_daily_table,
    replace_days,
    write_daily_table,
)
from leadledger.sources.schemas import DAY, EVENT_FEEDS, SCHEMAS


def _with_day(rows: DataFrame, feed: str) -> DataFrame:
    return rows.withColumn("day", to_day(EVENT_FEEDS[feed].time))


def store_feed(rows: DataFrame, folder: str, feed: str) -> None:
    """Write all rows and columns of a feed, partitioned by day, overwriting the existing table."""
    write_daily_table(_with_day(rows, feed), folder, feed)


def overwrite_day_partitions(
    rows: DataFrame, folder: str, feed: str, days: Collection[date | None]
) -> None:
    """Overwrite the partitions for `days`, clearing any with no data in `rows`. None selects the null partition."""
    replace_days(
        _with_day(rows.filter(on_days(col(EVENT_FEEDS[feed].time), days)), feed),
        folder,
        feed,
        days,
    )


def read_feed(
    spark: SparkSession, folder: str, feed: str, period: tuple[date, date] | None = None
) -> DataFrame:
    """Read a stored feed with its `day` column, optionally filtered to `period` as in `read_daily_table`."""
    return read_daily_table(
        spark,
        folder,
        feed,
        StructType([*SCHEMAS[feed], StructField("day", DAY)]),
        period,
    )


def summarize_day_partitions(rows: DataFrame, feed: str) -> DataFrame:
    """Return the row count and total amount per day partition. The total is null for feeds without an amount column."""
    amount_column = EVENT_FEEDS[feed].amount
    return rows.groupBy(lit(feed).alias("feed"), "day").agg(
        count("*").alias("stored_rows"),
        (sum_money(amount_column) if amount_column else lit(None).cast("double")).alias(
            "amount"
        ),
    )
