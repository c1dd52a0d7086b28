"""Tables partitioned by `day`, for partition pruning on date ranges and per-day overwrites."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from leadledger.functions.times import in_period
from leadledger.sources.tables import table_path

# Spark's partition name for null values.
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _repartition_for_write(df: DataFrame, sorted_by: Sequence[str]) -> DataFrame:
    """Repartition so that a small day is written as one file and a large day is split across tasks."""
    if not sorted_by:
        return df.hint("rebalance", "day")
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(
        num_partitions, "day", *sorted_by
    ).sortWithinPartitions("day", *sorted_by)


def _write_partitioned(df: DataFrame, path: str, overwrite_mode: str) -> None:
    df.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    ).partitionBy("day").parquet(path)


def write_daily_table(
    df: DataFrame, folder: str, name: str, sorted_by: Sequence[str] = ()
) -> None:
    """Overwrite the entire table. Rows with a null `day` get their own partition.

    Sorting enables data skipping for filters on the `sorted_by` columns, at the cost of a sampling pass over `df`.
    """
    _write_partitioned(
        _repartition_for_write(df, sorted_by), table_path(folder, name), "static"
    )


def replace_days(
    df: DataFrame,
    folder: str,
    name: str,
    days: Collection[date | None],
    sorted_by: Sequence[str] = (),
) -> None:
    """Overwrite only the partitions in `days`. Every row of `df` must belong to one of them.

    A listed day with no rows is truncated. None refers to the null partition.
    """
    path = table_path(folder, name)
    empty_days = set(days) - {row.day for row in df.select("day").distinct().collect()}
    _write_partitioned(_repartition_for_write(df, sorted_by), path, "dynamic")
    for day in empty_days:
        df.drop("day").limit(0).write.mode("overwrite").parquet(
            f"{path}/day={day or _NULL_DAY_PARTITION}"
        )


def read_daily_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    period: tuple[date, date] | None = None,
) -> DataFrame:
    """Read a daily table, pruning partitions to the range [start, end) if `period` is given."""
    df = (
        spark.read.schema(schema)
        .parquet(table_path(folder, name))
        .select(*schema.names)
    )
    return df.filter(in_period(col("day"), *period)) if period else df
