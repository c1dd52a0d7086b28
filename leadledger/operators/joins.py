"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

BROADCAST_ROWS_SETTING = "spark.leadledger.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` has at most `spark.leadledger.broadcastRows` rows. Triggers a count and assumes narrow rows."""
    return df.count() <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the threshold, or a sort-merge join hint otherwise."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def spine_join(
    spine: DataFrame, dfs: Iterable[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Left-join DataFrames with unique join keys to a spine. Keys not in the spine are dropped; nulls never match."""
    return reduce(lambda acc, df: acc.join(df, list(on), "left"), dfs, spine)
