"""Hot key detection, and skew-aware aggregations and joins.

Most keys have only a few rows and are best handled by a single shuffle. A few hot keys, such as the CRM's guest
account, make up a large share of a table. Operators detect these first and distribute only their rows across many
tasks. Which keys are treated as hot affects the query plan, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from leadledger.operators.joins import fits_broadcast, null_safe_join

Transform = Callable[[DataFrame], DataFrame]

HOT_KEY_ROWS_SETTING = "spark.leadledger.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# A key with less than this share of an average task's rows cannot overload a task, regardless of table size. This
# bounds the number of hot keys in proportion to the number of shuffle partitions.
MAX_TASK_SHARE = 0.05
# Expected number of sampled rows for a key whose row count equals the threshold.
SAMPLED_ROWS_AT_THRESHOLD = 100
NUM_SALTS = 1024


@dataclass(frozen=True)
class HotKeys:
    """Key values with too many rows for one task. May include null."""

    values: tuple = ()

    def __bool__(self) -> bool:
        return bool(self.values)

    def contain(self, key: str) -> Column:
        """Return a predicate that checks whether a row's key is hot. Never evaluates to null."""
        is_listed = col(key).isin([value for value in self.values if value is not None])
        return (
            (col(key).isNull() | is_listed)
            if None in self.values
            else (col(key).isNotNull() & is_listed)
        )


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Estimate from a sample which keys reach both the `spark.leadledger.busyKeyRows` and `MAX_TASK_SHARE` thresholds.

    Triggers one job that scans the key column. If `df` is expensive to compute, pass its source table instead.
    """
    conf = df.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    sampled_threshold = min(threshold, SAMPLED_ROWS_AT_THRESHOLD)
    sample_df = df.select(key).sample(fraction=sampled_threshold / threshold, seed=0)
    key_counts = sample_df.groupBy(key).agg(count("*").alias("_rows"))
    rows_per_task = key_counts.agg(F.sum("_rows")).scalar() / int(
        conf.get("spark.sql.shuffle.partitions")
    )
    hot_key_counts = key_counts.filter(
        col("_rows") >= greatest(lit(sampled_threshold), MAX_TASK_SHARE * rows_per_task)
    )
    return HotKeys(tuple(row[key] for row in hot_key_counts.collect()))


def transform_per_key(
    df: DataFrame,
    key: str,
    transform: Transform,
    hot_transform: Transform | None = None,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Apply a per-key transformation, processing hot keys separately from regular keys.

    Rows with regular keys are repartitioned by key once, so windows and aggregations in `transform` that include the
    key need no further shuffle. Rows with hot keys are passed without repartitioning to `hot_transform` (default:
    `transform`), which must aggregate them at a finer grain than the key. Hot keys are detected from `df` unless
    given in `busy`.
    """
    if busy is None:
        busy = find_hot_keys(df, key)
    if not busy:
        return transform(df.repartition(key))
    is_hot = busy.contain(key)
    return transform(df.filter(~is_hot).repartition(key)).unionByName(
        (hot_transform or transform)(df.filter(is_hot))
    )


def with_busy_key_totals(
    busy_rows: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Like `with_key_totals`, for hot keys only. Broadcasts one row per key to avoid shuffling the input rows."""
    totals = busy_rows.groupBy(key).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return null_safe_join(busy_rows, broadcast(totals), [key])


def with_key_totals(
    df: DataFrame, key: str, busy: HotKeys | None = None, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to every row, as a skew-safe equivalent of a window partitioned by `key`."""
    window_cols = {
        name: aggregate.over(Window.partitionBy(key))
        for name, aggregate in aggregates.items()
    }
    hot_transform = partial(with_busy_key_totals, key=key, **aggregates)
    return transform_per_key(
        df, key, lambda subset: subset.withColumns(window_cols), hot_transform, busy
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[Column | str],
    busy: HotKeys | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key, salting hot keys to distribute them across tasks.

    Args:
        on: Join keys. Only the first is treated as potentially skewed.
        how: `inner`, `left`, `left_semi` or `left_anti`.
        spread_by: Columns of `fact_df` that vary within a key. Their hash gives a deterministic salt, so a retried
            task sends every row to the same partition.
        busy: Hot values of the first join key; detected from `fact_df` if omitted.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join would repeat the unmatched lookup rows of a {how} join"
        )
    join_keys = [on] if isinstance(on, str) else list(on)
    if busy is None:
        busy = find_hot_keys(fact_df, join_keys[0])
    if not busy:
        return fact_df.join(lookup_df, join_keys, how)

    num_salts = when(busy.contain(join_keys[0]), NUM_SALTS).otherwise(1)
    salted_df = fact_df.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[Column | str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join to a stored lookup table if its row count is small enough, otherwise use `salted_join`.

    `keys_like` is a table with the same keys as `fact_df` that is cheaper to scan for hot keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), join_keys, how)
    hot_keys = find_hot_keys(fact_df if keys_like is None else keys_like, join_keys[0])
    return salted_join(
        fact_df, lookup_df, join_keys, how, spread_by=spread_by, busy=hot_keys
    )
