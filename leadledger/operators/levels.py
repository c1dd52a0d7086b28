"""Grouping sets that label each row with the name of its aggregation level."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, grouping_id, when


def aggregate_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate at several levels in one pass. Adds `level`; key columns that a level does not use are null."""
    keys = list(
        dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    )

    def compute_grouping_id(level_keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
        )

    level = coalesce(
        *(
            when(grouping_id() == compute_grouping_id(level_keys), name)
            for name, level_keys in levels.items()
        )
    )
    totals = df.groupingSets(
        [list(level_keys) for level_keys in levels.values()], *keys
    ).agg(*aggregates, level.alias("level"))
    return totals.select("level", *totals.columns[:-1])
