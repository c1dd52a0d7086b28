"""Collapse a log of observations into validity periods (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from leadledger.operators.dedup import last_per_key
from leadledger.operators.timeline import (
    WindowFrame,
    Timeline,
    running_max,
    running_min,
    running_sum,
)


def collapse_unchanged_runs(
    observations: DataFrame,
    key: str,
    time_col: str,
    tiebreaker: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Return one row per run of a key's consecutive observations with equal `tracked` values (null-safe).

    Observations with the same key and time are deduplicated, keeping the highest `tiebreaker`. Each output row is the
    run's first observation, with `time_col` renamed to `valid_from`, plus an `observations` count and `valid_to`: the
    start of the next run, or null for the last. Rows with a null key or time are ignored.
    """

    def build_periods(df: DataFrame, timeline: Timeline) -> DataFrame:
        state = struct(*tracked)
        numbered = timeline.scan(
            last_per_key(df, [key, time_col], [tiebreaker]),
            _previous=running_max(
                struct(time_col, state.alias("state")), WindowFrame.BEFORE
            ),
            _number=running_sum(lit(1)),
            _count=running_sum(lit(1), WindowFrame.WHOLE),
        )
        run_starts = numbered.filter(~state.eqNullSafe(col("_previous.state")))
        periods = timeline.scan(
            run_starts,
            _next=running_min(struct(time_col, "_number"), WindowFrame.AFTER),
        )
        return periods.select(
            *df.columns,
            col("_next")[time_col].alias("valid_to"),
            (coalesce("_next._number", col("_count") + 1) - col("_number")).alias(
                "observations"
            ),
        )

    return (
        Timeline(key, time_col)
        .apply(observations.dropna(subset=[key, time_col]), build_periods)
        .withColumnRenamed(time_col, "valid_from")
    )
