"""Split a stored feed into batches, to backfill a table incrementally or reconstruct its state at earlier dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from leadledger.functions.numbers import or_zero
from leadledger.functions.predicates import is_false_or_null


def _split_at_boundaries(
    df: DataFrame, boundary_conditions: Sequence[Column]
) -> list[DataFrame]:
    """Assign each row to exactly one batch. Each condition is true for rows at or beyond its boundary."""
    bounds = [lit(True), *boundary_conditions, lit(False)]
    return [
        df.filter(lower & is_false_or_null(upper)) for lower, upper in pairwise(bounds)
    ]


def split_into_equal_ranges(
    df: DataFrame, order_column: str, num_batches: int
) -> list[DataFrame]:
    """Split all rows deterministically into `num_batches` equal-width ranges of an integer column."""
    min_value, max_value = df.agg(
        or_zero(F.min(order_column)), or_zero(F.max(order_column))
    ).first()
    boundaries = (
        min_value + (max_value - min_value + 1) * index // num_batches
        for index in range(1, num_batches)
    )
    return _split_at_boundaries(
        df, [col(order_column) >= boundary for boundary in boundaries]
    )


def split_by_arrival(
    df: DataFrame, time_column: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split rows by arrival time at n ascending cutoffs into n + 1 batches. Unknown arrival times go in the first.

    Feeds with `seq` arrive in that order, so arrival time is the running maximum of `time_column`. Finding the first
    `seq` to reach each cutoff gives the same split without a window. Other feeds are assumed to arrive on time.
    """
    boundary_conditions = [col(time_column) >= cutoff.isoformat() for cutoff in cutoffs]
    if "seq" in df.columns and boundary_conditions:
        first_seqs = df.agg(
            *(F.min(when(condition, col("seq"))) for condition in boundary_conditions)
        ).first()
        boundary_conditions = [col("seq") >= lit(first_seq) for first_seq in first_seqs]
    return _split_at_boundaries(df, boundary_conditions)
