"""Skew-safe running min, max and sum over each key's time-ordered rows.

A window sorts all rows of a key in one task. That is the cheapest plan for a regular key but does not scale to a
hot key, so a hot key's rows are split into time slices. Each slice is scanned independently; a second scan over one
summary row per slice adds the contribution of the other slices. Both plans produce the same values.

The latest row so far is the running max of a struct whose first field is the timestamp, and the next row is the
min over the following rows, so these three aggregates also cover as-of joins, `lag` and `lead`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    unix_date,
    when,
)

from leadledger.functions.times import to_day
from leadledger.operators.joins import null_safe_join
from leadledger.operators.skew import HotKeys, transform_per_key, with_busy_key_totals

# Values that differ only in this many low bits share a slice, which limits it to 65,536 distinct values.
BLOCK_BITS = 16
_DAY_OF_NULL_TIME = -(2**31)


class WindowFrame(Enum):
    """The window frame of a running aggregate within a key. Null timestamps sort first.

    `THROUGH` covers the preceding rows, the current row and its ties. `BEFORE` and `AFTER` exclude the current row
    and require an ordering without ties within each key.
    """

    THROUGH = auto()
    BEFORE = auto()
    AFTER = auto()
    WHOLE = auto()

    def between_slices(self) -> WindowFrame:
        """Return the frame to apply to slice summaries, given that the current slice is scanned separately."""
        return WindowFrame.BEFORE if self is WindowFrame.THROUGH else self


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the window frame `span`. Nulls are ignored; `merge` combines two partial results."""

    value: Column
    span: WindowFrame
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def only(self, condition: Column) -> RunningAggregate:
        """Return a copy that aggregates only the rows matching `condition`."""
        return replace(self, value=when(condition, self.value))

    def total(self) -> Column:
        return self.aggregate(self.value)

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        # Spark recomputes an unbounded following frame for every row, so reverse the sort order instead.
        direction = desc if self.span is WindowFrame.AFTER else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        if self.span is WindowFrame.WHOLE:
            window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        elif self.span in (WindowFrame.BEFORE, WindowFrame.AFTER):
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        else:
            window = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return self.total().over(window)


def running_max(
    value: Column, span: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(value, span, F.max, greatest)


def running_min(
    value: Column, span: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(value, span, F.min, least)


def running_sum(
    value: Column, span: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(
        value, span, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def _scan_levels(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates per window partition, then recursively merge in those of the slice summaries.

    `partition_by` lists the key followed by the slice columns, from coarse to fine.
    """
    windowed_df = df.withColumns(
        {name: agg.over(partition_by, order_by) for name, agg in aggregates.items()}
    )
    if len(partition_by) == 1:
        return windowed_df

    carry_names = {name: f"_outside{len(partition_by)}_{name}" for name in aggregates}
    summary_df = df.groupBy(*partition_by).agg(
        *(aggregates[name].total().alias(carry_names[name]) for name in aggregates)
    )
    carry_aggs = {
        carry_names[name]: replace(
            agg, value=col(carry_names[name]), span=agg.span.between_slices()
        )
        for name, agg in aggregates.items()
    }
    # A `WHOLE` aggregate is complete without the slice-level value. Coalescing with it anyway makes both sides of
    # the join require the same columns, so Spark computes their shared input only once.
    merged_cols = {
        name: (coalesce if agg.span is WindowFrame.WHOLE else agg.merge)(
            col(carry_names[name]), col(name)
        )
        for name, agg in aggregates.items()
    }
    carry_df = _scan_levels(
        summary_df, partition_by[:-1], partition_by[-1:], carry_aggs
    )
    return (
        windowed_df.join(carry_df, list(partition_by), "left")
        .withColumns(merged_cols)
        .select(*windowed_df.columns)
    )


def scan_in_slices(
    df: DataFrame,
    key: str,
    slices: Sequence[Column],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per key, limiting each window partition to one slice.

    Args:
        slices: Non-null expressions, from coarse to fine, that split a key's rows into contiguous ranges of `order_by`.
    """
    slice_cols = {
        f"_slice{level}": expression for level, expression in enumerate(slices)
    }
    return _scan_levels(
        df.withColumns(slice_cols), [key, *slice_cols], order_by, aggregates
    ).drop(*slice_cols)


@dataclass(frozen=True)
class Timeline:
    """The row ordering within each key: by `time`, then by `tiebreak`, an optional unique integer column."""

    key: str
    time: str
    tiebreak: str | None = None

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add the running aggregates to every row, sorting each key in one task."""
        order_by = [self.time, self.tiebreak] if self.tiebreak else [self.time]
        return _scan_levels(df, [self.key], order_by, aggregates)

    def scan_instants(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Return one row of running aggregates per key and timestamp. Safe for hot keys; ignores `tiebreak`.

        Rows are pre-aggregated per timestamp before the shuffle, and each day's timestamps are sorted separately.
        """
        per_timestamp = df.groupBy(self.key, self.time).agg(
            *(aggregates[name].total().alias(name) for name in aggregates)
        )
        timestamp_aggs = {
            name: replace(agg, value=col(name)) for name, agg in aggregates.items()
        }
        return self.scan_by_day(per_timestamp, **timestamp_aggs)

    def scan_by_day(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add the running aggregates using daily slices. Assumes few rows per key and timestamp."""
        return scan_in_slices(df, self.key, [self._day()], [self.time], aggregates)

    def apply(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, Timeline], DataFrame],
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Run `transform(df, timeline)` via `skew.transform_per_key`, using a sliced timeline for hot keys."""
        sliced = _SlicedTimeline(self.key, self.time, self.tiebreak)
        return transform_per_key(
            df,
            self.key,
            lambda subset: transform(subset, self),
            lambda subset: transform(subset, sliced),
            hot_keys,
        )

    def _day(self) -> Column:
        return coalesce(unix_date(to_day(self.time)), lit(_DAY_OF_NULL_TIME))


class _SlicedTimeline(Timeline):
    """A timeline for hot keys. The size of each sort is bounded by time slices, not by the key's row count.

    Rows are sliced by day, then by timestamp. Any number of rows may share a timestamp, so they are pre-aggregated
    before the shuffle or, if their order matters, split further into blocks of `tiebreak` values.
    """

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        if all(agg.span is WindowFrame.WHOLE for agg in aggregates.values()):
            return with_busy_key_totals(
                df, self.key, **{name: agg.total() for name, agg in aggregates.items()}
            )
        if self.tiebreak:
            block = struct(
                self.time, shiftright(self.tiebreak, BLOCK_BITS).alias("block")
            )
            return scan_in_slices(
                df, self.key, [self._day(), block], [self.tiebreak], aggregates
            )
        return null_safe_join(
            df, self.scan_instants(df, **aggregates), [self.key, self.time], "left"
        )
