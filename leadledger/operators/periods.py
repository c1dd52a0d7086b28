"""Range joins between dated events and half-open periods [`dt_from`, `dt_to`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from leadledger.functions.times import month_index
from leadledger.operators.joins import broadcast_if_small

# Dates outside this range are clamped to the first or last bucket, so open-ended periods span finitely many buckets.
_FIRST_BUCKET = 2000 * 12
_LAST_BUCKET = 2060 * 12


def _bucket(date_col: str) -> Column:
    """Return a date's month bucket. Null dates map to the last bucket."""
    return greatest(least(month_index(date_col), lit(_LAST_BUCKET)), lit(_FIRST_BUCKET))


def period_covers(date_col: str) -> Column:
    """Check whether the row's period contains `date_col`. A null `dt_to` is open-ended; a null `dt_from` never matches."""
    return (col("dt_from") <= col(date_col)) & (
        col("dt_to").isNull() | (col(date_col) < col("dt_to"))
    )


def range_join(
    events: DataFrame,
    periods: DataFrame,
    date_col: str,
    by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each event to every period that contains its `date_col` and matches on the `by` columns.

    Periods are exploded into month buckets, which makes this an equi-join even without `by`: an event is only
    compared with the periods in its own month. `how` is `inner` or `left`.
    """
    start, end = col("dt_from"), col("dt_to")
    period_keys = {key: f"_period_{key}" for key in by}
    bucketed_periods = (
        periods.filter(start.isNotNull() & (end.isNull() | (start < end)))
        .withColumn("_bucket", explode(sequence(_bucket("dt_from"), _bucket("dt_to"))))
        .withColumnsRenamed(period_keys)
    )
    condition = [
        *(col(key) == col(period_key) for key, period_key in period_keys.items()),
        _bucket(date_col) == col("_bucket"),
        period_covers(date_col),
    ]
    return events.join(broadcast_if_small(bucketed_periods), condition, how).drop(
        "_bucket", *period_keys.values()
    )


def effective_periods(card: DataFrame, by: Sequence[str]) -> DataFrame:
    """Truncate each period in `card` at the start of the next. For equal start dates, the highest `seq` takes effect."""
    next_start = lead("dt_from").over(Window.partitionBy(*by).orderBy("dt_from", "seq"))
    return card.filter(col("dt_from").isNotNull()).withColumn(
        "dt_to", least("dt_to", next_start)
    )


def effective_lookup(
    events: DataFrame, card: DataFrame, date_col: str, by: Sequence[str], into: str
) -> DataFrame:
    """Return each event once, with the `card` row effective on its `date_col` as the struct column `into`.

    The effective row is the one that started most recently. If it has expired, the result is null, even if an older
    period would still cover the date.
    """
    fields = [name for name in card.columns if name not in (*by, "dt_from", "dt_to")]
    periods = effective_periods(card, by).select(
        *by, "dt_from", "dt_to", struct(*fields).alias(into)
    )
    return range_join(events, periods, date_col, by, "left").drop("dt_from", "dt_to")
