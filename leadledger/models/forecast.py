"""Forecast daily sales revenue per country using a damped linear trend with multiplicative weekly seasonality.

Sales are first aggregated to one row per country and day, so later steps scale with the date range, not sales volume.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    dayofweek,
    explode,
    greatest,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from leadledger.functions.numbers import sum_money, or_zero, ratio
from leadledger.functions.predicates import is_valid_sale
from leadledger.functions.times import to_day
from leadledger.rules import DEFAULT_RULES, Rules

# All history is used, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 91
# Trend damping factor: each forecast day retains this fraction of the previous day's growth.
DAMPING = 0.98


def _build_calendar(
    daily_sales: DataFrame, start: date, horizon_days: int, rules: Rules
) -> DataFrame:
    """Build each market's date spine from first sale to forecast end, with `sold` and days `ahead` (1 on `start`)."""
    forecast_days = daily_sales.sparkSession.range(horizon_days).select(
        explode(lit(list(rules.markets))).alias("country"),
        date_add(lit(start), col("id").cast("int")).alias("day"),
    )
    next_day = lead("day").over(Window.partitionBy("country").orderBy("day"))
    date_range = sequence("day", coalesce(date_sub(next_day, 1), "day"))
    return (
        daily_sales.join(forecast_days, ["country", "day"], "full")
        .select("country", "sold", date_range.alias("days"))
        .select("country", "sold", posexplode("days").alias("gap", "day"))
        .withColumn("sold", or_zero(when(col("gap") == 0, col("sold"))))
        .withColumn("ahead", datediff("day", lit(start)) + 1)
    )


def _decay_weight(observed: Column) -> Column:
    return when(observed.isNotNull(), F.pow(2.0, col("ahead") / HALF_LIFE_DAYS))


def _weighted_mean(value: Column, observed: Column | None = None) -> Column:
    """Return the decay-weighted mean per country over days where `observed` (default: `value`) is not null."""
    weight = _decay_weight(value if observed is None else observed)
    country_window = Window.partitionBy("country")
    return ratio(
        F.sum(weight * value).over(country_window), F.sum(weight).over(country_window)
    )


def forecast_revenue(
    conversions: DataFrame,
    start: date,
    horizon_days: int = 28,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return actual and forecast revenue from valid sales per market and day for `horizon_days` days from `start`.

    The forecast uses only sales before `start`. Days without sales are zero-filled after a country's first sale.
    Weekly seasonality is pooled across countries because a small country's own estimate would be mostly noise.
    """
    daily_sales = (
        conversions.filter(is_valid_sale(rules) & col("country").isin(*rules.markets))
        .filter(col("created_at") < (start + timedelta(days=horizon_days)).isoformat())
        .groupBy("country", to_day("created_at").alias("day"))
        .agg(sum_money("revenue").alias("sold"))
    )
    ahead = col("ahead")
    observed = col("observed")
    adjusted = col("adjusted")
    weekday_window = Window.partitionBy(dayofweek("day"))
    seasonality = ratio(
        *(
            F.sum(_decay_weight(observed) * col(name)).over(weekday_window)
            for name in ("observed", "usual")
        )
    )
    centred_day = ahead - col("centre")
    slope = ratio(
        _weighted_mean(centred_day * (adjusted - col("level"))),
        _weighted_mean(centred_day**2, adjusted),
    )
    damped_days = DAMPING * (1 - F.pow(DAMPING, ahead)) / (1 - DAMPING)
    trend = col("level") + or_zero(slope) * (damped_days - col("centre"))
    return (
        _build_calendar(daily_sales, start, horizon_days, rules)
        .withColumn("observed", when(ahead <= 0, col("sold")))
        .withColumn("usual", _weighted_mean(observed))
        .withColumn("pattern", coalesce(seasonality, lit(1.0)))
        .withColumn("adjusted", ratio(observed, "pattern"))
        .withColumns(
            {
                "centre": F.round(_weighted_mean(ahead, adjusted), 9),
                "level": _weighted_mean(adjusted),
            }
        )
        .withColumn("forecast_revenue", greatest(trend * col("pattern"), lit(0.0)))
        .filter(ahead > 0)
        .select(
            "country", "day", col("sold").alias("actual_revenue"), "forecast_revenue"
        )
    )
