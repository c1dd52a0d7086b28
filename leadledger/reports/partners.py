"""Partner rankings and trends. Trend windows run over daily totals, so their size is bounded by the number of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    max_by,
    row_number,
    sqrt,
    unix_date,
    when,
)

from leadledger.functions.metrics import KEYS, romi_pct
from leadledger.functions.numbers import (
    exact_total_uah,
    sum_money,
    or_zero,
    percent,
    ratio,
    uah_to_usd,
)
from leadledger.functions.predicates import is_registration
from leadledger.functions.times import to_day
from leadledger.rules import DEFAULT_RULES, Rules


def top_and_bottom_partners(mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each country's most profitable and most loss-making partners, with their share of its total profit or loss.

    Each task keeps only its local `top_n` rows before the shuffle. `mart` is read twice, so materialize it first.
    """
    profit = col("profit_tot")
    labeled = mart.filter(profit != 0).withColumn(
        "side", when(profit > 0, "best").otherwise("worst")
    )
    totals = labeled.groupBy("country", "side").agg(
        sum_money(profit.cast("decimal(28,4)")).alias("side_total")
    )
    rank = row_number().over(
        Window.partitionBy("country", "side").orderBy(
            F.abs(profit).desc(), "partner_id"
        )
    )
    return (
        labeled.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(totals, ["country", "side"])
        .withColumn("share_pct", percent(profit, "side_total"))
        .select(
            "country",
            "side",
            "place",
            "partner_id",
            "all_leads",
            "profit_tot",
            "romi_tot",
            "share_pct",
        )
    )


def _daily_income_and_spend(daily_measures: DataFrame) -> DataFrame:
    """Compute total `income` and `usd_spend` for the rows of `exact_daily_measures` with a non-null day."""

    def sum_amounts(*amount_cols: str) -> Column:
        # The sums have the maximum precision of 38, so adding them without a downcast would make Spark reduce the scale.
        first, *rest = (col(name).cast("decimal(24,8)") for name in amount_cols)
        return sum(rest, first)

    return daily_measures.filter(col("day").isNotNull()).select(
        "day",
        *KEYS,
        "all_leads",
        sum_amounts("revenue", "retention_revenue", "adsense_revenue").alias("income"),
        sum_amounts("cost_cpa", "cost_email").alias("usd_spend"),
        "sms_uah",
    )


def trailing_returns(
    daily_measures: DataFrame, days: int = 28, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute leads, revenue, cost, EPL and ROMI per key and active day over the trailing `days` calendar days."""
    trailing_window = (
        Window.partitionBy(*KEYS).orderBy(unix_date("day")).rangeBetween(1 - days, 0)
    )
    spend = exact_total_uah(col("usd_spend"), col("sms_uah"), rules)
    rolling_sums = _daily_income_and_spend(daily_measures).select(
        "day",
        *KEYS,
        F.sum("all_leads").over(trailing_window).alias("all_leads"),
        F.sum("income").over(trailing_window).cast("double").alias("revenue_tot"),
        uah_to_usd(F.sum(spend).over(trailing_window), rules).alias("cost_tot"),
    )
    return rolling_sums.withColumns(
        {
            "epl_total": ratio("revenue_tot", "all_leads"),
            "romi_tot": romi_pct(col("revenue_tot"), col("cost_tot")),
        }
    )


def compute_payback(
    daily_measures: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each key, find the first day from which its running balance stays non-negative, and its lowest balance."""
    key_window = Window.partitionBy(*KEYS)
    profit = exact_total_uah(col("income") - col("usd_spend"), -col("sms_uah"), rules)
    day = col("day")
    balance = col("balance")
    last_loss = col("last_loss")
    grouped = (
        _daily_income_and_spend(daily_measures)
        .withColumn("balance", F.sum(profit).over(key_window.orderBy("day")))
        .withColumn("last_loss", F.max(when(balance < 0, day)).over(key_window))
        .groupBy(*KEYS)
    )
    payback_day = F.min(when(last_loss.isNull() | (day > last_loss), day))
    return grouped.agg(
        F.min(day).alias("first_day"),
        payback_day.alias("payback_day"),
        datediff(payback_day, F.min(day)).alias("days_to_payback"),
        uah_to_usd(F.min(balance), rules).alias("lowest_balance"),
        uah_to_usd(max_by(balance, day), rules).alias("final_balance"),
    )


def detect_registration_spikes(
    touches: DataFrame, baseline_days: int = 28, sigmas: int = 3, min_count: int = 5
) -> DataFrame:
    """Flag days on which a partner's registrations exceed the preceding days' mean by over `sigmas` standard deviations.

    Days without registrations count as 0. The first `baseline_days` of the log are not evaluated. Both sides of the
    comparison are scaled to integers and squared, so rounding errors never flag a day exactly at the threshold.
    """
    registrations = touches.filter(
        is_registration() & col("affid").isNotNull() & col("created_at").isNotNull()
    )
    grouped = registrations.groupBy(
        col("affid").alias("partner_id"), to_day("created_at").alias("day")
    )
    daily_counts = grouped.agg(F.count("*").alias("registrations"))
    first_day = registrations.agg(to_day(F.min("created_at"))).scalar()
    baseline_window = (
        Window.partitionBy("partner_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    count = col("registrations").cast("decimal(13,0)")
    total = col("total")
    sum_of_squares = col("squares")
    scaled_excess = count * baseline_days - total
    scaled_variance = sum_of_squares * baseline_days - total * total
    return (
        daily_counts.withColumn("total", or_zero(F.sum(count).over(baseline_window)))
        .withColumn("squares", or_zero(F.sum(count * count).over(baseline_window)))
        .filter(
            (count >= min_count)
            & (scaled_excess > 0)
            & (scaled_excess * scaled_excess > scaled_variance * sigmas**2)
        )
        .filter(datediff("day", first_day) >= baseline_days)
        .select(
            *daily_counts.columns,
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
        )
    )
