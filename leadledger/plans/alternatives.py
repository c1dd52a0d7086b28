"""What-if analyses under alternative business rules. None of these affects the mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from leadledger.functions.metrics import KEYS
from leadledger.functions.numbers import sum_money, percent, uah_to_usd
from leadledger.functions.predicates import SMS, has_own_country_labels
from leadledger.plans.attribution import (
    attribute_events,
    assign_posting_keys,
    count_events,
    is_paid,
    last_touch,
    retention_sales,
)
from leadledger.plans.postings import message_postings, retention_postings
from leadledger.plans.pricing import sms_card, with_fx_rate
from leadledger.rules import DEFAULT_RULES, Rules

LOOKBACK_DAYS = (1, 7, 30, 90)


def sms_cost_at_daily_rates(
    messages: DataFrame,
    touches: DataFrame,
    sms_rates: DataFrame,
    fx_rates: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare credited SMS cost at the latest valid exchange rate as of each send with the cost at the fixed rate.

    Sends that predate the first exchange rate are excluded from `cost_sms` and counted as unconverted.
    """
    sends = message_postings(
        messages.filter(col("action") == SMS), touches, sms_card(sms_rates), rules
    )
    cost_usd = col("sms_uah").cast("double") / col("uah_per_usd")
    return (
        with_fx_rate(sends, fx_rates)
        .groupBy(*KEYS)
        .agg(
            count_events().alias("sends"),
            count_events(col("uah_per_usd").isNull()).alias("unconverted_sends"),
            sum_money("sms_uah").alias("cost_uah"),
            sum_money(cost_usd).alias("cost_sms"),
        )
        .withColumn("cost_sms_fixed", uah_to_usd(col("cost_uah"), rules))
    )


def filter_by_country_labels(
    conversions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep the conversions whose labels are allowed for their country by `rules.labels`."""
    return conversions.filter(has_own_country_labels(rules))


def retention_by_advertising_touch(
    conversions: DataFrame, touches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute retention revenue by last advertising touch, so organic visits cannot override a partner's credit.

    `regained_sales` counts the sales credited here that the standard rule drops.
    """
    advertising_touch = last_touch().only(
        col("utm_source").isin(*rules.advertising_sources)
    )
    attributed_df = attribute_events(
        retention_sales(conversions, rules),
        touches,
        advertising_touch=advertising_touch,
    )
    return (
        assign_posting_keys(attributed_df.filter(is_paid("advertising_touch", rules)))
        .groupBy(*KEYS)
        .agg(
            count_events().alias("retention_sales"),
            sum_money("revenue").alias("retention_revenue"),
            count_events(~is_paid("last_touch", rules)).alias("regained_sales"),
        )
    )


def retention_by_lookback(
    conversions: DataFrame,
    touches: DataFrame,
    lookback_days: Sequence[int] = LOOKBACK_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute credited retention revenue for each lookback window, the maximum age of the last touch in days."""
    touch_age = col("created_at") - col("last_touch.created_at")
    lookback_metrics = []
    for days in lookback_days:
        in_window = touch_age <= lit(timedelta(days=days))
        lookback_metrics.append(
            struct(
                lit(days).alias("lookback_days"),
                count_events(in_window).alias("retention_sales"),
                sum_money(when(in_window, col("retention_revenue"))).alias(
                    "retention_revenue"
                ),
                percent(count_events(in_window), count_events()).alias("kept_pct"),
            )
        )
    per_key = (
        retention_postings(conversions, touches, rules)
        .groupBy(*KEYS)
        .agg(array(*lookback_metrics).alias("limits"))
    )
    return per_key.select(*KEYS, inline("limits"))
