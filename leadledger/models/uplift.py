"""Estimate the incremental revenue of an email or SMS, and whether it covers the send cost.

Comparing messaged and unmessaged customers would suffer from selection bias. Failed deliveries are a better control
group: those customers were targeted the same way, but never saw the message. Uplift is the difference in revenue
over the following week, within segments of similar customers. The estimate is causal to the extent that delivery
failures are random within a segment.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    row_number,
    signum,
    sqrt,
    unix_date,
    var_pop,
    when,
)

from leadledger.functions.numbers import or_zero, ratio
from leadledger.functions.predicates import EMAIL, SMS, is_false_or_null, is_delivered
from leadledger.functions.times import to_day
from leadledger.operators.joins import broadcast_if_small, union_by_name
from leadledger.operators.skew import transform_per_key
from leadledger.plans.attribution import billable_sends, owner, valid_sales
from leadledger.plans.pricing import to_usd, with_rate
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.workspace import materialize

RESPONSE_DAYS = 7
# A customer is active if they had a touch within this many preceding days.
ACTIVE_DAYS = 14

CHANNELS = (EMAIL, SMS)
SEGMENT_KEYS = ("action", "country", "engagement")


def _engagement_label(
    day: Column, last_touch_day: Column, sales_count: Column
) -> Column:
    activity = when(datediff(day, last_touch_day) <= ACTIVE_DAYS, "active").otherwise(
        "dormant"
    )
    return concat(activity, when(sales_count > 0, " buyer").otherwise(" lead"))


def customer_days(
    touches: DataFrame,
    messages: DataFrame,
    conversions: DataFrame,
    today: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per attributed customer and day before `today` with at least one event.

    `email` and `sms` indicate whether a message was delivered on that channel, and are null if none was sent.
    `engagement` is the customer's state before the day, and `response` is their revenue on that day and the following
    `RESPONSE_DAYS`. `engagement_today` is set only on the customer's last row.
    """
    events = union_by_name(
        [
            touches.select("crm_id", "created_at", "seq", "affid", "country"),
            billable_sends(messages, "postback_status"),
            valid_sales(conversions, rules),
        ]
    )

    def build_daily_features(df: DataFrame) -> DataFrame:
        daily = df.groupBy("crm_id", to_day("created_at").alias("day")).agg(
            owner().total().alias("claim"),
            count("seq").alias("touches"),
            F.sum("revenue").cast("double").alias("revenue"),
            *(
                bool_or(
                    when(
                        col("action") == channel, ~is_false_or_null(is_delivered(rules))
                    )
                ).alias(channel)
                for channel in CHANNELS
            ),
        )
        customer_window = Window.partitionBy("crm_id").orderBy(unix_date("day"))
        preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = customer_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        last_touch_day = F.max(when(col("touches") > 0, col("day")))
        num_sale_days = count("revenue")
        is_last = row_number().over(customer_window) == count("*").over(full_window)
        engagement_today = _engagement_label(
            lit(today),
            last_touch_day.over(full_window),
            num_sale_days.over(full_window),
        )
        return daily.select(
            "crm_id",
            "day",
            *CHANNELS,
            F.min("claim").over(full_window)["country"].alias("country"),
            _engagement_label(
                col("day"),
                last_touch_day.over(preceding_window),
                num_sale_days.over(preceding_window),
            ).alias("engagement"),
            or_zero(
                F.sum("revenue").over(customer_window.rangeBetween(0, RESPONSE_DAYS))
            ).alias("response"),
            when(is_last, engagement_today).alias("engagement_today"),
        )

    past_events = events.filter(
        col("crm_id").isNotNull()
        & is_false_or_null(col("created_at") >= today.isoformat())
    )
    return transform_per_key(past_events, "crm_id", build_daily_features).filter(
        col("country").isNotNull()
    )


def _build_trials(daily_features: DataFrame, today: date) -> DataFrame:
    """Return one row per customer, day and channel with a send whose response window has fully elapsed."""
    matured = daily_features.filter(
        col("day") < lit(today - timedelta(days=RESPONSE_DAYS))
    )
    return matured.unpivot(
        ["country", "engagement", "response"], list(CHANNELS), "action", "arrived"
    ).dropna()


def estimate_segment_uplift(trials: DataFrame) -> DataFrame:
    """Estimate `uplift` and `uplift_error` per segment.

    Both are null for a channel in which no segment has both delivered and failed sends. Each segment's difference in
    means is shrunk towards the channel average, more strongly for smaller samples. The between-segment variance is
    estimated from the dispersion of those differences (DerSimonian and Laird, 1986).
    """
    delivered = col("arrived")
    response = col("response")
    num_treated = count_if(delivered)
    num_controls = count_if(~delivered)
    segment_stats = trials.groupBy(*SEGMENT_KEYS).agg(
        or_zero(avg(when(delivered, response)) - avg(when(~delivered, response))).alias(
            "difference"
        ),
        or_zero(
            ratio(num_treated.cast("double") * num_controls, num_treated + num_controls)
        ).alias("weight"),
        or_zero(var_pop(response)).alias("variance"),
    )

    def sum_over_channel(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy("action"))

    weight, difference, channel_mean, within_var, between_var = map(
        col, ("weight", "difference", "average", "noise", "between")
    )
    excess_dispersion = (
        sum_over_channel(weight * (difference - channel_mean) ** 2)
        - (sum_over_channel(signum(weight)) - 1) * within_var
    )
    reliability = or_zero(
        ratio(between_var * weight, between_var * weight + within_var)
    )
    return (
        segment_stats.withColumn("all_weight", sum_over_channel(weight))
        .withColumn(
            "average", ratio(sum_over_channel(weight * difference), "all_weight")
        )
        .withColumn(
            "noise", ratio(sum_over_channel(weight * col("variance")), "all_weight")
        )
        .withColumn(
            "between",
            ratio(
                excess_dispersion,
                col("all_weight") - ratio(sum_over_channel(weight**2), "all_weight"),
            ),
        )
        .withColumn("between", greatest(between_var, lit(0.0)))
        .select(
            *SEGMENT_KEYS,
            (channel_mean + reliability * (difference - channel_mean)).alias("uplift"),
            sqrt(
                (1 - reliability) * between_var
                + (1 - reliability) ** 2 * ratio(within_var, "all_weight")
            ).alias("uplift_error"),
        )
    )


def recommend_messages(
    touches: DataFrame,
    messages: DataFrame,
    conversions: DataFrame,
    card: DataFrame,
    today: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the expected uplift and price in USD of a message sent `today`, per attributed customer and channel.

    `worth_sending` is true if the message has a price and the uplift exceeds it by more than one standard error.
    """
    daily_features = materialize(
        customer_days(touches, messages, conversions, today, rules), "customer_days"
    )
    candidates = daily_features.filter(col("engagement_today").isNotNull()).select(
        "crm_id",
        explode(lit(list(CHANNELS))).alias("action"),
        "country",
        col("engagement_today").alias("engagement"),
    )
    # Union the candidates with the trials as null-outcome rows, so that segments without sends get the channel average.
    segments = with_rate(
        estimate_segment_uplift(
            union_by_name([_build_trials(daily_features, today), candidates])
        ).withColumn("day", lit(today)),
        card,
    )
    recommendations = segments.select(
        *SEGMENT_KEYS,
        "uplift",
        "uplift_error",
        to_usd(col("rate.price"), rules).alias("price"),
    )
    is_profitable = col("uplift") - col("uplift_error") > col("price")
    recommendations = materialize(
        recommendations.withColumn("worth_sending", is_profitable.eqNullSafe(True)),
        "segments",
    )
    return candidates.join(
        broadcast_if_small(recommendations), list(SEGMENT_KEYS)
    ).select("crm_id", *recommendations.columns)
