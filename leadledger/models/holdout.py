"""Measure the incremental revenue of each message flow against the CRM's randomized holdout.

Each planned message is independently randomized to be sent or held out, so the difference in subsequent revenue is the
causal effect of sending. Pre-period revenue is independent of the assignment, so using it as a covariate reduces
variance without adding bias (CUPED; Deng et al., WSDM 2013).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    covar_pop,
    lit,
    regr_slope,
    sqrt,
    unix_date,
    var_pop,
    when,
)

from leadledger.functions.numbers import or_zero, ratio
from leadledger.functions.times import to_day
from leadledger.models.uplift import RESPONSE_DAYS
from leadledger.operators.joins import union_by_name
from leadledger.operators.skew import find_hot_keys, salted_join
from leadledger.plans.attribution import valid_sales
from leadledger.rules import DEFAULT_RULES, Rules

FLOW_KEYS = ("scenario_name", "action")


def _matured_messages(
    messages: DataFrame, holdout: DataFrame, today: date
) -> DataFrame:
    """Return sent and held-out messages whose response window has fully elapsed, keeping duplicate log entries."""
    columns = ["id", col("subid").alias("crm_id"), *FLOW_KEYS, col("date").alias("day")]
    planned = union_by_name(
        df.select(*columns, lit(sent).alias("sent"))
        for df, sent in ((messages, True), (holdout, False))
    )
    return planned.filter(
        col("crm_id").isNotNull() & (col("day") < today - timedelta(days=RESPONSE_DAYS))
    )


def _pre_post_revenue(planned: DataFrame, sales: DataFrame) -> DataFrame:
    """Sum revenue per customer over equal windows `before` and `after` each message day. `after` includes that day."""
    daily = union_by_name(
        [planned.select("crm_id", "day"), sales.withColumn("day", to_day("created_at"))]
    )
    daily = daily.groupBy("crm_id", "day").agg(F.sum("revenue").alias("revenue"))

    def sum_revenue(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("crm_id")
            .orderBy(unix_date("day"))
            .rangeBetween(start_offset, end_offset)
        )
        return or_zero(F.sum("revenue").over(window)).cast("double")

    revenue_columns = sum_revenue(0, RESPONSE_DAYS).alias("after"), sum_revenue(
        -RESPONSE_DAYS - 1, -1
    ).alias("before")
    return daily.select("crm_id", "day", *revenue_columns)


def flow_lift(
    messages: DataFrame,
    holdout: DataFrame,
    conversions: DataFrame,
    today: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return `sent` and `held` counts, per-message `lift` in USD and its standard error for each flow and action.

    Lift and standard error are null if either arm has no messages. Log entries are deduplicated.
    """
    planned = _matured_messages(messages, holdout, today)
    outcomes = _pre_post_revenue(planned, valid_sales(conversions, rules))
    hot_keys = find_hot_keys(planned, "crm_id")
    trials = salted_join(
        planned.distinct(), outcomes, ["crm_id", "day"], spread_by=["id"], busy=hot_keys
    )
    slope = or_zero(regr_slope("after", "before"))
    is_sent = col("sent")

    def estimate_mean_and_variance(arm: Column) -> tuple[Column, Column]:
        after = when(arm, col("after"))
        before = when(arm, col("before"))
        variance = (
            var_pop(after)
            - 2 * slope * covar_pop(after, before)
            + slope**2 * var_pop(before)
        )
        return avg(after) - slope * avg(before), ratio(
            F.abs(variance), count_if(arm) - 1
        )

    (treated_mean, treated_var), (control_mean, control_var) = map(
        estimate_mean_and_variance, (is_sent, ~is_sent)
    )
    return trials.groupBy(*FLOW_KEYS).agg(
        count_if(is_sent).alias("sent"),
        count_if(~is_sent).alias("held"),
        (treated_mean - control_mean).alias("lift"),
        sqrt(treated_var + control_var).alias("lift_error"),
    )
