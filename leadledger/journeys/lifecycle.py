"""Customer lifecycle metrics measured from first registration: conversion funnel, cohorts and time to sale."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, struct, when

from leadledger.functions.metrics import KEYS
from leadledger.functions.numbers import or_zero
from leadledger.functions.predicates import is_offer_click, is_registration
from leadledger.functions.times import month_index, month_start, whole_seconds
from leadledger.operators.joins import union_by_name
from leadledger.operators.timeline import WindowFrame, Timeline, running_min
from leadledger.plans.attribution import valid_sales
from leadledger.rules import DEFAULT_RULES, Rules


def is_purchase() -> Column:
    """Match the sale rows in `apply_to_customer_journeys`. Only sales have a non-null `revenue`."""
    return col("revenue").isNotNull()


def apply_to_customer_journeys(
    touches: DataFrame,
    sales: DataFrame,
    transform: Callable[[DataFrame, Timeline], DataFrame],
    *start_fields: str,
) -> DataFrame:
    """Apply `transform` to all touches and sales of registered customers, as in `Timeline.apply`.

    A journey starts at the customer's earliest registration, with ties broken by arrival order. Every row gets a
    `start` struct with that registration's `created_at` and `start_fields`. Rows with a null timestamp are ignored.
    """
    valid_touches = touches.filter(
        col("crm_id").isNotNull() & col("created_at").isNotNull()
    )
    first_registration = running_min(
        struct("created_at", "seq", *start_fields), WindowFrame.WHOLE
    ).only(is_registration())

    def transform_registered(events: DataFrame, timeline: Timeline) -> DataFrame:
        return transform(
            timeline.scan(events, start=first_registration).filter(
                col("start").isNotNull()
            ),
            timeline,
        )

    return Timeline("crm_id", "created_at").apply(
        union_by_name([valid_touches, sales]), transform_registered
    )


def _is_since_registration() -> Column:
    return col("created_at") >= col("start.created_at")


def build_funnel(
    touches: DataFrame, conversions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count customers who registered, clicked, bought and bought again, in order, per registering partner and country."""

    def flag_funnel_steps(events: DataFrame, timeline: Timeline) -> DataFrame:
        event_time = col("created_at")
        with_first_click = timeline.scan(
            events,
            clicked_at=running_min(event_time, WindowFrame.WHOLE).only(
                is_offer_click() & _is_since_registration()
            ),
        )
        bought_at = when(is_purchase() & (event_time >= col("clicked_at")), event_time)
        return with_first_click.groupBy(
            "crm_id", col("start.affid").alias("partner_id"), "start.country"
        ).agg(
            F.min("clicked_at").isNotNull().alias("clicked"),
            F.min(bought_at).isNotNull().alias("bought"),
            (F.max(bought_at) > F.min(bought_at)).alias("bought_again"),
        )

    funnel_touches = touches.filter(is_registration() | is_offer_click())
    customers = apply_to_customer_journeys(
        funnel_touches,
        valid_sales(conversions, rules),
        flag_funnel_steps,
        "affid",
        "country",
    )
    step_counts = (
        count_if(step).alias(step) for step in ("clicked", "bought", "bought_again")
    )
    return customers.groupBy(*KEYS).agg(count("*").alias("registered"), *step_counts)


def build_cohorts(
    touches: DataFrame, conversions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build monthly cohorts per partner, with cumulative revenue per customer at age 0 and at every age with a sale."""
    cohort_keys = ("partner_id", "cohort_month")

    def sum_revenue_by_age(events: DataFrame, _: Timeline) -> DataFrame:
        age = when(
            is_purchase(), month_index("created_at") - month_index("start.created_at")
        ).otherwise(0)
        return (
            events.filter(_is_since_registration())
            .groupBy(
                "crm_id",
                col("start.affid").alias("partner_id"),
                month_start("start.created_at").alias("cohort_month"),
                age.alias("age_months"),
            )
            .agg(F.sum("revenue").alias("revenue"))
        )

    totals_by_age = (
        apply_to_customer_journeys(
            touches.filter(is_registration()),
            valid_sales(conversions, rules),
            sum_revenue_by_age,
            "affid",
        )
        .groupBy(*cohort_keys, "age_months")
        .agg(
            count("*").alias("present"),
            count("revenue").alias("buyers"),
            or_zero(F.sum("revenue")).alias("revenue"),
        )
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("age_months")
    # Every customer has a registration at age 0, so the cohort's first row holds the cohort size.
    cohort_size = first("present").over(cumulative_window)
    return totals_by_age.select(
        *cohort_keys,
        "age_months",
        cohort_size.alias("customers"),
        "buyers",
        col("revenue").cast("double"),
        (F.sum("revenue").over(cumulative_window).cast("double") / cohort_size).alias(
            "revenue_per_customer"
        ),
    )


def sale_lags(
    touches: DataFrame, conversions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each valid sale at or after first registration, return the registering `partner_id` and elapsed `lag_seconds`."""

    def compute_lags(events: DataFrame, _: Timeline) -> DataFrame:
        return events.filter(is_purchase() & _is_since_registration()).select(
            col("start.affid").alias("partner_id"),
            whole_seconds(col("created_at") - col("start.created_at")).alias(
                "lag_seconds"
            ),
        )

    return apply_to_customer_journeys(
        touches.filter(is_registration()),
        valid_sales(conversions, rules),
        compute_lags,
        "affid",
    )
