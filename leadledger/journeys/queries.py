"""Customer journey queries over a directory of typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadledger.journeys import activity, lifecycle, markov, multi_touch
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.tables import read_table, read_tables


def customer_source_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each customer was attributed to each traffic source."""
    return activity.source_periods(read_table(spark, data_dir, "touches"))


def touch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's sessions with their entry source, splitting after more than 30 minutes of inactivity."""
    return activity.visits(read_table(spark, data_dir, "touches"))


def click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with ten or more offer clicks within a minute, and the partners who own them."""
    return activity.bursting_customers(read_table(spark, data_dir, "touches"))


def lead_funnel(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each partner's customers by funnel stage: registration, offer click, first sale and repeat sale."""
    return lifecycle.build_funnel(
        *read_tables(spark, data_dir, "touches", "conversions"), rules=rules
    )


def cohort_revenue(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return buyers and revenue by partner, monthly registration cohort and cohort age."""
    return lifecycle.build_cohorts(
        *read_tables(spark, data_dir, "touches", "conversions"), rules=rules
    )


def multi_touch_attribution(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return sales and revenue per source under first-touch, last-touch and linear attribution (30-day lookback)."""
    return multi_touch.compare_attribution_models(
        *read_tables(spark, data_dir, "conversions", "touches"), rules=rules
    )


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each traffic source by its removal effect: the drop in conversion probability without it."""
    return markov.removal_effects(
        *read_tables(spark, data_dir, "touches", "conversions")
    )
