"""Entry points that run the models on a directory of typed tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadledger.models import (
    budget,
    forecast,
    fraud,
    holdout,
    new_leads,
    segments,
    uplift,
)
from leadledger.plans.mart import unrounded_mart
from leadledger.plans.pricing import read_price_card
from leadledger.plans.staging import exact_daily_measures, exact_measures
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.tables import Sources, read_table, read_tables
from leadledger.sources.workspace import create_work_dir

CONVERSION_STUDY = new_leads.StudyConfig(
    timedelta(days=30), date(2025, 8, 1), date(2025, 9, 1), date(2025, 12, 1)
)
VALUE_STUDY = new_leads.StudyConfig(
    timedelta(days=90), date(2025, 5, 1), date(2025, 8, 1), date(2025, 10, 1)
)


def _new_model_path(spark: SparkSession) -> str:
    return f"{create_work_dir(spark, 'models')}/model"


def lead_conversion_model(
    spark: SparkSession,
    data_dir: str,
    study: new_leads.StudyConfig = CONVERSION_STUDY,
    model_path: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each lead's 30-day conversion probability from first-day features, alongside the actual outcome."""
    tables = read_tables(spark, data_dir, "touches", "conversions")
    return new_leads.predict_conversion(
        *tables, study, model_path or _new_model_path(spark), rules=rules
    )


def customer_value_model(
    spark: SparkSession,
    data_dir: str,
    study: new_leads.StudyConfig = VALUE_STUDY,
    model_path: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each customer's 90-day revenue from first-day features, alongside the actual revenue."""
    tables = read_tables(spark, data_dir, "touches", "conversions")
    return new_leads.predict_value(
        *tables, study, model_path or _new_model_path(spark), rules=rules
    )


def partner_segments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster partners into five segments by lead quality, earnings per lead and cost per lead."""
    return segments.segment_partners(
        unrounded_mart(exact_measures(Sources.read(spark, data_dir), rules), rules)
    )


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 12, 1),
    horizon_days: int = 28,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast daily sales revenue per market for `horizon_days` from `start` using earlier data, alongside actuals."""
    return forecast.forecast_revenue(
        read_table(spark, data_dir, "conversions"), start, horizon_days, rules
    )


def partner_fraud_score(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank partners by declined charges, click bursts, repeated registrations and non-converting leads."""
    tables = read_tables(spark, data_dir, "touches", "conversions", "payouts")
    return fraud.rank_partners(fraud.partner_counts(*tables, rules=rules))


def message_uplift_model(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2026, 1, 1),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate a message's revenue uplift per customer and channel, and whether it covers the send cost."""
    price_card = read_price_card(spark, data_dir)
    tables = read_tables(spark, data_dir, "touches", "messages", "conversions")
    return uplift.recommend_messages(*tables, price_card, today, rules=rules)


def message_holdout_lift(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2026, 1, 1),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Measure each flow's incremental revenue per message against a randomised holdout."""
    return holdout.flow_lift(
        *read_tables(spark, data_dir, "messages", "held_messages", "conversions"),
        today,
        rules,
    )


def budget_allocation(
    spark: SparkSession,
    data_dir: str,
    total: float | None = None,
    month: date = date(2026, 1, 1),
    today: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Allocate a month's acquisition budget by partner and country. `total` defaults to the current spend."""
    return budget.allocate_budget(
        exact_daily_measures(Sources.read(spark, data_dir), rules),
        month,
        total,
        today,
        rules,
    )
