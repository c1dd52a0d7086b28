"""Queries that build the reports from a directory of typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadledger.incremental.payouts import charge_periods, charge_versions
from leadledger.plans.mart import mart_from_sources
from leadledger.plans.pricing import read_price_card
from leadledger.plans.staging import exact_daily_measures
from leadledger.reports import customers, marketing, partners, settlement
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.tables import Sources, read_table, read_tables
from leadledger.sources.workspace import materialize


def top_partners_by_country(
    spark: SparkSession, data_dir: str, top_n: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each country's `top_n` most profitable and `top_n` most loss-making partners."""
    return partners.top_and_bottom_partners(
        materialize(mart_from_sources(Sources.read(spark, data_dir), rules), "mart"),
        top_n,
    )


def rolling_partner_romi(
    spark: SparkSession, data_dir: str, days: int = 28, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute earnings per lead and ROMI over a trailing window (four weeks by default) per partner, country and day."""
    return partners.trailing_returns(
        exact_daily_measures(Sources.read(spark, data_dir), rules), days, rules
    )


def partner_payback(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the final break-even date and the lowest running balance per partner and country."""
    return partners.compute_payback(
        exact_daily_measures(Sources.read(spark, data_dir), rules), rules
    )


def partner_settlement(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build each partner's monthly statement: approved and reversed charges, amount payable and debt carried forward."""
    periods = charge_periods(charge_versions(read_table(spark, data_dir, "payouts")))
    return settlement.monthly_statements(periods, rules)


def lead_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a partner's registrations spiked relative to the previous four weeks."""
    return partners.detect_registration_spikes(read_table(spark, data_dir, "touches"))


def campaign_performance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return leads, last-touch sales and earnings per lead for each traffic source and campaign."""
    return marketing.campaign_results(
        *read_tables(spark, data_dir, "touches", "conversions"), rules=rules
    )


def scenario_response(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return delivery, response and sales totals for each message flow and channel."""
    return marketing.flow_results(
        *read_tables(spark, data_dir, "messages", "conversions"), rules=rules
    )


def customer_ledger(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return retention revenue and messaging cost for each customer with an owner."""
    card = read_price_card(spark, data_dir)
    tables = read_tables(spark, data_dir, "touches", "conversions", "messages")
    return customers.retention_ledger(*tables, card, rules=rules)
