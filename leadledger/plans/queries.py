"""Queries that build the staging tables, the mart and their variants from a directory of typed tables.

Queries that store their result write it under `output_dir`, or to a new work directory if none is given.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadledger.functions.metrics import KEYS
from leadledger.functions.predicates import EMAIL, SMS
from leadledger.plans import (
    alternatives,
    attribution,
    dashboard,
    direct,
    mart,
    postings,
    pricing,
    staging,
)
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.daily_tables import read_daily_table, write_daily_table
from leadledger.sources.tables import Sources, read_table, read_tables, store_table
from leadledger.sources.workspace import create_work_dir


def staging_leads(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count registrations and all leads (registrations plus logins) per partner and country."""
    return staging.to_staging_table(
        postings.lead_postings(read_table(spark, data_dir, "touches"), rules), rules
    )


def staging_sales(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return affiliate-channel sales count and revenue per partner and country, excluding noise campaigns."""
    return staging.to_staging_table(
        postings.sale_postings(read_table(spark, data_dir, "conversions"), rules), rules
    )


def staging_retention_revenue(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum revenue from repeat sales that follow a paid touch, per owner and country of the sale."""
    tables = read_tables(spark, data_dir, "conversions", "touches")
    return staging.to_staging_table(
        postings.retention_postings(*tables, rules=rules), rules
    )


def staging_acquisition_cost(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum approved charges per partner and country."""
    return staging.to_staging_table(
        postings.charge_postings(read_table(spark, data_dir, "payouts"), rules), rules
    )


def staging_email_cost(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum the cost of emails that follow a paid touch, per owner and the owner's country."""
    messages, touches, rates = read_tables(
        spark, data_dir, "messages", "touches", "email_rates"
    )
    emails = messages.filter(col("action") == EMAIL)
    email_postings = postings.message_postings(
        emails, touches, pricing.email_card(rates), rules
    )
    return staging.to_staging_table(email_postings, rules).drop("cost_sms")


def staging_sms_cost(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum the USD cost of SMS that follow a paid touch, per owner and the owner's country."""
    messages, touches, rates = read_tables(
        spark, data_dir, "messages", "touches", "sms_rates"
    )
    sms_messages = messages.filter(col("action") == SMS)
    sms_postings = postings.message_postings(
        sms_messages, touches, pricing.sms_card(rates), rules
    )
    return staging.to_staging_table(sms_postings, rules).drop("cost_email")


def staging_ad_revenue(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum ad impression revenue per known partner and country."""
    return staging.to_staging_table(
        postings.ad_postings(read_table(spark, data_dir, "ad_events"), rules), rules
    )


def staging_layer_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the seven staging tables and return them as one wide table, with nulls where a table lacks the key."""
    target_dir = output_dir or create_work_dir(spark, "staging")
    staging_tables = staging.build_staging_layer(
        Sources.read(spark, data_dir), target_dir, rules
    )
    return staging.combine_staging_tables(staging_tables.values())


def daily_partner_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the nine additive measures per day, partner and country, partitioned by day, to sum over any period."""
    target_dir = output_dir or create_work_dir(spark, "facts")
    facts = postings.to_reported_measures(
        staging.exact_daily_measures(Sources.read(spark, data_dir), rules), rules
    )
    write_daily_table(facts, target_dir, staging.DAILY_TABLE, sorted_by=KEYS)
    return read_daily_table(spark, target_dir, staging.DAILY_TABLE, facts.schema)


def partner_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    daily_fx: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return the mart: leads, sales, revenue, cost, profit and ROMI per partner and country.

    With `daily_fx`, SMS costs are converted at the daily rate from `fx_rates`, falling back to the fixed rate.
    """
    mart_df = mart.mart_from_sources(
        Sources.read(spark, data_dir, daily_fx=daily_fx), rules
    )
    return store_table(
        mart_df, output_dir or create_work_dir(spark, "mart"), mart.MART_TABLE
    )


def export_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    daily_fx: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the mart as CSV for spreadsheets that use a decimal comma, and return the fields as written."""
    target_dir = output_dir or create_work_dir(spark, "export")
    return dashboard.export_mart(
        partner_mart(spark, data_dir, target_dir, daily_fx, rules), target_dir
    )


def date_window_mart(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 4, 1),
    end: date = date(2025, 7, 1),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the mart from `start` (inclusive) to `end` (exclusive), filtering each feed on its own date column."""
    period_sources = Sources.read(spark, data_dir, (start, end))
    return mart.round_metrics(
        mart.mart_for_period(
            period_sources, read_table(spark, data_dir, "touches"), rules
        )
    )


def monthly_partner_mart(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the mart's measures and metrics per calendar month, using each feed's own date column."""
    return mart.mart_by_month(Sources.read(spark, data_dir), rules)


def deduplicated_mart(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the mart after dropping duplicate rows and superseded versions of conversions and charges."""
    return mart.build_deduplicated_mart(Sources.read(spark, data_dir), rules)


def mart_slice(
    spark: SparkSession,
    data_dir: str,
    countries: Collection[str] | None = ("mx", "co", "ph"),
    networks: Collection[str] | None = ("7", "23", "212"),
    partners: Collection[str] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Filter the mart by country, network and partner. Pass `None` to disable a filter."""
    mart_df = mart.mart_from_sources(Sources.read(spark, data_dir), rules)
    return dashboard.filter_mart(mart_df, countries, networks, partners)


def metric_pages(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Unpivot the mart to long format, assigning each measure to one of the dashboard's four pages."""
    return dashboard.unpivot_pages(
        mart.mart_from_sources(Sources.read(spark, data_dir), rules)
    )


def network_rollup(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up the mart by partner, by network and country, by network, by country and to a grand total."""
    return dashboard.roll_up(
        staging.exact_measures(Sources.read(spark, data_dir), rules), rules
    )


def customer_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's owner: the partner and country of the first touch with a partner, in arrival order."""
    return attribution.get_customer_owners(read_table(spark, data_dir, "touches"))


def customer_paid_periods(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the date ranges in which messages to each customer are charged to the customer's owner."""
    return attribution.paid_periods(read_table(spark, data_dir, "touches"), rules)


def asof_last_touch(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every conversion with the customer's owner and last touch as of the conversion time."""
    return attribution.conversion_attribution(
        *read_tables(spark, data_dir, "conversions", "touches"), rules=rules
    )


def rate_lookup(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every email and SMS with its effective rate card row and its cost in USD."""
    card = pricing.read_price_card(spark, data_dir)
    return pricing.price_messages(
        *read_tables(spark, data_dir, "messages", "touches"), card, rules=rules
    )


def historical_fx(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare SMS cost per partner and country at daily exchange rates and at the fixed rate."""
    tables = read_tables(
        spark, data_dir, "messages", "touches", "sms_rates", "fx_rates"
    )
    return alternatives.sms_cost_at_daily_rates(*tables, rules=rules)


def country_allowlist(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the conversions whose campaign labels are on their country's allowlist in `rules.labels`."""
    allowed = alternatives.filter_by_country_labels(
        read_table(spark, data_dir, "conversions"), rules
    )
    return allowed.select(
        "seq", "conversion_id", "country", "ts", "campaign_group", "revenue"
    )


def eligible_last_touch(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute retention revenue per partner and country, with only advertising sources eligible as the last touch."""
    tables = read_tables(spark, data_dir, "conversions", "touches")
    return alternatives.retention_by_advertising_touch(*tables, rules=rules)


def lookback_sensitivity(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute retention revenue per partner and country for last-touch lookback windows of 1, 7, 30 and 90 days."""
    return alternatives.retention_by_lookback(
        *read_tables(spark, data_dir, "conversions", "touches"), rules=rules
    )


def direct_leads(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Direct profile: count leads per partner and country, including those with a null partner or country."""
    return direct.leads(read_table(spark, data_dir, "touches"), rules)


def direct_sales(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Direct profile: aggregate affiliate-channel sales, including noise campaigns."""
    return direct.sales(read_table(spark, data_dir, "conversions"), rules)


def direct_retention_revenue(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Direct profile: sum repeat-sale revenue, counting each sale once per touch of its customer."""
    conversions, touches = read_tables(spark, data_dir, "conversions", "touches")
    return direct.retention_revenue(
        conversions, direct.TouchCounts(touches, rules), rules
    )


def direct_acquisition_cost(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Direct profile: sum approved charges, including those with a null partner or country."""
    return direct.acquisition_cost(read_table(spark, data_dir, "payouts"), rules)


def direct_email_cost(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Direct profile: sum email cost, charging each email once per touch and matching rate period."""
    messages, touches, rates = read_tables(
        spark, data_dir, "messages", "touches", "email_rates"
    )
    return direct.email_cost(messages, direct.TouchCounts(touches, rules), rates)


def direct_sms_cost(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Direct profile: sum SMS cost, charging each SMS once per touch and matching rate period for the touch's country."""
    messages, touches, rates = read_tables(
        spark, data_dir, "messages", "touches", "sms_rates"
    )
    return direct.sms_cost(messages, direct.TouchCounts(touches, rules), rates, rules)


def direct_ad_revenue(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Direct profile: sum ad impression revenue, including impressions with a null country."""
    return direct.ad_revenue(read_table(spark, data_dir, "ad_events"), rules)


def direct_partner_mart(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Direct profile: register its eight SQL views and return the unrounded mart, ordered by partner and country."""
    direct.register_views(Sources.read(spark, data_dir), rules)
    return spark.table(direct.MART_VIEW).orderBy(*KEYS)
