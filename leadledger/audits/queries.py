"""Audit queries over a directory of typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadledger.audits import feeds, partners, rate_cards, reconciliation, restatement
from leadledger.plans.pricing import read_price_card
from leadledger.plans.staging import exact_measures
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.schemas import EVENT_FEEDS
from leadledger.sources.tables import Sources, read_table, read_tables


def feed_quality_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count duplicates, missing timestamps, invalid countries, unknown customers and suspect amounts per feed."""
    return feeds.quality_report(
        {feed: read_table(spark, data_dir, feed) for feed in EVENT_FEEDS}, rules
    )


def misspelled_labels(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find values such as `cpa` or `MX` that fail exact matching, with the number of rows affected by each."""
    return feeds.find_misspelled_values(
        {feed: read_table(spark, data_dir, feed) for feed in EVENT_FEEDS}, rules
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays of touches, conversions and charges, to show how long a reporting period must stay open."""
    sequenced_feeds = ("touches", "conversions", "payouts")
    return feeds.arrival_delays(
        {feed: read_table(spark, data_dir, feed) for feed in sequenced_feeds}
    )


def mart_restatement(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure how late-arriving rows changed the month-end figures, per partner and closed month."""
    return restatement.compute_restatements(Sources.read(spark, data_dir), rules)


def rate_card_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which messages fell into a rate card gap or overlap."""
    card = read_price_card(spark, data_dir)
    return rate_cards.find_gaps_and_overlaps(
        *read_tables(spark, data_dir, "messages", "touches"), card
    )


def rate_period_usage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the messages covered and priced by each rate card row, to find unused or overridden rows."""
    card = read_price_card(spark, data_dir)
    return rate_cards.period_usage(
        *read_tables(spark, data_dir, "messages", "touches"), card, rules=rules
    )


def compose_partner_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each charge's partner key from its components, to find keys corrupted or dropped by a spreadsheet."""
    return partners.validate_partner_keys(read_table(spark, data_dir, "payouts"))


def rebuilt_key_cost(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute how each partner's acquisition cost would change if charges were booked under their rebuilt keys."""
    return partners.compare_cost_by_partner_key(
        read_table(spark, data_dir, "payouts"), rules
    )


def ownership_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers claimed by multiple partners, flagging where event-time and file order give different owners."""
    return partners.find_ownership_conflicts(read_table(spark, data_dir, "touches"))


def payout_lead_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each partner's approved charges with its registered customers by month, to find overbilling."""
    return partners.reconcile_charges_with_registrations(
        *read_tables(spark, data_dir, "payouts", "touches"), rules=rules
    )


def money_without_leads(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report revenue and cost excluded from the mart because the partner has no leads in that country."""
    return reconciliation.money_without_leads(
        exact_measures(Sources.read(spark, data_dir), rules), rules
    )


def profile_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the direct and attributed profiles per partner, country and measure."""
    tables = read_tables(
        spark,
        data_dir,
        "touches",
        "messages",
        "conversions",
        "email_rates",
        "sms_rates",
    )
    return reconciliation.compare_profiles(*tables, rules=rules)


def revenue_waterfall(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down total tracker revenue by the reason it was booked in the mart or dropped."""
    return reconciliation.revenue_outcomes(
        *read_tables(spark, data_dir, "conversions", "touches"), rules=rules
    )


def message_cost_waterfall(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down total messaging spend by the reason it was booked in the mart or dropped."""
    card = read_price_card(spark, data_dir)
    return reconciliation.message_outcomes(
        *read_tables(spark, data_dir, "messages", "touches"), card, rules=rules
    )
