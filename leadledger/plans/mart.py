"""The partner mart: profit and loss for every partner and country with at least one lead.

Amounts for keys without leads are excluded; `leadledger.audits.reconciliation.money_without_leads` lists them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadledger.functions.metrics import COUNTS, KEYS, MART_MEASURES, derived_metrics
from leadledger.functions.numbers import round_metric
from leadledger.functions.times import month_start
from leadledger.operators.joins import spine_join
from leadledger.operators.skew import find_hot_keys
from leadledger.plans.attribution import customer_keys
from leadledger.plans.cleaning import deduplicate_sources
from leadledger.plans.postings import (
    all_postings,
    to_reported_measures,
    fill_missing_measures,
)
from leadledger.plans.staging import aggregate_all_postings, exact_measures
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.tables import Sources

MART_TABLE = "partner_mart"


def filter_to_lead_spine(measures: DataFrame) -> DataFrame:
    """Keep the keys with at least one lead and fill their null measures with 0."""
    return fill_missing_measures(measures.filter(col("all_leads") > 0))


def with_metrics(measures: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Return the keys and all 23 unrounded measures in published order, given non-null reported base measures."""
    return measures.withColumns(derived_metrics()).select(*keys, *MART_MEASURES)


def round_metrics(mart: DataFrame) -> DataFrame:
    """Round the non-count measures. Apply this last: rounding the tiny message costs first would distort their ROMI."""
    return mart.withColumns(
        {name: round_metric(col(name)) for name in MART_MEASURES if name not in COUNTS}
    )


def unrounded_mart(exact_sums: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the unrounded mart from the output of `exact_measures`."""
    return with_metrics(to_reported_measures(filter_to_lead_spine(exact_sums), rules))


def mart_from_sources(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the mart directly from the typed source tables."""
    return round_metrics(unrounded_mart(exact_measures(sources, rules), rules))


def join_staging(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the seven staging tables into the unrounded mart, with one row per row of `leads`."""
    other_tables = (table for name, table in tables.items() if name != "leads")
    return with_metrics(
        fill_missing_measures(spine_join(tables["leads"], other_tables, KEYS))
    )


def mart_from_staging(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the mart from the stored staging layer."""
    return round_metrics(join_staging(tables))


def mart_for_period(
    period_sources: Sources, history: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the unrounded mart from feeds already filtered to a period, each on its own date column.

    Last touches and owners are still looked up in `history`, the full touch history. Keys with revenue or cost but no
    lead in the period are excluded.
    """
    return unrounded_mart(
        aggregate_all_postings(all_postings(period_sources, rules, history=history)),
        rules,
    )


def mart_by_month(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the mart for every calendar month in one pass, skipping rows without a timestamp.

    A key gets a row for each month in which it has a lead, revenue or cost, since sales lag their leads by weeks.
    """
    dated_postings = (
        df.filter(col("day").isNotNull()) for df in all_postings(sources, rules)
    )
    keys = ("month", *KEYS)
    exact_sums = aggregate_all_postings(
        (df.withColumn("month", month_start("day")) for df in dated_postings), keys
    )
    return round_metrics(
        with_metrics(
            to_reported_measures(fill_missing_measures(exact_sums), rules), keys
        )
    )


def build_deduplicated_mart(
    sources: Sources, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the mart after dropping duplicates and superseded versions, so a sale rejected later is not counted."""
    hot_keys = find_hot_keys(customer_keys(vars(sources)), "crm_id")
    return round_metrics(
        unrounded_mart(
            exact_measures(deduplicate_sources(sources), rules, busy=hot_keys), rules
        )
    )
