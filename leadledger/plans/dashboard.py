"""Dashboard serving layer: export the mart, filter it, split it into pages and roll it up."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from leadledger.functions.metrics import KEYS, MART_MEASURES, RETENTION_BLOCK
from leadledger.functions.partner_keys import network_of
from leadledger.operators.levels import aggregate_levels
from leadledger.plans.mart import MART_TABLE, filter_to_lead_spine, with_metrics
from leadledger.plans.postings import POSTED_MEASURES, to_reported_measures
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.spreadsheet import write_spreadsheet

PAGES = {
    "leads": ("registrations", "all_leads", "unique_pct", "cost_cpa"),
    "sales": (
        "sales",
        "cr_pct",
        "epl_primary",
        "revenue",
        "profit",
        "romi_new_user",
        *RETENTION_BLOCK,
    ),
    "ads": ("adsense_revenue",),
    "overview": (
        "epl_total",
        "revenue_tot",
        "cost_tot",
        "profit_tot",
        "gpm_pct",
        "romi_tot",
    ),
}

HIERARCHY = {
    "partner": ("network_id", "partner_id"),
    "network_country": ("network_id", "country"),
    "network": ("network_id",),
    "country": ("country",),
    "total": (),
}


def with_network(mart: DataFrame) -> DataFrame:
    """Insert `network_id` after `partner_id`."""
    other_cols = [name for name in mart.columns if name != "partner_id"]
    return mart.select(
        "partner_id", network_of("partner_id").alias("network_id"), *other_cols
    )


def export_mart(stored_mart: DataFrame, export_dir: str) -> DataFrame:
    """Write the mart with its network to `<export_dir>/partner_mart.csv`, and return the written fields as text."""
    df = with_network(stored_mart)
    path = f"{export_dir.rstrip('/')}/{MART_TABLE}.csv"
    return write_spreadsheet(df, path, order_by=KEYS).fillna("", ["network_id", *KEYS])


def filter_mart(
    mart: DataFrame,
    countries: Collection[str] | None = None,
    networks: Collection[str] | None = None,
    partners: Collection[str] | None = None,
) -> DataFrame:
    """Add `network_id` and return the rows that match all given filters. An empty collection matches no rows."""
    df = with_network(mart)
    for column, allowed_values in {
        "country": countries,
        "network_id": networks,
        "partner_id": partners,
    }.items():
        if allowed_values is not None:
            df = df.filter(col(column).isin(list(allowed_values)))
    return df


def page(mart: DataFrame, name: str) -> DataFrame:
    """Select the two key columns and the measures of the named page in `PAGES`."""
    return mart.select(*KEYS, *PAGES[name])


def unpivot_pages(mart: DataFrame) -> DataFrame:
    """Unpivot all pages to long format: one row per partner, country and measure."""
    page_name = coalesce(
        *(when(col("metric").isin(*metrics), name) for name, metrics in PAGES.items())
    )
    value_cols = [col(name).cast("double").alias(name) for name in MART_MEASURES]
    unpivoted_df = mart.unpivot(list(KEYS), value_cols, "metric", "value")
    return unpivoted_df.select(page_name.alias("page"), *unpivoted_df.columns)


def roll_up(measures_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate the output of `exact_measures`, restricted to the mart's keys, at every level of `HIERARCHY`.

    Ratios are derived from each group's own sums and are not rounded.
    """
    sums = (F.sum(name).alias(name) for name in POSTED_MEASURES)
    totals = aggregate_levels(
        with_network(filter_to_lead_spine(measures_df)), HIERARCHY, *sums
    )
    return with_metrics(
        to_reported_measures(totals, rules), ["level", "network_id", *KEYS]
    )
