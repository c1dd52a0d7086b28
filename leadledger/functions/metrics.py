"""The mart's base measures and derived metrics.

EPL is earnings per lead, CR the conversion rate, ROMI the return on marketing spend and GPM the gross profit margin.
Only the base measures are additive. To roll the mart up to another grain, sum them and recompute the metrics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from leadledger.functions.numbers import percent, ratio

KEYS = ("partner_id", "country")

COUNTS = ("registrations", "all_leads", "sales")
AMOUNTS = (
    "revenue",
    "retention_revenue",
    "cost_cpa",
    "cost_email",
    "cost_sms",
    "adsense_revenue",
)
BASE_MEASURES = (*COUNTS, *AMOUNTS)

# The mart's non-key columns, grouped into blocks, in output order.
LEAD_BLOCK = (
    "registrations",
    "all_leads",
    "unique_pct",
    "epl_primary",
    "epl_total",
    "sales",
    "cr_pct",
)
NEW_USER_BLOCK = ("revenue", "cost_cpa", "profit", "romi_new_user")
RETENTION_BLOCK = (
    "retention_revenue",
    "cost_email",
    "cost_sms",
    "retention_cost",
    "retention_profit",
    "romi_retention",
)
TOTAL_BLOCK = (
    "adsense_revenue",
    "revenue_tot",
    "cost_tot",
    "profit_tot",
    "gpm_pct",
    "romi_tot",
)
MART_MEASURES = (*LEAD_BLOCK, *NEW_USER_BLOCK, *RETENTION_BLOCK, *TOTAL_BLOCK)


def romi_pct(revenue: Column, cost: Column) -> Column:
    """Return profit as a percentage of cost, or null if the cost is zero."""
    return percent(revenue - cost, cost)


def derived_metrics() -> dict[str, Column]:
    """Return the fourteen derived metrics as expressions over the base measures. Division by zero yields null."""
    leads = col("all_leads")
    new_user_revenue = col("revenue")
    new_user_cost = col("cost_cpa")
    retention_revenue = col("retention_revenue")
    retention_cost = col("cost_email") + col("cost_sms")
    total_revenue = new_user_revenue + retention_revenue + col("adsense_revenue")
    total_cost = new_user_cost + retention_cost
    return {
        "unique_pct": percent("registrations", leads),
        "epl_primary": ratio(new_user_revenue, leads),
        "epl_total": ratio(total_revenue, leads),
        "cr_pct": percent("sales", leads),
        "profit": new_user_revenue - new_user_cost,
        "romi_new_user": romi_pct(new_user_revenue, new_user_cost),
        "retention_cost": retention_cost,
        "retention_profit": retention_revenue - retention_cost,
        "romi_retention": romi_pct(retention_revenue, retention_cost),
        "revenue_tot": total_revenue,
        "cost_tot": total_cost,
        "profit_tot": total_revenue - total_cost,
        "gpm_pct": percent(total_revenue - total_cost, total_revenue),
        "romi_tot": romi_pct(total_revenue, total_cost),
    }
