"""The *direct* profile: named views that reproduce the results of plain warehouse SQL.

It applies no noise filter or attribution, and it keeps null keys as groups. It joins repeat sales and messages to
every touch of their customer, so the join fan-out **overstates retention revenue and costs by counting them once per
touch**. Use it to reconcile with such a warehouse, not to evaluate partners.

The fan-out is never materialized. Each side is pre-aggregated per customer, and sums are multiplied by the touch
count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from leadledger.functions.numbers import repeated, uah_to_usd
from leadledger.functions.predicates import (
    EMAIL,
    SMS,
    in_paid_channel,
    in_retention_channel,
    is_approved,
    is_lead,
    is_partner_impression,
    is_registration,
    is_sale,
)
from leadledger.operators.joins import broadcast_if_small
from leadledger.operators.periods import range_join
from leadledger.operators.skew import find_hot_keys, salted_join
from leadledger.plans.mart import join_staging
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.tables import Sources
from leadledger.sources.workspace import materialize

VIEW_PREFIX = "direct_"
MART_VIEW = VIEW_PREFIX + "partner_mart"


def _aggregate_per_key(
    df: DataFrame, partner_col: str, **measures: Column
) -> DataFrame:
    grouped = df.groupBy(col(partner_col).alias("partner_id"), "country")
    return grouped.agg(*(value.alias(name) for name, value in measures.items()))


def _nullable_sum(amount: Column | str) -> Column:
    """Sum `amount` as a double. As in SQL, the result is null if all inputs are null."""
    return F.sum(amount).cast("double")


class TouchCounts:
    """Touch and lead counts per customer, partner and country, materialized so the touches are scanned only once."""

    def __init__(self, touches: DataFrame, rules: Rules = DEFAULT_RULES) -> None:
        counts = touches.groupBy("crm_id", "affid", "country").agg(
            count("*").alias("touches"),
            count_if(is_lead(rules) & is_registration()).alias("registrations"),
            count_if(is_lead(rules)).alias("all_leads"),
        )
        self._all = materialize(counts, "touch_counts")
        self.counts = self._all.filter(col("crm_id").isNotNull()).select(
            "crm_id", "affid", "country", "touches"
        )
        self.countries = self.counts.select("crm_id", "country").distinct()
        self._busy = find_hot_keys(self.counts, "crm_id")

    def leads(self) -> DataFrame:
        """Return the same result as the module-level `leads`, using the precomputed counts."""
        lead_counts = self._all.filter(col("all_leads") > 0)
        return _aggregate_per_key(
            lead_counts,
            "affid",
            registrations=F.sum("registrations"),
            all_leads=F.sum("all_leads"),
        )

    def multiply(
        self, per_customer: DataFrame, on: Sequence[str] = ("crm_id",)
    ) -> DataFrame:
        """Join a table with few rows per customer to the counts, and multiply its `amount` by the touch count."""
        joined_df = salted_join(
            self.counts,
            per_customer,
            on,
            spread_by=["affid", "country"],
            busy=self._busy,
        )
        return joined_df.withColumn("amount", repeated(col("amount"), col("touches")))


def _select_sends(messages: DataFrame, action: str) -> DataFrame:
    return messages.filter(col("action") == action).select(
        col("subid").alias("crm_id"), "date"
    )


def _closed_periods(rates: DataFrame) -> DataFrame:
    """Drop open-ended periods to match SQL, where `date < dt_to` is never true for a null `dt_to`."""
    return rates.filter(col("dt_to").isNotNull()).drop("seq")


def leads(touches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    lead_touches = touches.filter(is_lead(rules))
    return _aggregate_per_key(
        lead_touches,
        "affid",
        registrations=count_if(is_registration()),
        all_leads=count("*"),
    )


def sales(conversions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    paid_sales = conversions.filter(is_sale() & in_paid_channel(rules))
    return _aggregate_per_key(
        paid_sales, "sub_id_5", sales=count("*"), revenue=_nullable_sum("revenue")
    )


def acquisition_cost(payouts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _aggregate_per_key(
        payouts.filter(is_approved(rules)),
        "partner_full_id",
        cost_cpa=_nullable_sum("revenue"),
    )


def ad_revenue(ad_events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _aggregate_per_key(
        ad_events.filter(is_partner_impression(rules)),
        "aff_id",
        adsense_revenue=_nullable_sum("total_revenue"),
    )


def retention_revenue(
    conversions: DataFrame, touch_counts: TouchCounts, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum repeat sale revenue once per touch, grouped by the touch's partner and the sale's country."""
    per_customer = (
        conversions.filter(is_sale() & in_retention_channel(rules))
        .groupBy(col("sub_id_7").alias("crm_id"), col("country").alias("sale_country"))
        .agg(F.sum("revenue").alias("amount"))
    )
    weighted_df = touch_counts.multiply(per_customer).withColumn(
        "country", col("sale_country")
    )
    return _aggregate_per_key(
        weighted_df, "affid", retention_revenue=_nullable_sum("amount")
    )


def email_cost(
    messages: DataFrame, touch_counts: TouchCounts, email_rates: DataFrame
) -> DataFrame:
    """Sum email cost once per touch and matching rate period, grouped by the touch's partner and country."""
    priced_sends = range_join(
        _select_sends(messages, EMAIL), _closed_periods(email_rates), "date"
    )
    per_customer = priced_sends.groupBy("crm_id").agg(F.sum("cost_usd").alias("amount"))
    return _aggregate_per_key(
        touch_counts.multiply(per_customer), "affid", cost_email=_nullable_sum("amount")
    )


def sms_cost(
    messages: DataFrame,
    touch_counts: TouchCounts,
    sms_rates: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum SMS cost once per touch and matching rate period for that touch's country.

    Sends are pre-aggregated per customer and day before the join to the customer's countries that have a rate card.
    """
    periods = _closed_periods(sms_rates)
    countries = touch_counts.countries.join(
        broadcast_if_small(periods.select("country")), "country", "left_semi"
    )
    daily_sends = (
        _select_sends(messages, SMS)
        .groupBy("crm_id", "date")
        .agg(count("*").alias("sends"))
    )
    per_country = (
        range_join(
            daily_sends.join(countries, "crm_id"), periods, "date", by=["country"]
        )
        .groupBy("crm_id", "country")
        .agg(F.sum(repeated(col("cost_uah"), col("sends"))).alias("amount"))
    )
    weighted_df = touch_counts.multiply(per_country, on=["crm_id", "country"])
    return _aggregate_per_key(
        weighted_df, "affid", cost_sms=uah_to_usd(F.sum("amount"), rules)
    )


def build_staging_tables(
    sources: Sources, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Build the seven staging tables, keyed by the same names as in the staging layer."""
    touch_counts = TouchCounts(sources.touches, rules)
    return {
        "leads": touch_counts.leads(),
        "sales": sales(sources.conversions, rules),
        "retention_revenue": retention_revenue(
            sources.conversions, touch_counts, rules
        ),
        "acquisition_cost": acquisition_cost(sources.payouts, rules),
        "email_cost": email_cost(sources.messages, touch_counts, sources.email_rates),
        "sms_cost": sms_cost(sources.messages, touch_counts, sources.sms_rates, rules),
        "ad_revenue": ad_revenue(sources.ad_events, rules),
    }


def register_views(sources: Sources, rules: Rules = DEFAULT_RULES) -> None:
    """Register the staging tables (`direct_leads`, `direct_sales`, etc.) and `direct_partner_mart` as temp views."""
    tables = build_staging_tables(sources, rules)
    for name, table in tables.items():
        table.createOrReplaceTempView(VIEW_PREFIX + name)
    join_staging(tables).withColumnRenamed(
        "all_leads", "leads"
    ).createOrReplaceTempView(MART_VIEW)
