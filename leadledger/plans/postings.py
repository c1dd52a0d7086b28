"""Postings: qualifying source rows projected to `day`, `partner_id`, `country` and their contribution to the measures.

The staging tables, the mart and the daily facts all aggregate the same postings. Amounts are still exact decimals,
and SMS cost is still in UAH, as `sms_uah`. Measures that do not apply to a posting are null or absent, so
aggregates can distinguish "no rows" from "rows that sum to 0".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from leadledger.functions.metrics import AMOUNTS, BASE_MEASURES, KEYS
from leadledger.functions.numbers import or_zero, repeated, uah_to_usd
from leadledger.functions.predicates import (
    EMAIL,
    SALE,
    SMS,
    in_paid_channel,
    is_approved,
    is_lead,
    is_partner_impression,
    is_registration,
    is_valid_sale,
)
from leadledger.functions.times import to_day
from leadledger.operators.skew import HotKeys
from leadledger.plans.attribution import (
    attribute_events,
    attribute_sends,
    billable_sends,
    get_credited_events,
    customer_events,
    retention_sales,
)
from leadledger.plans.pricing import price_card, with_fx_rate, with_rate
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.tables import Sources

POSTED_MEASURES = tuple(
    "sms_uah" if name == "cost_sms" else name for name in BASE_MEASURES
)


def _to_postings(
    df: DataFrame, time_col: str, partner_col: str, **measures: Column
) -> DataFrame:
    """Project rows with a partner and country to postings, keeping `seq` (arrival order) if the feed has it."""
    return df.filter(col(partner_col).isNotNull() & col("country").isNotNull()).select(
        to_day(time_col).alias("day"),
        col(partner_col).alias("partner_id"),
        "country",
        *{"seq"}.intersection(df.columns),
        *(value.alias(name) for name, value in measures.items()),
    )


def lead_postings(touches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return postings for registrations and logins from any source, counting rows rather than distinct customers."""
    leads = touches.filter(is_lead(rules))
    return _to_postings(
        leads,
        "created_at",
        "affid",
        registrations=is_registration().cast("long"),
        all_leads=lit(1),
    )


def sale_postings(conversions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return postings for valid affiliate-channel sales. A sale with a null id adds revenue but is not counted."""
    sales = conversions.filter(is_valid_sale(rules) & in_paid_channel(rules))
    sale_count = col("conversion_id").isNotNull().cast("long")
    return _to_postings(
        sales, "created_at", "sub_id_5", sales=sale_count, revenue=or_zero("revenue")
    )


def charge_postings(payouts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return postings for approved partner charges."""
    return _to_postings(
        payouts.filter(is_approved(rules)),
        "created_at",
        "partner_full_id",
        cost_cpa=or_zero("revenue"),
    )


def ad_postings(ad_events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return revenue postings for ads shown to a known partner's visitors."""
    impressions = ad_events.filter(is_partner_impression(rules))
    return _to_postings(
        impressions, "date", "aff_id", adsense_revenue=or_zero("total_revenue")
    )


def partner_postings(sources: Sources, rules: Rules = DEFAULT_RULES) -> list[DataFrame]:
    """Return postings for the four record types that carry their own partner id."""
    return [
        lead_postings(sources.touches, rules),
        sale_postings(sources.conversions, rules),
        charge_postings(sources.payouts, rules),
        ad_postings(sources.ad_events, rules),
    ]


def _amount_for_action(action: str, amount: Column | str) -> Column:
    return when(col("action") == action, or_zero(amount))


def _with_income(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "retention_revenue", _amount_for_action(SALE, "revenue")
    ).drop("revenue")


def _with_cost(events: DataFrame, card: DataFrame) -> DataFrame:
    price = repeated(col("rate.price"), col("events"))
    costs = {
        "cost_email": _amount_for_action(EMAIL, price),
        "sms_uah": _amount_for_action(SMS, price),
    }
    return with_rate(events, card).withColumns(costs)


def credited_postings(
    attributed: DataFrame, card: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return postings for credited customer events. The input must already have `last_touch` and `owner`."""
    return _with_cost(_with_income(get_credited_events(attributed, rules)), card)


def retention_postings(
    conversions: DataFrame, touches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return postings for credited repeat sales."""
    return _with_income(
        get_credited_events(
            attribute_events(retention_sales(conversions, rules), touches), rules
        )
    )


def message_postings(
    messages: DataFrame,
    touches: DataFrame,
    card: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return postings for credited emails and SMS, delivered or not. Messages with no matching rate cost 0."""
    return _with_cost(
        get_credited_events(attribute_sends(billable_sends(messages), touches), rules),
        card,
    )


def customer_postings(
    conversions: DataFrame,
    messages: DataFrame,
    touches: DataFrame,
    card: DataFrame,
    rules: Rules = DEFAULT_RULES,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute `retention_postings` and `message_postings` together, shuffling the touches only once."""
    return credited_postings(
        attribute_events(
            customer_events(conversions, messages, rules), touches, hot_keys
        ),
        card,
        rules,
    )


def _apply_daily_fx_rates(
    postings: DataFrame, fx_rates: DataFrame, rules: Rules
) -> DataFrame:
    """Rescale `sms_uah` so that converting it at the fixed exchange rate gives the USD cost at the daily rate."""
    price, dtype = col("sms_uah"), "decimal(38,18)"
    rescaled = price.cast("double") * float(rules.uah_per_usd) / col("uah_per_usd")
    return with_fx_rate(postings, fx_rates).withColumn(
        "sms_uah", coalesce(rescaled.cast(dtype), price.cast(dtype))
    )


def all_postings(
    sources: Sources,
    rules: Rules = DEFAULT_RULES,
    hot_keys: HotKeys | None = None,
    history: DataFrame | None = None,
) -> list[DataFrame]:
    """Return one DataFrame per posting type. If given, `history` replaces `sources.touches` for attribution."""
    card = price_card(sources.email_rates, sources.sms_rates)
    touches = sources.touches if history is None else history
    attributed = customer_postings(
        sources.conversions, sources.messages, touches, card, rules, hot_keys
    )
    if sources.fx_rates is not None:
        attributed = _apply_daily_fx_rates(attributed, sources.fx_rates, rules)
    return [*partner_postings(sources, rules), attributed]


def add_up(postings: DataFrame, by: Sequence[str] = KEYS) -> DataFrame:
    """Compute exact sums of the measures present in `postings`. The result can be re-aggregated."""
    measure_cols = [name for name in POSTED_MEASURES if name in postings.columns]
    return postings.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )


def fill_missing_measures(sums: DataFrame) -> DataFrame:
    """Fill null base measures with 0."""
    measures = {*POSTED_MEASURES, *BASE_MEASURES}
    return sums.withColumns(
        {name: or_zero(name) for name in sums.columns if name in measures}
    )


def to_reported_measures(sums: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cast exact amounts to doubles for publishing and convert `sms_uah` to `cost_sms` in USD."""

    def to_reported_column(name: str) -> Column:
        if name == "sms_uah":
            return uah_to_usd(col(name), rules).alias("cost_sms")
        return col(name).cast("double") if name in AMOUNTS else col(name)

    return sums.select(*map(to_reported_column, sums.columns))
