"""Reconciliation of the mart's totals against the tracker, the message log and the direct profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from leadledger.functions.metrics import KEYS
from leadledger.functions.numbers import sum_money, or_zero, ratio, repeated
from leadledger.functions.predicates import (
    is_false_or_null,
    has_known_labels,
    in_paid_channel,
    in_retention_channel,
    is_delivered,
    is_sale,
    is_valid_sale,
)
from leadledger.functions.times import to_day
from leadledger.operators.joins import spine_join, union_by_name
from leadledger.plans import direct
from leadledger.plans.attribution import (
    attribute_events,
    attribute_sends,
    billable_sends,
    count_events,
    is_paid,
    retention_sales,
)
from leadledger.plans.postings import (
    to_reported_measures,
    customer_postings,
    lead_postings,
    sale_postings,
    fill_missing_measures,
)
from leadledger.plans.pricing import to_usd, price_card, with_rate
from leadledger.plans.staging import aggregate_all_postings
from leadledger.rules import DEFAULT_RULES, Rules

# Measures that differ between the direct and attributed profiles.
COMPARED_MEASURES = ("sales", "revenue", "retention_revenue", "cost_email", "cost_sms")


def money_without_leads(measures: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the `exact_measures` rows that the mart drops for having no leads.

    `partner_known` is true if the partner has leads in another country.
    """
    has_leads = col("all_leads").isNotNull()
    flagged = measures.withColumn(
        "partner_known", bool_or(has_leads).over(Window.partitionBy("partner_id"))
    )
    return to_reported_measures(
        fill_missing_measures(
            flagged.filter(~has_leads).drop("registrations", "all_leads")
        ),
        rules,
    )


def compare_profiles(
    touches: DataFrame,
    messages: DataFrame,
    conversions: DataFrame,
    email_rates: DataFrame,
    sms_rates: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the attributed value, direct value and their ratio per mart key and measure in `COMPARED_MEASURES`."""
    attributed_postings = customer_postings(
        conversions, messages, touches, price_card(email_rates, sms_rates), rules
    )
    attributed_totals = aggregate_all_postings(
        [
            lead_postings(touches, rules),
            sale_postings(conversions, rules),
            attributed_postings,
        ]
    )
    touch_counts = direct.TouchCounts(touches)
    direct_tables = [
        direct.sales(conversions, rules),
        direct.retention_revenue(conversions, touch_counts, rules),
        direct.email_cost(messages, touch_counts, email_rates),
        direct.sms_cost(messages, touch_counts, sms_rates, rules),
    ]
    direct_aliases = {name: f"direct_{name}" for name in COMPARED_MEASURES}
    joined = spine_join(
        to_reported_measures(
            attributed_totals.filter(col("all_leads").isNotNull()), rules
        ),
        (table.withColumnsRenamed(direct_aliases) for table in direct_tables),
        KEYS,
    )
    measure_structs = (
        struct(
            lit(name).alias("measure"),
            or_zero(name).cast("double").alias("attributed_value"),
            or_zero(direct_aliases[name]).cast("double").alias("direct_value"),
        )
        for name in COMPARED_MEASURES
    )
    unpivoted = joined.select(*KEYS, inline(array(*measure_structs)))
    return unpivoted.withColumn("ratio", ratio("direct_value", "attributed_value"))


def _flag_no_leads(totals: DataFrame, touches: DataFrame, rules: Rules) -> DataFrame:
    """Replace a booked `outcome` with `no_leads` for keys missing from the mart. `totals` has a few rows per key."""
    mart_keys = (
        lead_postings(touches, rules)
        .select(*KEYS)
        .distinct()
        .withColumn("in_mart", lit(True))
    )
    booked_without_leads = col("outcome").startswith("booked") & col("in_mart").isNull()
    outcome = when(booked_without_leads, "no_leads").otherwise(col("outcome"))
    return totals.join(mart_keys, list(KEYS), "left").withColumn("outcome", outcome)


def _touch_rejection_reason(rules: Rules) -> Column:
    """Return the reason an event fails last-touch attribution, or null if it qualifies."""
    return when(col("last_touch").isNull(), "no_touch").when(
        ~is_paid("last_touch", rules), "other_source"
    )


def revenue_outcomes(
    conversions: DataFrame, touches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate row counts and revenue by country and outcome.

    Each conversion is either booked or labeled with the first check it fails.
    """
    no_key_outcome = when(
        col("partner_id").isNull() | col("country").isNull(), "no_key"
    )

    attributed = attribute_events(retention_sales(conversions, rules), touches)
    repeat_sales = attributed.withColumn("partner_id", col("owner.partner_id"))
    repeat_outcome = coalesce(
        _touch_rejection_reason(rules), no_key_outcome, lit("booked_retention")
    )

    other_conversions = conversions.filter(
        is_false_or_null(is_valid_sale(rules) & in_retention_channel(rules))
    )
    other_outcome = (
        when(is_false_or_null(is_sale()), "not_sale")
        .when(is_false_or_null(has_known_labels(rules)), "noise")
        .when(is_false_or_null(in_paid_channel(rules)), "other_channel")
        .otherwise(coalesce(no_key_outcome, lit("booked_new")))
    )

    classified = union_by_name(
        [
            repeat_sales.withColumn("outcome", repeat_outcome),
            other_conversions.withColumns(
                {
                    "partner_id": col("sub_id_5"),
                    "outcome": other_outcome,
                    "events": lit(1),
                }
            ),
        ]
    )
    totals_by_key = classified.groupBy(*KEYS, "outcome").agg(
        count_events().alias("events"), F.sum("revenue").alias("revenue")
    )
    return (
        _flag_no_leads(totals_by_key, touches, rules)
        .groupBy("country", "outcome")
        .agg(count_events().alias("row_count"), sum_money("revenue").alias("revenue"))
    )


def message_outcomes(
    messages: DataFrame,
    touches: DataFrame,
    card: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate sends and cost by action and outcome, with subtotals for undelivered messages."""
    sends = attribute_sends(
        billable_sends(messages, "postback_status"), touches
    ).withColumns(
        {
            "day": to_day("created_at"),
            "partner_id": col("owner.partner_id"),
            "country": col("owner.country"),
        }
    )
    outcome = coalesce(
        when(col("owner").isNull(), "no_owner"),
        _touch_rejection_reason(rules),
        when(col("country").isNull(), "no_country").when(
            col("rate.price").isNull(), "no_price"
        ),
        lit("booked"),
    )
    totals_by_key = (
        with_rate(sends, card)
        .groupBy(
            *KEYS,
            "action",
            outcome.alias("outcome"),
            is_false_or_null(is_delivered(rules)).alias("undelivered"),
        )
        .agg(
            count_events().alias("events"),
            F.sum(repeated(col("rate.price"), col("events"))).alias("price"),
        )
    )
    is_undelivered = col("undelivered")
    return (
        _flag_no_leads(totals_by_key, touches, rules)
        .groupBy("action", "outcome")
        .agg(
            count_events().alias("sends"),
            to_usd(sum_money("price"), rules).alias("cost_usd"),
            count_events(is_undelivered).alias("undelivered_sends"),
            to_usd(sum_money(when(is_undelivered, col("price"))), rules).alias(
                "undelivered_cost_usd"
            ),
        )
    )
