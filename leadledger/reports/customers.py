"""Customer-level drill-down of the mart's retention measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadledger.functions.metrics import derived_metrics
from leadledger.functions.numbers import sum_money, uah_to_usd
from leadledger.functions.predicates import SALE
from leadledger.plans.attribution import count_events, get_customer_owners
from leadledger.plans.postings import customer_postings
from leadledger.rules import DEFAULT_RULES, Rules


def retention_ledger(
    touches: DataFrame,
    conversions: DataFrame,
    messages: DataFrame,
    card: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return credited repeat-sale revenue and credited message cost for every customer with an owner."""
    is_sale = col("action") == SALE
    totals = (
        customer_postings(conversions, messages, touches, card, rules)
        .groupBy("crm_id")
        .agg(
            count_events(is_sale).alias("retention_sales"),
            sum_money("retention_revenue").alias("retention_revenue"),
            count_events(~is_sale).alias("sends"),
            sum_money("cost_email").alias("cost_email"),
            uah_to_usd(sum_money("sms_uah"), rules).alias("cost_sms"),
        )
    )
    ledger = get_customer_owners(touches).join(totals, "crm_id", "left").fillna(0)
    return ledger.withColumn("retention_profit", derived_metrics()["retention_profit"])
