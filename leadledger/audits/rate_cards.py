"""Audits of gaps and overlaps in the manually maintained rate cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from leadledger.functions.numbers import or_zero, repeated
from leadledger.functions.predicates import EMAIL, SMS
from leadledger.operators.joins import union_by_name
from leadledger.operators.periods import range_join
from leadledger.plans.attribution import get_customer_owners
from leadledger.plans.pricing import CARD_KEYS, to_usd, with_card_keys, with_rate
from leadledger.rules import DEFAULT_RULES, Rules


def _daily_sends(messages: DataFrame, touches: DataFrame) -> DataFrame:
    """Count sends per action, country and date.

    Emails have no country. SMS messages take the country of the customer's owner and are dropped if there is none.
    They are pre-aggregated to one row per customer and date, so high-volume customers do not inflate the join.
    """
    dated_messages = messages.filter(col("date").isNotNull())
    email_counts = (
        dated_messages.filter(col("action") == EMAIL)
        .groupBy("action", "date")
        .agg(count("*").alias("sends"))
    )
    sms_counts = (
        dated_messages.filter(col("action") == SMS)
        .groupBy(col("subid").alias("crm_id"), "action", "date")
        .count()
        .join(get_customer_owners(touches).filter(col("country").isNotNull()), "crm_id")
        .groupBy("action", "country", "date")
        .agg(F.sum("count").alias("sends"))
    )
    return union_by_name([sms_counts, email_counts])


def find_gaps_and_overlaps(
    messages: DataFrame, touches: DataFrame, card: DataFrame
) -> DataFrame:
    """Find days whose sends match no rate card period (gap) or more than one (overlap)."""
    daily_sends = _daily_sends(messages, touches)
    issue_type = when(col("periods") == 0, "gap").otherwise("overlap")
    return (
        range_join(with_card_keys(daily_sends), card, "date", CARD_KEYS, "left")
        .groupBy(*daily_sends.columns)
        .agg(count("dt_from").alias("periods"))
        .filter(col("periods") != 1)
        .select(
            "action", "country", "date", "periods", issue_type.alias("problem"), "sends"
        )
    )


def period_usage(
    messages: DataFrame,
    touches: DataFrame,
    card: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each rate card row with its covered and priced send counts and the USD cost of the priced sends.

    A row prices fewer sends than it covers when a later row overrides it.
    """
    daily_sends = with_card_keys(
        with_rate(_daily_sends(messages, touches), card, "date")
    )
    usage = (
        range_join(daily_sends, card, "date", CARD_KEYS)
        .groupBy("action", "seq")
        .agg(
            F.sum("sends").alias("covered_sends"),
            F.sum(when(col("rate.seq") == col("seq"), col("sends"))).alias(
                "priced_sends"
            ),
        )
    )
    return card.join(usage, ["action", "seq"], "left").select(
        "action",
        col("seq").alias("rate_seq"),
        when(col("action") == SMS, col("card_country")).alias("country"),
        "dt_from",
        "dt_to",
        *(or_zero(name).alias(name) for name in ("covered_sends", "priced_sends")),
        to_usd(or_zero(repeated(col("price"), col("priced_sends"))), rules).alias(
            "cost_usd"
        ),
    )
