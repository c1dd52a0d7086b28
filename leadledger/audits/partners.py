"""Audits of partner keys, customer ownership and partner charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from leadledger.functions.metrics import KEYS
from leadledger.functions.numbers import sum_money, or_zero, ratio
from leadledger.functions.partner_keys import partner_key
from leadledger.functions.predicates import is_registration
from leadledger.functions.times import month_start
from leadledger.operators.joins import union_by_name
from leadledger.plans.cleaning import VERSION_ORDER, get_latest_versions
from leadledger.plans.postings import charge_postings
from leadledger.rules import DEFAULT_RULES, Rules


def validate_partner_keys(payouts: DataFrame) -> DataFrame:
    """Rebuild each charge's partner key from its network and affiliate, and validate the exported key against it."""
    rebuilt_key = col("partner_id")
    exported_key = col("partner_full_id")
    validation_status = (
        when(rebuilt_key.isNull(), "no_network")
        .when(exported_key.isNull(), "filled")
        .when(rebuilt_key == exported_key, "same")
        .otherwise("differs")
    )
    keyed_payouts = payouts.withColumn(
        "partner_id", partner_key("network_id", "affiliates_params5")
    )
    return keyed_payouts.select("seq", "partner_id", validation_status.alias("verdict"))


def compare_cost_by_partner_key(
    payouts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the approved charge totals per partner and country that differ between exported and rebuilt keys.

    A charge without a network keeps its exported key.
    """
    rebuilt_key = coalesce(
        partner_key("network_id", "affiliates_params5"), "partner_full_id"
    )
    exported_charges = charge_postings(payouts, rules).withColumnRenamed(
        "cost_cpa", "exported"
    )
    rebuilt_charges = charge_postings(
        payouts.withColumn("partner_full_id", rebuilt_key), rules
    )
    correction = or_zero(F.sum("cost_cpa")) - or_zero(F.sum("exported"))
    return (
        union_by_name([exported_charges, rebuilt_charges])
        .groupBy(*KEYS)
        .agg(
            sum_money("exported").alias("exported_cost"),
            sum_money("cost_cpa").alias("rebuilt_cost"),
            correction.cast("double").alias("correction"),
        )
        .filter(col("correction") != 0)
    )


def find_ownership_conflicts(touches: DataFrame) -> DataFrame:
    """Find customers with touches from multiple partners, with the owner and first and last partner by event time."""
    event_time_order = when(
        col("created_at").isNotNull(), struct("created_at", "seq", "affid")
    )
    conflicts = (
        touches.dropna(subset=["crm_id", "affid"])
        .groupBy("crm_id")
        .agg(
            count_distinct("affid").alias("partners"),
            min_by("affid", "seq").alias("owner_partner_id"),
            F.min(event_time_order)["affid"].alias("earliest_partner_id"),
            F.max(event_time_order)["affid"].alias("latest_partner_id"),
        )
        .filter(col("partners") > 1)
    )
    owner_differs = col("earliest_partner_id") != col("owner_partner_id")
    return conflicts.withColumn("order_matters", owner_differs.eqNullSafe(True))


def reconcile_charges_with_registrations(
    payouts: DataFrame, touches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare currently approved charges with distinct registered customers per partner, country and month.

    Charges beyond the customer count are reported as excess, valued at the month's average charge.
    """
    versions = payouts.select(
        "id",
        *VERSION_ORDER,
        "status",
        "created_at",
        "partner_full_id",
        "country",
        "revenue",
    )
    monthly_charges = (
        charge_postings(get_latest_versions(versions, "id"), rules)
        .filter(col("day").isNotNull())
        .groupBy(*KEYS, month_start("day").alias("month"))
        .agg(count("*").alias("charges"), F.sum("cost_cpa").alias("cost_cpa"))
    )
    monthly_registrations = (
        touches.filter(is_registration())
        .select(
            col("affid").alias("partner_id"),
            "country",
            month_start("created_at").alias("month"),
            "crm_id",
        )
        .dropna()
        .groupBy(*KEYS, "month")
        .agg(count_distinct("crm_id").alias("registered"))
    )
    return (
        union_by_name([monthly_charges, monthly_registrations])
        .groupBy(*KEYS, "month")
        .agg(
            or_zero(F.sum("charges")).alias("charges"),
            sum_money("cost_cpa").alias("cost_cpa"),
            or_zero(F.sum("registered")).alias("registered"),
        )
        .withColumn(
            "excess_charges", greatest(col("charges") - col("registered"), lit(0))
        )
        .withColumn(
            "excess_cost",
            or_zero(ratio(col("cost_cpa") * col("excess_charges"), "charges")),
        )
    )
