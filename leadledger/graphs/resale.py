"""Detect lead resale: partners passing customers to each other so the same lead is paid for more than once."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from leadledger.functions.predicates import is_registration
from leadledger.operators.components import connected_components
from leadledger.operators.skew import with_key_totals
from leadledger.operators.timeline import WindowFrame, Timeline, running_max
from leadledger.sources.workspace import materialize


def _partner_transitions(registrations: DataFrame, timeline: Timeline) -> DataFrame:
    """Return distinct (`crm_id`, `a`, `b`) where a customer registered with partner a and next with partner b."""
    with_previous = timeline.scan(
        registrations,
        previous=running_max(struct("created_at", "seq", "affid"), WindowFrame.BEFORE),
    )
    transitions = with_previous.select(
        "crm_id", col("previous.affid").alias("a"), col("affid").alias("b")
    )
    return transitions.filter(col("a") != col("b")).distinct()


def find_resale_rings(
    touches: DataFrame, min_customers: int = 2, min_share: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Assign each linked partner to a ring: its weakly connected component in the partner transition graph.

    An edge exists when at least `min_customers` distinct customers move from one partner to another, and they make up
    at least `min_share` of the source partner's registered customers.
    """
    registrations = (
        touches.filter(is_registration())
        .select("crm_id", "created_at", "seq", "affid")
        .dropna()
    )
    customer_counts = registrations.groupBy(col("affid").alias("partner_id")).agg(
        count_distinct("crm_id").alias("customers")
    )
    customer_counts = materialize(customer_counts, "partner_customers")

    transition_count = col("count")
    edges = (
        Timeline("crm_id", "created_at", tiebreak="seq")
        .apply(registrations, _partner_transitions)
        .groupBy("a", "b")
        .count()
        .filter(transition_count >= min_customers)
        .join(customer_counts.withColumnRenamed("partner_id", "a"), "a")
        .filter(
            transition_count * min_share.denominator
            >= col("customers") * min_share.numerator
        )
    )
    components = connected_components(edges).withColumnRenamed("node", "partner_id")
    ring_members = with_key_totals(
        components, "component", ring_id=F.min("partner_id"), ring_size=count("*")
    )
    return ring_members.join(customer_counts, "partner_id").select(
        "partner_id", "ring_id", "ring_size", "customers"
    )
