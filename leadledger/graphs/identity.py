"""Identity resolution: group customer keys that share a CRM card (`lead_id`), directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if

from leadledger.functions.predicates import is_registration
from leadledger.operators.components import connected_components
from leadledger.operators.skew import find_hot_keys, with_key_totals
from leadledger.sources.workspace import materialize


def resolve_identities(touches: DataFrame) -> DataFrame:
    """Map each customer key to its group's `person_id` (the minimum key), size and number of registered keys.

    Each key is linked only to the minimum key on the same CRM card, so a card with n keys produces n - 1 edges.
    """
    customer_cards = touches.filter(col("crm_id").isNotNull()).groupBy(
        "crm_id", "lead_id"
    )
    customer_cards = materialize(
        customer_cards.agg(bool_or(is_registration()).alias("registered")),
        "card_holders",
    )

    cards_with_min_key = with_key_totals(
        customer_cards.filter(col("lead_id").isNotNull()), "lead_id", b=F.min("crm_id")
    )
    edges = cards_with_min_key.select(col("crm_id").alias("a"), "b").filter(
        col("a") != col("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "crm_id")

    customers = (
        customer_cards.groupBy("crm_id")
        .agg(bool_or("registered").alias("registered"))
        .join(components, "crm_id", "left")
        .withColumn("component", coalesce("component", "crm_id"))
    )
    identities = with_key_totals(
        customers,
        "component",
        find_hot_keys(components, "component"),
        person_id=F.min("crm_id"),
        group_size=count("*"),
        registered_keys=count_if("registered"),
    )
    return identities.select("crm_id", "person_id", "group_size", "registered_keys")
