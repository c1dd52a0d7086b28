"""Approximate distinct customer counts per partner and audience overlap between networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from leadledger.functions.partner_keys import network_of
from leadledger.functions.predicates import is_lead
from leadledger.functions.times import month_start
from leadledger.operators.levels import aggregate_levels
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.workspace import materialize

# Sketches with 2^14 entries have a standard error of 0.8%.
SKETCH_BITS = 14
NETWORKS_PER_BLOCK = 16

LEAD_GROUPING_SETS = {
    "partner_month": ("partner_id", "month"),
    "partner": ("partner_id",),
    "month": ("month",),
    "total": (),
}


def _prepare_sketch_input(touches: DataFrame) -> DataFrame:
    """Keep touches with a customer and partner, and hash the customer key because sketches skip empty strings."""
    valid_touches = touches.filter(col("crm_id").isNotNull() & col("affid").isNotNull())
    return valid_touches.withColumn("customer", xxhash64("crm_id"))


def estimate_unique_leads(
    touches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count leads and estimate distinct customers for each of `LEAD_GROUPING_SETS`.

    Builds one HyperLogLog sketch per partner and month, then unions the sketches for the coarser grouping sets.
    """
    monthly_sketches = (
        _prepare_sketch_input(touches)
        .filter(is_lead(rules) & col("created_at").isNotNull())
        .groupBy(
            col("affid").alias("partner_id"), month_start("created_at").alias("month")
        )
        .agg(
            count("*").alias("leads"),
            hll_sketch_agg("customer", SKETCH_BITS).alias("sketch"),
        )
    )
    lead_count = F.sum("leads")
    customer_count = least(hll_sketch_estimate(hll_union_agg("sketch")), lead_count)
    return aggregate_levels(
        monthly_sketches,
        LEAD_GROUPING_SETS,
        lead_count.alias("all_leads"),
        customer_count.alias("unique_customers"),
    )


def _compare_network_pairs(sketches: DataFrame) -> DataFrame:
    """Return each unordered pair of networks once, using a self-join on hash blocks to distribute the work."""
    num_blocks = sketches.count() // NETWORKS_PER_BLOCK + 1

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches.select(
            col("network").alias(f"network_{suffix}"),
            col("sketch").alias(f"sketch_{suffix}"),
            pmod(F.hash("network"), lit(num_blocks)).alias(f"block_{suffix}"),
            explode(sequence(lit(0), lit(num_blocks - 1))).alias(
                f"block_{other_suffix}"
            ),
        )

    pairs = (
        build_join_side("a", "b")
        .hint("merge")
        .join(build_join_side("b", "a"), ["block_a", "block_b"])
    )
    return pairs.filter(col("network_a") < col("network_b"))


def estimate_network_overlap(touches: DataFrame) -> DataFrame:
    """Estimate the size of the customer intersection and union for each pair of networks.

    Each network is aggregated into one theta sketch of bounded size, which avoids a customer-level self-join.
    """
    sketches = (
        _prepare_sketch_input(touches)
        .groupBy(network_of("affid").alias("network"))
        .agg(theta_sketch_agg("customer", SKETCH_BITS).alias("sketch"))
    )
    return _compare_network_pairs(materialize(sketches, "audiences")).select(
        "network_a",
        "network_b",
        theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")).alias(
            "shared_customers"
        ),
        theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_BITS)).alias(
            "combined_customers"
        ),
    )
