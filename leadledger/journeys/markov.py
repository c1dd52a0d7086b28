"""Markov attribution by removal effect: the share of conversion probability lost when a traffic source is removed.

Customer paths are modeled as a Markov chain from a start state, through the sources, to a sale or a loss. Let
V(a, b) be the expected number of visits to b for a walk from a. A walk from the start reaches source s with
probability V(start, s) / V(s, s), and from there ends in a sale with probability V(s, sale). Their product is the
conversion probability lost by removing s, so a single matrix V gives all removal effects.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    substr,
    when,
)

from leadledger.functions.numbers import or_zero, ratio
from leadledger.functions.predicates import is_sale
from leadledger.operators.joins import union_by_name
from leadledger.operators.timeline import (
    WindowFrame,
    Timeline,
    running_max,
    running_min,
)
from leadledger.sources.tables import store_table
from leadledger.sources.workspace import materialize, scratch_folder

# Source states are prefixed to avoid name collisions with the three special states.
START = "start"
SALE = "sale"
LOST = "lost"
SOURCE_PREFIX = "via "

# Iteration stops once no entry in the current power of the transition matrix exceeds this value.
CONVERGENCE_TOLERANCE = 1e-15


def transition_probabilities(touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return the transition matrix as (`origin`, `target`, `weight`). Paths end at the customer's first sale, if any."""
    touch_states = touches.select(
        "crm_id",
        "created_at",
        "seq",
        concat(lit(SOURCE_PREFIX), "utm_source").alias("state"),
    )
    sales = conversions.filter(is_sale()).select(
        col("sub_id_7").alias("crm_id"), "created_at", "seq"
    )

    def extract_transitions(events: DataFrame, timeline: Timeline) -> DataFrame:
        is_touch = col("state").isNotNull()
        sold_at = col("sold_at")
        scanned = timeline.scan(
            events,
            sold_at=running_min(col("created_at"), WindowFrame.WHOLE).only(~is_touch),
            previous=running_max(
                struct("created_at", "seq", "state"), WindowFrame.BEFORE
            ).only(is_touch),
        )
        return scanned.filter(
            is_touch & (sold_at.isNull() | (col("created_at") <= sold_at))
        ).select(
            coalesce("previous.state", lit(START)).alias("previous"),
            "state",
            when(sold_at.isNull(), LOST).otherwise(SALE).alias("ending"),
        )

    def build_delta(origin: str, target: str, sign: int) -> Column:
        signed_count = col("count") * sign
        return struct(
            col(origin).alias("origin"),
            col(target).alias("target"),
            signed_count.alias("steps"),
        )

    # Each touch adds a transition to the absorbing state and cancels its predecessor's, so only the last one remains.
    count_deltas = array(
        build_delta("previous", "state", 1),
        build_delta("state", "ending", 1),
        build_delta("previous", "ending", -1),
    )
    probability = col("steps") / F.sum("steps").over(Window.partitionBy("origin"))
    return (
        Timeline("crm_id", "created_at", tiebreak="seq")
        .apply(
            union_by_name([touch_states.dropna(), sales.dropna()]), extract_transitions
        )
        .groupBy("previous", "state", "ending")
        .count()
        .select(inline(count_deltas))
        .groupBy("origin", "target")
        .agg(F.sum("steps").alias("steps"))
        .filter(col("steps") > 0)
        .select("origin", "target", probability.alias("weight"))
    )


def _sum_matrix_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("origin", "target").agg(F.sum("weight").alias("weight"))


def _multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    joined = left.toDF("origin", "via", "first").join(
        right.toDF("via", "target", "second"), "via"
    )
    return joined.select(
        "origin", "target", (col("first") * col("second")).alias("weight")
    )


def _expected_visits(transitions: DataFrame) -> DataFrame:
    """Compute V = I + P + P^2 + ..., using joins for matrix products. Each iteration doubles the number of terms."""
    with scratch_folder(transitions.sparkSession, "chain") as scratch_dir:
        visits = transitions.select(
            "origin", col("origin").alias("target"), lit(1.0).alias("weight")
        ).distinct()
        power = transitions
        for iteration in count():
            if power.filter(col("weight") > CONVERGENCE_TOLERANCE).isEmpty():
                break
            visits = store_table(
                _sum_matrix_entries(
                    visits.unionByName(_multiply_matrices(visits, power))
                ),
                scratch_dir,
                f"visits_{iteration}",
            )
            power = store_table(
                _sum_matrix_entries(_multiply_matrices(power, power)),
                scratch_dir,
                f"power_{iteration}",
            )
        return materialize(visits, "visits")


def removal_effects(touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return each source's `removal_effect` and normalized `credit_share`. Both are null if no path ends in a sale."""
    visits = _expected_visits(
        materialize(transition_probabilities(touches, conversions), "chain")
    )

    def sum_weights(condition: Column) -> Column:
        return or_zero(F.sum(when(condition, col("weight"))))

    origin, target = col("origin"), col("target")
    conversion_probability = visits.agg(
        sum_weights((origin == START) & (target == SALE))
    ).scalar()
    state = when(origin == START, target).otherwise(origin)
    lost_probability = (
        sum_weights(origin == START)
        / sum_weights(origin == target)
        * sum_weights(target == SALE)
    )
    losses_by_source = (
        visits.filter(state.startswith(SOURCE_PREFIX))
        .groupBy(substr(state, lit(len(SOURCE_PREFIX) + 1)).alias("utm_source"))
        .agg(lost_probability.alias("lost_chance"))
    )
    return losses_by_source.select(
        "utm_source",
        ratio("lost_chance", conversion_probability).alias("removal_effect"),
        ratio("lost_chance", losses_by_source.agg(F.sum("lost_chance")).scalar()).alias(
            "credit_share"
        ),
    )
