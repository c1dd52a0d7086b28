"""Score each partner's fraud risk from four rate-based signals.

Each rate becomes a z-score against all partners, as in a funnel plot with over-dispersion (Spiegelhalter, 2005).
Rates are arcsine-transformed so that a single rare event does not make a small partner an outlier.
The variance has two components: sampling variance, which is large for small partners, and between-partner variance,
which prevents very large partners from being flagged for harmless differences. The four z-scores are combined with
Stouffer's method, so the score is roughly standard normal for legitimate partners. Scores above 3 warrant review.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    sqrt,
    struct,
    when,
)

from leadledger.functions.numbers import or_zero, percent, ratio
from leadledger.functions.predicates import is_registration
from leadledger.journeys.activity import BURST_CLICKS, click_peaks
from leadledger.operators.joins import union_by_name
from leadledger.operators.ranks import with_rank
from leadledger.plans.attribution import valid_sales
from leadledger.plans.cleaning import VERSION_ORDER, get_latest_versions
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.workspace import materialize

# Numerator (suspicious cases) and denominator (all cases) columns for each signal's rate.
SIGNALS = {
    "declined": ("declined_charges", "charges"),
    "bursting": ("bursting_customers", "new_customers"),
    "repeated": ("repeated_registrations", "registrations"),
    "unconverted": ("unconverted_customers", "new_customers"),
}
# Z-scores grow only logarithmically beyond roughly this value, so that no single signal dominates.
TEMPERED_Z = 6.0

_SAMPLING_VARIANCE = 0.25


def partner_counts(
    touches: DataFrame,
    conversions: DataFrame,
    payouts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the `SIGNALS` counts per partner. A customer's first registration is new; all later ones are repeats."""
    registrations = (
        touches.filter(is_registration())
        .select("crm_id", "seq", col("affid").alias("partner_id"))
        .dropna()
    )
    click_bursts = click_peaks(touches).filter(col("peak_clicks") >= BURST_CLICKS)
    customers = (
        union_by_name([registrations, click_bursts, valid_sales(conversions, rules)])
        .groupBy("crm_id")
        .agg(
            min_by("partner_id", "seq").alias("partner_id"),
            count("peak_clicks").alias("bursts"),
            count("revenue").alias("sales"),
        )
    )
    charges = get_latest_versions(
        payouts.select("id", *VERSION_ORDER, "status", "partner_full_id"), "id"
    )
    partial_counts = union_by_name(
        [
            registrations.groupBy("partner_id").agg(count("*").alias("registrations")),
            customers.groupBy("partner_id").agg(
                count("*").alias("new_customers"),
                F.sum("bursts").alias("bursting_customers"),
                count_if(col("sales") == 0).alias("unconverted_customers"),
            ),
            charges.groupBy(col("partner_full_id").alias("partner_id")).agg(
                count("*").alias("charges"),
                count_if(col("status") == rules.declined_status).alias(
                    "declined_charges"
                ),
            ),
        ]
    )
    return (
        partial_counts.filter(col("partner_id").isNotNull())
        .groupBy("partner_id")
        .agg(
            *(
                or_zero(F.sum(name)).alias(name)
                for name in partial_counts.drop("partner_id").columns
            )
        )
        .withColumn(
            "repeated_registrations", col("registrations") - col("new_customers")
        )
    )


def _arcsine_transform(hits: str, cases: str) -> Column:
    """Arcsine-transform a rate, stabilizing its sampling variance at `_SAMPLING_VARIANCE` / cases for any rate."""
    return asin(sqrt(ratio(hits, cases)))


def _moments(hits: str, cases: str) -> Column:
    """Return an aggregate struct of the sums across all partners that `_z_score` needs."""
    sums = {
        "partners": count_if(col(cases) > 0),
        "hits": F.sum(hits),
        "cases": F.sum(cases),
        "squared_cases": F.sum(F.pow(cases, 2)),
        "angles": F.sum(col(cases) * _arcsine_transform(hits, cases)),
        "squared_angles": F.sum(col(cases) * _arcsine_transform(hits, cases) ** 2),
    }
    return struct(*(value.alias(name) for name, value in sums.items()))


def _z_score(hits: str, cases: str, moments: Row) -> Column:
    """Return a partner's z-score (0 without cases), using the DerSimonian-Laird between-partner variance estimate."""
    if moments.partners < 2 or moments.hits in (0, moments.cases):
        return lit(0.0)
    baseline = math.asin(math.sqrt(moments.hits / moments.cases))
    dispersion = moments.squared_angles - moments.angles**2 / moments.cases
    excess_dispersion = max(
        0.0, dispersion - (moments.partners - 1) * _SAMPLING_VARIANCE
    )
    between_variance = excess_dispersion / (
        moments.cases - moments.squared_cases / moments.cases
    )
    z_score = or_zero(
        (_arcsine_transform(hits, cases) - baseline)
        / sqrt(ratio(lit(_SAMPLING_VARIANCE), cases) + between_variance)
    )
    return TEMPERED_Z * asinh(z_score / TEMPERED_Z)


def rank_partners(counts: DataFrame) -> DataFrame:
    """Return the risk rank, score, strongest signal and four rates for each partner from `partner_counts`."""
    counts = materialize(counts, "partner_counts")
    moments = counts.agg(
        *(_moments(*columns).alias(name) for name, columns in SIGNALS.items())
    ).first()
    z_scores = {
        name: _z_score(*columns, moments[name]) for name, columns in SIGNALS.items()
    }
    top_signal = greatest(
        *(
            struct(z_scores[name].alias("z"), lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    scored = counts.withColumns(
        {
            "risk_score": sum(z_scores.values()) / math.sqrt(len(SIGNALS)),
            "main_signal": when(top_signal["z"] > 0, top_signal["name"]),
        }
    )
    rates = (
        percent(*columns).alias(f"{name}_pct") for name, columns in SIGNALS.items()
    )
    ranked = with_rank(
        materialize(scored, "scores"),
        "risk_score",
        into="risk_rank",
        spread_by=["partner_id"],
    )
    return ranked.select(
        "partner_id",
        "risk_rank",
        "risk_score",
        "main_signal",
        "registrations",
        "charges",
        *rates,
    )
