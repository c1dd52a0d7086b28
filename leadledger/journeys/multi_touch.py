"""Multi-touch attribution of each sale to its path: the customer's touches in the lookback window before the sale.

Joining sales to their paths would produce sales times touches rows per customer. Instead, each customer's touches are
numbered, so a path is a range of touch numbers. Its weight is added at the first touch of the range and subtracted
after the last, and a running sum then gives each touch its total credit from all paths that contain it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from leadledger.functions.numbers import or_zero
from leadledger.operators.joins import union_by_name
from leadledger.operators.skew import find_hot_keys
from leadledger.operators.timeline import Timeline, running_sum
from leadledger.plans.attribution import valid_sales
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.workspace import materialize

LOOKBACK = timedelta(days=30)

_TIMELINE = Timeline("crm_id", "created_at", tiebreak="seq")
_VALUES = ("sales", "revenue")
# Sentinel `seq` values that sort a path's boundary rows before and after all touches with the same timestamp.
_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1
# Shares are decimals so that a path subtracts exactly what it added. Spark drops the extra scale during addition.
_SHARE, _SHARE_PLACES = "decimal(36,17)", 13


def _is_touch() -> Column:
    return col("step").isNull()


def _path_boundaries(sales: DataFrame, lookback: timedelta) -> DataFrame:
    """Return two boundary rows per customer and sale time: `step` 1 at the start of the path and -1 at its end."""

    def make_boundary(timestamp: Column, seq: int, step: int) -> Column:
        return struct(
            timestamp.alias("created_at"),
            lit(seq).alias("seq"),
            lit(step).alias("step"),
        )

    sold_at = col("sold_at")
    paths = sales.groupBy("crm_id", col("created_at").alias("sold_at")).agg(
        count("*").cast("double").alias("sales"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    boundaries = array(
        make_boundary(sold_at - lit(lookback), _BEFORE_ALL, 1),
        make_boundary(sold_at, _AFTER_ALL, -1),
    )
    return paths.select("*", inline(boundaries))


def _number_touches(rows: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the running touch count as `number`, keeping only boundary rows and touches that are on a path."""
    scanned = timeline.scan(
        rows,
        number=running_sum(_is_touch().cast("long")),
        open_paths=running_sum(col("step")),
    )
    return scanned.filter(~_is_touch() | (col("open_paths") > 0)).drop("open_paths")


def _path_endpoints(boundaries: DataFrame) -> DataFrame:
    """Return each non-empty path's `length` and the `number` of its first (`step` 1) and last (`step` -1) touch."""

    def make_endpoint(number: Column, step: int) -> Column:
        return struct(number.alias("number"), lit(step).alias("step"))

    before, last = col("before"), col("last")
    endpoints = array(make_endpoint(before + 1, 1), make_endpoint(last, -1))
    return (
        boundaries.groupBy("crm_id", "sold_at", *_VALUES)
        .agg(F.min("number").alias("before"), F.max("number").alias("last"))
        .filter(last > before)
        .select("crm_id", *_VALUES, (last - before).alias("length"), inline(endpoints))
    )


def _attribute_to_touches(rows: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute each touch's credit under each attribution `model`, given touches and path endpoints."""
    aggregations = {}
    for model, step in {"first": 1, "last": -1}.items():
        for metric in _VALUES:
            value = when(col("step") == step, col(metric))
            share = F.round((value / col("length")).cast(_SHARE), _SHARE_PLACES)
            aggregations[f"{model}_{metric}"] = or_zero(F.sum(value))
            aggregations[f"{model}_{metric}_share"] = or_zero(F.sum(share)).cast(_SHARE)
    per_touch = rows.groupBy("crm_id", "number").agg(
        *(F.max(name).alias(name) for name in ("created_at", "seq", "utm_source")),
        *(total.alias(name) for name, total in aggregations.items()),
    )
    open_shares = {
        f"open_{metric}": running_sum(
            col(f"first_{metric}_share") - col(f"last_{metric}_share")
        )
        for metric in _VALUES
    }
    linear = {
        f"linear_{metric}": col(f"open_{metric}") + col(f"last_{metric}_share")
        for metric in _VALUES
    }
    models = (
        struct(
            lit(model).alias("model"),
            *(
                col(f"{model}_{metric}").cast("double").alias(metric)
                for metric in _VALUES
            ),
        )
        for model in ("first", "last", "linear")
    )
    return (
        timeline.scan(per_touch, **open_shares)
        .withColumns(linear)
        .select("utm_source", inline(array(*models)))
    )


def compare_attribution_models(
    conversions: DataFrame,
    touches: DataFrame,
    lookback: timedelta = LOOKBACK,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return sales and revenue per source under first-touch (`first`), last-touch (`last`) and `linear` attribution.

    The lookback window is inclusive at both ends. Sales with no touch in the window are excluded, so all models have
    the same totals.
    """
    sales = valid_sales(conversions, rules)
    valid_touches = touches.select("crm_id", "created_at", "seq", "utm_source").dropna(
        subset=["crm_id", "created_at"]
    )
    hot_keys = find_hot_keys(union_by_name([valid_touches, sales]), "crm_id")
    numbered = materialize(
        _TIMELINE.apply(
            union_by_name([valid_touches, _path_boundaries(sales, lookback)]),
            _number_touches,
            hot_keys,
        ),
        "paths",
    )
    touches_and_endpoints = union_by_name(
        [numbered.filter(_is_touch()), _path_endpoints(numbered.filter(~_is_touch()))]
    )
    return (
        _TIMELINE.apply(touches_and_endpoints, _attribute_to_touches, hot_keys)
        .filter(col("sales") > 0)
        .groupBy("model", "utm_source")
        .agg(*(F.sum(metric).alias(metric) for metric in _VALUES))
    )
