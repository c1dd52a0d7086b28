"""Predict a lead's conversion probability and revenue from its first day of activity.

Both models are L2-regularised logistic regressions over the same features: the customer's activity in the 24
hours after their first registration, and that registration's acquisition attributes. Labels come from the period
after the feature window.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    greatest,
    inline,
    lit,
    log,
    log1p,
    lower,
    posexplode,
    stddev_pop,
    struct,
    tanh,
    trim,
    when,
)

from leadledger.functions.numbers import sum_money, or_zero
from leadledger.functions.partner_keys import network_of
from leadledger.functions.predicates import is_offer_click
from leadledger.functions.times import in_period, midnight
from leadledger.journeys.lifecycle import apply_to_customer_journeys, is_purchase
from leadledger.models.slots import UsedSlots
from leadledger.operators.timeline import Timeline
from leadledger.plans.attribution import valid_sales
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.workspace import materialize

FEATURE_WINDOW = timedelta(hours=24)

# Event counts saturate around this value, so that bots do not dominate the fit.
SATURATION = 30
# Country, source, network and partner values are hashed. This many slots per value keeps collisions rare.
SLOTS_PER_FEATURE = 10
# Regularisation acts like a prior of about this many average customers, so it shrinks rare features the most.
PRIOR_CUSTOMERS = 40
# Revenue is soft-capped this many standard deviations above the mean in log space. With untransformed moments,
# a shared account with the revenue of thousands of customers would inflate the cap.
OUTLIER_SIGMAS = 3
# Matches the precision of the fit. Further digits would only reflect task completion order.
PREDICTION_DECIMALS = 6

_ACTIVITY_FEATURES = ("offer_clicks", "logins", "touches", "sales")
_CATEGORICAL_FEATURES = ("country", "source", "network", "partner")


@dataclass(frozen=True)
class StudyConfig:
    """Train on customers who started before `train_before`; score those from `score_from` to `score_before`."""

    horizon: timedelta
    train_before: date
    score_from: date
    score_before: date

    def __post_init__(self) -> None:
        if self.train_before + self.horizon > self.score_from:
            raise ValueError(
                "the training customers' outcomes must be known before the first customer is scored"
            )

    def is_training(self) -> Column:
        return col("started_at") < midnight(self.train_before)

    def is_scored(self) -> Column:
        return in_period(col("started_at"), self.score_from, self.score_before)


def _categorical_features() -> dict[str, Column]:
    """Return expressions for the registration's country, source, network and partner."""
    country, source = (
        lower(trim(f"start.{name}")) for name in ("country", "utm_source")
    )
    return dict(
        zip(
            _CATEGORICAL_FEATURES,
            (country, source, network_of("start.affid"), col("start.affid")),
            strict=True,
        )
    )


def build_customer_features(
    touches: DataFrame,
    conversions: DataFrame,
    study: StudyConfig,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per study customer with features, plus `later_sales` and `later_revenue` up to the horizon."""
    elapsed = col("created_at") - col("start.created_at")
    in_feature_window = elapsed.between(lit(timedelta(0)), lit(FEATURE_WINDOW))
    later_revenue = when(
        (elapsed > lit(FEATURE_WINDOW)) & (elapsed <= lit(study.horizon)),
        col("revenue"),
    )
    event_filters = (
        is_offer_click(),
        col("action") == "login",
        ~is_purchase(),
        is_purchase(),
    )
    counts = (
        count_if(in_feature_window & event_filter) for event_filter in event_filters
    )
    damped_counts = (
        log1p(count * SATURATION / (count + SATURATION)) for count in counts
    )
    activity_aggs = [
        value.alias(name)
        for name, value in zip(_ACTIVITY_FEATURES, damped_counts, strict=True)
    ]
    outcome_aggs = [
        F.count(later_revenue).alias("later_sales"),
        sum_money(later_revenue).alias("later_revenue"),
    ]

    def aggregate_by_customer(df: DataFrame, _: Timeline) -> DataFrame:
        return (
            df.withColumn("started_at", col("start.created_at"))
            .filter(study.is_training() | study.is_scored())
            .groupBy("crm_id", "started_at", "start")
            .agg(*activity_aggs, *outcome_aggs)
        )

    sales = valid_sales(conversions, rules)
    customers = apply_to_customer_journeys(
        touches, sales, aggregate_by_customer, "affid", "country", "utm_source"
    )
    return customers.withColumns(_categorical_features()).drop("start")


def _constant_columns_transformer(**values: float) -> SQLTransformer:
    columns = ", ".join(
        f"double({value!r}) AS {name}" for name, value in values.items()
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")


def train_share(
    examples: DataFrame, unit: Callable[[float], float] = lambda mean: 1.0
) -> PipelineModel:
    """Fit a fractional logistic regression to a `label` in [0, 1]. Without label variance, return a constant model.

    Each fractional label becomes a weighted positive and a weighted negative example (Papke and Wooldridge, 1996).
    `unit` maps the mean label to the factor by which `predict` scales the predicted share.
    """
    num_examples, mean, stddev = examples.agg(
        F.count("*"), or_zero(avg("label")), stddev_pop("label")
    ).first()
    if not stddev:
        return PipelineModel(
            [_constant_columns_transformer(share=mean, unit=unit(mean))]
        )

    def build_weighted_label(label: float, weight: Column) -> Column:
        return struct(lit(label).alias("label"), weight.alias("weight"))

    weighted_labels = array(
        build_weighted_label(1.0, col("label")),
        build_weighted_label(0.0, 1 - col("label")),
    )
    weighted_examples = examples.select(
        *_ACTIVITY_FEATURES, *_CATEGORICAL_FEATURES, inline(weighted_labels)
    ).filter(col("weight") > 0)
    num_features = (
        len(_ACTIVITY_FEATURES)
        + examples.select(posexplode(array(*_CATEGORICAL_FEATURES))).distinct().count()
    )
    num_slots = 1 << (num_features * SLOTS_PER_FEATURE).bit_length()
    stages = [
        FeatureHasher(
            inputCols=[*_ACTIVITY_FEATURES, *_CATEGORICAL_FEATURES],
            outputCol="features",
            numFeatures=num_slots,
        ),
        UsedSlots(),
        LogisticRegression(
            regParam=PRIOR_CUSTOMERS / num_examples,
            standardization=False,
            weightCol="weight",
        ),
        _constant_columns_transformer(unit=unit(mean)),
    ]
    return Pipeline(stages=stages).fit(weighted_examples)


def train_amount(examples: DataFrame) -> PipelineModel:
    """Fit a non-negative `label` by mapping it to [0, 1] with a scaled tanh that is nearly linear for typical amounts.

    This makes effects multiplicative, limits an outlier's weight to that of a few customers and keeps predictions finite.
    """
    log_label = log("label")
    (scale,) = examples.agg(
        exp(or_zero(avg(log_label) + OUTLIER_SIGMAS * stddev_pop(log_label)))
    ).first()
    scaled_examples = examples.withColumn("label", tanh(col("label") / scale))
    return train_share(
        scaled_examples,
        unit=lambda mean: scale * math.atanh(mean) / mean if mean else scale,
    )


def predict(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add a `prediction` column using a model from `train_share` or `train_amount`."""
    scored = model.transform(customers)
    share = (
        col("share") if "share" in scored.columns else vector_to_array("probability")[1]
    )
    return scored.withColumn(
        "prediction", F.round(share * col("unit"), PREDICTION_DECIMALS)
    )


def _train_and_score(
    features: DataFrame,
    train_fn: Callable[[DataFrame], PipelineModel],
    label: Column,
    study: StudyConfig,
    model_path: str,
) -> DataFrame:
    features = materialize(features, "features")
    train_fn(
        features.filter(study.is_training()).withColumn("label", label.cast("double"))
    ).save(model_path)
    return predict(PipelineModel.load(model_path), features.filter(study.is_scored()))


def predict_conversion(
    touches: DataFrame,
    conversions: DataFrame,
    study: StudyConfig,
    model_path: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each scored customer's `probability` of a valid sale within the horizon, and the actual outcome.

    The model is saved to `model_path`, which must not exist yet, and reloaded from there for scoring.
    """
    converted = col("later_sales") > 0
    features = build_customer_features(touches, conversions, study, rules)
    scored = _train_and_score(features, train_share, converted, study, model_path)
    return scored.select(
        "crm_id", converted.alias("converted"), col("prediction").alias("probability")
    )


def predict_value(
    touches: DataFrame,
    conversions: DataFrame,
    study: StudyConfig,
    model_path: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each scored customer's predicted and actual revenue within the horizon.

    See `predict_conversion` for `model_path`.
    """
    clipped_revenue = greatest("later_revenue", lit(0.0))
    features = build_customer_features(touches, conversions, study, rules)
    scored = _train_and_score(
        features, train_amount, clipped_revenue, study, model_path
    )
    return scored.select(
        "crm_id",
        col("later_revenue").alias("actual_revenue"),
        col("prediction").alias("predicted_revenue"),
    )
