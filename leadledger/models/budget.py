"""Allocate next month's acquisition budget across partners and countries.

Each key's monthly income is modelled as proportional to spend raised to an elasticity below 1, which gives diminishing
returns. Total income is maximized when marginal returns are equal across keys. Spend is moved towards that optimum,
but only within the range around current spend where the model is reliable.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    log,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    when,
)

from leadledger.functions.metrics import KEYS, derived_metrics
from leadledger.functions.numbers import or_zero, ratio
from leadledger.functions.times import month_index, month_start
from leadledger.plans.postings import add_up, to_reported_measures
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.workspace import materialize

# Current spend is averaged over this many recent months. Returns are estimated from all months with exponential decay.
RECENT_MONTHS = 3
HALF_LIFE_MONTHS = 3
# Prior strength, in registrations, for shrinking each key's return towards the overall return.
PRIOR_REGISTRATIONS = 30
# Lower and upper bounds on a key's proposed spend, as multiples of its current spend.
CHANGE_RANGE = (0.5, 2.0)

_MIN_RETURN = 0.01
_NUM_CANDIDATES = 200
_ELASTICITY_GRID = np.linspace(0, 1, 1001)[1:-1]


def _aggregate_monthly(exact_daily: DataFrame, cutoff: date, rules: Rules) -> DataFrame:
    """Aggregate acquisition `spend` and `income` net of messaging costs per key and month before `cutoff`."""
    history = exact_daily.filter(col("day") < cutoff).withColumn(
        "month", month_start("day")
    )
    metrics = derived_metrics()
    income = metrics["revenue_tot"] - metrics["retention_cost"]
    return to_reported_measures(add_up(history, [*KEYS, "month"]), rules).select(
        *KEYS,
        "month",
        "registrations",
        col("cost_cpa").alias("spend"),
        income.alias("income"),
    )


def fit_elasticity(monthly: DataFrame) -> float:
    """Estimate the slope of monthly log income on log spend, with key fixed effects to control for key quality.

    Returns the posterior mean under a Beta(2, 2) prior, which assumes only diminishing returns. Noisier estimates are
    shrunk more towards the prior mean of 0.5, which is also the result when there is no data.
    """
    logs = log("income"), log("spend")
    moments = dict(
        xx=regr_sxx(*logs),
        xy=regr_sxy(*logs),
        yy=regr_syy(*logs),
        free=regr_count(*logs) - 1,
    )
    key_moments = monthly.groupBy(*KEYS).agg(
        *(moment.alias(name) for name, moment in moments.items())
    )
    sxx, sxy, syy, dof = (
        key_moments.filter(col("free") > 0)
        .agg(*(or_zero(F.sum(name)) for name in moments))
        .first()
    )
    residual_ss = np.maximum(
        syy - 2 * sxy * _ELASTICITY_GRID + sxx * _ELASTICITY_GRID**2,
        np.finfo(float).tiny,
    )
    posterior = (
        _ELASTICITY_GRID
        * (1 - _ELASTICITY_GRID)
        * (residual_ss.min() / residual_ss) ** (dof / 2)
    )
    return float(np.average(_ELASTICITY_GRID, weights=posterior))


def _current_returns(monthly: DataFrame, cutoff: date) -> DataFrame:
    """Compute `current_spend` and `return_per_usd` per key. The return is null for keys with no spend history."""
    age = month_index(lit(cutoff)) - month_index("month") - 1
    weight = F.pow(0.5, age / HALF_LIFE_MONTHS)
    recent_spend = F.sum(when(age < RECENT_MONTHS, col("spend"))) / RECENT_MONTHS
    key_totals = monthly.groupBy(*KEYS).agg(
        greatest(recent_spend, lit(0.0)).alias("current_spend"),
        *(
            F.sum(weight * col(name)).alias(name)
            for name in ("income", "spend", "registrations")
        ),
    )
    has_spend = col("spend") > 0
    prior_return = (
        key_totals.filter(has_spend)
        .agg(ratio(F.sum("income"), F.sum("spend")))
        .scalar()
    )
    key_weight = col("registrations") / (col("registrations") + PRIOR_REGISTRATIONS)
    smoothed_return = prior_return + or_zero(
        when(has_spend, key_weight * (ratio("income", "spend") - prior_return))
    )
    clipped_return = when(
        has_spend | (col("current_spend") > 0),
        greatest(smoothed_return, lit(_MIN_RETURN)),
    )
    return key_totals.select(
        *KEYS, "current_spend", clipped_return.alias("return_per_usd")
    )


def _optimal_spend(break_even: Column, elasticity: float) -> Column:
    """Return a key's optimal spend within `CHANGE_RANGE`. Spend is unchanged when its return equals `break_even`."""
    multiplier = F.pow(col("return_per_usd") / break_even, 1 / (1 - elasticity))
    return col("current_spend") * greatest(
        least(multiplier, lit(CHANGE_RANGE[1])), lit(CHANGE_RANGE[0])
    )


def _spend_within_budget(
    budget: float | None, key_returns: DataFrame, elasticity: float
) -> Column:
    """Grid-search break-even returns in one pass and interpolate between the two allocations bracketing the budget."""
    returns = col("return_per_usd")
    current_total, min_return, max_return = key_returns.agg(
        F.sum("current_spend"), F.min(returns), F.max(returns)
    ).first()
    if not current_total:
        return col("current_spend")
    # The grid runs from a return that puts every key at its lower bound to one that puts every key at its upper bound.
    candidates = np.geomspace(
        max_return / CHANGE_RANGE[0], min_return / CHANGE_RANGE[1], _NUM_CANDIDATES
    ).tolist()
    by_candidate = key_returns.withColumn(
        "break_even", explode(lit(candidates))
    ).groupBy("break_even")
    total_by_candidate = dict(
        by_candidate.agg(F.sum(_optimal_spend(col("break_even"), elasticity))).collect()
    )
    totals = [total_by_candidate[value] for value in candidates]
    position = np.interp(
        current_total if budget is None else budget, totals, range(_NUM_CANDIDATES)
    )
    index = min(int(position), _NUM_CANDIDATES - 2)
    lower_spend, upper_spend = (
        _optimal_spend(lit(value), elasticity)
        for value in candidates[index : index + 2]
    )
    return lower_spend + (upper_spend - lower_spend) * float(position - index)


def allocate_budget(
    exact_daily: DataFrame,
    month: date,
    budget: float | None = None,
    today: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Propose each key's spend for `month` from the output of `exact_daily_measures`.

    The model is fitted only on months completed before `month`, or by `today` if that is earlier. Every key in those
    months is returned; keys without recent spend get zero. Proposals sum to `budget` (default: the current total), or
    as close to it as `CHANGE_RANGE` allows. `expected_gain` is the expected change in a key's profit.
    """
    cutoff = min(month, today or month).replace(day=1)
    monthly = materialize(_aggregate_monthly(exact_daily, cutoff, rules), "monthly")
    elasticity = fit_elasticity(monthly)
    key_returns = materialize(_current_returns(monthly, cutoff), "returns")
    current = col("current_spend")
    proposed = col("proposed_spend")
    current_income = or_zero(col("return_per_usd") * current)
    return (
        key_returns.select(
            *KEYS,
            lit(month.replace(day=1)).alias("month"),
            "current_spend",
            "return_per_usd",
        )
        .withColumn(
            "proposed_spend", _spend_within_budget(budget, key_returns, elasticity)
        )
        .withColumn(
            "expected_income",
            or_zero(current_income * F.pow(ratio(proposed, current), elasticity)),
        )
        .withColumn(
            "expected_gain",
            col("expected_income") - proposed - (current_income - current),
        )
    )
