"""Restatements of previously reported months caused by late-arriving rows.

Each month is reported at month end from the rows received by then. In a feed with `seq`, a row's arrival time is the
maximum event time up to that row; other feeds are treated as on time. All months are computed in a single pass by
adding each touch to its customer's timeline again at the time it became visible to reports.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    when,
)

from leadledger.concurrency import run_in_parallel
from leadledger.functions.metrics import BASE_MEASURES, KEYS
from leadledger.functions.numbers import or_zero, uah_to_usd
from leadledger.functions.times import midnight, month_start
from leadledger.operators.asof import asof_join
from leadledger.operators.joins import union_by_name
from leadledger.plans.attribution import (
    ADDITIVE_COLUMNS,
    billable_sends,
    last_touch,
    owner,
    retention_sales,
)
from leadledger.plans.postings import (
    POSTED_MEASURES,
    ad_postings,
    charge_postings,
    credited_postings,
    lead_postings,
    sale_postings,
)
from leadledger.plans.pricing import price_card
from leadledger.plans.staging import aggregate_all_postings
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.schemas import EVENT_FEEDS, MONEY_SUM
from leadledger.sources.tables import Sources

# Flags that mark which totals a posting contributes to.
_RESTATEMENT_FLAGS = ("in_reported", "in_restated", "is_late")


@dataclass(frozen=True)
class _MonthlyWatermarks:
    """The months a feed's watermark has advanced to, latest first, each with the `seq` at which it advanced."""

    steps: tuple[tuple[date, int], ...]

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> _MonthlyWatermarks:
        first_seq = F.min("seq") if "seq" in df.columns else lit(0)
        steps = []
        for month, seq in sorted(
            df.groupBy(month_start(time_col)).agg(first_seq).dropna().collect(),
            reverse=True,
        ):
            if not steps or seq < steps[-1][1]:
                steps.append((month, seq))
        return cls(tuple(steps))

    def month(self, seq_col: str = "seq") -> Column:
        """Return a row's arrival month, or null if it arrived before any row with a timestamp."""
        candidate_months = (
            when(col(seq_col) >= first_seq, month) for month, first_seq in self.steps
        )
        return coalesce(*candidate_months, lit(None).cast("date"))

    def came_after(self, time_col: str, seq_col: str = "seq") -> Column:
        """Return whether a row arrived after the month of `time_col` was reported; never null."""
        return (self.month(seq_col) > month_start(time_col)).eqNullSafe(True)


def _with_restatement_flags(postings: DataFrame, is_late: Column) -> DataFrame:
    return postings.withColumns(
        dict(zip(_RESTATEMENT_FLAGS, (~is_late, lit(True), is_late)))
    )


def _reported_and_restated_postings(
    sources: Sources, watermarks: dict[str, _MonthlyWatermarks], rules: Rules
) -> DataFrame:
    """Build postings for repeat sales and messages, both as originally reported and as restated."""
    sales = sources.conversions.withColumn(
        "is_late", watermarks["conversions"].came_after("created_at")
    )
    sends = billable_sends(sources.messages).withColumn("is_late", lit(False))
    events = union_by_name(
        [retention_sales(sales, rules, "is_late"), sends]
    ).withColumn("at", col("created_at"))

    touches = sources.touches.withColumn(
        "seen_at", greatest("created_at", midnight(watermarks["touches"].month()))
    )
    touches = touches.withColumn(
        "at", explode(array_distinct(array("created_at", "seen_at")))
    )
    lookups = {
        "now": last_touch(),
        "then": last_touch().only(col("at") == col("seen_at")),
        "owner": owner(),
    }
    attributed = asof_join(
        events, touches, "crm_id", "at", additive=ADDITIVE_COLUMNS, **lookups
    )

    # Ownership goes to the first claim received, so at month end a customer had either its current owner or none.
    known_at_month_end = ~col("is_late") & ~watermarks["touches"].came_after(
        "created_at", "owner.seq"
    )
    versions = attributed.withColumn("in_restated", explode(lit([False, True])))
    effective_touch = when(col("in_restated"), col("now")).when(
        known_at_month_end, col("then")
    )
    versions = versions.withColumns(
        {"in_reported": ~col("in_restated"), "last_touch": effective_touch}
    )
    return credited_postings(
        versions, price_card(sources.email_rates, sources.sms_rates), rules
    )


def compute_restatements(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per reported month, partner, country and base measure changed by late-arriving rows.

    `late_change` is the late rows' own contribution. `credit_change` is the remaining difference between `reported`
    and `restated`, caused by late touches changing the attribution of on-time sales and messages.
    """
    spark, feeds = sources.touches.sparkSession, vars(sources)
    watermarks = run_in_parallel(
        spark,
        EVENT_FEEDS,
        lambda feed: _MonthlyWatermarks.of(feeds[feed], EVENT_FEEDS[feed].time),
    )
    open_month = max(
        (month for watermark in watermarks.values() for month, _ in watermark.steps),
        default=None,
    )
    postings = [
        _with_restatement_flags(
            lead_postings(sources.touches, rules),
            watermarks["touches"].came_after("day"),
        ),
        _with_restatement_flags(
            sale_postings(sources.conversions, rules),
            watermarks["conversions"].came_after("day"),
        ),
        _with_restatement_flags(
            charge_postings(sources.payouts, rules),
            watermarks["payouts"].came_after("day"),
        ),
        _with_restatement_flags(ad_postings(sources.ad_events, rules), lit(False)),
        _reported_and_restated_postings(sources, watermarks, rules),
    ]
    keys = ["month", *KEYS]
    totals = aggregate_all_postings(
        (df.withColumn("month", month_start("day")) for df in postings),
        [*keys, *_RESTATEMENT_FLAGS],
    )
    amounts = [
        col(posted).cast(MONEY_SUM).alias(name)
        for posted, name in zip(POSTED_MEASURES, BASE_MEASURES)
    ]
    value_cols = ("reported", "restated", "late_change")

    def to_output_column(col_name: str) -> Column:
        sms_cost_usd = when(
            col("measure") == "cost_sms", uah_to_usd(col(col_name), rules)
        )
        return sms_cost_usd.otherwise(col(col_name).cast("double")).alias(col_name)

    return (
        totals.filter(col("month") < lit(open_month))
        .unpivot([*keys, *_RESTATEMENT_FLAGS], amounts, "measure", "amount")
        .groupBy(*keys, "measure")
        .agg(
            *(
                or_zero(F.sum(when(col(flag), col("amount")))).alias(name)
                for flag, name in zip(_RESTATEMENT_FLAGS, value_cols)
            )
        )
        .withColumns({name: col(name).cast(MONEY_SUM) for name in value_cols})
        .withColumn(
            "credit_change", col("restated") - col("reported") - col("late_change")
        )
        .filter((col("late_change") != 0) | (col("credit_change") != 0))
        .select(
            *keys, "measure", *map(to_output_column, (*value_cols, "credit_change"))
        )
    )
