"""Monthly settlement statements with the amount payable to each partner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lag, lit, struct, when

from leadledger.functions.numbers import or_zero
from leadledger.functions.times import month_start
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.schemas import MONEY_SUM

_AMOUNT_COLUMNS = ("approved", "reversed", "payable", "carried")


def monthly_statements(periods: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build a statement for each partner and month with an approval or reversal, from the charges' validity periods.

    A charge is `approved` in the month its approved period starts and `reversed` in the month that period ends. A
    positive balance is `payable`. A negative balance is `carried` forward to the partner's next statement as debt.
    Charges with a null `partner_id` are grouped as one partner.
    """

    def build_entry(time_col: str, is_approval: bool) -> Column:
        return struct(
            month_start(time_col).alias("month"), lit(is_approval).alias("is_approval")
        )

    def sum_if(condition: Column) -> Column:
        return or_zero(F.sum(when(condition, col("revenue")))).cast(MONEY_SUM)

    entries = inline(
        array(build_entry("valid_from", True), build_entry("valid_to", False))
    )
    cumulative_window = Window.partitionBy("partner_id").orderBy("month")
    return (
        periods.filter(col("status") == rules.approved_status)
        .select("partner_id", "revenue", entries)
        .filter(col("month").isNotNull())
        .groupBy("partner_id", "month")
        .agg(
            sum_if(col("is_approval")).alias("approved"),
            sum_if(~col("is_approval")).alias("reversed"),
        )
        .withColumn(
            "earned",
            F.sum(col("approved") - col("reversed"))
            .over(cumulative_window)
            .cast(MONEY_SUM),
        )
        # Payouts are never clawed back, so the total paid is the running maximum of cumulative earnings.
        .withColumn("paid", greatest(F.max("earned").over(cumulative_window), lit(0)))
        .withColumn(
            "payable", col("paid") - or_zero(lag("paid").over(cumulative_window))
        )
        .withColumn("carried", col("earned") - col("paid"))
        .select(
            "partner_id",
            "month",
            *(col(name).cast("double") for name in _AMOUNT_COLUMNS),
        )
    )
