"""Column expressions for monetary amounts and ratios.

Amounts are summed as decimals, so totals do not depend on partitioning.
Only final sums are cast to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    rint,
    translate,
    try_divide,
)

from leadledger.rules import Rules

METRIC_DECIMALS = 4


def or_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum the amounts exactly and cast to double, returning 0 if there are no non-null values."""
    return or_zero(F.sum(amount)).cast("double")


def repeated(amount: Column, count: Column) -> Column:
    """Multiply an amount by a count. The casts keep precision within 38 digits, above which Spark reduces the scale."""
    return (amount.cast("decimal(24,8)") * count.cast("decimal(13,0)")).cast(
        "decimal(28,8)"
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def percent(part: Column | str, total: Column | str) -> Column:
    return ratio(part, total) * 100


def uah_to_usd(uah: Column, rules: Rules) -> Column:
    """Convert UAH to USD at the fixed exchange rate."""
    return uah.cast("double") / float(rules.uah_per_usd)


def exact_total_uah(usd: Column, uah: Column, rules: Rules) -> Column:
    """Add a USD and a UAH amount, in UAH. Decimal multiplication is exact, so offsetting amounts sum to exactly 0."""
    return usd.cast("decimal(26,8)") * lit(rules.uah_per_usd) + uah.cast(
        "decimal(26,8)"
    )


def round_metric(value: Column) -> Column:
    """Round half to even at `METRIC_DECIMALS` places. Adding 0.0 normalizes negative zero."""
    scale = 10.0**METRIC_DECIMALS
    return rint(value * scale) / scale + 0.0


def format_decimal_comma(value: Column) -> Column:
    """Format a rounded double like `40,0` or `0,0008`, without scientific notation or thousands separators."""
    pattern = "0.0" + "#" * (METRIC_DECIMALS - 1)
    return translate(call_function("format_number", value, lit(pattern)), ".", ",")
