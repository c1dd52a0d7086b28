"""Data quality and late-arrival audits for the feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    shiftright,
    trim,
    when,
)

from leadledger.functions.numbers import or_zero, percent
from leadledger.functions.predicates import (
    AD_IMPRESSION,
    EMAIL,
    SALE,
    SMS,
    is_false_or_null,
)
from leadledger.functions.times import whole_seconds
from leadledger.operators.joins import union_by_name
from leadledger.operators.timeline import BLOCK_BITS, running_max, scan_in_slices
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.schemas import EVENT_FEEDS

QUALITY_COUNTS = (
    "total_rows",
    "repeated_rows",
    "missing_time",
    "bad_country",
    "missing_customer",
    "unknown_customer",
    "missing_amount",
    "negative_amount",
)

# Inclusive upper bound of each delay bucket.
DELAY_BUCKETS = {
    "in_order": timedelta(0),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(days=7),
    "month": timedelta(days=30),
}


def _count_quality_issues(df: DataFrame, feed: str, rules: Rules) -> DataFrame:
    feed_columns = EVENT_FEEDS[feed]
    checks = {"missing_time": col(feed_columns.time).isNull()}
    if "country" in df.columns:
        checks["bad_country"] = is_false_or_null(col("country").isin(*rules.markets))
    if feed_columns.customer:
        checks["missing_customer"] = col(feed_columns.customer).isNull()
    if feed_columns.amount:
        checks |= {
            "missing_amount": col(feed_columns.amount).isNull(),
            "negative_amount": col(feed_columns.amount) < 0,
        }

    copies = col("copies")
    counts = {"total_rows": copies, "repeated_rows": copies - 1}
    counts |= {name: when(failed, copies) for name, failed in checks.items()}
    distinct_rows = df.groupBy(*df.drop("seq").columns).agg(count("*").alias("copies"))
    totals = (or_zero(F.sum(value)).alias(name) for name, value in counts.items())
    return distinct_rows.agg(lit(feed).alias("feed"), *totals)


def _count_unknown_customers(
    df: DataFrame, feed: str, known_customers: DataFrame
) -> DataFrame:
    customer_counts = (
        df.groupBy(col(EVENT_FEEDS[feed].customer).alias("crm_id")).count().dropna()
    )
    unmatched = customer_counts.join(known_customers, "crm_id", "left_anti")
    return unmatched.agg(
        lit(feed).alias("feed"), or_zero(F.sum("count")).alias("unknown_customer")
    )


def quality_report(
    feeds: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per feed with the number of rows that fail each check.

    Duplicates are rows that match on every column except `seq`. A customer is unknown if no touch references it.
    Country, customer and amount checks are null for feeds without the corresponding column.
    """
    known_customers = feeds["touches"].select("crm_id").dropna().distinct()
    issue_counts = [
        _count_quality_issues(df, feed, rules) for feed, df in feeds.items()
    ]
    issue_counts += [
        _count_unknown_customers(df, feed, known_customers)
        for feed, df in feeds.items()
        if feed != "touches" and EVENT_FEEDS[feed].customer
    ]
    return (
        union_by_name(issue_counts)
        .groupBy("feed")
        .agg(*(F.max(name).alias(name) for name in QUALITY_COUNTS))
    )


def _expected_values(rules: Rules) -> dict[str, dict[str, Sequence[str]]]:
    """Return the exact values that the rules match on, by feed and column."""
    return {
        "touches": {
            "country": rules.markets,
            "action": rules.lead_actions,
            "utm_source": rules.advertising_sources,
        },
        "messages": {
            "action": (EMAIL, SMS),
            "postback_status": (rules.delivered_status,),
        },
        "conversions": {
            "country": rules.markets,
            "status": (SALE,),
            "sub_id_4": (rules.paid_channel, *rules.retention_channels),
            "ts": rules.all_labels.traffic,
            "campaign_group": rules.all_labels.groups,
        },
        "payouts": {"country": rules.markets},
        "ad_events": {"country": rules.markets, "event_name": (AD_IMPRESSION,)},
    }


def find_misspelled_values(
    feeds: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find values that fail to match an expected value only because of case or surrounding spaces."""

    def count_feed_values(
        feed: str, expected: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        def find_canonical_value(column: str) -> Column:
            matches = F.filter(
                lit(list(expected[column])),
                lambda value: lower(value) == lower(trim("written")),
            )
            return when(col("column_name") == column, get(matches, 0))

        return (
            feeds[feed]
            .unpivot([], list(expected), "column_name", "written")
            .groupBy(lit(feed).alias("feed"), "column_name", "written")
            .agg(
                coalesce(*map(find_canonical_value, expected)).alias("meant"),
                count("*").alias("row_count"),
            )
        )

    value_counts = union_by_name(
        count_feed_values(feed, expected)
        for feed, expected in _expected_values(rules).items()
        if feed in feeds
    )
    return value_counts.filter(col("written") != col("meant"))


def _delay_bucket(delay: Column) -> Column:
    bucket = when(delay.isNull(), "no_time")
    for name, max_delay in DELAY_BUCKETS.items():
        bucket = bucket.when(delay <= lit(max_delay), name)
    return bucket.otherwise("longer")


def arrival_delays(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per feed and delay bucket, where delay is the lag behind the latest `created_at` seen so far.

    The running maximum spans the whole table, so it is computed within blocks of `seq`, then across block maxima.
    """
    arrivals = union_by_name(
        df.select(lit(feed).alias("feed"), "seq", "created_at")
        for feed, df in feeds.items()
    )
    blocks = [shiftright("seq", 2 * BLOCK_BITS), shiftright("seq", BLOCK_BITS)]
    with_running_max = scan_in_slices(
        arrivals, "feed", blocks, ["seq"], {"newest": running_max(col("created_at"))}
    )
    delay = col("newest") - col("created_at")
    buckets = with_running_max.groupBy(
        "feed", _delay_bucket(delay).alias("bucket")
    ).agg(
        count("*").alias("row_count"),
        whole_seconds(F.max(delay)).alias("max_delay_seconds"),
    )
    share = percent("row_count", F.sum("row_count").over(Window.partitionBy("feed")))
    return buckets.select(
        "feed", "bucket", "row_count", share.alias("share_pct"), "max_delay_seconds"
    )
