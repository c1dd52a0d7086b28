"""Customer activity analysis: traffic source history, sessionization and click burst detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    struct,
)

from leadledger.functions.predicates import is_false_or_null, is_offer_click
from leadledger.functions.times import to_day, epoch_micros, to_micros, time_bucket
from leadledger.operators.runs import collapse_unchanged_runs
from leadledger.operators.skew import transform_per_key
from leadledger.plans.attribution import get_customer_owners

SESSION_TIMEOUT = timedelta(minutes=30)
BURST_WINDOW = timedelta(seconds=60)
BURST_CLICKS = 10


def _filter_valid_touches(touches: DataFrame) -> DataFrame:
    return touches.filter(col("crm_id").isNotNull() & col("created_at").isNotNull())


def source_periods(touches: DataFrame) -> DataFrame:
    """Return the validity intervals of each customer's last-touch source. Null counts as a distinct source."""
    touch_history = touches.select("crm_id", "created_at", "seq", "utm_source")
    periods = collapse_unchanged_runs(
        touch_history, "crm_id", "created_at", "seq", tracked=["utm_source"]
    )
    return periods.select(
        "crm_id",
        "valid_from",
        "valid_to",
        "utm_source",
        col("observations").alias("touch_count"),
    )


def visits(touches: DataFrame, timeout: timedelta = SESSION_TIMEOUT) -> DataFrame:
    """Sessionize each customer's touches. An inactivity gap longer than `timeout` starts a new session.

    Touches in the same time bucket of width `timeout` always share a session, so they are pre-aggregated per bucket.
    Only the buckets are sorted, and their number per customer is bounded by the date range.
    """

    def sessionize(rows: DataFrame) -> DataFrame:
        buckets = rows.groupBy(
            "crm_id", time_bucket(col("created_at"), timeout).alias("slot")
        ).agg(
            F.min(struct("created_at", "seq", "utm_source")).alias("entry"),
            F.max("created_at").alias("ended_at"),
            count("*").alias("touch_count"),
            count_if(is_offer_click()).alias("offer_clicks"),
        )
        customer_window = Window.partitionBy("crm_id").orderBy("slot")
        inactivity_gap = col("entry.created_at") - lag("ended_at").over(customer_window)
        return (
            buckets.withColumn(
                "opens", is_false_or_null(inactivity_gap <= lit(timeout))
            )
            .withColumn("visit", count_if("opens").over(customer_window))
            .groupBy("crm_id", "visit")
            .agg(
                F.min("entry")["created_at"].alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("touch_count").alias("touch_count"),
                F.sum("offer_clicks").alias("offer_clicks"),
                F.min("entry")["utm_source"].alias("entry_source"),
            )
            .drop("visit")
        )

    return transform_per_key(_filter_valid_touches(touches), "crm_id", sessionize)


def click_peaks(touches: DataFrame, window: timedelta = BURST_WINDOW) -> DataFrame:
    """Return each customer's peak offer clicks in a sliding `window`, when the peak first occurred, and total clicks.

    The window is partitioned by customer and day. Clicks shortly before midnight are replicated into the next day's
    partition, so bursts that span midnight are counted in full.
    """
    if not timedelta(0) < window <= timedelta(days=1):
        raise ValueError(f"the window must be positive and at most a day, not {window}")

    def compute_peaks(clicks: DataFrame) -> DataFrame:
        event_time = col("created_at")
        sliding_window = (
            Window.partitionBy("crm_id", "day")
            .orderBy(epoch_micros(event_time))
            .rangeBetween(1 - to_micros(window), 0)
        )
        first_peak = F.min(struct((-col("burst")).alias("rank"), "created_at"))
        return (
            clicks.groupBy("crm_id", "created_at")
            .agg(count("*").alias("clicks"))
            .withColumn(
                "day",
                explode(
                    array_distinct(
                        array(to_day(event_time), to_day(event_time + lit(window)))
                    )
                ),
            )
            .withColumn("burst", F.sum("clicks").over(sliding_window))
            .filter(col("day") == to_day(event_time))
            .groupBy("crm_id")
            .agg(
                F.max("burst").alias("peak_clicks"),
                first_peak["created_at"].alias("peak_at"),
                F.sum("clicks").alias("total_clicks"),
            )
        )

    return transform_per_key(
        _filter_valid_touches(touches).filter(is_offer_click()), "crm_id", compute_peaks
    )


def bursting_customers(
    touches: DataFrame, window: timedelta = BURST_WINDOW, min_clicks: int = BURST_CLICKS
) -> DataFrame:
    """Return suspected bots (customers with at least `min_clicks` offer clicks in `window`) and their owning partners."""
    suspected_bots = click_peaks(touches, window).filter(
        col("peak_clicks") >= min_clicks
    )
    with_owners = suspected_bots.join(get_customer_owners(touches), "crm_id", "left")
    return with_owners.select(
        "crm_id", "partner_id", "peak_clicks", "peak_at", "total_clicks"
    )
