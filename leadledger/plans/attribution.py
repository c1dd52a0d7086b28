"""Attribute repeat sale revenue and message costs to partners.

Neither event identifies a partner, so both are attributed from the customer's touches in two independent steps. The
*last touch* at or before the event determines eligibility: its source must be the affiliate channel. The *owner*, the
first touch in arrival order that has a partner ID, determines the partner.

A *customer event* is a row with `crm_id`, `created_at`, an `action` of `sale`, `email` or `sms`, and the number of
`events` it represents, initially 1.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, struct, when

from leadledger.functions.metrics import KEYS
from leadledger.functions.numbers import or_zero
from leadledger.functions.predicates import (
    SALE,
    in_retention_channel,
    is_billable_message,
    is_valid_sale,
)
from leadledger.functions.times import to_day, midnight, next_midnight
from leadledger.operators.asof import asof_join, latest_row
from leadledger.operators.dedup import first_per_key
from leadledger.operators.joins import union_by_name
from leadledger.operators.skew import HotKeys, transform_per_key
from leadledger.operators.timeline import RunningAggregate, WindowFrame, running_min
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.schemas import EVENT_FEEDS

# For hot customer keys, attribution may pre-aggregate equivalent events into one row by summing these columns.
ADDITIVE_COLUMNS = ("events", "revenue")


def last_touch(*extra_fields: str) -> RunningAggregate:
    """Build an as-of lookup for `created_at`, `seq`, `utm_source` and any extra fields of the customer's last touch."""
    return latest_row("created_at", "seq", "utm_source", *extra_fields)


def owner() -> RunningAggregate:
    """Build an as-of lookup for the owner's `partner_id` and `country`, even if that touch is later than the event."""
    candidate = struct("seq", col("affid").alias("partner_id"), "country")
    return running_min(candidate, WindowFrame.WHOLE).only(col("affid").isNotNull())


def get_customer_owners(touches: DataFrame) -> DataFrame:
    """Return `crm_id`, `partner_id` and `country` for every customer who has an owner."""
    candidates = touches.select(
        "crm_id", "seq", col("affid").alias("partner_id"), "country"
    )
    return first_per_key(
        candidates.dropna(subset=["crm_id", "partner_id"]), ["crm_id"], ["seq"]
    ).drop("seq")


def customer_keys(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `crm_id` of every row in the feeds that have a customer column."""
    return union_by_name(
        feeds[feed].select(col(roles.customer).alias("crm_id"))
        for feed, roles in EVENT_FEEDS.items()
        if roles.customer and feed in feeds
    )


def valid_sales(conversions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return `crm_id`, `created_at` and `revenue` for valid sales in any channel that have a customer and timestamp."""
    sales = conversions.filter(
        is_valid_sale(rules)
        & col("sub_id_7").isNotNull()
        & col("created_at").isNotNull()
    )
    return sales.select(
        col("sub_id_7").alias("crm_id"),
        "created_at",
        or_zero("revenue").alias("revenue"),
    )


def _unit_event_count() -> Column:
    return lit(1).cast("long").alias("events")


def count_events(condition: Column | None = None) -> Column:
    """Build an aggregate that counts customer events, optionally filtered by `condition`."""
    return or_zero(
        F.sum("events" if condition is None else when(condition, col("events")))
    )


def retention_sales(
    conversions: DataFrame, rules: Rules = DEFAULT_RULES, *extra_cols: str
) -> DataFrame:
    """Return valid sales in the retention channels as customer events, with their `country` and `revenue`."""
    sales = conversions.filter(is_valid_sale(rules) & in_retention_channel(rules))
    customer_id = col("sub_id_7").alias("crm_id")
    action = lit(SALE).alias("action")
    return sales.select(
        customer_id,
        "created_at",
        action,
        _unit_event_count(),
        "country",
        "revenue",
        *extra_cols,
    )


def billable_sends(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return emails and SMS as customer events.

    The log only has dates, so sends are timestamped at midnight and do not match touches later that day.
    """
    return messages.filter(is_billable_message()).select(
        col("subid").alias("crm_id"),
        midnight(col("date")).alias("created_at"),
        "action",
        _unit_event_count(),
        *extra_cols,
    )


def customer_events(
    conversions: DataFrame, messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union all events that are attributed by customer: repeat sales, emails and SMS."""
    return union_by_name(
        [retention_sales(conversions, rules), billable_sends(messages)]
    )


def _asof_join_touches(
    events: DataFrame,
    touches: DataFrame,
    time: str,
    busy: HotKeys | None,
    **lookups: RunningAggregate,
) -> DataFrame:
    additive_cols = [name for name in events.columns if name in ADDITIVE_COLUMNS]
    return asof_join(
        events,
        touches,
        "crm_id",
        time,
        busy,
        additive_cols,
        last_touch=last_touch(),
        owner=owner(),
        **lookups,
    )


def attribute_events(
    events: DataFrame,
    touches: DataFrame,
    busy: HotKeys | None = None,
    **lookups: RunningAggregate,
) -> DataFrame:
    """Add the `last_touch` and `owner` structs, and any extra lookups, in a single pass over the touches."""
    return _asof_join_touches(events, touches, "created_at", busy, **lookups)


def attribute_sends(sends: DataFrame, touches: DataFrame) -> DataFrame:
    """Like `attribute_events`, for events at midnight. Touches of hot keys can then be reduced to one row per day."""
    daily_dfs = (
        df.withColumn("as_of", next_midnight(col("created_at")))
        for df in (sends, touches)
    )
    return _asof_join_touches(*daily_dfs, "as_of", busy=None).drop("as_of")


def is_paid(touch_col: str, rules: Rules) -> Column:
    """Check that the struct in `touch_col` is present and from the affiliate channel. Never evaluates to null."""
    return col(f"{touch_col}.utm_source").eqNullSafe(rules.paid_source)


def assign_posting_keys(attributed_df: DataFrame) -> DataFrame:
    """Add `day`, `partner_id` and `country` to attributed events, and drop rows with a null partner or country.

    Sales keep their own country. Messages have none and use the owner's.
    """
    country = col("owner.country")
    if "country" in attributed_df.columns:
        country = when(col("action") == SALE, col("country")).otherwise(country)
    keyed_df = attributed_df.withColumns(
        {
            "day": to_day("created_at"),
            "partner_id": col("owner.partner_id"),
            "country": country,
        }
    )
    return keyed_df.dropna(subset=list(KEYS))


def get_credited_events(
    attributed_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the attributed events with a paid last touch, keyed by `assign_posting_keys`."""
    return assign_posting_keys(attributed_df.filter(is_paid("last_touch", rules)))


def paid_periods(touches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the periods [`dt_from`, `dt_to`) in which messages to a customer are charged to the customer's owner.

    This precomputes the `get_credited_events` rule for messages on all dates, which is worthwhile when the touches
    are static and messages arrive incrementally. A customer has at most one period per two days, and the last may be
    open-ended.
    """

    def build_periods(df: DataFrame) -> DataFrame:
        daily_touches = df.groupBy(
            "crm_id", next_midnight(col("created_at")).alias("dt_from")
        ).agg(last_touch().total().alias("last_touch"), owner().total().alias("claim"))
        window = Window.partitionBy("crm_id").orderBy("dt_from")
        is_paid_touch = is_paid("last_touch", rules)
        return (
            daily_touches.withColumn(
                "owner", F.min("claim").over(Window.partitionBy("crm_id"))
            )
            .withColumn(
                "changed", ~is_paid_touch.eqNullSafe(lag(is_paid_touch).over(window))
            )
            .filter("changed")
            .withColumn("dt_to", lead("dt_from").over(window))
            .filter(is_paid_touch)
            .select("crm_id", "owner.partner_id", "owner.country", "dt_from", "dt_to")
        )

    return transform_per_key(
        touches.filter(col("crm_id").isNotNull()), "crm_id", build_periods
    ).dropna(subset=list(KEYS))


def conversion_attribution(
    conversions: DataFrame, touches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the last touch and owner of every conversion, to explain why it was or was not credited."""
    events = conversions.select("seq", col("sub_id_7").alias("crm_id"), "created_at")
    return attribute_events(events, touches).select(
        "seq",
        col("last_touch.seq").alias("touch_seq"),
        col("last_touch.created_at").alias("touched_at"),
        col("last_touch.utm_source").alias("last_source"),
        col("owner.partner_id").alias("owner_partner_id"),
        col("owner.country").alias("owner_country"),
        is_paid("last_touch", rules).alias("paid_touch"),
    )
