"""Explicit schemas for the input tables. Schemas are never inferred, and all columns are nullable."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
MONEY = DecimalType(20, 8)
MONEY_SUM = DecimalType(28, 8)
TIME = TimestampNTZType()
DAY = DateType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINES_SCHEMA = build_schema(
    seq=LONG, feed=TEXT, file_name=TEXT, line_no=LONG, line=TEXT
)

# `seq` is the arrival order within a table, not event-time order.
SCHEMAS = {
    "touches": build_schema(
        seq=LONG,
        lead_id=LONG,
        crm_id=TEXT,
        utm_source=TEXT,
        utm_campaign=TEXT,
        utm_term=TEXT,
        payout=MONEY,
        currency=TEXT,
        action=TEXT,
        created_at=TIME,
        affid=TEXT,
        country=TEXT,
        utm_adgroup=TEXT,
    ),
    "messages": build_schema(
        id=LONG,
        lead_id=LONG,
        subid=TEXT,
        scenario_name=TEXT,
        status=TEXT,
        action=TEXT,
        postback_status=TEXT,
        date=DAY,
    ),
    "held_messages": build_schema(
        id=LONG, subid=TEXT, scenario_name=TEXT, action=TEXT, date=DAY
    ),
    # sub_id_4 is the channel, sub_id_5 the partner and sub_id_7 the customer. ts is a traffic label, not a timestamp.
    "conversions": build_schema(
        seq=LONG,
        conversion_id=LONG,
        created_at=TIME,
        updated_at=TEXT,
        status=TEXT,
        sub_id_4=TEXT,
        sub_id_5=TEXT,
        sub_id_7=TEXT,
        ts=TEXT,
        campaign_group=TEXT,
        country=TEXT,
        revenue=MONEY,
        currency=TEXT,
        click_id=TEXT,
    ),
    # revenue is the network's revenue, and therefore our cost. payouts is the affiliate's share of it.
    "payouts": build_schema(
        seq=LONG,
        id=LONG,
        created_at=TIME,
        updated_at=TEXT,
        status=IntegerType(),
        offer_id=LONG,
        country=TEXT,
        currency=TEXT,
        revenue=MONEY,
        payouts=MONEY,
        network_id=TEXT,
        affiliates_params5=TEXT,
        partner_full_id=TEXT,
    ),
    "ad_events": build_schema(
        date=DAY,
        country=TEXT,
        aff_id=TEXT,
        event_name=TEXT,
        transactions=LONG,
        ad_revenue=MONEY,
        total_revenue=MONEY,
    ),
    "email_rates": build_schema(seq=LONG, dt_from=DAY, dt_to=DAY, cost_usd=MONEY),
    "sms_rates": build_schema(
        seq=LONG, country=TEXT, dt_from=DAY, dt_to=DAY, cost_uah=MONEY
    ),
    "fx_rates": build_schema(seq=LONG, rate_date=DAY, uah_per_usd=MONEY),
    "feed_lines": LINES_SCHEMA,
    "card_lines": LINES_SCHEMA,
}


def select_schema(table: str, *columns: str) -> StructType:
    """Return the schema for a subset of a table's columns."""
    return StructType([SCHEMAS[table][name] for name in columns])


@dataclass(frozen=True)
class FeedColumns:
    """The names of a feed's event time, customer ID and amount columns."""

    time: str
    customer: str | None = None
    amount: str | None = None


# The five event feeds grow with business volume, unlike the manually maintained rate cards.
EVENT_FEEDS = {
    "touches": FeedColumns("created_at", customer="crm_id"),
    "messages": FeedColumns("date", customer="subid"),
    "conversions": FeedColumns("created_at", customer="sub_id_7", amount="revenue"),
    "payouts": FeedColumns("created_at", amount="revenue"),
    "ad_events": FeedColumns("date", amount="total_revenue"),
}
RATE_CARDS = ("email_rates", "sms_rates")
ALL_FEEDS = (*EVENT_FEEDS, *RATE_CARDS)
