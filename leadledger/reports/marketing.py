"""Sales attribution reports for campaigns and message flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
)

from leadledger.functions.numbers import sum_money, or_zero, ratio
from leadledger.functions.predicates import (
    EMAIL,
    PUSH,
    SMS,
    is_delivered,
    is_lead,
    is_valid_sale,
)
from leadledger.functions.times import to_day
from leadledger.operators.asof import asof_join, latest_row
from leadledger.operators.joins import union_by_name
from leadledger.plans.attribution import last_touch, valid_sales
from leadledger.rules import DEFAULT_RULES, Rules

MESSAGE_CHANNELS = (EMAIL, SMS, PUSH)

_SALES_MEASURES = ("sales", "revenue")


def _sum_columns(*names: str) -> list[Column]:
    return [or_zero(F.sum(name)).alias(name) for name in names]


def campaign_results(
    touches: DataFrame, conversions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate leads and valid sales from any channel per source and campaign, using last-touch attribution."""
    campaign_keys = ("utm_source", "utm_campaign")
    leads = touches.groupBy(*campaign_keys).agg(
        count_if(is_lead(rules)).alias("all_leads")
    )
    sale_events = valid_sales(conversions, rules).withColumn("sales", lit(1))
    sales = (
        asof_join(
            sale_events,
            touches,
            "crm_id",
            "created_at",
            additive=_SALES_MEASURES,
            touch=last_touch("utm_campaign"),
        )
        .filter(col("touch").isNotNull())
        .groupBy(*(col("touch")[name].alias(name) for name in campaign_keys))
        .agg(*_sum_columns(*_SALES_MEASURES))
    )
    return (
        union_by_name([leads, sales])
        .groupBy(*campaign_keys)
        .agg(*_sum_columns("all_leads", "sales"), sum_money("revenue").alias("revenue"))
        .withColumn("epl", ratio("revenue", "all_leads"))
    )


def _customer_channel_key(channel_col: str, customer_col: str) -> Column:
    """Build a composite join key from channel and customer. The key is null if the customer is null."""
    return concat(channel_col, lit(":"), customer_col).alias("inbox")


def flow_results(
    messages: DataFrame,
    conversions: DataFrame,
    response_days: int = 7,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate sent, delivered and answered messages and their attributed sales per message flow and channel.

    A valid sale is attributed to the customer's latest delivered message in the same channel, if it is at most
    `response_days` old. That message then counts as `answered`. Duplicate messages in the log are counted once.
    """
    flow_keys = ("scenario_name", "action")
    message_log = messages.filter(col("action").isin(*MESSAGE_CHANNELS))
    send_counts = (
        message_log.select("id", *flow_keys, is_delivered(rules).alias("arrived"))
        .distinct()
        .groupBy(*flow_keys)
        .agg(count("*").alias("sends"), count_if("arrived").alias("delivered"))
    )
    delivered = message_log.filter(is_delivered(rules)).select(
        _customer_channel_key("action", "subid"), "date", "id", *flow_keys
    )
    sales = conversions.filter(
        is_valid_sale(rules) & col("sub_id_4").isin(*MESSAGE_CHANNELS)
    ).select(
        _customer_channel_key("sub_id_4", "sub_id_7"),
        to_day("created_at").alias("date"),
        lit(1).alias("sales"),
        "revenue",
    )
    responses = (
        asof_join(
            sales,
            delivered,
            "inbox",
            "date",
            additive=_SALES_MEASURES,
            message=latest_row("date", "id", *flow_keys),
        )
        .filter(datediff("date", "message.date") <= response_days)
        .select("message.*", *_SALES_MEASURES)
        .groupBy(*flow_keys)
        .agg(count_distinct("id").alias("answered"), *_sum_columns(*_SALES_MEASURES))
    )
    agg_exprs = [
        *_sum_columns("sends", "delivered", "answered", "sales"),
        sum_money("revenue").alias("revenue"),
    ]
    return union_by_name([send_counts, responses]).groupBy(*flow_keys).agg(*agg_exprs)
