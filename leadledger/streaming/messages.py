"""Streaming aggregation of messaging spend, with deduplication of redelivered messages."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, xxhash64

from leadledger.functions.numbers import repeated
from leadledger.functions.predicates import is_billable_message
from leadledger.operators.periods import period_covers
from leadledger.operators.selection import POSITION, at_positions, day_key_position
from leadledger.plans.attribution import paid_periods
from leadledger.plans.pricing import to_usd, with_rate
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.batches import RunningTotals
from leadledger.sources.schemas import DAY, LONG, MONEY_SUM, TEXT, build_schema
from leadledger.sources.tables import store_table
from leadledger.sources.workspace import materialize, scratch_folder
from leadledger.streaming.job import StatefulJob

_GROUP_KEYS = ("date", "partner_id", "country", "action")
_TOTALS_SCHEMA = build_schema(
    date=DAY, partner_id=TEXT, country=TEXT, action=TEXT, sends=LONG, price=MONEY_SUM
)


class MessageCost(StatefulJob):
    """Aggregate attributed sends and cost per date, partner, country and action, using static touches and rate cards.

    The state store retains every id, so duplicates are dropped however late they arrive. The touches are reduced
    once to each customer's paid periods. Each batch is pre-aggregated to one row per customer, date and action
    before the join, so the rows per customer on both sides are bounded by the date range. Reads are limited to
    the periods of the batch's customers and the totals for its dates and keys.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        touches: DataFrame,
        card: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, landing_dir, output_dir, rules)
        self.touches = touches
        self.card = card

    @property
    def table(self) -> RunningTotals:
        return RunningTotals(
            self.spark,
            self.output_dir,
            "message_cost",
            _TOTALS_SCHEMA,
            _GROUP_KEYS,
            day_key_position(*_GROUP_KEYS),
        )

    @cached_property
    def _paid_periods(self) -> DataFrame:
        periods = paid_periods(self.touches, self.rules).withColumn(
            POSITION, xxhash64("crm_id")
        )
        return materialize(periods.sortWithinPartitions(POSITION), "paid_periods")

    def stream(self) -> DataFrame:
        """Deduplicate billable messages, emitting each only in the batch where it first appears.

        `dropDuplicates` would give the same rows, but would shuffle all copies of a message to one task.
        """
        return (
            self.landed("messages")
            .filter(is_billable_message())
            .withColumn("batch_time", current_timestamp())
            .groupBy("id", col("subid").alias("crm_id"), "action", "date")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark, "batch") as scratch_dir:
            daily_sends = batch.groupBy("crm_id", "date", "action").agg(
                count("*").alias("sends")
            )
            daily_sends = store_table(daily_sends, scratch_dir, "daily")
            periods = at_positions(
                self._paid_periods,
                daily_sends.select(xxhash64("crm_id").alias(POSITION)),
            )
            attributed_sends = daily_sends.join(periods, "crm_id").filter(
                period_covers("date")
            )
            priced_sends = with_rate(
                attributed_sends.select(*_GROUP_KEYS, "sends"), self.card, "date"
            )
            self.table.add(
                batch_id,
                priced_sends.withColumn(
                    "price", repeated(col("rate.price"), col("sends"))
                ),
            )

    def result(self) -> DataFrame:
        return self.table.read().select(
            *_GROUP_KEYS, "sends", to_usd(col("price"), self.rules).alias("cost_usd")
        )
