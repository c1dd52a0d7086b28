"""Reprice stored daily facts after retroactive corrections to the manually maintained rate cards."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import DoubleType

from leadledger.functions.metrics import BASE_MEASURES, COUNTS, KEYS
from leadledger.functions.numbers import or_zero
from leadledger.functions.predicates import EMAIL, SMS, is_false_or_null
from leadledger.functions.times import on_days
from leadledger.plans.postings import (
    add_up,
    to_reported_measures,
    message_postings,
    fill_missing_measures,
)
from leadledger.plans.pricing import price_card, with_rate
from leadledger.plans.staging import DAILY_KEYS, DAILY_TABLE, exact_daily_measures
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.daily_tables import (
    read_daily_table,
    replace_days,
    write_daily_table,
)
from leadledger.sources.schemas import DAY, LONG, TEXT, build_schema
from leadledger.sources.tables import Sources, read_table, store_table
from leadledger.sources.workspace import materialize

APPLIED_RATES_TABLE = "applied_prices"

_COSTS = ("cost_email", "cost_sms")
_MEASURES = {name: LONG if name in COUNTS else DoubleType() for name in BASE_MEASURES}
_FACTS = build_schema(day=DAY, partner_id=TEXT, country=TEXT, **_MEASURES)


def without_rate_corrections(sources: Sources) -> Sources:
    """Return `sources` without rate corrections: rows whose `dt_from` is on or before that of an earlier entry."""

    def drop_corrections(rates: DataFrame, *card: str) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*card)
            .orderBy("seq")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_correction = F.max("dt_from").over(preceding_window) >= col("dt_from")
        for key in card:
            is_correction &= col(key).isNotNull()
        return (
            rates.withColumn("original", is_false_or_null(is_correction))
            .filter("original")
            .drop("original")
        )

    cards = {
        "email_rates": drop_corrections(sources.email_rates),
        "sms_rates": drop_corrections(sources.sms_rates, "country"),
    }
    return replace(sources, **cards)


@dataclass(frozen=True)
class DailyFacts:
    """The nine base measures per day, partner and country, partitioned by day and stored with the applied rate card."""

    spark: SparkSession
    folder: str
    rules: Rules = DEFAULT_RULES

    def build(self, sources: Sources) -> None:
        facts = to_reported_measures(
            exact_daily_measures(sources, self.rules), self.rules
        )
        write_daily_table(facts, self.folder, DAILY_TABLE, sorted_by=KEYS)
        store_table(
            price_card(sources.email_rates, sources.sms_rates),
            self.folder,
            APPLIED_RATES_TABLE,
        )

    def rows(self) -> DataFrame:
        return read_daily_table(self.spark, self.folder, DAILY_TABLE, _FACTS)

    def reprice(self, sources: Sources) -> DataFrame:
        """Apply the rate cards in `sources` to the stored facts. The feeds must match those used to build the facts.

        Only day partitions with a price change are reattributed and overwritten. The new rate card is written last,
        so an interrupted run can be completed by retrying, and rerunning after success is a no-op.

        Returns:
            One row per day, partner and country whose message costs changed, with email and SMS costs before and after.
        """
        card = price_card(sources.email_rates, sources.sms_rates)
        stored_facts = self.rows()
        affected_days = self._days_with_other_prices(stored_facts, card)
        messages = sources.messages.filter(on_days(col("date"), affected_days))
        postings = message_postings(messages, sources.touches, card, self.rules)
        costs = to_reported_measures(
            fill_missing_measures(add_up(postings, DAILY_KEYS)), self.rules
        )

        old_facts = stored_facts.filter(on_days(col("day"), affected_days))
        old_facts = old_facts.withColumnsRenamed(
            {cost: f"{cost}_before" for cost in _COSTS}
        )
        repriced = materialize(
            old_facts.join(costs, list(DAILY_KEYS), "left").fillna(0, list(_COSTS)),
            "repriced",
        )
        replace_days(
            repriced.select(*_FACTS.names),
            self.folder,
            DAILY_TABLE,
            affected_days,
            sorted_by=KEYS,
        )
        store_table(card, self.folder, APPLIED_RATES_TABLE)

        has_changed = array(*_COSTS) != array(*(f"{cost}_before" for cost in _COSTS))
        cost_pairs = (
            (col(f"{cost}_before"), col(cost).alias(f"{cost}_after")) for cost in _COSTS
        )
        return repriced.filter(has_changed).select(
            *DAILY_KEYS, *(column for pair in cost_pairs for column in pair)
        )

    def _days_with_other_prices(self, facts: DataFrame, card: DataFrame) -> list[date]:
        rate_keys = (
            facts.select("day", "country")
            .distinct()
            .withColumn("action", explode(lit([EMAIL, SMS])))
        )
        priced = with_rate(
            rate_keys, read_table(self.spark, self.folder, APPLIED_RATES_TABLE)
        ).withColumnRenamed("rate", "applied")
        price_changes = with_rate(priced, card).filter(
            or_zero("applied.price") != or_zero("rate.price")
        )
        return [row.day for row in price_changes.select("day").distinct().collect()]
