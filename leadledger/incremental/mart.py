"""Incremental refresh of the mart's base measures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from leadledger.concurrency import run_in_parallel
from leadledger.functions.metrics import COUNTS, KEYS
from leadledger.incremental.credit import AttributionLedger
from leadledger.operators.joins import union_by_name
from leadledger.plans.attribution import customer_events
from leadledger.plans.mart import filter_to_lead_spine
from leadledger.plans.postings import (
    POSTED_MEASURES,
    add_up,
    to_reported_measures,
    credited_postings,
    partner_postings,
)
from leadledger.plans.pricing import price_card
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.batches import BatchLog, RunningTotals, require_no_partial_batch
from leadledger.sources.schemas import (
    EVENT_FEEDS,
    LONG,
    MONEY_SUM,
    SCHEMAS,
    TEXT,
    build_schema,
)
from leadledger.sources.tables import Sources
from leadledger.sources.workspace import scratch_folder

_SUMS = {name: LONG if name in COUNTS else MONEY_SUM for name in POSTED_MEASURES}
_TOTALS = build_schema(partner_id=TEXT, country=TEXT, **_SUMS)


class IncrementalMart:
    """An incrementally maintained mart whose `measures` match a full refresh over all applied batches.

    Rows with a partner key are added directly. For repeat sales and messages, an `AttributionLedger` computes each
    batch's attribution delta. Totals are also kept for keys without leads, so their amounts appear as
    soon as a lead arrives.

    The rate cards and rules must be the same for all batches; changing them requires a full refresh.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        email_rates: DataFrame,
        sms_rates: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self._spark = spark
        self._cards = {"email_rates": email_rates, "sms_rates": sms_rates}
        self._rules = rules
        self.raw = {
            feed: BatchLog(spark, folder, feed, SCHEMAS[feed]) for feed in EVENT_FEEDS
        }
        self._credit = AttributionLedger(spark, folder)
        self._totals = RunningTotals(spark, folder, "partner_totals", _TOTALS, KEYS)

    def applied(self) -> list[int]:
        """Return the numbers of the fully applied batches."""
        return self._totals.numbers()

    def apply(self, batch_number: int, batch: Mapping[str, DataFrame]) -> None:
        """Apply new rows from some or all of the five feeds. Batch numbers must be increasing."""
        if batch_number in self.applied():
            return
        require_no_partial_batch(batch_number, self.raw.values(), self._totals)
        run_in_parallel(
            self._spark,
            batch,
            lambda feed: self.raw[feed].append(batch_number, batch[feed]),
        )
        incoming = {feed: log.batch(batch_number) for feed, log in self.raw.items()}

        events = customer_events(
            incoming["conversions"], incoming["messages"], self._rules
        )
        with scratch_folder(self._spark, "delivery") as scratch:
            event_changes = self._credit.apply(
                batch_number, incoming["touches"], events, scratch
            )
            corrections = credited_postings(
                event_changes, price_card(**self._cards), self._rules
            )
            postings = [
                *partner_postings(Sources(**incoming, **self._cards), self._rules),
                corrections,
            ]
            self._totals.add(batch_number, union_by_name(map(add_up, postings)))

    def measures(self, through: int | None = None) -> DataFrame:
        """Return the nine unrounded base measures for each key with a lead, optionally as of batch `through`."""
        return to_reported_measures(
            filter_to_lead_spine(self._totals.read(through)), self._rules
        )
