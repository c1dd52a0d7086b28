"""Streaming jobs over conversions. Both retract previously counted sales when later records invalidate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadledger.functions.metrics import KEYS
from leadledger.incremental.conversions import CurrentConversions
from leadledger.incremental.credit import AttributionLedger
from leadledger.operators.joins import union_by_name
from leadledger.plans.attribution import get_credited_events, retention_sales
from leadledger.plans.postings import to_reported_measures, sale_postings
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.batches import RunningTotals
from leadledger.sources.schemas import LONG, MONEY_SUM, TEXT, build_schema
from leadledger.sources.tables import store_table
from leadledger.sources.workspace import scratch_folder
from leadledger.streaming.job import StreamJob


class RevisedSales(StreamJob):
    """Aggregate affiliate channel sales per partner and country, counting only each conversion's current version."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, landing_dir, output_dir, rules)
        self.conversions = CurrentConversions(spark, output_dir)
        schema = build_schema(
            partner_id=TEXT, country=TEXT, sales=LONG, revenue=MONEY_SUM
        )
        self.totals = RunningTotals(spark, output_dir, "revised_sales", schema, KEYS)

    def stream(self) -> DataFrame:
        return self.landed("conversions")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.conversions.merge(batch_id, batch)
        added, replaced = (
            sale_postings(df, self.rules) for df in self.conversions.changes(batch_id)
        )
        retractions = replaced.withColumns(
            {"sales": -col("sales"), "revenue": -col("revenue")}
        )
        self.totals.add(batch_id, added.unionByName(retractions))

    def result(self) -> DataFrame:
        return to_reported_measures(
            self.totals.read().filter(col("sales") > 0), self.rules
        )


class RetentionRevenue(StreamJob):
    """Aggregate attributed repeat sales per partner and country from the conversion and touch streams.

    A stream-stream join cannot do this, because a touch that arrives months late can invalidate a sale's attribution.
    Instead, an `AttributionLedger` computes each batch's delta, which is added to the running totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, landing_dir, output_dir, rules)
        self.credit = AttributionLedger(spark, output_dir)
        schema = build_schema(
            partner_id=TEXT,
            country=TEXT,
            retention_sales=LONG,
            retention_revenue=MONEY_SUM,
        )
        self.totals = RunningTotals(
            spark, output_dir, "retention_revenue", schema, KEYS
        )

    def stream(self) -> DataFrame:
        touches = self.landed("touches").select(
            "seq", "crm_id", "created_at", "utm_source", "affid", "country"
        )
        return union_by_name(
            [touches, retention_sales(self.landed("conversions"), self.rules)]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.totals.numbers():
            return
        with scratch_folder(self.spark, "batch") as scratch_dir:
            # The ledger persists the touches itself, so only the sales are materialized for its repeated reads.
            is_sale = col("events").isNotNull()
            sales = store_table(batch.filter(is_sale), scratch_dir, "sales")
            affected_events = self.credit.apply(
                batch_id, batch.filter(~is_sale), sales, scratch_dir
            )
            measure_names = {
                "events": "retention_sales",
                "revenue": "retention_revenue",
            }
            self.totals.add(
                batch_id,
                get_credited_events(affected_events, self.rules).withColumnsRenamed(
                    measure_names
                ),
            )

    def result(self) -> DataFrame:
        return to_reported_measures(
            self.totals.read().filter(col("retention_sales") > 0), self.rules
        )
