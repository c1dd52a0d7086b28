"""Streaming jobs over touches.

Both are streaming aggregations. Partial aggregation before the shuffle limits a hot key to one row per task,
and only the keys updated by a batch are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from leadledger.plans.attribution import last_touch, owner
from leadledger.plans.postings import add_up, lead_postings
from leadledger.plans.staging import DAILY_KEYS
from leadledger.sources.batches import UpsertTable
from leadledger.sources.schemas import DAY, LONG, TEXT, TIME, build_schema
from leadledger.streaming.job import StatefulJob


class DailyLeads(StatefulJob):
    """Count leads per day, partner and country. Late touches are counted under their event date."""

    output_mode = "update"

    @property
    def table(self) -> UpsertTable:
        schema = build_schema(
            day=DAY, partner_id=TEXT, country=TEXT, registrations=LONG, all_leads=LONG
        )
        return UpsertTable(
            self.spark, self.output_dir, "daily_leads", schema, DAILY_KEYS
        )

    def stream(self) -> DataFrame:
        return add_up(
            lead_postings(self.landed("touches"), self.rules).filter(
                col("day").isNotNull()
            ),
            DAILY_KEYS,
        )


class CustomerState(StatefulJob):
    """Track each customer's touch count, owner and last touch. A late touch never overwrites a newer last touch."""

    output_mode = "update"

    @property
    def table(self) -> UpsertTable:
        schema = build_schema(
            crm_id=TEXT,
            touch_count=LONG,
            owner_partner_id=TEXT,
            owner_country=TEXT,
            last_touch_at=TIME,
            last_source=TEXT,
        )
        return UpsertTable(
            self.spark, self.output_dir, "customer_state", schema, ["crm_id"]
        )

    def stream(self) -> DataFrame:
        owner_touch = owner().total()
        latest_touch = last_touch().total()
        return (
            self.landed("touches")
            .filter(col("crm_id").isNotNull())
            .groupBy("crm_id")
            .agg(
                count("*").alias("touch_count"),
                owner_touch["partner_id"].alias("owner_partner_id"),
                owner_touch["country"].alias("owner_country"),
                latest_touch["created_at"].alias("last_touch_at"),
                latest_touch["utm_source"].alias("last_source"),
            )
        )
