"""Maintain the latest version of each conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leadledger.operators.dedup import last_per_key
from leadledger.plans.cleaning import VERSION_ORDER
from leadledger.sources.batches import UpsertTable
from leadledger.sources.schemas import SCHEMAS

_ID = "conversion_id"


class CurrentConversions:
    """A table with one row per conversion id, keeping the latest version regardless of arrival order.

    The table is clustered by id, so a merge reads only the id ranges present in the batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = UpsertTable(
            spark,
            folder,
            "current_conversions",
            SCHEMAS["conversions"],
            [_ID],
            col(_ID),
        )
        self.quarantine = UpsertTable(
            spark, folder, "conversions_without_id", SCHEMAS["conversions"], ["seq"]
        )

    def merge(self, batch_number: int, batch: DataFrame) -> None:
        """Upsert incoming versions that are newer than the stored ones, and quarantine rows with a null id."""
        self.quarantine.upsert(
            batch_number, last_per_key(batch.filter(col(_ID).isNull()), ["seq"], [])
        )

        stored = self.table.read(through=batch_number - 1, like=batch)
        incoming = batch.filter(col(_ID).isNotNull()).select(*stored.columns)
        candidates = stored.withColumn("stored", lit(True)).unionByName(
            incoming.withColumn("stored", lit(False))
        )
        latest = last_per_key(candidates, [_ID], [*VERSION_ORDER, "stored"])
        self.table.upsert(batch_number, latest.filter(~col("stored")))

    def rows(self) -> DataFrame:
        """Return the current versions, with the id as the first column."""
        current = self.table.read()
        return current.select(_ID, *current.drop(_ID).columns)

    def changes(self, batch_number: int) -> tuple[DataFrame, DataFrame]:
        """Return the versions upserted by the given batch and the versions they replaced."""
        upserted = self.table.batch(batch_number)
        return upserted, self.table.read(through=batch_number - 1, like=upserted)
