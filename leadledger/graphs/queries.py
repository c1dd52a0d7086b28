"""Graph queries over a directory of typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadledger.graphs import identity, resale
from leadledger.sources.tables import read_table


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer key to a person, to detect duplicate lead registrations."""
    return identity.resolve_identities(read_table(spark, data_dir, "touches"))


def lead_resale_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of partners that re-register each other's customers."""
    return resale.find_resale_rings(read_table(spark, data_dir, "touches"))
