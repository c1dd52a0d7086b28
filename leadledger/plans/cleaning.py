"""Deduplicate overlapping exports by dropping duplicate rows and superseded versions of conversions and payouts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leadledger.operators.dedup import last_per_key
from leadledger.sources.tables import Sources

# The latest version has the greatest `updated_at` (compared as a string, nulls first), then the highest `seq`.
VERSION_ORDER = ("updated_at", "seq")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except `seq`, keeping the row that arrived first."""
    if "seq" not in df.columns:
        return df.distinct()
    dedup_cols = [name for name in df.columns if name != "seq"]
    return df.groupBy(*dedup_cols).agg(F.min("seq").alias("seq")).select(*df.columns)


def get_latest_versions(df: DataFrame, id_col: str) -> DataFrame:
    """Return the latest version for each ID, excluding rows with a null ID."""
    return last_per_key(df.filter(col(id_col).isNotNull()), [id_col], VERSION_ORDER)


def _drop_superseded_versions(df: DataFrame, id_col: str) -> DataFrame:
    """Keep the latest version for each ID. Rows with a null ID cannot be matched to other versions, so all are kept."""
    return get_latest_versions(df, id_col).unionByName(df.filter(col(id_col).isNull()))


def deduplicate_sources(sources: Sources) -> Sources:
    """Remove duplicate rows and superseded versions from the feeds. The rate cards are unchanged."""
    return replace(
        sources,
        touches=drop_duplicate_rows(sources.touches),
        messages=drop_duplicate_rows(sources.messages),
        conversions=_drop_superseded_versions(sources.conversions, "conversion_id"),
        payouts=_drop_superseded_versions(sources.payouts, "id"),
        ad_events=drop_duplicate_rows(sources.ad_events),
    )
