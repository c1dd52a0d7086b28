"""The staging layer: seven tables with one row per partner and country, plus the same measures at daily grain."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leadledger.functions.metrics import BASE_MEASURES, KEYS
from leadledger.operators.joins import union_by_name
from leadledger.operators.skew import HotKeys
from leadledger.plans.postings import (
    add_up,
    all_postings,
    to_reported_measures,
    fill_missing_measures,
)
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.tables import Sources, read_table, store_table, store_tables
from leadledger.sources.workspace import scratch_folder

STAGING_TABLES = {
    "leads": ("registrations", "all_leads"),
    "sales": ("sales", "revenue"),
    "retention_revenue": ("retention_revenue",),
    "acquisition_cost": ("cost_cpa",),
    "email_cost": ("cost_email",),
    "sms_cost": ("cost_sms",),
    "ad_revenue": ("adsense_revenue",),
}
DAILY_TABLE = "daily_partner_facts"
DAILY_KEYS = ("day", *KEYS)


def to_staging_table(postings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate postings of one type into a staging table."""
    return to_reported_measures(add_up(postings), rules)


def aggregate_all_postings(
    postings: Iterable[DataFrame], by: Sequence[str] = KEYS
) -> DataFrame:
    """Compute exact sums across posting types. Unioning their partial aggregates avoids a chain of full outer joins."""
    return add_up(union_by_name(add_up(df, by) for df in postings), by)


def exact_measures(
    sources: Sources,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = KEYS,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Compute exact sums of all nine measures per key. A measure is null if the key has no postings for it."""
    return aggregate_all_postings(all_postings(sources, rules, busy), by)


def exact_daily_measures(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the nine exact measures per day, partner and country. Rows without a timestamp get a null day."""
    return fill_missing_measures(exact_measures(sources, rules, DAILY_KEYS))


def build_staging_layer(
    sources: Sources, staging_dir: str, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Write the seven staging tables, overwriting existing ones. The raw tables are processed once for all seven."""
    spark = sources.touches.sparkSession
    with scratch_folder(spark, "staging") as scratch_dir:
        measures = store_table(
            to_reported_measures(exact_measures(sources, rules), rules),
            scratch_dir,
            "measures",
        )
        tables = {
            name: measures.filter(col(columns[0]).isNotNull()).select(*KEYS, *columns)
            for name, columns in STAGING_TABLES.items()
        }
        return store_tables(spark, tables, staging_dir)


def read_staging_layer(spark: SparkSession, staging_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, staging_dir, name) for name in STAGING_TABLES}


def combine_staging_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Combine the staging tables into one wide table, with one row per key found in any of them."""
    return (
        union_by_name(tables)
        .groupBy(*KEYS)
        .agg(*(F.max(name).alias(name) for name in BASE_MEASURES))
    )
