"""Approximate queries over a directory of typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadledger.estimates import audiences, distributions
from leadledger.journeys.lifecycle import sale_lags
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.tables import read_table, read_tables


def approx_unique_leads(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct customers with a lead by partner and month, by partner, by month and overall."""
    return audiences.estimate_unique_leads(
        read_table(spark, data_dir, "touches"), rules
    )


def approx_network_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of affiliate networks."""
    return audiences.estimate_network_overlap(read_table(spark, data_dir, "touches"))


def approx_sale_lag_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate quantiles of the time from registration to sale for each partner."""
    return distributions.lag_quantiles(
        sale_lags(*read_tables(spark, data_dir, "touches", "conversions"), rules=rules)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, partners, campaigns and search terms that account for at least 1% of touches."""
    return distributions.frequent_values(read_table(spark, data_dir, "touches"))
