"""Queries that replay a directory of stored tables through the streaming jobs.

The input is split into several deliveries. After each one, the job resumes from its checkpoint, processes the available
data and stops, as it would under a scheduler. Its tables go to a new work directory, and its final result is returned.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.incremental.deliveries import split_into_equal_ranges
from leadledger.plans.pricing import read_price_card
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.export_files import restore_export_files
from leadledger.sources.tables import read_table, read_tables, table_path
from leadledger.sources.workspace import create_work_dir, scratch_folder
from leadledger.streaming.files import MultipartFeedIngest
from leadledger.streaming.job import StreamJob
from leadledger.streaming.messages import MessageCost
from leadledger.streaming.sales import RetentionRevenue, RevisedSales
from leadledger.streaming.touches import CustomerState, DailyLeads

DEFAULT_NUM_DELIVERIES = 3


def _replay(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[SparkSession, str, str], StreamJob],
    *feeds: str,
) -> DataFrame:
    feed_splits = [
        split_into_equal_ranges(
            df, "seq" if "seq" in df.columns else "id", DEFAULT_NUM_DELIVERIES
        )
        for df in read_tables(spark, data_dir, *feeds)
    ]
    with scratch_folder(spark, "landing") as landing_dir:
        job = job_factory(spark, landing_dir, create_work_dir(spark, "stream"))
        for delivery in zip(*feed_splits):
            for feed, df in zip(feeds, delivery):
                df.write.mode("append").parquet(table_path(landing_dir, feed))
            job.catch_up()
    return job.result()


def stream_daily_leads(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Incrementally count leads per day, partner and country from the touch stream."""
    return _replay(spark, data_dir, partial(DailyLeads, rules=rules), "touches")


def stream_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's owner and latest traffic source from the touch stream."""
    return _replay(spark, data_dir, CustomerState, "touches")


def stream_message_cost(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily messaging spend per partner, country and action from the deduplicated message stream."""
    rate_card = read_price_card(spark, data_dir)
    job_factory = partial(
        MessageCost,
        touches=read_table(spark, data_dir, "touches"),
        card=rate_card,
        rules=rules,
    )
    return _replay(spark, data_dir, job_factory, "messages")


def stream_revised_sales(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Update sales per partner and country as the tracker confirms, corrects and rejects conversions."""
    return _replay(spark, data_dir, partial(RevisedSales, rules=rules), "conversions")


def stream_retention_revenue(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate attributed repeat sales per partner and country, reattributing them when late touches arrive."""
    return _replay(
        spark,
        data_dir,
        partial(RetentionRevenue, rules=rules),
        "conversions",
        "touches",
    )


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, num_deliveries: int = 2
) -> DataFrame:
    """Replay complete archived export files in arbitrary order and report what was loaded from each."""
    lines = read_table(spark, data_dir, "feed_lines").withColumn(
        "turn", F.hash("feed", "file_name")
    )
    with scratch_folder(spark, "landing") as landing_dir:
        job = MultipartFeedIngest(spark, landing_dir, create_work_dir(spark, "stream"))
        for delivery in split_into_equal_ranges(lines, "turn", num_deliveries):
            restore_export_files(delivery, landing_dir)
            job.catch_up()
    return job.result()
