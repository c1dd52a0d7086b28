"""Backfill the incremental tables from a directory of typed tables.

Tables are written to `output_dir`, or to a new work directory if none is given. Rerunning a backfill with the
same input and `output_dir` resumes it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadledger.concurrency import run_in_parallel
from leadledger.incremental.conversions import CurrentConversions
from leadledger.incremental.deliveries import split_by_arrival, split_into_equal_ranges
from leadledger.incremental.mart import IncrementalMart
from leadledger.incremental.payouts import PayoutHistory
from leadledger.incremental.repricing import DailyFacts, without_rate_corrections
from leadledger.operators.joins import union_by_name
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.schemas import EVENT_FEEDS, RATE_CARDS
from leadledger.sources.tables import Sources, read_table, read_tables
from leadledger.sources.workspace import create_work_dir


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2025, 11, 1), date(2025, 12, 1)),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Split the feeds at the arrival cutoffs, apply the batches in order, and return a mart snapshot after each."""

    def split_feed(feed: str) -> list[DataFrame]:
        return split_by_arrival(
            read_table(spark, data_dir, feed), EVENT_FEEDS[feed].time, cutoffs
        )

    batches_by_feed = run_in_parallel(spark, EVENT_FEEDS, split_feed)
    rate_cards = read_tables(spark, data_dir, *RATE_CARDS)
    mart = IncrementalMart(
        spark, output_dir or create_work_dir(spark, "mart"), *rate_cards, rules=rules
    )
    for batch_number, batch in enumerate(zip(*batches_by_feed.values()), start=1):
        mart.apply(batch_number, dict(zip(batches_by_feed, batch)))
    return union_by_name(
        mart.measures(batch_number).select(lit(batch_number).alias("delivery"), "*")
        for batch_number in mart.applied()
    )


def conversions_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Upsert the conversions in batches and return the current version of each."""
    current = CurrentConversions(
        spark, output_dir or create_work_dir(spark, "conversions")
    )
    batches = split_into_equal_ranges(
        read_table(spark, data_dir, "conversions"), "seq", num_batches
    )
    for batch_number, batch in enumerate(batches, start=1):
        current.merge(batch_number, batch)
    return current.rows()


def payout_status_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Merge the charges in batches and return the SCD Type 2 history of their status and amount."""
    history = PayoutHistory(spark, output_dir or create_work_dir(spark, "payouts"))
    batches = split_into_equal_ranges(
        read_table(spark, data_dir, "payouts"), "seq", num_batches
    )
    for batch_number, batch in enumerate(batches, start=1):
        history.merge(batch_number, batch)
    return history.periods()


def rate_correction_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the daily facts at the original rates, apply the rate card corrections, and return the changes."""
    sources = Sources.read(spark, data_dir)
    facts = DailyFacts(spark, output_dir or create_work_dir(spark, "facts"), rules)
    facts.build(without_rate_corrections(sources))
    return facts.reprice(sources)
