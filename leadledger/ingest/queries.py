"""Load jobs for a directory containing the archived export tables `feed_lines` and `card_lines`.

Each job writes its tables to `output_dir`, or to a new work directory by default, and returns the stored result.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadledger.concurrency import run_in_parallel
from leadledger.ingest import daily_feeds
from leadledger.ingest.lines import QUARANTINE_TABLE, parse_valid_rows, rejected_rows
from leadledger.ingest.raw_layer import (
    Exports,
    read_archived_lines,
    load_report,
    validate_time_formats,
)
from leadledger.ingest.refresh import RefreshPipeline, load_raw_layer
from leadledger.ingest.warehouse import ReportRequest, Warehouse
from leadledger.operators.joins import union_by_name
from leadledger.plans.dashboard import with_network
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.schemas import EVENT_FEEDS, RATE_CARDS
from leadledger.sources.tables import read_table, store_table, store_tables
from leadledger.sources.workspace import create_work_dir

DEFAULT_REPORT_REQUESTS = {
    "year": ReportRequest(date(2025, 1, 1), date(2026, 1, 1)),
    "autumn": ReportRequest(
        date(2025, 9, 15),
        date(2025, 11, 15),
        ("mx", "es", "vn"),
        networks=("23", "62", "305"),
    ),
}


def _load_feed(
    spark: SparkSession, data_dir: str, feed: str, output_dir: str | None
) -> DataFrame:
    rows = parse_valid_rows(read_table(spark, data_dir, "feed_lines"), feed)
    return store_table(rows, output_dir or create_work_dir(spark, "raw"), feed)


def load_touches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CRM export of registrations, logins and clicks, preserving the file order that determines ownership."""
    return _load_feed(spark, data_dir, "touches", output_dir)


def load_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export of sent messages."""
    return _load_feed(spark, data_dir, "messages", output_dir)


def load_conversions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the tracker's conversions export, parsing amounts as exact decimals."""
    return _load_feed(spark, data_dir, "conversions", output_dir)


def load_payouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export of partner charges. Network and affiliate IDs remain strings to preserve every digit."""
    return _load_feed(spark, data_dir, "payouts", output_dir)


def load_ad_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the web analytics export of ad revenue."""
    return _load_feed(spark, data_dir, "ad_events", output_dir)


def load_rate_cards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the email and SMS rate cards into separate tables and return their union."""
    lines = read_table(spark, data_dir, "card_lines")
    cards = {card: parse_valid_rows(lines, card) for card in RATE_CARDS}
    stored_cards = store_tables(
        spark, cards, output_dir or create_work_dir(spark, "raw")
    )
    all_rates = union_by_name(
        rows.withColumn("feed", lit(card)) for card, rows in stored_cards.items()
    )
    return all_rates.select(
        "seq", "feed", "country", "dt_from", "dt_to", "cost_usd", "cost_uah"
    )


def rejected_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid lines with their location and reason. If `strict`, fail on an unparseable date or timestamp."""
    lines = read_archived_lines(spark, data_dir)
    if strict:
        validate_time_formats(lines)
    return store_table(
        rejected_rows(lines),
        output_dir or create_work_dir(spark, "raw"),
        QUARANTINE_TABLE,
    )


def raw_layer_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into the raw tables and return load statistics for each of the seven feeds."""
    raw_tables = load_raw_layer(
        spark, Exports(data_dir), output_dir or create_work_dir(spark, "raw")
    )
    return load_report(read_archived_lines(spark, data_dir), raw_tables)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild all layers from the exports to the spreadsheet, and return the exported rows as a typed DataFrame."""
    pipeline = RefreshPipeline(
        spark, Exports(data_dir), output_dir or create_work_dir(spark, "refresh"), rules
    )
    pipeline.run()
    return with_network(pipeline.stored_mart())


def warehouse_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: Mapping[str, ReportRequest] = DEFAULT_REPORT_REQUESTS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load the exports partitioned by day, write each report to `<name>.csv`, and return their unrounded union."""
    warehouse = Warehouse(
        spark, output_dir or create_work_dir(spark, "warehouse"), rules
    )
    warehouse.load(Exports(data_dir))

    def write_report(name: str) -> DataFrame:
        rows = warehouse.report(requests[name], f"{warehouse.folder}/{name}.csv")
        return rows.select(lit(name).alias("request"), "*")

    return union_by_name(run_in_parallel(spark, requests, write_report).values())


def date_partitioned_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reload: Collection[date | None] | None = None,
) -> DataFrame:
    """Write each feed partitioned by event date and summarize its partitions. With `reload`, overwrite only those days."""
    folder = output_dir or create_work_dir(spark, "daily-feeds")

    def write_and_summarize(feed: str) -> DataFrame:
        rows = read_table(spark, data_dir, feed)
        if reload is None:
            daily_feeds.store_feed(rows, folder, feed)
        else:
            daily_feeds.overwrite_day_partitions(rows, folder, feed, reload)
        return daily_feeds.summarize_day_partitions(
            daily_feeds.read_feed(spark, folder, feed), feed
        )

    return union_by_name(
        run_in_parallel(spark, EVENT_FEEDS, write_and_summarize).values()
    )
