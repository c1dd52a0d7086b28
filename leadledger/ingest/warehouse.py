"""The dashboard warehouse: exports are loaded once into day partitions, then queried for any date range."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadledger.concurrency import run_in_parallel
from leadledger.functions.metrics import KEYS
from leadledger.ingest.daily_feeds import store_feed
from leadledger.ingest.raw_layer import Exports
from leadledger.plans.dashboard import filter_mart
from leadledger.plans.mart import mart_for_period, round_metrics
from leadledger.rules import DEFAULT_RULES, Rules
from leadledger.sources.schemas import EVENT_FEEDS
from leadledger.sources.spreadsheet import write_spreadsheet
from leadledger.sources.tables import Sources, read_table, store_table
from leadledger.sources.workspace import materialize, scratch_folder


@dataclass(frozen=True)
class ReportRequest:
    """A date range from `start` (inclusive) to `end` (exclusive), with optional filters. None disables a filter."""

    start: date
    end: date
    countries: Collection[str] | None = None
    networks: Collection[str] | None = None
    partners: Collection[str] | None = None


@dataclass(frozen=True)
class Warehouse:
    """Stores the five event feeds partitioned by event date, plus the rate cards, exchange rates and quarantine table.

    The folder can also be used as the data directory for any query over the typed tables.
    """

    spark: SparkSession
    folder: str
    rules: Rules = DEFAULT_RULES

    def load(self, exports: Exports) -> None:
        """Load the exports, overwriting the existing tables."""
        with scratch_folder(self.spark, "lines") as scratch_dir:
            tables = exports.typed_tables(self.spark, scratch_dir)

            def write_table(name: str) -> None:
                (store_feed if name in EVENT_FEEDS else store_table)(
                    tables[name], self.folder, name
                )

            run_in_parallel(self.spark, tables, write_table)

    def answer(self, request: ReportRequest) -> DataFrame:
        """Return the unrounded mart for a request, converting SMS costs at daily exchange rates.

        Only the requested day partitions are read, except for touches: last-touch attribution and customer ownership
        need their full history.
        """
        period_sources = Sources.read(
            self.spark, self.folder, (request.start, request.end), daily_fx=True
        )
        mart = mart_for_period(
            period_sources, read_table(self.spark, self.folder, "touches"), self.rules
        )
        return filter_mart(mart, request.countries, request.networks, request.partners)

    def report(self, request: ReportRequest, csv_path: str) -> DataFrame:
        """Write the rounded report to a single CSV file for spreadsheets, and return the unrounded rows."""
        rows = materialize(self.answer(request), "report")
        write_spreadsheet(round_metrics(rows), csv_path, order_by=KEYS)
        return rows
