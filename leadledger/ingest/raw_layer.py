"""The raw layer: one typed table per feed, and a quarantine table for lines that failed to parse."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from leadledger.functions.times import to_day
from leadledger.ingest.lines import (
    QUARANTINE_TABLE,
    parse_and_quarantine,
    find_unparseable_times,
)
from leadledger.operators.joins import spine_join, union_by_name
from leadledger.sources.export_files import read_export_files
from leadledger.sources.files import exists
from leadledger.sources.formats import FORMATS, expected_header
from leadledger.sources.schemas import ALL_FEEDS, EVENT_FEEDS, RATE_CARDS
from leadledger.sources.tables import read_table, read_tables, table_path


class ExportError(ValueError):
    """Raised when invalid export files abort the load. No output tables have been written."""


def _raise_if_found(invalid_row: Row | None, reason: str) -> None:
    if invalid_row:
        raise ExportError(
            f"{invalid_row.file_name}, line {invalid_row.line_no}: {reason} in {invalid_row.line!r}"
        )


def validate_export_files(lines: DataFrame, required_feeds: Collection[str]) -> None:
    """Check that each required feed has a file and that every file has its feed's expected header.

    Otherwise the load would silently produce wrong figures: a missing feed counts as zero, and fields map by position.
    """
    invalid_header = when(
        col("line") != expected_header(), struct("file_name", "line_no", "line")
    )
    headers = lines.filter((col("line_no") == 1) & col("feed").isin(*ALL_FEEDS))
    header_errors = dict(headers.groupBy("feed").agg(F.min(invalid_header)).collect())
    for feed in sorted(header_errors):
        _raise_if_found(header_errors[feed], "unexpected header")
    missing_feeds = [feed for feed in required_feeds if feed not in header_errors]
    if missing_feeds:
        raise ExportError(f"no export file for {', '.join(missing_feeds)}")


def validate_time_formats(lines: DataFrame, null_words: Collection[str] = ()) -> None:
    """Fail on any unparseable date or timestamp (strict mode), so a format change cannot quarantine a whole feed."""
    _raise_if_found(
        find_unparseable_times(lines, null_words).orderBy("feed", "seq").first(),
        "unreadable time",
    )


def read_archived_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the five event feeds from `feed_lines` and the two rate cards from `card_lines`."""
    feeds, cards = read_tables(spark, folder, "feed_lines", "card_lines")
    return feeds.filter(col("feed").isin(*EVENT_FEEDS)).unionByName(
        cards.filter(col("feed").isin(*RATE_CARDS))
    )


@dataclass(frozen=True)
class Exports:
    """A folder of exports, either as text files or as lines archived in `feed_lines` and `card_lines`.

    Archived lines keep their original `seq`, file name and line number, and exchange rates are read from the
    `fx_rates` table in the same folder. Text files are numbered on read, and their headers are validated.

    Attributes:
        prefixes: File name prefix per feed, where it differs from the feed name.
        strict: Fail on an unparseable date or timestamp instead of quarantining the line.
        optional: Feeds treated as empty if they have no file. Exchange rates are always optional.
        null_words: Strings to parse as null, such as `NA`.
    """

    folder: str
    prefixes: Mapping[str, str] = field(default_factory=dict)
    strict: bool = False
    optional: Collection[str] = ()
    null_words: Collection[str] = ()

    def typed_tables(
        self, spark: SparkSession, scratch_dir: str
    ) -> dict[str, DataFrame]:
        """Return the eight source tables and the quarantine by name. They are readable while `scratch_dir` exists."""
        if exists(spark, table_path(self.folder, "feed_lines")):
            lines = read_archived_lines(spark, self.folder)
        else:
            lines = read_export_files(spark, self.folder, scratch_dir, self.prefixes)
            validate_export_files(
                lines, [feed for feed in ALL_FEEDS if feed not in self.optional]
            )
        if self.strict:
            validate_time_formats(lines, self.null_words)

        has_fx_rates = exists(spark, table_path(self.folder, "fx_rates"))
        preloaded_tables = (
            {"fx_rates": read_table(spark, self.folder, "fx_rates")}
            if has_fx_rates
            else {}
        )
        feeds_to_parse = [feed for feed in FORMATS if feed not in preloaded_tables]
        return (
            parse_and_quarantine(
                lines, feeds_to_parse, scratch_dir, null_words=self.null_words
            )
            | preloaded_tables
        )


def load_report(lines: DataFrame, raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the file count, loaded and rejected row counts, and loaded date range for each of the seven feeds."""

    def summarize_feed(feed: str) -> DataFrame:
        day = to_day(EVENT_FEEDS[feed].time if feed in EVENT_FEEDS else "dt_from")
        return raw_tables[feed].agg(
            lit(feed).alias("feed"),
            count("*").alias("loaded_rows"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )

    file_counts = lines.groupBy("feed").agg(count_distinct("file_name").alias("files"))
    rejected_counts = (
        raw_tables[QUARANTINE_TABLE]
        .groupBy("feed")
        .agg(count("*").alias("rejected_rows"))
    )
    report = spine_join(
        union_by_name(map(summarize_feed, ALL_FEEDS)),
        [file_counts, rejected_counts],
        ["feed"],
    ).fillna(0)
    return report.select(
        "feed", "files", "loaded_rows", "rejected_rows", "first_date", "last_date"
    )
