"""Parse and validate export lines.

Headers and blank lines are skipped. Every other line is either accepted or rejected, never both. Every `;` is a
delimiter, quotes are treated literally, empty fields become null, and all other text is preserved as is. If a source
system uses null markers such as `NA`, pass them as `null_words` to parse them as null too.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    get,
    lit,
    size,
    split,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DataType, StructField

from leadledger.concurrency import run_in_parallel
from leadledger.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_timestamp,
)
from leadledger.operators.joins import union_by_name
from leadledger.sources.formats import FORMATS, SEPARATOR, ExportFormat
from leadledger.sources.schemas import (
    ALL_FEEDS,
    DAY,
    LONG,
    MONEY,
    TEXT,
    TIME,
    build_schema,
)
from leadledger.sources.tables import store_table

FIELD_COUNT = "field_count"
BAD_TIME = "bad_time"
BAD_NUMBER = "bad_number"
BAD_HEADER = "bad_header"

QUARANTINE_TABLE = "rejected_lines"
REJECTED_LINES_SCHEMA = build_schema(
    feed=TEXT,
    seq=LONG,
    file_name=TEXT,
    line_no=LONG,
    line=TEXT,
    reason=TEXT,
    bad_column=TEXT,
)


def _texts(
    export_format: ExportFormat, null_words: Collection[str]
) -> list[tuple[StructField, Column]]:
    """Pair each field with its raw string value, converting empty strings and `null_words` to null."""
    raw_fields = (
        (field, get("fields", index))
        for index, field in enumerate(export_format.fields)
    )
    return [
        (field, when(~text.isin("", *null_words), text)) for field, text in raw_fields
    ]


def _is_unparseable(field: StructField, text: Column) -> Column:
    return text.isNotNull() & col(field.name).isNull()


def _parse_field(text: Column, data_type: DataType, day_first: bool) -> Column:
    if data_type == TEXT:
        return text
    if data_type == TIME:
        return parse_timestamp(text, day_first)
    if data_type == DAY:
        return parse_date(text, day_first)
    return (
        parse_decimal(text, data_type)
        if data_type == MONEY
        else parse_integer(text, data_type)
    )


def _first_error(raw_fields: list[tuple[StructField, Column]]) -> Column:
    """Return a line's leftmost validation error as a (`reason`, `bad_column`) struct, or null if the line is valid."""

    def build_error(reason: str, column: str | None) -> Column:
        return struct(
            lit(reason).alias("reason"), lit(column).cast(TEXT).alias("bad_column")
        )

    error = when(size("fields") != len(raw_fields), build_error(FIELD_COUNT, None))
    for field, text in raw_fields:
        if field.dataType != TEXT:
            reason = BAD_TIME if field.dataType in (TIME, DAY) else BAD_NUMBER
            error = error.when(
                _is_unparseable(field, text), build_error(reason, field.name)
            )
    return error


def is_data_line() -> Column:
    return (col("line_no") != 1) & (trim("line") != "")


def _parse_and_validate(
    lines: DataFrame, feed: str, null_words: Collection[str]
) -> DataFrame:
    """Parse a feed's data lines into typed columns, recording any validation error in `fault`."""
    export_format = FORMATS[feed]
    raw_fields = _texts(export_format, null_words)
    typed_columns = {
        field.name: _parse_field(text, field.dataType, export_format.day_first)
        for field, text in raw_fields
    }
    return (
        lines.filter((col("feed") == feed) & is_data_line())
        .withColumn("fields", split("line", SEPARATOR, -1))
        .withColumns(typed_columns)
        # The explode blocks predicate pushdown, which would re-split the line for every field the filter checks.
        .withColumn("fault", explode(array(_first_error(raw_fields))))
    )


def _select_accepted(checked: DataFrame, feed: str, *line_columns: str) -> DataFrame:
    return checked.filter(col("fault").isNull()).select(
        *FORMATS[feed].raw_schema.names, *line_columns
    )


def _select_rejected(checked: DataFrame) -> DataFrame:
    return (
        checked.filter(col("fault").isNotNull())
        .select("*", "fault.*")
        .select(*REJECTED_LINES_SCHEMA.names)
    )


def parse_valid_rows(
    lines: DataFrame, feed: str, null_words: Collection[str] = ()
) -> DataFrame:
    """Return one typed row, including `seq`, for each valid line of the feed."""
    return _select_accepted(_parse_and_validate(lines, feed, null_words), feed)


def rejected_rows(
    lines: DataFrame, feeds: Iterable[str] = ALL_FEEDS, null_words: Collection[str] = ()
) -> DataFrame:
    """Return the invalid lines unchanged, with the rejection `reason` and the leftmost `bad_column`."""
    return union_by_name(
        _select_rejected(_parse_and_validate(lines, feed, null_words)) for feed in feeds
    )


def parse_and_quarantine(
    lines: DataFrame,
    feeds: Iterable[str],
    scratch_dir: str,
    *line_columns: str,
    null_words: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Return each feed's valid rows and a combined quarantine table, keyed by table name.

    Feed tables match `parse_valid_rows`, plus any extra `line_columns`. Each line is parsed once and written to
    `scratch_dir`, and both the valid and the rejected rows are read from there.
    """

    def parse_feed(feed: str) -> DataFrame:
        checked = _parse_and_validate(lines, feed, null_words).drop("fields")
        return store_table(
            checked.withColumn("line", when(col("fault").isNotNull(), col("line"))),
            scratch_dir,
            feed,
        )

    parsed = run_in_parallel(lines.sparkSession, feeds, parse_feed)
    tables = {
        feed: _select_accepted(rows, feed, *line_columns)
        for feed, rows in parsed.items()
    }
    return tables | {
        QUARANTINE_TABLE: union_by_name(map(_select_rejected, parsed.values()))
    }


def find_unparseable_times(
    lines: DataFrame, null_words: Collection[str] = ()
) -> DataFrame:
    """Return lines with the expected field count and an unparseable date or timestamp, regardless of other errors."""

    def find_in_feed(feed: str, export_format: ExportFormat) -> DataFrame:
        raw_fields = _texts(export_format, null_words)
        time_errors = [
            _is_unparseable(field, text)
            for field, text in raw_fields
            if field.dataType in (TIME, DAY)
        ]
        invalid_lines = _parse_and_validate(lines, feed, null_words).filter(
            col("fault.reason") != FIELD_COUNT
        )
        return invalid_lines.filter(array_contains(array(*time_errors), True)).select(
            *lines.columns
        )

    return union_by_name(
        find_in_feed(feed, export_format) for feed, export_format in FORMATS.items()
    )
