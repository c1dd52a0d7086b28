"""Export formats for each feed: UTF-8 text with a header line and unquoted, `;`-delimited fields."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructField, StructType

from leadledger.sources.schemas import LONG, SCHEMAS

SEPARATOR = ";"

# Columns whose header in the export is not usable as a column name.
HEADERS = {"network_id": "partner.id", "dt_from": "dt_from (>=)", "dt_to": "dt_to (<)"}


@dataclass(frozen=True)
class ExportFormat:
    """An export's record layout: its typed fields in order, and whether dates are day-first or year-first."""

    fields: tuple[StructField, ...]
    day_first: bool = False

    @property
    def header(self) -> str:
        return SEPARATOR.join(
            HEADERS.get(field.name, field.name) for field in self.fields
        )

    @property
    def raw_schema(self) -> StructType:
        """The raw table schema: `seq` (file order), followed by the export's fields."""
        return StructType([StructField("seq", LONG), *self.fields])


def _ordered_fields(
    feed: str, leading: tuple[str, ...] = ()
) -> tuple[StructField, ...]:
    schema = SCHEMAS[feed]
    remaining_cols = (name for name in schema.names if name not in ("seq", *leading))
    return tuple(schema[name] for name in (*leading, *remaining_cols))


FORMATS = {
    "touches": ExportFormat(_ordered_fields("touches"), day_first=True),
    "messages": ExportFormat(
        _ordered_fields("messages", leading=("lead_id", "subid", "id")), day_first=True
    ),
    "conversions": ExportFormat(_ordered_fields("conversions")),
    "payouts": ExportFormat(_ordered_fields("payouts")),
    "ad_events": ExportFormat(_ordered_fields("ad_events")),
    "email_rates": ExportFormat(_ordered_fields("email_rates")),
    "sms_rates": ExportFormat(_ordered_fields("sms_rates")),
    "fx_rates": ExportFormat(_ordered_fields("fx_rates")),
}


def expected_header() -> Column:
    """Return the expected header line for the row's `feed`, or null for an unknown feed."""
    return coalesce(
        *(when(col("feed") == feed, fmt.header) for feed, fmt in FORMATS.items())
    )
