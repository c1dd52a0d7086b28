"""Strict parsers for exported strings. Each returns null if the input does not match the expected format and type.

Spark's casts are lenient: they trim whitespace and accept exponents and partial dates. Each parser therefore validates
the format with a regex first and relies on the cast only for range and calendar checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when
from pyspark.sql.types import DataType

_INTEGER = r"-?[0-9]+"
_DECIMAL = _INTEGER + r"(\.[0-9]{1,8})?"
_YEAR = r"(?!0000)[0-9]{4}"
_YEAR_FIRST_DATE = _YEAR + r"-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE = rf"([0-9]{{1,2}})-([0-9]{{1,2}})-({_YEAR})"
_PADDED_TIME = r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_LENIENT_TIME = r" [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def _to_year_first(day_first: Column) -> Column:
    return regexp_replace(day_first, rf"\A{_DAY_FIRST_DATE}", "$3-$2-$1")


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse ASCII digits with an optional leading minus sign."""
    return _null_unless_matches(text, _INTEGER).try_cast(data_type)


def parse_decimal(text: Column, data_type: DataType | str = "decimal(20,8)") -> Column:
    """Parse an integer optionally followed by a decimal point and one to eight digits."""
    return _null_unless_matches(text, _DECIMAL).try_cast(data_type)


def parse_date(text: Column, day_first: bool = False) -> Column:
    """Parse a valid date formatted like `2025-03-07` or, with `day_first`, like `7-03-2025`."""
    validated = (
        _to_year_first(_null_unless_matches(text, _DAY_FIRST_DATE))
        if day_first
        else _null_unless_matches(text, _YEAR_FIRST_DATE)
    )
    return validated.try_cast("date")


def parse_timestamp(text: Column, day_first: bool = False) -> Column:
    """Parse a valid `timestamp_ntz` like `2025-03-07 09:05:00` or, with `day_first`, like `7-03-2025 9:05:00`."""
    if day_first:
        validated = _to_year_first(
            _null_unless_matches(text, _DAY_FIRST_DATE + _LENIENT_TIME)
        )
    else:
        validated = _null_unless_matches(text, _YEAR_FIRST_DATE + _PADDED_TIME)
    return validated.try_cast("timestamp_ntz")
