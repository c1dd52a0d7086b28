"""CSV export for spreadsheets in decimal-comma locales: `;`-delimited, with a header and a UTF-8 byte-order mark."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadledger.functions.numbers import format_decimal_comma
from leadledger.sources.files import concat_files, list_folder
from leadledger.sources.schemas import TEXT, build_schema
from leadledger.sources.workspace import create_work_dir

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*-c(\d+)\.csv")
_CSV_OPTIONS = {
    "sep": ";",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_spreadsheet(df: DataFrame, path: str, order_by: Sequence[str]) -> DataFrame:
    """Write a materialized table of strings, counts and rounded doubles as a single CSV file, overwriting `path`.

    Rows are sorted and formatted in parallel, then the part files are concatenated after the header.

    Returns:
        The written values read back as unquoted strings, with null for empty fields.
    """
    spark = df.sparkSession
    work_dir = create_work_dir(df.sparkSession, "spreadsheet")
    formatted_cols = {
        name: format_decimal_comma(col(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    df.orderBy(*order_by).withColumns(formatted_cols).write.mode("append").options(
        **_CSV_OPTIONS
    ).csv(work_dir)

    part_matches = filter(
        None, map(_PART_FILE_PATTERN.fullmatch, list_folder(spark, work_dir))
    )
    sorted_parts = sorted(part_matches, key=lambda part: tuple(map(int, part.groups())))
    header = (
        BYTE_ORDER_MARK + _CSV_OPTIONS["sep"].join(df.columns) + _CSV_OPTIONS["lineSep"]
    )
    concat_files(
        spark, header.encode(), (f"{work_dir}/{part[0]}" for part in sorted_parts), path
    )
    reader = spark.read.schema(build_schema(**dict.fromkeys(df.columns, TEXT)))
    return reader.options(multiLine=True, **_CSV_OPTIONS).csv(work_dir)
