"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from leadledger.operators.joins import BROADCAST_ROWS_SETTING
from leadledger.operators.skew import HOT_KEY_ROWS_SETTING
from leadledger.plain_sql import load_plain_sql
from leadledger.sources.schemas import DAY, MONEY, SCHEMAS, TIME

# Force small tables through the code paths meant for large ones, in a time zone with daylight saving time.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_SETTING: "25",
    BROADCAST_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}

_PARSERS_BY_TYPE = {
    TIME: datetime.fromisoformat,
    DAY: date.fromisoformat,
    MONEY: Decimal,
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def touch(
    crm_id,
    created_at,
    utm_source="CPA",
    affid=None,
    action="login",
    country="mx",
    **extra_fields,
):
    return dict(
        crm_id=crm_id,
        created_at=created_at,
        utm_source=utm_source,
        affid=affid,
        action=action,
        country=country,
        **extra_fields,
    )


def sale(crm_id, created_at, revenue, channel="email", partner=None, **extra_fields):
    defaults = {
        "conversion_id": 1,
        "status": "sale",
        "ts": "Broker MX",
        "campaign_group": "Finance MX",
        "country": "mx",
    }
    fields = dict(
        sub_id_7=crm_id,
        created_at=created_at,
        revenue=revenue,
        sub_id_4=channel,
        sub_id_5=partner,
    )
    return defaults | fields | extra_fields


def make_charge(partner, created_at, revenue, status=1, country="mx", **extra_fields):
    return dict(
        partner_full_id=partner,
        created_at=created_at,
        revenue=revenue,
        status=status,
        country=country,
        **extra_fields,
    )


def message(crm_id, day, action="email", **extra_fields):
    return dict(subid=crm_id, date=day, action=action, **extra_fields)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from dicts. Times and amounts may be strings; `seq` and `id` default to the row number."""
    schema = SCHEMAS[table_name]

    def parse_value(column: str, value: object) -> object:
        parser = _PARSERS_BY_TYPE.get(schema[column].dataType)
        return parser(str(value)) if parser and value is not None else value

    typed_rows = [
        {"seq": row_number, "id": row_number}
        | {column: parse_value(column, value) for column, value in row.items()}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(typed_rows, schema=to_arrow_schema(schema))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without truncating paths or filters."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 5) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            is_equal = (
                math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
                if both_floats
                else left == right
            )
            assert is_equal, f"{actual_row} instead of {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(statement).fetchall()


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the plain SQL query `query_name` run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(load_plain_sql(query_name))
        expected_dtypes = [
            (column, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for column, dtype, *_ in cursor.description
        ]
        expected_rows = cursor.fetchall()
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)
