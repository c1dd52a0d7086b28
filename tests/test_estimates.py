"""Test that estimates stay within their error bounds, including on inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from leadledger.estimates import audiences, distributions, queries
from leadledger.plain_sql import load_plain_sql
from tests.support import collect_sorted_rows, fetch_sql_rows


def test_unique_leads(spark, either_dir):
    leads = fetch_sql_rows(
        either_dir,
        """SELECT affid, date_trunc('month', created_at)::DATE, crm_id FROM touches
           WHERE action IN ('registration', 'login')
             AND affid IS NOT NULL AND created_at IS NOT NULL AND crm_id IS NOT NULL""",
    )
    groups = defaultdict(list)
    for partner, month, customer in leads:
        groups["partner_month", partner, month].append(customer)
        groups["partner", partner, None].append(customer)
        groups["month", None, month].append(customer)
        groups["total", None, None].append(customer)
    expected = {
        key: (len(rows), pytest.approx(len(set(rows)), rel=0.05, abs=2))
        for key, rows in groups.items()
    }
    assert {
        row[:3]: row[3:]
        for row in queries.approx_unique_leads(spark, either_dir).collect()
    } == expected


def test_network_overlap(spark, either_dir):
    network_customers = defaultdict(set)
    for partner, customer in fetch_sql_rows(
        either_dir, "SELECT affid, crm_id FROM touches"
    ):
        if partner is not None and customer is not None:
            network_customers[partner.partition("_")[0]].add(customer)
    expected = [
        (
            a,
            b,
            *(
                pytest.approx(len(customers), rel=0.05, abs=2)
                for customers in (
                    network_customers[a] & network_customers[b],
                    network_customers[a] | network_customers[b],
                )
            ),
        )
        for a, b in combinations(sorted(network_customers), 2)
    ]
    assert (
        collect_sorted_rows(queries.approx_network_overlap(spark, either_dir))
        == expected
    )


def test_sale_lag_quantiles(spark, either_dir):
    lags = fetch_sql_rows(
        either_dir,
        f"""SELECT partner_id, list_sort(list((epoch_us(created_at) - epoch_us(started_at)) // 1000000))
            FROM ({load_plain_sql("customer_starts")}) JOIN ({load_plain_sql("valid_sales")})
            ON sub_id_7 = crm_id AND created_at >= started_at GROUP BY 1""",
    )
    estimates = {
        row[0]: row[1:]
        for row in queries.approx_sale_lag_quantiles(spark, either_dir).collect()
    }
    assert len(estimates) == len(lags)
    for partner, values in lags:
        count, *quantiles = estimates[partner]
        assert count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_hitters(spark, either_dir):
    result_rows = queries.approx_heavy_hitters(spark, either_dir).collect()
    for dimension in distributions.TOUCH_DIMENSIONS:
        dimension_rows = fetch_sql_rows(either_dir, f"SELECT {dimension} FROM touches")
        counts = Counter(value for (value,) in dimension_rows if value is not None)
        total = counts.total()
        heavy_hitters = {
            row.value: row for row in result_rows if row.dimension == dimension
        }
        assert heavy_hitters.keys() >= {
            value for value, count in counts.items() if count >= 0.01 * total
        }
        for value, row in heavy_hitters.items():
            assert counts[value] >= 0.009 * total and row.total_rows == total
            assert abs(row.estimated_rows - counts[value]) <= 0.001 * total


def test_audience_estimates_when_cardinality_exceeds_sketch_capacity(spark):
    def make_touches_df(network, start_id, end_id):
        return spark.range(start_id, end_id).select(
            lit(f"{network}_").alias("affid"),
            F.hex("id").alias("crm_id"),
            lit("login").alias("action"),
            lit("2025-01-01").cast("timestamp_ntz").alias("created_at"),
        )

    touches_df = make_touches_df(1, 0, 300_000).union(
        make_touches_df(2, 270_000, 600_000)
    )
    assert collect_sorted_rows(audiences.estimate_network_overlap(touches_df)) == [
        ("1", "2", pytest.approx(30_000, rel=0.1), pytest.approx(600_000, rel=0.05))
    ]
    total_df = audiences.estimate_unique_leads(touches_df).filter("level = 'total'")
    assert collect_sorted_rows(total_df, "all_leads", "unique_customers") == [
        (630_000, pytest.approx(600_000, rel=0.05))
    ]


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    value = (
        when(bucket < 100, "just in")
        .when(bucket < 189, "just out")
        .otherwise(F.hex("id"))
    )
    result_df = distributions.frequent_values(
        spark.range(1_000_000).select(value.alias("term")), ["term"]
    )
    assert collect_sorted_rows(result_df) == [
        ("term", "just in", pytest.approx(10_000, abs=1_000), 1_000_000)
    ]
