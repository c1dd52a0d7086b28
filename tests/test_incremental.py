"""Test that incremental tables match a full recompute despite late data, replayed batches and crashes."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr

from leadledger.audits.queries import mart_restatement
from leadledger.functions.metrics import BASE_MEASURES
from leadledger.incremental import credit
from leadledger.incremental.conversions import CurrentConversions
from leadledger.incremental.mart import IncrementalMart
from leadledger.incremental.payouts import PayoutHistory
from leadledger.incremental.queries import incremental_mart_refresh
from leadledger.incremental.repricing import DailyFacts, without_rate_corrections
from leadledger.plain_sql import load_plain_sql
from leadledger.sources import batches
from leadledger.sources.tables import Sources, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_charge,
    make_df,
    message,
    collect_sorted_rows,
    sale,
    settings,
    fetch_sql_rows,
    touch,
    write_tables,
)


def arrivals(feed, predicate):
    """Build a CTE that filters a feed with a `seq` column by arrival time. Null arrival times count as earliest."""
    return f"{feed} AS (FROM main.{feed} QUALIFY coalesce(max(created_at) OVER (ORDER BY seq), '-infinity') {predicate})"


def compute_measures_before(data_dir, cutoff, query_name="mart_measures"):
    """Run a reference query (the mart's base measures by default) on rows that arrived before the cutoff."""
    ctes = [
        arrivals(feed, f"< '{cutoff}'")
        for feed in ("touches", "conversions", "payouts")
    ]
    ctes += [
        f"{feed} AS (FROM main.{feed} WHERE coalesce(date < '{cutoff}', true))"
        for feed in ("messages", "ad_events")
    ]
    return fetch_sql_rows(
        data_dir, f"WITH {', '.join(ctes)} FROM ({load_plain_sql(query_name)})"
    )


@pytest.fixture
def rows_scanned(spark, monkeypatch):
    """Count Parquet scan output rows per table during selective reads of stored batches."""
    row_counts = Counter()
    original_at_positions = batches.at_positions

    def spy_at_positions(stored_df, positions):
        table_name = stored_df.inputFiles()[0].split("/")[-3]
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            filtered_df = original_at_positions(stored_df, positions)
            filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        row_counts[table_name] += scan.metrics().apply("numOutputRows").value()
        return original_at_positions(stored_df, positions)

    monkeypatch.setattr(batches, "at_positions", spy_at_positions)
    monkeypatch.setattr(batches, "PAGE_ROWS", 100)
    return row_counts


def test_mart_matches_full_refresh_after_each_batch(spark, either_dir):
    cutoffs = enumerate(["2025-11-01", "2025-12-01", "9999-01-01"], start=1)
    expected = [
        (batch_id, *row)
        for batch_id, cutoff in cutoffs
        for row in compute_measures_before(either_dir, cutoff)
    ]
    assert_same_rows(incremental_mart_refresh(spark, either_dir).collect(), expected)


def test_late_touches_reattribute_earlier_revenue_and_costs(
    spark, tmp_path, despite_crashes
):
    rates = make_df(
        spark, "email_rates", [{"dt_from": "2025-01-01", "cost_usd": 1}]
    ), make_df(spark, "sms_rates", [])

    def apply_batch(batch_id, **feeds):
        mart = IncrementalMart(spark, str(tmp_path), *rates)
        mart.apply(
            batch_id, {feed: make_df(spark, feed, rows) for feed, rows in feeds.items()}
        )
        return mart

    apply_batch(
        1,
        touches=[touch("c", "2025-01-01", affid="7_1", action="click_offer")],
        conversions=[sale("c", "2025-03-01", 10)],
        messages=[message("c", "2025-01-15"), message("c", "2025-03-01")],
    )
    late_touches = [
        touch("d", "2025-04-01", affid="7_1", seq=2),
        touch("c", "2025-02-01", "google", seq=3),
    ]
    despite_crashes(lambda: apply_batch(2, touches=late_touches))
    mart = apply_batch(2, touches=late_touches)

    assert mart.applied() == [1, 2] and mart.raw["touches"].read().count() == 3
    assert collect_sorted_rows(mart.measures(through=1)) == []
    assert collect_sorted_rows(
        mart.measures(), "all_leads", "retention_revenue", "cost_email"
    ) == [(1, 0.0, 1.0)]


def test_partially_applied_batch_cannot_be_skipped(spark, tmp_path):
    mart = IncrementalMart(
        spark,
        str(tmp_path),
        make_df(spark, "email_rates", []),
        make_df(spark, "sms_rates", []),
    )
    touches = make_df(spark, "touches", [touch("c", "2025-01-01", affid="7_1")])
    mart.raw["touches"].append(1, touches)
    with pytest.raises(ValueError, match="batch 1 was not finished"):
        mart.apply(2, {"touches": touches})


def test_conversion_upsert_is_idempotent_and_independent_of_batching(
    spark, messy_dir, tmp_path, despite_crashes
):
    conversions = read_table(spark, messy_dir, "conversions")
    first_split, second_split, third_split = conversions.randomSplit(
        [1.0, 1.0, 1.0], seed=1
    )
    current = CurrentConversions(spark, str(tmp_path))
    current.merge(1, third_split)
    despite_crashes(lambda: current.merge(2, first_split))
    current.merge(3, second_split)
    current.merge(4, first_split)

    assert current.table.batch(4).isEmpty()
    assert_matches_sql(current.rows(), "conversions_upsert", messy_dir)
    assert collect_sorted_rows(current.quarantine.read()) == collect_sorted_rows(
        conversions.filter("conversion_id IS NULL")
    )


def test_payout_history_merge_is_idempotent_and_independent_of_batching(
    spark, messy_dir, tmp_path, despite_crashes
):
    first_split, second_split = read_table(spark, messy_dir, "payouts").randomSplit(
        [1.0, 1.0], seed=2
    )
    history = PayoutHistory(spark, str(tmp_path))
    history.merge(1, first_split)
    despite_crashes(lambda: history.merge(2, second_split))
    history.merge(3, first_split)
    assert_matches_sql(history.periods(), "payout_status_history", messy_dir)


def test_late_version_merges_adjacent_validity_periods(spark, tmp_path):
    def make_version(day, status, seq):
        return {
            "id": 1,
            "updated_at": f"2025-01-0{day} 00:00:00",
            "status": status,
            "seq": seq,
        }

    history = PayoutHistory(spark, str(tmp_path))
    history.merge(
        1,
        make_df(
            spark,
            "payouts",
            [make_version(1, 2, 1), make_version(2, 5, 2), make_version(3, 2, 3)],
        ),
    )
    assert history.periods().count() == 3
    history.merge(2, make_df(spark, "payouts", [make_version(2, 2, 4)]))
    assert collect_sorted_rows(
        history.periods(), "valid_from", "valid_to", "status"
    ) == [(datetime(2025, 1, 1), None, 2)]


def test_small_batch_for_hot_customer_key_scans_few_stored_rows(
    spark, tmp_path, rows_scanned
):
    def generate_ten_minute_events(feed, row):
        timestamps_df = spark.range(50_000, numPartitions=1).select(
            col("id").alias("seq")
        )
        timestamps_df = timestamps_df.withColumn(
            "created_at", expr("timestamp_ntz '2025-01-01' + seq * interval 10 minutes")
        )
        return timestamps_df.join(
            make_df(spark, feed, [row]).drop(*timestamps_df.columns)
        )

    mart = IncrementalMart(
        spark,
        str(tmp_path),
        make_df(spark, "email_rates", []),
        make_df(spark, "sms_rates", []),
    )
    template_rows = {
        "touches": touch("guest", None, affid="7_1"),
        "conversions": sale("guest", None, 1),
    }
    mart.apply(
        1,
        {
            feed: generate_ten_minute_events(feed, row)
            for feed, row in template_rows.items()
        },
    )

    last_sale_at = datetime(2025, 1, 1) + 49_999 * timedelta(minutes=10)
    new_batch = {
        "touches": [touch("guest", last_sale_at, "google", seq=50_000)],
        "conversions": [
            sale("guest", "2025-12-31", 500),
            sale("guest", "2025-03-01 00:05", 20),
        ],
    }
    mart.apply(
        2, {feed: make_df(spark, feed, rows) for feed, rows in new_batch.items()}
    )
    assert collect_sorted_rows(mart.measures(), "retention_revenue") == [
        (50_000 - 1 + 20,)
    ]
    assert (
        0 < rows_scanned["touch_history"] < 1_000
        and 0 < rows_scanned["customer_events"] < 2_500
    )


def test_large_batch_joins_only_touches_of_customers_with_events(
    spark, tmp_path, rows_scanned, monkeypatch
):
    history_row_counts = []
    original_asof_join = credit.asof_join

    def spy_asof_join(events, history, *args, **kwargs):
        history_row_counts.append(history.count())
        return original_asof_join(events, history, *args, **kwargs)

    monkeypatch.setattr(credit, "asof_join", spy_asof_join)
    mart = IncrementalMart(
        spark,
        str(tmp_path),
        make_df(spark, "email_rates", []),
        make_df(spark, "sms_rates", []),
    )
    initial_touches = [
        touch(f"c{i}", "2025-01-01", affid="7_1", seq=i) for i in range(1000)
    ]
    sales = [sale("c1", "2025-01-15", 10), sale("c2", "2025-03-01", 5)]
    mart.apply(
        1,
        {
            "touches": make_df(spark, "touches", initial_touches),
            "conversions": make_df(spark, "conversions", sales),
        },
    )
    new_touches = [
        touch(f"c{i}", "2025-02-01", "google", seq=1000 + i) for i in range(2000)
    ]
    mart.apply(2, {"touches": make_df(spark, "touches", new_touches)})

    assert [
        collect_sorted_rows(mart.measures(batch_id), "retention_revenue")
        for batch_id in (1, 2)
    ] == [[(15,)], [(10,)]]
    assert history_row_counts == [2, 2] and "customers" not in rows_scanned


def test_small_merge_scans_only_matching_id_ranges(spark, tmp_path, rows_scanned):
    conversions = CurrentConversions(spark, str(tmp_path))
    payout_history = PayoutHistory(spark, str(tmp_path))
    for batch_id, ids in enumerate([range(30_000), [7, 29_999, 30_000]], start=1):
        day = f"2025-01-0{batch_id}"
        versions = [
            sale("c", day, 1, conversion_id=record_id, updated_at=day)
            for record_id in ids
        ]
        conversions.merge(batch_id, make_df(spark, "conversions", versions))
        payout_history.merge(
            batch_id,
            make_df(
                spark,
                "payouts",
                [make_charge("7_1", day, batch_id, id=record_id) for record_id in ids],
            ),
        )
    assert (
        conversions.table.batch(2).count() == 3
        and payout_history.periods().count() == 30_003
    )
    assert len(rows_scanned) == 3 and max(rows_scanned.values()) < 2_000


def test_repricing_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        touches=[touch("c", "2025-01-01", affid="7_1")],
        messages=[message("c", f"2025-01-0{day}") for day in (2, 3, 3, 4, 8)],
        email_rates=[
            {"dt_from": "2025-01-01", "cost_usd": 1},
            {"dt_from": "2025-01-08", "cost_usd": 2},
            {"dt_from": "2025-01-03", "dt_to": "2025-01-04", "cost_usd": 5},
        ],
    )
    sources = Sources.read(spark, data_dir)
    facts = DailyFacts(spark, str(tmp_path))
    facts.build(without_rate_corrections(sources))
    files_before = set(tmp_path.glob("*/day=*/*.parquet"))

    cost_changes = collect_sorted_rows(
        facts.reprice(sources), "day", "cost_email_before", "cost_email_after"
    )
    files_after = set(tmp_path.glob("*/day=*/*.parquet"))
    assert cost_changes == [(date(2025, 1, 3), 2, 10), (date(2025, 1, 4), 1, 0)]
    assert {file.parent.name for file in files_before ^ files_after} == {
        "day=2025-01-03",
        "day=2025-01-04",
    }
    stored_rows = collect_sorted_rows(facts.rows(), "day", "all_leads", "cost_email")
    assert [row[1:] for row in stored_rows] == [(1, 0), (0, 1), (0, 10), (0, 0), (0, 2)]
    assert (
        facts.reprice(sources).isEmpty()
        and set(tmp_path.glob("*/day=*/*.parquet")) == files_after
    )


def compute_monthly_restatements(data_dir):
    """Yield restatements by recomputing the facts as of each month end.

    Only retention revenue can change through both late arrival and reattribution.
    """

    def aggregate_month(fact_rows, month):
        totals = Counter()
        for day, partner, country, *measures in fact_rows:
            if day and day.replace(day=1) == month:
                totals.update(
                    {
                        (partner, country, name): value
                        for name, value in zip(BASE_MEASURES, measures)
                    }
                )
        return totals

    facts_sql = load_plain_sql("daily_partner_facts")
    all_facts = fetch_sql_rows(data_dir, facts_sql)
    last_arrival_sql = f"""SELECT max(arrived_at)::DATE FROM (
        SELECT arrived_at FROM ({load_plain_sql("arrivals")})
        UNION SELECT date FROM messages UNION SELECT date FROM ad_events
    )"""
    [(last_arrival,)] = fetch_sql_rows(data_dir, last_arrival_sql)
    for month in {
        day.replace(day=1)
        for day, *_ in all_facts
        if day and day < last_arrival.replace(day=1)
    }:
        cutoff = (month + timedelta(days=31)).replace(day=1)
        reported = aggregate_month(
            compute_measures_before(data_dir, cutoff, "daily_partner_facts"), month
        )
        late_sales_cte = arrivals("conversions", f">= '{cutoff}'")
        late_sales_totals = aggregate_month(
            fetch_sql_rows(data_dir, f"WITH {late_sales_cte} FROM ({facts_sql})"), month
        )
        restated = aggregate_month(all_facts, month)
        for key in reported.keys() | restated.keys():
            delta = restated[key] - reported[key]
            late_delta = {
                "retention_revenue": late_sales_totals[key],
                "cost_email": 0,
                "cost_sms": 0,
            }.get(key[2], delta)
            if abs(late_delta) > 1e-11 or abs(delta - late_delta) > 1e-11:
                yield month, *key, *map(
                    float,
                    (reported[key], restated[key], late_delta, delta - late_delta),
                )


def test_single_pass_restatements_match_monthly_recompute(spark, either_dir):
    assert_same_rows(
        mart_restatement(spark, either_dir).collect(),
        compute_monthly_restatements(either_dir),
    )
