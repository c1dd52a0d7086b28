"""Check that streaming jobs match batch results despite out-of-order input and crashes."""

import pytest

from leadledger.cli import main
from leadledger.plans.pricing import read_price_card
from leadledger.plans.staging import exact_measures
from leadledger.sources.formats import FORMATS
from leadledger.sources.tables import read_table, table_path
from leadledger.streaming.files import FeedIngest
from leadledger.streaming.job import BATCH_BYTES_SETTING
from leadledger.streaming.messages import MessageCost
from leadledger.streaming.sales import RetentionRevenue, RevisedSales
from leadledger.streaming.touches import CustomerState, DailyLeads
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    sale,
    settings,
    touch,
)


@pytest.fixture
def place(spark, tmp_path):
    return spark, str(tmp_path / "landing"), str(tmp_path / "output")


def append_to_landing(job, feed, df):
    df.write.mode("append").parquet(table_path(job.landing_dir, feed))


@pytest.fixture
def land_in_random_halves(spark, messy_dir, despite_crashes):
    def run(job, *feeds):
        splits = {
            feed: read_table(spark, messy_dir, feed).randomSplit([1.0, 1.0], seed=3)
            for feed in feeds
        }
        for feed, (first_df, _) in splits.items():
            append_to_landing(job, feed, first_df)
        despite_crashes(job.catch_up)
        for feed, (_, second_df) in splits.items():
            append_to_landing(job, feed, second_df)
            job.catch_up()
        return job.result()

    return run


@pytest.mark.parametrize(
    ("name", "job", "feeds"),
    [
        ("stream_daily_leads", DailyLeads, ["touches"]),
        ("stream_customer_state", CustomerState, ["touches"]),
        ("stream_revised_sales", RevisedSales, ["conversions"]),
        ("stream_retention_revenue", RetentionRevenue, ["conversions", "touches"]),
    ],
)
def test_matches_sql_with_out_of_order_input_and_restarts(
    place, land_in_random_halves, messy_dir, name, job, feeds
):
    assert_matches_sql(land_in_random_halves(job(*place), *feeds), name, messy_dir)


def test_deduplicates_messages_across_restarts(
    spark, place, land_in_random_halves, messy_dir
):
    price_card = read_price_card(spark, messy_dir)
    job = MessageCost(*place, read_table(spark, messy_dir, "touches"), price_card)
    land_in_random_halves(job, "messages")
    append_to_landing(job, "messages", read_table(spark, messy_dir, "messages"))
    job.catch_up()
    assert_matches_sql(job.result(), "stream_message_cost", messy_dir)


def process_delivery(job, feed, *rows):
    append_to_landing(job, feed, make_df(job.spark, feed, rows))
    job.catch_up()
    return collect_sorted_rows(job.result())


def test_rejection_retracts_sale_and_stale_update_is_ignored(place):
    def make_sale_version(status, updated_at):
        return sale(
            "c",
            "2025-01-01",
            10,
            channel="CPA",
            partner="7_1",
            status=status,
            updated_at=updated_at,
        )

    job = RevisedSales(*place)
    assert process_delivery(
        job, "conversions", make_sale_version("sale", "2025-01-02")
    ) == [("7_1", "mx", 1, 10.0)]
    assert (
        process_delivery(
            job, "conversions", make_sale_version("rejected", "2025-01-09")
        )
        == []
    )
    assert (
        process_delivery(job, "conversions", make_sale_version("sale", "2025-01-05"))
        == []
    )


def test_late_arriving_touches_update_sale_attribution(place):
    job = RetentionRevenue(*place)
    assert process_delivery(job, "conversions", sale("c", "2025-03-01", 0)) == []
    assert process_delivery(
        job, "touches", touch("c", "2025-01-01", affid="7_1", seq=5)
    ) == [("7_1", "mx", 1, 0.0)]
    assert process_delivery(job, "touches", touch("c", None, affid="7_2", seq=1)) == [
        ("7_2", "mx", 1, 0.0)
    ]
    assert (
        process_delivery(job, "touches", touch("c", "2025-02-01", "google", seq=6))
        == []
    )


def test_ingests_each_file_exactly_once_in_arrival_order(
    place, tmp_path, despite_crashes
):
    def write_landing_file(name, *lines):
        (tmp_path / "landing" / name).write_text(
            "\n".join([FORMATS["ad_events"].header, *lines])
        )

    (tmp_path / "landing").mkdir()
    job = FeedIngest(*place)
    # The truncated line is synthetic test data.
    write_landing_file("ad_events z.csv", ";;first;;;;", "2025-01-01;m", ";;second;;;;")
    despite_crashes(job.catch_up)
    write_landing_file("ad_events a.csv", ";mx;third;ad_impression;;;1.5")
    main(["stream", "feed-ingest", job.landing_dir, job.output_dir])

    assert collect_sorted_rows(job.result()) == [
        ("ad_events", "ad_events a.csv", 1, 0),
        ("ad_events", "ad_events z.csv", 2, 1),
    ]
    ordered_df = job.tables["ad_events"].read().orderBy("seq")
    assert [row.aff_id for row in ordered_df.collect()] == ["first", "second", "third"]
    sources = job.sources(
        make_df(job.spark, "email_rates", []), make_df(job.spark, "sms_rates", [])
    )
    assert collect_sorted_rows(
        exact_measures(sources), "partner_id", "adsense_revenue"
    ) == [("third", 1.5)]


def test_processes_backlog_in_bounded_batches_and_rejects_mismatched_header(
    spark, place, tmp_path
):
    header = FORMATS["ad_events"].header
    # The header with swapped columns is synthetic test data.
    headers = {
        "right": header,
        "swapped": header.replace(
            "ad_revenue;total_revenue", "total_revenue;ad_revenue"
        ),
    }
    (tmp_path / "landing").mkdir()
    for name, header_line in headers.items():
        (tmp_path / "landing" / f"ad_events {name}").write_text(
            f"{header_line}\n;mx;7_1;ad_impression;;1.5;0\n"
        )
    job = FeedIngest(*place)
    with settings(spark, {BATCH_BYTES_SETTING: "100"}):
        job.catch_up()

    assert job.tables["ad_events"].numbers() == [0, 1]
    assert collect_sorted_rows(job.result()) == [
        ("ad_events", "ad_events right", 1, 0),
        ("ad_events", "ad_events swapped", 0, 1),
    ]
    assert collect_sorted_rows(
        job.tables["rejected_lines"].read(), "line_no", "reason"
    ) == [(2, "bad_header")]
