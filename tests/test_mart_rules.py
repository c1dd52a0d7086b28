"""Test each business rule on a small dataset with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from leadledger import CountryLabels, Rules, Sources
from leadledger.plans import dashboard, queries
from leadledger.plans.mart import mart_from_sources, mart_from_staging
from leadledger.plans.staging import build_staging_layer
from leadledger.sources.schemas import ALL_FEEDS
from tests.support import (
    message,
    collect_sorted_rows,
    sale,
    settings,
    touch,
    write_tables,
)

OPEN_ENDED_VALIDITY = {"dt_from": "2025-01-01", "dt_to": None}


def test_retention_revenue_uses_last_touch_attribution(spark, tmp_path):
    sale_time = "2025-03-10 12:00"
    histories = {
        "same_instant": [(sale_time, "CPA")],
        "long_ago": [("2020-01-01", "CPA")],
        "only_later": [("2025-03-10 12:00:01", "CPA")],
        "then_unknown_source": [("2025-03-01", "CPA"), ("2025-03-02", None)],
        "then_organic": [("2025-03-01", "CPA"), ("2025-03-02", "organic")],
        "then_google": [("2025-03-01", "CPA"), ("2025-03-02", "google")],
        "tie_won": [(sale_time, "google"), (sale_time, "CPA")],
        "tie_lost": [(sale_time, "CPA"), (sale_time, "google")],
        "no_time": [(None, "CPA")],
    }
    data_dir = write_tables(
        tmp_path,
        touches=[
            touch(name, *visit, affid=name)
            for name, history in histories.items()
            for visit in history
        ],
        conversions=[sale(name, sale_time, 10) for name in histories],
    )
    attributed_partners = {"same_instant", "long_ago", "tie_won"}
    assert {
        row.partner_id
        for row in queries.staging_retention_revenue(spark, data_dir).collect()
    } == attributed_partners
    regained_sales = dict(
        collect_sorted_rows(
            queries.eligible_last_touch(spark, data_dir), "partner_id", "regained_sales"
        )
    )
    assert regained_sales == dict.fromkeys(attributed_partners, 0) | {
        "then_organic": 1,
        "then_unknown_source": 1,
    }


def test_owner_is_first_partner_in_file_order_and_sale_country_is_preserved(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        touches=[
            touch("c", "2025-06-01", affid="first_in_file"),
            touch("c", "2025-01-01", affid="first_in_time"),
        ],
        conversions=[sale("c", "2025-02-01", 10, channel="push-pwa", country="co")],
        messages=[message("c", "2025-02-01", "sms")],
        sms_rates=[
            OPEN_ENDED_VALIDITY | {"country": "mx", "cost_uah": "4.1"},
            OPEN_ENDED_VALIDITY | {"country": "co", "cost_uah": "99"},
        ],
    )
    assert collect_sorted_rows(queries.staging_retention_revenue(spark, data_dir)) == [
        ("first_in_file", "co", 10.0)
    ]
    assert collect_sorted_rows(queries.staging_sms_cost(spark, data_dir)) == [
        ("first_in_file", "mx", pytest.approx(0.1))
    ]


def test_message_costs_use_midnight_send_time_and_include_failed_sends(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        touches=[
            touch("c", "2025-03-10 09:00", affid="7_1"),
            touch("early", "2024-01-01", affid="7_2"),
        ],
        messages=[
            message("c", "2025-03-10"),
            message("c", "2025-03-11", status="failed"),
            message("early", "2024-06-01"),
        ],
        email_rates=[OPEN_ENDED_VALIDITY | {"cost_usd": "0.25"}],
    )
    assert collect_sorted_rows(queries.staging_email_cost(spark, data_dir)) == [
        ("7_1", "mx", 0.25),
        ("7_2", "mx", 0.0),
    ]
    assert collect_sorted_rows(queries.staging_sms_cost(spark, data_dir)) == []


def test_expired_rate_correction_does_not_fall_back_to_older_rate(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        messages=[message("c", f"2025-01-{day:02}") for day in (1, 10, 15, 30)],
        email_rates=[
            {"dt_from": "2025-01-01", "dt_to": "2025-01-30", "cost_usd": 1},
            {"dt_from": "2025-01-10", "dt_to": "2025-01-15", "cost_usd": 2},
        ],
    )
    assert collect_sorted_rows(
        queries.rate_lookup(spark, data_dir), "id", "cost_usd"
    ) == [(1, 1.0), (2, 2.0), (3, None), (4, None)]


def test_conversion_allowlist_filters_on_labels_only(spark, tmp_path):
    paid_fields = {"channel": "CPA", "partner": "7_1"}
    conversions = [
        sale("c", None, 999, **paid_fields),
        sale("c", None, 1, **paid_fields, conversion_id=None),
        sale("c", None, 20, **paid_fields, campaign_group="Finance CO"),
        sale("c", None, 300, **paid_fields, campaign_group="Other"),
    ]
    data_dir = write_tables(tmp_path, conversions=conversions)
    assert collect_sorted_rows(queries.staging_sales(spark, data_dir)) == [
        ("7_1", "mx", 2, 1020.0)
    ]
    assert collect_sorted_rows(queries.direct_sales(spark, data_dir)) == [
        ("7_1", "mx", 4, 1320.0)
    ]
    assert collect_sorted_rows(queries.country_allowlist(spark, data_dir), "seq") == [
        (1,),
        (2,),
    ]
    other_group_rules = Rules(labels={"mx": CountryLabels(("Broker MX",), ("Other",))})
    assert collect_sorted_rows(
        queries.country_allowlist(spark, data_dir, other_group_rules), "seq"
    ) == [(4,)]


def test_direct_views_count_each_sale_once_per_touch(spark, tmp_path):
    touches = [
        touch("c", "2025-01-01", affid=affid) for affid in ("7_1", "7_1", "7_1", None)
    ]
    data_dir = write_tables(
        tmp_path, touches=touches, conversions=[sale("c", "2025-02-01", 10)]
    )
    mart = queries.direct_partner_mart(spark, data_dir)
    view = spark.sql(
        "SELECT partner_id, retention_revenue FROM direct_retention_revenue"
    )
    assert collect_sorted_rows(view) == [(None, 10.0), ("7_1", 30.0)]
    assert mart.select("partner_id", "leads", "retention_revenue").collect() == [
        (None, 1, 0.0),
        ("7_1", 3, 30.0),
    ]


@pytest.fixture
def one_partner(tmp_path):
    base_payout = {
        "status": 1,
        "country": "mx",
        "revenue": 4,
        "created_at": "2025-02-01",
    }
    return write_tables(
        tmp_path,
        touches=[
            touch("c", "2025-01-01", affid="7_1", action="registration"),
            touch("d", "2025-02-01", affid="7_1"),
        ],
        conversions=[sale("c", "2025-02-01", 10), sale("c", "2025-03-01", 100)],
        payouts=[
            base_payout | {"partner_full_id": "7_1"},
            base_payout | {"partner_full_id": "no_leads"},
        ],
        messages=[message("c", "2025-02-01", "sms")],
        sms_rates=[OPEN_ENDED_VALIDITY | {"country": "mx", "cost_uah": "20.5"}],
    )


def test_date_window_mart_uses_full_touch_history(spark, one_partner):
    mart = queries.date_window_mart(
        spark, one_partner, date(2025, 2, 1), date(2025, 3, 1)
    )
    columns = (
        "partner_id",
        "registrations",
        "all_leads",
        "retention_revenue",
        "cost_tot",
    )
    assert collect_sorted_rows(mart, *columns) == [("7_1", 0, 1, 10.0, 4.5)]


def test_mart_applies_custom_rules(spark, one_partner):
    rules = Rules(
        uah_per_usd=Decimal("20.5"),
        retention_channels=("push",),
        lead_actions=("login",),
    )
    mart = mart_from_sources(Sources.read(spark, one_partner), rules)
    assert collect_sorted_rows(
        mart, "partner_id", "all_leads", "retention_revenue", "cost_sms"
    ) == [("7_1", 1, 0.0, 1.0)]


def test_dashboard_filters_match_exactly_and_pages_cover_each_column_once(
    spark, messy_dir
):
    mart = queries.partner_mart(spark, messy_dir)
    assert dashboard.filter_mart(mart).count() == mart.count()
    assert dashboard.filter_mart(mart, countries=[]).count() == 0
    filtered_df = dashboard.filter_mart(
        mart, ["mx"], ["23", "7"], ["023_1", "7_1", "655"]
    )
    assert collect_sorted_rows(filtered_df, "partner_id", "country") == [("7_1", "mx")]
    page_columns = [
        name
        for page in dashboard.PAGES
        for name in dashboard.page(mart, page).columns[2:]
    ]
    assert sorted(page_columns) == sorted(mart.columns[2:])


def test_mart_is_identical_regardless_of_partitioning_and_staging(
    spark, messy_dir, tmp_path
):
    sources = Sources.read(spark, messy_dir)
    expected = collect_sorted_rows(mart_from_sources(sources))
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        repartitioned_sources = Sources(
            **{name: getattr(sources, name).repartition(5) for name in ALL_FEEDS}
        )
        assert (
            collect_sorted_rows(
                mart_from_staging(
                    build_staging_layer(repartitioned_sources, str(tmp_path))
                )
            )
            == expected
        )
