"""Test report, audit and journey queries on small inputs, with hand-computed results for boundary cases."""

from datetime import date, datetime

import pytest

from leadledger.catalog import all_queries
from tests.support import (
    assert_same_rows,
    make_charge,
    message,
    collect_sorted_rows,
    sale,
    touch,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: all_queries()[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def at(time_of_day):
    return datetime.fromisoformat(f"2025-01-01 {time_of_day}")


def test_gap_of_exactly_thirty_minutes_continues_session(run):
    touches = [
        touch("c", at("10:00"), None),
        touch("c", at("10:30"), action="click_offer"),
        touch("c", at("11:00:01"), "google"),
    ]
    assert collect_sorted_rows(run("touch_sessions", touches=touches)) == [
        ("c", at("10:00"), at("10:30"), 2, 1, None),
        ("c", at("11:00:01"), at("11:00:01"), 1, 0, "google"),
    ]


def test_burst_window_excludes_click_exactly_sixty_seconds_earlier(run):
    touches = [
        touch(customer_id, at(click_time), action="click_offer")
        for customer_id, last_click_time in {
            "fast": "10:00:59",
            "just slow enough": "10:01:00",
        }.items()
        for click_time in ["10:00:00", *[last_click_time] * 9]
    ]
    assert collect_sorted_rows(run("click_bursts", touches=touches)) == [
        ("fast", None, 10, at("10:00:59"), 10)
    ]


def test_attribution_window_includes_touch_exactly_thirty_days_before_sale(run):
    touch_times = {
        "old": "2024-12-31 23:59:59",
        "bing": "2025-01-01",
        "zalo": "2025-01-31",
        "after": "2025-01-31 00:00:01",
    }
    touches = [
        touch("c", timestamp, source) for source, timestamp in touch_times.items()
    ]
    assert collect_sorted_rows(
        run(
            "multi_touch_attribution",
            touches=touches,
            conversions=[sale("c", "2025-01-31", 10)],
        )
    ) == [
        ("first", "bing", 1, 10),
        ("last", "zalo", 1, 10),
        ("linear", "bing", 0.5, 5),
        ("linear", "zalo", 0.5, 5),
    ]


def test_very_large_sale_does_not_affect_later_attribution(run):
    touches = [
        *(touch("c", f"2025-01-0{day}") for day in range(1, 8)),
        touch("c", "2025-06-01", "bing"),
    ]
    sales = [
        sale("c", "2025-01-03", "9999999999.99"),
        sale("c", "2025-01-07", "0.1"),
        sale("c", "2025-06-02", 0),
    ]
    attribution_df = run("multi_touch_attribution", touches=touches, conversions=sales)
    assert collect_sorted_rows(
        attribution_df.filter("model = 'linear' AND utm_source = 'bing'"),
        "sales",
        "revenue",
    ) == [(1, 0)]


def test_sales_are_attributed_to_message_through_seventh_day(run):
    messages = [
        message("c", "2025-01-01", scenario_name="welcome", postback_status="delivrd"),
        message("c", "2025-01-05", scenario_name="reminder", postback_status="undeliv"),
    ]
    sales = [
        sale("c", "2025-01-08 23:59", 3),
        sale("c", "2025-01-09", 50),
        sale("c", "2025-01-02", 70, channel="sms"),
    ]
    assert collect_sorted_rows(
        run("scenario_response", messages=messages, conversions=sales)
    ) == [
        ("reminder", "email", 1, 0, 0, 0, 0),
        ("welcome", "email", 1, 1, 1, 1, 3),
    ]


def test_zero_balance_counts_as_paid_back(run):
    payouts = [
        make_charge("even", "2025-01-01", "0.8"),
        make_charge("relapsed", "2025-01-09", "0.81"),
    ]
    sales = [
        sale("c", day, amount, channel="CPA", partner=partner)
        for partner in ("even", "relapsed")
        for day, amount in {"2025-01-02": "0.1", "2025-01-04": "0.7"}.items()
    ]
    expected = [
        ("even", "mx", date(2025, 1, 1), date(2025, 1, 4), 3, -0.8, 0),
        ("relapsed", "mx", date(2025, 1, 2), None, None, -0.01, -0.01),
    ]
    assert_same_rows(
        run("partner_payback", payouts=payouts, conversions=sales).collect(), expected
    )


# One customer for each attribution failure mode.
CUSTOMER_TOUCHES = [
    touch("paid", "2025-01-01", affid="7_1"),
    touch("later", "2025-09-01", affid="7_1"),
    touch("searched", "2025-01-01", "google", affid="7_1"),
    touch("unowned", "2025-01-01"),
    touch("stateless", "2025-01-01", affid="7_1", country=None),
    touch("clicker", "2025-01-01", affid="7_2", action="click_offer"),
]


def test_revenue_waterfall_classifies_every_outcome(run):
    cases = {
        "not_sale": ("paid", {"status": "lead", "ts": "Other"}),
        "noise": ("paid", {"ts": None, "channel": "banner"}),
        "other_channel": ("later", {"channel": None}),
        "no_touch": ("later", {"country": None}),
        "other_source": ("searched", {}),
        "no_key": ("unowned", {}),
        "no_leads": ("clicker", {}),
        "booked_new": (None, {"channel": "CPA", "partner": "7_1"}),
        "booked_retention": ("stateless", {}),
    }
    sales = [
        sale(customer_id, "2025-02-01", amount, **overrides)
        for amount, (customer_id, overrides) in enumerate(cases.values())
    ]
    outcomes_df = run("revenue_waterfall", touches=CUSTOMER_TOUCHES, conversions=sales)
    assert collect_sorted_rows(outcomes_df, "revenue", "outcome") == list(
        enumerate(cases)
    )


def test_message_cost_waterfall_classifies_every_outcome(run):
    messages = [
        message(customer_touch["crm_id"], "2025-02-01")
        for customer_touch in CUSTOMER_TOUCHES
    ]
    messages += [
        message("paid", "2025-02-01", postback_status="delivrd"),
        message("paid", "2025-03-01"),
    ]
    rates = [{"dt_from": "2025-01-01", "dt_to": "2025-03-01", "cost_usd": 2}]
    outcomes_df = run(
        "message_cost_waterfall",
        touches=CUSTOMER_TOUCHES,
        messages=messages,
        email_rates=rates,
    )
    expected_dropped = [
        (outcome, 1, 2, 1, 2)
        for outcome in (
            "no_owner",
            "no_touch",
            "other_source",
            "no_country",
            "no_leads",
        )
    ]
    assert collect_sorted_rows(outcomes_df.drop("action")) == sorted(
        [("booked", 2, 4, 1, 2), ("no_price", 1, 0, 1, 0), *expected_dropped]
    )


def test_negative_balance_carries_forward_until_offset_by_later_charges(run):
    payouts = [
        *[make_charge("7_1", "2025-01-10", 100, id=1)] * 2,
        make_charge(
            "7_1", "2025-01-10", 100, status=3, id=1, updated_at="2025-02-01 00:00:00"
        ),
        make_charge("7_1", "2025-02-20", 30, id=2, country="co"),
        make_charge("7_1", "2025-03-05", 999, status=2, id=3),
        make_charge("7_1", "2025-05-05", 75, id=4),
        make_charge(None, "2025-05-05", None, id=5),
    ]
    assert collect_sorted_rows(run("partner_settlement", payouts=payouts)) == [
        (None, date(2025, 5, 1), 0, 0, 0, 0),
        ("7_1", date(2025, 1, 1), 100, 0, 100, 0),
        ("7_1", date(2025, 2, 1), 30, 100, 0, -70),
        ("7_1", date(2025, 5, 1), 75, 0, 5, 0),
    ]


def test_owner_is_first_partner_by_arrival_order_not_event_time(run):
    touches = [
        touch("c", "2025-01-01"),
        touch("c", "2025-03-01", affid="7_1"),
        touch("c", "2025-02-01", affid="7_2"),
    ]
    assert collect_sorted_rows(
        run("customer_owners", touches=[*touches, touch(None, None, affid="7_3")])
    ) == [("c", "7_1", "mx")]


def test_paid_period_starts_at_midnight_after_paid_touch(run):
    source_by_time = {
        "2025-01-01 09:00": "CPA",
        "2025-01-03": "CPA",
        "2025-01-05": "google",
        "2025-01-09 00:01": "CPA",
    }
    periods_df = run(
        "customer_paid_periods",
        touches=[
            touch("c", *touch_args, affid="7_1")
            for touch_args in source_by_time.items()
        ],
    )
    assert collect_sorted_rows(periods_df, "dt_from", "dt_to") == [
        (date(2025, 1, 2), date(2025, 1, 5)),
        (date(2025, 1, 10), None),
    ]


def test_monthly_mart_includes_month_with_revenue_but_no_leads(run):
    touches = [touch("c", "2025-01-31 23:59:59", affid="7_1")]
    sales = [sale("c", "2025-02-01", 8)]
    monthly_df = run("monthly_partner_mart", touches=touches, conversions=sales)
    expected = [(date(2025, 1, 1), 1, 0, 0), (date(2025, 2, 1), 0, 8, None)]
    assert (
        collect_sorted_rows(
            monthly_df, "month", "all_leads", "revenue_tot", "epl_total"
        )
        == expected
    )


def test_only_case_and_space_variants_count_as_misspellings(run):
    touches = [
        touch("c", None, source)
        for source in ("CPA", "cpa", "cpa", " CPA", "C-P-A", None)
    ]
    expected = [
        ("touches", "utm_source", " CPA", "CPA", 1),
        ("touches", "utm_source", "cpa", "CPA", 2),
    ]
    assert collect_sorted_rows(run("misspelled_labels", touches=touches)) == expected


def test_overridden_rate_has_more_covered_sends_than_priced_sends(run):
    rates = [{"dt_from": f"2025-0{month}-01", "cost_usd": month} for month in (1, 2, 9)]
    messages = [message("c", day) for day in ("2025-01-31", "2025-02-01", "2025-02-02")]
    usage_df = run("rate_period_usage", messages=messages, email_rates=rates)
    expected = [(1, 3, 1, 1), (2, 2, 2, 4), (3, 0, 0, 0)]
    assert (
        collect_sorted_rows(
            usage_df, "rate_seq", "covered_sends", "priced_sends", "cost_usd"
        )
        == expected
    )


def test_cost_is_reassigned_from_malformed_key_to_rebuilt_key(run):
    key_parts = {"network_id": "7", "affiliates_params5": "15.0"}
    payouts = [
        make_charge("7_15", None, 1, **key_parts),
        make_charge("7_15.0", None, 2, **key_parts),
        make_charge("9_", None, 4),
    ]
    assert collect_sorted_rows(run("rebuilt_key_cost", payouts=payouts)) == [
        ("7_15", "mx", 1, 3, 2),
        ("7_15.0", "mx", 2, 0, -2),
    ]


def test_quality_check_is_null_when_feed_lacks_column(run):
    report_df = run("feed_quality_report", messages=[message("c", None, id=1)] * 2)
    assert collect_sorted_rows(report_df.filter("feed = 'messages'")) == [
        ("messages", 2, 1, 2, None, 0, 2, None, None)
    ]
