from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from leadledger.functions import numbers, parsing, partner_keys, times
from leadledger.functions.metrics import BASE_MEASURES
from leadledger.plans.mart import round_metrics, with_metrics
from leadledger.rules import CountryLabels, Rules
from tests.support import settings


def assert_column_mapping(spark, column_func, cases, data_type="string"):
    df = spark.createDataFrame([(value,) for value in cases], f"given {data_type}")
    assert dict(df.select("given", column_func(F.col("given"))).collect()) == cases


def test_parse_integer_rejects_malformed_and_overflowing_values(spark):
    invalid_cases = dict.fromkeys(
        ["+1", " 1", "1\n", "1.0", "1e3", "١", "-", "9223372036854775808", None]
    )
    assert_column_mapping(
        spark,
        parsing.parse_integer,
        {"007": 7, "-9223372036854775808": -(2**63)} | invalid_cases,
    )


def test_parse_decimal_preserves_eight_decimal_places(spark):
    invalid_cases = dict.fromkeys(
        ["0.123456789", "1000000000000", ".5", "5.", "1,5", "1e2", "NaN"]
    )
    valid_cases = {
        text: Decimal(text) for text in ["-0.00000001", "999999999999.99999999", "12"]
    }
    assert_column_mapping(spark, parsing.parse_decimal, valid_cases | invalid_cases)


def test_day_first_parsing_accepts_unpadded_and_rejects_invalid_timestamps(spark):
    invalid_inputs = [
        "29-02-2025 09:05:00",
        "7-03-25 09:05:00",
        "7-03-2025",
        "7-03-2025 24:00:00",
        "7-03-2025 23:59:60",
    ]
    cases = {"7-3-2025 9:5:0": datetime(2025, 3, 7, 9, 5)} | dict.fromkeys(
        invalid_inputs
    )
    assert_column_mapping(
        spark, lambda col: parsing.parse_timestamp(col, day_first=True), cases
    )


def test_year_first_dates_require_zero_padding(spark):
    invalid_cases = dict.fromkeys(
        ["2025-3-7", "2025-03", "2025-03-07T", "0000-01-01", "07-03-2025"]
    )
    assert_column_mapping(
        spark, parsing.parse_date, {"2024-02-29": date(2024, 2, 29)} | invalid_cases
    )


def test_timestamps_ignore_session_time_zone(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    expected_micros = (dst_gap_timestamp - datetime(1970, 1, 1)) // timedelta(
        microseconds=1
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_column_mapping(
            spark, parsing.parse_timestamp, {"2025-03-09 02:30:00": dst_gap_timestamp}
        )
        assert_column_mapping(
            spark,
            times.epoch_micros,
            {dst_gap_timestamp: expected_micros},
            "timestamp_ntz",
        )


def test_round_metric_rounds_half_to_even(spark):
    assert_column_mapping(
        spark,
        numbers.round_metric,
        {0.03125: 0.0312, 0.09375: 0.0938, -2.00006: -2.0001},
        "double",
    )


def test_format_decimal_comma_omits_exponent_grouping_and_negative_zero(spark):
    cases = {
        0.0008: "0,0008",
        -0.5: "-0,5",
        40.0: "40,0",
        123456789.25: "123456789,25",
        -0.00001: "0,0",
        None: None,
    }
    assert_column_mapping(
        spark,
        lambda value: numbers.format_decimal_comma(numbers.round_metric(value)),
        cases,
        "double",
    )


def test_decimal_multiplication_preserves_scale(spark):
    cases = {Decimal("0.00000001"): Decimal("0.00000003")}
    assert_column_mapping(
        spark,
        lambda amount: numbers.repeated(amount, lit(3).cast("long")),
        cases,
        "decimal(38,8)",
    )


def test_partner_keys_preserve_id_precision(spark):
    cases = {
        None: "7_",
        "9007199254740993.0": "7_9007199254740993",
        "100": "7_100",
        "1.0.0": "7_1.0",
    }
    assert_column_mapping(
        spark, lambda affiliate: partner_keys.partner_key(lit("7"), affiliate), cases
    )
    assert_column_mapping(
        spark,
        partner_keys.network_of,
        {"7_": "7", "23_site_4": "23", "655": "655", "_5": ""},
    )


def compute_metrics(spark, **measures):
    df = spark.range(1).select(
        *(lit(measures.get(name, 0.0)).alias(name) for name in BASE_MEASURES)
    )
    return round_metrics(with_metrics(df, keys=[])).first().asDict()


def test_metrics_match_hand_calculated_values(spark):
    counts = {"registrations": 3, "all_leads": 8, "sales": 2}
    amounts = {
        "revenue": 60.0,
        "cost_cpa": 48.0,
        "retention_revenue": 9.0,
        "adsense_revenue": 1.0,
    }
    assert compute_metrics(
        spark, **counts, **amounts, cost_email=0.00004, cost_sms=0.02
    ) == counts | amounts | {
        "cost_email": 0.0,
        "cost_sms": 0.02,
        "unique_pct": 37.5,
        "epl_primary": 7.5,
        "epl_total": 8.75,
        "cr_pct": 25.0,
        "profit": 12.0,
        "romi_new_user": 25.0,
        "retention_cost": 0.02,
        "retention_profit": 8.98,
        "romi_retention": 44810.1796,
        "revenue_tot": 70.0,
        "cost_tot": 48.02,
        "profit_tot": 21.98,
        "gpm_pct": 31.3999,
        "romi_tot": 45.7725,
    }


def test_ratios_with_zero_denominator_are_null(spark):
    metrics = compute_metrics(spark, all_leads=1)
    null_metrics = {name for name, value in metrics.items() if value is None}
    assert null_metrics == {"romi_new_user", "romi_retention", "romi_tot", "gpm_pct"}


def test_rules_from_json_overrides_only_specified_fields():
    rules = Rules.from_json(
        '{"uah_per_usd": 42.1, "labels": {"pe": {"traffic": ["T"], "groups": ["G"]}}}'
    )
    assert rules == Rules(
        uah_per_usd=Decimal("42.1"), labels={"pe": CountryLabels(("T",), ("G",))}
    )


@pytest.mark.parametrize(
    "text",
    ['{"uah_per_usd": 0}', '{"lead_actions": "login"}', '{"paid_sorce": "x"}', "[]"],
)
def test_rules_from_json_rejects_invalid_config(text):
    with pytest.raises(ValueError):
        Rules.from_json(text)
