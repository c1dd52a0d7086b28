"""Evaluate models on holdout data, or on their ability to recover a known effect from synthetic data."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from leadledger.models import budget, forecast, fraud, new_leads, queries, segments
from leadledger.plain_sql import load_plain_sql
from leadledger.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    make_charge,
    make_df,
    message,
    collect_sorted_rows,
    sale,
    fetch_sql_rows,
    touch,
    write_tables,
)

EXAMPLES_SCHEMA = """offer_clicks double, logins double, touches double, sales double,
              country string, source string, network string, partner string, label double"""
LEAD_ORIGIN = ("mx", "cpa", "7")


def compute_customer_outcomes(data_dir, horizon_days, cohort_start, cohort_end):
    """Return the sales count and revenue within the horizon for each cohort customer, excluding their first day."""
    return fetch_sql_rows(
        data_dir,
        f"""SELECT crm_id, count(seq), coalesce(sum(revenue), 0)::DOUBLE
            FROM ({load_plain_sql("customer_starts")}) LEFT JOIN ({load_plain_sql("valid_sales")}) ON sub_id_7 = crm_id
                AND created_at > started_at + INTERVAL 1 DAY AND created_at <= started_at + INTERVAL {horizon_days} DAY
            WHERE started_at >= '{cohort_start}' AND started_at < '{cohort_end}' GROUP BY 1""",
    )


def test_conversion_model_auc_and_calibration_on_holdout(spark, large_dir, tmp_path):
    scored_pdf = queries.lead_conversion_model(
        spark, large_dir, model_path=str(tmp_path / "model")
    ).toPandas()
    expected = {
        customer: sales > 0
        for customer, sales, _ in compute_customer_outcomes(
            large_dir, 30, "2025-09-01", "2025-12-01"
        )
    }
    assert dict(zip(scored_pdf.crm_id, scored_pdf.converted)) == expected

    positives = scored_pdf.converted.sum()
    roc_auc = (
        scored_pdf.probability.rank()[scored_pdf.converted].mean() - (positives + 1) / 2
    ) / (len(scored_pdf) - positives)
    assert roc_auc >= 0.65
    assert scored_pdf.probability.between(0, 1).all()
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.converted.mean(), abs=0.03
    )
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_value_model_beats_mean_baseline_on_holdout(spark, large_dir):
    scored_pdf = queries.customer_value_model(spark, large_dir).toPandas()
    expected = [
        (customer, revenue)
        for customer, _, revenue in compute_customer_outcomes(
            large_dir, 90, "2025-08-01", "2025-10-01"
        )
    ]
    assert_same_rows(zip(scored_pdf.crm_id, scored_pdf.actual_revenue), expected)

    actual = scored_pdf.actual_revenue
    predicted = scored_pdf.predicted_revenue
    training_mean = np.mean(
        [
            revenue
            for _, _, revenue in compute_customer_outcomes(
                large_dir, 90, "2000-01-01", "2025-05-01"
            )
        ]
    )
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert actual.rank().corr(predicted.rank()) >= 0.25
    assert ((actual - predicted) ** 2).sum() < ((actual - training_mean) ** 2).sum()


def test_predictions_have_no_future_data_leakage(spark, sample_dir, tmp_path):
    config = new_leads.StudyConfig(
        timedelta(days=30), date(2025, 8, 1), date(2025, 10, 1), date(2025, 10, 3)
    )
    full_tables = read_tables(spark, sample_dir, "touches", "conversions")
    truncated_tables = [
        df.where(col("created_at") < "2025-10-04") for df in full_tables
    ]
    full_scores_df = new_leads.predict_conversion(
        *full_tables, config, str(tmp_path / "whole")
    )
    truncated_scores_df = new_leads.predict_conversion(
        *truncated_tables, config, str(tmp_path / "so_far")
    )
    assert (
        full_scores_df.where("converted").count()
        > truncated_scores_df.where("converted").count()
    )
    assert_same_rows(
        collect_sorted_rows(full_scores_df, "crm_id", "probability"),
        collect_sorted_rows(truncated_scores_df, "crm_id", "probability"),
    )


def test_value_model_is_robust_to_extreme_outlier(spark):
    rng = random.Random(4)
    inliers = [
        (*(rng.random() for _ in range(3)), 0.0, *LEAD_ORIGIN, None, rng.uniform(5, 15))
        for _ in range(2000)
    ]
    examples_df = spark.createDataFrame(
        [*inliers, (3.4, 3.4, 3.4, 3.4, *LEAD_ORIGIN, None, 1e7)], EXAMPLES_SCHEMA
    )
    scored_df = new_leads.predict(
        new_leads.train_amount(examples_df), examples_df.where("label < 100")
    )
    assert scored_df.where(~col("prediction").between(9, 11)).isEmpty()


def test_rare_partner_affects_scores_despite_high_cardinality(spark):
    leads = [(f"7_{i // 40}", float(i % 4 == 0)) for i in range(300 * 40)] + [
        ("7_rare", 1.0)
    ] * 30
    examples_df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 0.0, *LEAD_ORIGIN, *lead) for lead in leads], EXAMPLES_SCHEMA
    )
    scored_df = new_leads.predict(new_leads.train_share(examples_df), examples_df)
    probabilities = dict(scored_df.select("partner", "prediction").distinct().collect())
    assert probabilities.pop("7_rare") > 0.33 > 0.26 > max(probabilities.values())


def make_partner_leads_df(spark, partners, label_fn):
    rng = random.Random(6)
    leads = [
        (*(rng.random() for _ in range(4)), *LEAD_ORIGIN, partner, label_fn(rng))
        for partner in partners * 5
    ]
    return spark.createDataFrame(leads, EXAMPLES_SCHEMA).coalesce(1)


def test_pruning_unused_feature_slots_preserves_predictions(
    spark, tmp_path, monkeypatch
):
    partners = [None, *(f"7_{i}" for i in range(600))]
    train_df, with_unseen_df = (
        make_partner_leads_df(spark, subset, lambda rng: float(rng.random() < 0.3))
        for subset in (partners[:301], partners)
    )
    new_leads.train_share(train_df).save(str(tmp_path / "model"))
    pruned_model = PipelineModel.load(str(tmp_path / "model"))
    assert pruned_model.stages[-2].numFeatures <= 4 + len(LEAD_ORIGIN) + 300

    monkeypatch.setattr(
        new_leads,
        "UsedSlots",
        lambda: SQLTransformer(statement="SELECT * FROM __THIS__"),
    )
    pruned_predictions, unpruned_predictions = (
        [row.prediction for row in new_leads.predict(model, with_unseen_df).collect()]
        for model in (pruned_model, new_leads.train_share(train_df))
    )
    assert pruned_predictions == pytest.approx(unpruned_predictions, abs=2e-6)


def test_value_model_has_at_most_one_coefficient_per_feature(spark):
    examples_df = make_partner_leads_df(
        spark, [f"7_{i}" for i in range(300)], lambda rng: rng.uniform(0, 20)
    )
    model = new_leads.train_amount(examples_df)
    assert model.stages[-2].numFeatures <= 4 + len(LEAD_ORIGIN) + 300
    predicted, actual = (
        new_leads.predict(model, examples_df)
        .agg(avg("prediction"), avg("label"))
        .first()
    )
    assert predicted == pytest.approx(actual, rel=0.01)


def test_study_config_rejects_training_on_unobserved_outcomes():
    with pytest.raises(ValueError, match="must be known"):
        new_leads.StudyConfig(
            timedelta(days=30), date(2025, 8, 15), date(2025, 9, 1), date(2025, 10, 1)
        )


def test_scores_all_leads_when_training_set_is_empty(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        touches=[touch("c", "2025-09-01", None, action="registration", country=None)],
    )
    assert collect_sorted_rows(queries.lead_conversion_model(spark, data_dir)) == [
        ("c", False, 0.0)
    ]


def test_segments_are_compact_and_stable(spark, sample_dir):
    segments_df = queries.partner_segments(spark, sample_dir)
    profiles_sql = "SELECT partner_id, country, unique_pct, cr_pct, epl_total, cost_tot / all_leads"
    expected = fetch_sql_rows(
        sample_dir,
        f"{profiles_sql} FROM ({load_plain_sql('unrounded_mart')}) WHERE all_leads >= 20",
    )
    assert_same_rows(segments_df.drop("segment").collect(), expected)

    segments_pdf = segments_df.toPandas()
    features = segments_pdf[list(segments.FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(segments_pdf.segment).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_distances = squared_distances[
        np.arange(len(segments_pdf)), segments_pdf.segment
    ]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert assigned_distances.sum() <= 0.55 * (standardized.to_numpy() ** 2).sum()
    assert (assigned_distances <= squared_distances.min(axis=1)).mean() >= 0.95


def test_segments_ignore_row_order_and_handle_constant_features(spark):
    rng = random.Random(1)
    rows = [
        (f"p{i}", "mx", 20, 50.0, rng.random(), rng.random(), rng.random())
        for i in range(80)
    ]
    columns = [
        "partner_id",
        "country",
        "all_leads",
        "unique_pct",
        "cr_pct",
        "epl_total",
        "cost_tot",
    ]
    baseline_df = segments.segment_partners(spark.createDataFrame(rows, columns))
    reordered_df = segments.segment_partners(
        spark.createDataFrame(rows[::-1], columns).repartition(3)
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(reordered_df)
    assert collect_sorted_rows(
        segments.segment_partners(spark.createDataFrame(rows[:1], columns)), "segment"
    ) == [(0,)]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, large_dir):
    daily_sql = f"""SELECT country, created_at::DATE, coalesce(sum(revenue), 0)::DOUBLE
                FROM ({load_plain_sql("valid_sales")}) GROUP BY ALL"""
    daily_revenue = {
        (country, day): revenue
        for country, day, revenue in fetch_sql_rows(large_dir, daily_sql)
    }
    rows = collect_sorted_rows(queries.revenue_forecast(spark, large_dir))
    assert len(rows) == 168
    assert [actual for _, _, actual, _ in rows] == pytest.approx(
        [daily_revenue.get(row[:2], 0) for row in rows]
    )

    seasonal_naive = [
        daily_revenue.get((country, date(2025, 11, 24 + day.weekday())), 0)
        for country, day, _, _ in rows
    ]
    actual, predicted = np.array([row[2:] for row in rows]).T
    assert abs(actual - predicted).sum() < 0.85 * abs(actual - seasonal_naive).sum()

    history_df = read_table(spark, large_dir, "conversions").where(
        col("created_at") < "2025-12-01"
    )
    history_only_forecast = collect_sorted_rows(
        forecast.forecast_revenue(history_df, date(2025, 12, 1))
    )
    assert [row[3] for row in history_only_forecast] == pytest.approx(list(predicted))


def test_forecast_captures_weekly_seasonality(spark, tmp_path):
    days = [date(2025, 10, 6) + timedelta(days=offset) for offset in range(56)]
    data_dir = write_tables(
        tmp_path, conversions=[sale("c", day, 30) for day in days if day.weekday() < 5]
    )
    for country, day, _, predicted in queries.revenue_forecast(
        spark, data_dir
    ).collect():
        assert predicted == pytest.approx(
            30 if country == "mx" and day.weekday() < 5 else 0
        )


def test_january_sale_affects_december_forecast(spark):
    baseline_sales = [
        sale("c", date(2025, 1, 1) + timedelta(days=offset), 30)
        for offset in range(334)
    ]
    totals = [
        forecast.forecast_revenue(
            make_df(spark, "conversions", sales), date(2025, 12, 1)
        ).agg(F.sum("forecast_revenue"))
        for sales in (baseline_sales, [*baseline_sales, sale("c", "2025-01-15", 300)])
    ]
    assert totals[0].first()[0] == pytest.approx(28 * 30) != totals[1].first()[0]


def test_extreme_fraud_outliers_get_distinct_ranks(spark):
    declined_counts = {f"honest_{i}": 50 for i in range(400)} | {
        "cheat": 900,
        "worse": 901,
    }
    columns = [
        "partner_id",
        "declined_charges",
        "charges",
        "new_customers",
        "registrations",
    ]
    counts_df = spark.createDataFrame(
        [(*partner, 1000, 10, 10) for partner in declined_counts.items()], columns
    )
    zero_signals = dict.fromkeys(
        ["bursting_customers", "repeated_registrations", "unconverted_customers"],
        lit(0),
    )
    ranks = dict(
        collect_sorted_rows(
            fraud.rank_partners(counts_df.withColumns(zero_signals)),
            "partner_id",
            "risk_rank",
        )
    )
    assert (ranks.pop("worse"), ranks.pop("cheat"), set(ranks.values())) == (1, 2, {3})


def test_fraud_score_flags_fraudulent_partner_but_not_small_sample_noise(
    spark, tmp_path
):
    rng = random.Random(2)
    tables = {"touches": [], "conversions": [], "payouts": []}

    def add_partner(
        partner_id,
        num_customers,
        decline_rate=0.08,
        burst_rate=0.01,
        repeat_rate=0.05,
        conversion_rate=0.4,
    ):
        for customer in (f"{partner_id}-{i}" for i in range(num_customers)):
            registration = touch(
                customer, "2025-01-01", affid=partner_id, action="registration"
            )
            tables["touches"] += [registration] * (1 + (rng.random() < repeat_rate))
            tables["touches"] += (
                [touch(customer, "2025-01-02", action="click_offer")]
                * 12
                * (rng.random() < burst_rate)
            )
            tables["conversions"] += [sale(customer, "2025-01-03", 5)] * (
                rng.random() < conversion_rate
            )
            tables["payouts"].append(
                {
                    "partner_full_id": partner_id,
                    "status": 3 if rng.random() < decline_rate else 1,
                }
            )

    for i in range(30):
        add_partner(f"honest_{i}", 100)
    add_partner(
        "cheat",
        100,
        decline_rate=0.4,
        burst_rate=0.2,
        repeat_rate=0.4,
        conversion_rate=0.1,
    )
    add_partner("robots", 100, burst_rate=0.3)
    add_partner("unlucky", 1, decline_rate=1, conversion_rate=0)

    ranked = queries.partner_fraud_score(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    by_partner = {row.partner_id: row for row in ranked}
    assert len(ranked) == 33 and [
        row.partner_id for row in ranked if row.risk_score > 4
    ] == ["cheat"]
    assert (
        by_partner["robots"].main_signal == "bursting"
        and by_partner["robots"].risk_rank <= 3
    )
    assert by_partner["unlucky"].risk_score < 3
    assert all(
        row.risk_rank == 1 + sum(other.risk_score > row.risk_score for other in ranked)
        for row in ranked
    )


def test_uplift_recovers_treatment_effect_despite_confounding(spark, tmp_path):
    rng = random.Random(3)
    sent_at = datetime(2025, 6, 1)
    tables = {"touches": [], "messages": [], "conversions": []}
    for customer in map(str, range(4000)):
        action = rng.choice(["email", "sms"])
        is_active = rng.random() < 0.5
        # Activity raises both baseline spend and delivery rate, a confounder a naive comparison would report as uplift.
        is_delivered = rng.random() < (0.9 if is_active else 0.5)
        revenue = (
            (10 if is_active else 0)
            + (2 if is_delivered and action == "email" else 0)
            + rng.random()
        )
        tables["touches"].append(
            touch(
                customer, sent_at - timedelta(days=2 if is_active else 60), affid="7_1"
            )
        )
        postback = "delivrd" if is_delivered else None
        tables["messages"].append(
            message(customer, sent_at.date(), action, postback_status=postback)
        )
        tables["conversions"].append(
            sale(customer, sent_at + timedelta(days=3), f"{revenue:.2f}")
        )
    data_dir = write_tables(
        tmp_path,
        **tables,
        email_rates=[{"dt_from": "2025-01-01", "cost_usd": "0.5"}],
        sms_rates=[{"dt_from": "2025-01-01", "country": "mx", "cost_uah": "20.5"}],
    )
    uplift_df = queries.message_uplift_model(spark, data_dir)
    assert collect_sorted_rows(
        uplift_df.groupBy("action", "uplift", "price", "worth_sending").count()
    ) == [
        ("email", pytest.approx(2, abs=0.1), 0.5, True, 4000),
        ("sms", pytest.approx(0, abs=0.1), 0.5, False, 4000),
    ]


def test_holdout_recovers_lift_despite_high_baseline_variance(spark, tmp_path):
    rng = random.Random(5)
    tables = {
        "messages": [message("0", "2025-06-10", scenario_name="never held", id=-1)],
        "held_messages": [],
    }
    sales = []
    for i in range(2000):
        customer, scenario, is_sent = (
            str(i),
            rng.choice(["useful", "useless"]),
            rng.random() < 0.8,
        )
        baseline = rng.uniform(0, 500)
        effect = 3 * (is_sent and scenario == "useful")
        planned_message = message(customer, "2025-06-10", scenario_name=scenario, id=i)
        tables["messages" if is_sent else "held_messages"] += [planned_message] * (
            1 + i % 2
        )
        amounts = {
            "2025-06-02": baseline,
            "2025-06-17": baseline + effect + rng.random(),
            "2025-06-18": 99 * is_sent,
        }
        sales += [
            sale(customer, day, f"{amount:.2f}") for day, amount in amounts.items()
        ]

    lift_df = queries.message_holdout_lift(
        spark, write_tables(tmp_path, **tables, conversions=sales)
    )
    no_holdout, with_effect, no_effect = sorted(lift_df.collect())
    assert no_holdout == ("never held", "email", 1, 0, None, None)
    assert with_effect.sent + with_effect.held + no_effect.sent + no_effect.held == 2000
    assert (with_effect.lift, no_effect.lift) == pytest.approx((3, 0), abs=0.1)
    assert with_effect.lift_error == pytest.approx(
        (1 / 12 / with_effect.sent + 1 / 12 / with_effect.held) ** 0.5, rel=0.15
    )


def make_spend_history(coefficients, elasticity):
    """Build five months of history where each partner's income is ``coefficient * spend**elasticity``."""
    tables = {"touches": [], "conversions": [], "payouts": []}
    for partner, coefficient in coefficients.items():
        for month, spend in enumerate([64, 144, 100, 100, 100], start=1):
            day = f"2025-{month:02}-10"
            income = f"{coefficient * spend**elasticity:.6f}"
            tables["touches"] += [
                touch("c", day, affid=partner, action="registration")
            ] * 500
            tables["conversions"].append(
                sale("c", day, income, channel="CPA", partner=partner)
            )
            tables["payouts"].append(make_charge(partner, day, spend))
    return tables


def test_budget_fits_on_complete_months_and_includes_all_keys(spark, tmp_path):
    tables = make_spend_history({"weak": 2.0, "strong": 2.1}, elasticity=0.9)
    tables["payouts"].append(make_charge("dormant", "2025-01-10", 50))
    mid_june_kwargs = dict(month=date(2025, 7, 1), today=date(2025, 6, 15))
    allocation = queries.budget_allocation(
        spark, write_tables(tmp_path / "complete", **tables), **mid_june_kwargs
    ).collect()

    dormant, strong, _ = sorted(allocation)
    assert (dormant.partner_id, dormant.month, dormant.proposed_spend) == (
        "dormant",
        date(2025, 7, 1),
        0,
    )
    income_ratio = strong.expected_income / (
        strong.return_per_usd * strong.current_spend
    )
    assert np.log(income_ratio) / np.log(
        strong.proposed_spend / strong.current_spend
    ) == pytest.approx(0.9, abs=0.002)

    tables["payouts"] += [
        make_charge("weak", "2025-06-02", 1),
        make_charge("strong", "2026-06-01", 1),
    ]
    rerun_df = queries.budget_allocation(
        spark, write_tables(tmp_path / "partial", **tables), **mid_june_kwargs
    )
    assert_same_rows(rerun_df.collect(), allocation)


def test_budget_equalizes_marginal_returns(spark, tmp_path):
    coefficients = {"weak": 18, "middling": 20, "strong": 22, "hopeless": 1}
    data_dir = write_tables(
        tmp_path, **make_spend_history(coefficients, elasticity=0.5)
    )
    allocation_df = queries.budget_allocation(
        spark, data_dir, total=450, month=date(2025, 6, 1)
    )
    by_partner = {row.partner_id: row for row in allocation_df.collect()}
    assert {row.month for row in by_partner.values()} == {date(2025, 6, 1)}
    assert sum(row.proposed_spend for row in by_partner.values()) == pytest.approx(450)
    assert by_partner.pop("hopeless").proposed_spend == pytest.approx(
        100 * budget.CHANGE_RANGE[0]
    )
    true_marginal_returns = [
        0.5 * coefficients[partner] / row.proposed_spend**0.5
        for partner, row in by_partner.items()
    ]
    assert max(true_marginal_returns) == pytest.approx(
        min(true_marginal_returns), rel=0.01
    )


def test_default_budget_preserves_total_spend_and_increases_expected_income(
    spark, either_dir
):
    allocation_pdf = queries.budget_allocation(spark, either_dir).toPandas()
    assert allocation_pdf.proposed_spend.sum() == pytest.approx(
        allocation_pdf.current_spend.sum()
    )
    assert allocation_pdf.proposed_spend.between(
        allocation_pdf.current_spend * (0.5 - 1e-9),
        allocation_pdf.current_spend * (2 + 1e-9),
    ).all()
    assert allocation_pdf.expected_gain.sum() > 0


@pytest.mark.parametrize(
    "query",
    [
        queries.lead_conversion_model,
        queries.partner_fraud_score,
        queries.message_uplift_model,
    ],
)
def test_default_and_large_scale_code_paths_match_on_messy_data(
    spark, messy_dir, request, query
):
    default_rows = query(spark, messy_dir).collect()
    request.getfixturevalue("large_scale_routes")
    assert default_rows
    assert_same_rows(query(spark, messy_dir).collect(), default_rows)
