"""Check the physical plan properties that keep queries fast on large tables."""

import re

import pytest

from leadledger.estimates import queries as estimates
from leadledger.graphs import queries as graphs
from leadledger.journeys import queries as journeys
from leadledger.operators.skew import HOT_KEY_ROWS_SETTING
from leadledger.plans import queries as plans
from tests.support import settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        with settings(spark, NO_BROADCAST_CONF):
            query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        plans.metric_pages,
        plans.asof_last_touch,
        plans.eligible_last_touch,
        journeys.touch_sessions,
        journeys.customer_source_history,
        journeys.lead_funnel,
    ],
)
def test_shuffles_on_customer_key_once(plan_of, query):
    assert len(re.findall(r"Exchange hashpartitioning\(crm_id", plan_of(query))) == 1


@pytest.mark.parametrize(
    "query", [plans.metric_pages, plans.direct_partner_mart, plans.historical_fx]
)
def test_rates_use_broadcast_hash_join_without_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert "BroadcastHashJoin" in plan
    assert not re.search("NestedLoop|Cartesian|Python|Pandas|Arrow", plan)


def test_date_filter_is_pushed_down_and_wide_columns_are_pruned(plan_of):
    plan = plan_of(plans.date_window_mart)
    scans = re.findall(r"/(\w+)\.parquet\].*PushedFilters: (.*)", plan)
    full_scan_tables = [
        table for table, filters in scans if "2025-04-01" not in filters
    ]
    assert len(scans) == 9 and sorted(full_scan_tables) == [
        "email_rates",
        "sms_rates",
        "touches",
    ]
    assert not re.search("utm_term|click_id|scenario_name", plan)


@pytest.mark.parametrize(
    ("query", "feed_scans", "most_exchanges"),
    [(plans.network_rollup, 5, 16), (plans.asof_last_touch, 3, 9)],
)
def test_hot_key_handling_adds_no_feed_scans(
    spark, plan_of, query, feed_scans, most_exchanges
):
    with settings(spark, {HOT_KEY_ROWS_SETTING: "1000"}):
        plan = plan_of(query)
    assert "busy_rows" in plan
    assert (
        len(re.findall(r"/(touches|messages|conversions)\.parquet\]", plan))
        == feed_scans
    )
    assert plan.count("Exchange hashpartitioning") <= most_exchanges


def test_direct_partner_mart_plan_does_not_scan_touches(plan_of):
    assert "/touches.parquet" not in plan_of(plans.direct_partner_mart)


@pytest.mark.parametrize(
    "query", [estimates.approx_network_overlap, graphs.lead_resale_rings]
)
def test_plan_has_no_single_partition_stage(plan_of, query):
    assert not re.search("SinglePartition|Coalesce 1", plan_of(query))
