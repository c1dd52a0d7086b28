"""Compare the generic operators with brute-force results on random data with nulls, ties and a hot key."""

import random
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from leadledger.operators.asof import asof_join, latest_row
from leadledger.operators.components import connected_components
from leadledger.operators.dedup import first_per_key, last_per_key
from leadledger.operators.joins import BROADCAST_ROWS_SETTING, spine_join
from leadledger.operators.levels import aggregate_levels
from leadledger.operators.periods import effective_lookup, range_join
from leadledger.operators.ranks import with_rank
from leadledger.operators.runs import collapse_unchanged_runs
from leadledger.operators.selection import (
    MAX_COARSE_RANGES,
    POSITION,
    MAX_RANGES,
    at_positions,
    covering_ranges,
    prefilter_by_bitmap,
)
from leadledger.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    find_hot_keys,
    salted_join,
    with_key_totals,
)
from leadledger.operators.timeline import (
    WindowFrame,
    Timeline,
    running_max,
    running_min,
    running_sum,
)
from tests.support import assert_same_rows, collect_sorted_rows, settings

LOG_SCHEMA = "key string, time timestamp_ntz, seq long, value long"
PARAMETRIZE_SKEW_HANDLING = pytest.mark.parametrize(
    "busy", [HotKeys(), HotKeys(("hot", "a", None))], ids=["plain", "split"]
)


def random_log(seed, size=150, keys=("hot", "hot", "a", "b", "c", None)):
    rng = random.Random(seed)
    timestamps = [
        None,
        *(datetime(2025, 1, 1) + timedelta(hours=12 * step) for step in range(9)),
    ]
    seq_numbers = rng.sample(range(-100_000, 100_000), size)
    return [
        (rng.choice(keys), rng.choice(timestamps), seq, rng.choice([None, -2, 1, 1, 5]))
        for seq in seq_numbers
    ]


def test_detects_hot_keys_from_sample(spark):
    bucket = col("id") % 3
    df = spark.range(300_000).select(
        when(bucket == 0, -1).when(bucket == 1, col("id")).alias("key")
    )
    assert set(find_hot_keys(df, "key").values) == {-1, None}
    assert not find_hot_keys(df.filter("key > 0"), "key")


@PARAMETRIZE_SKEW_HANDLING
@pytest.mark.parametrize("tiebreak", [None, "seq"])
def test_running_aggregates(spark, busy, tiebreak):
    log = random_log(1, keys=("hot", "hot", "a", "b"))
    frame_predicates = {
        WindowFrame.THROUGH: tuple.__le__,
        WindowFrame.WHOLE: lambda other, current: True,
    }
    if tiebreak:
        frame_predicates |= {
            WindowFrame.BEFORE: tuple.__lt__,
            WindowFrame.AFTER: tuple.__gt__,
        }
    cases = [
        (frame, *fn_pair)
        for frame in frame_predicates
        for fn_pair in [(running_sum, sum), (running_min, min), (running_max, max)]
    ]
    columns = {
        f"c{index}": running_fn(col("value"), frame)
        for index, (frame, running_fn, _) in enumerate(cases)
    }

    def sort_key(row):
        return (row[1] or datetime.min, row[2] if tiebreak else 0)

    def compute_expected(row, frame, agg_fn):
        frame_values = [
            other[3]
            for other in log
            if other[0] == row[0]
            and frame_predicates[frame](sort_key(other), sort_key(row))
        ]
        non_null_values = [value for value in frame_values if value is not None]
        return agg_fn(non_null_values) if non_null_values else None

    df = spark.createDataFrame(log, LOG_SCHEMA)
    result_df = Timeline("key", "time", tiebreak).apply(
        df, lambda subset_df, timeline: timeline.scan(subset_df, **columns), busy
    )
    expected = [
        (*row, *(compute_expected(row, frame, agg_fn) for frame, _, agg_fn in cases))
        for row in log
    ]
    assert_same_rows(collect_sorted_rows(result_df, *df.columns, *columns), expected)


@PARAMETRIZE_SKEW_HANDLING
def test_asof_join(spark, busy):
    events = random_log(2)
    history = random_log(3, size=60)

    def find_latest_match(key, time):
        candidates = [
            row[1:]
            for row in history
            if key and time and row[0] == key and row[1] and row[1] <= time
        ]
        return max(candidates)[1:] if candidates else (None, None)

    input_dfs = spark.createDataFrame(events, LOG_SCHEMA), spark.createDataFrame(
        history, LOG_SCHEMA
    )
    joined_df = asof_join(
        *input_dfs, "key", "time", busy, found=latest_row("time", "seq", "value")
    )
    expected = [(*event, *find_latest_match(*event[:2])) for event in events]
    assert_same_rows(
        collect_sorted_rows(
            joined_df, "key", "time", "seq", "value", "found.seq", "found.value"
        ),
        expected,
    )


def test_asof_join_aggregates_duplicate_events_for_hot_keys(spark):
    noon = datetime(2025, 1, 1, 12)
    events_df = spark.createDataFrame(
        [("hot", noon, 7, 2)] * 50 + [("hot", noon, 8, 1)] + [("a", noon, 7, 1)] * 2,
        LOG_SCHEMA,
    )
    history_df = spark.createDataFrame([("hot", noon, 1, None)], LOG_SCHEMA)
    joined_df = asof_join(
        events_df,
        history_df,
        "key",
        "time",
        HotKeys(("hot",)),
        ["value"],
        found=latest_row("time", "seq"),
    )
    expected = [
        ("a", 7, 1, None),
        ("a", 7, 1, None),
        ("hot", 7, 100, 1),
        ("hot", 8, 1, 1),
    ]
    assert (
        collect_sorted_rows(joined_df, "key", "seq", "value", "found.seq") == expected
    )


def test_hot_key_is_distributed_across_partitions(spark):
    hourly_timestamp = lit("2025-01-01").cast("timestamp_ntz") + lit(
        timedelta(hours=1)
    ) * col("id")
    df = spark.range(4000).select(
        lit("hot").alias("key"), hourly_timestamp.alias("time"), col("id").alias("seq")
    )
    duplicates_df = df.withColumns(
        {"time": lit(None).cast("timestamp_ntz"), "seq": lit(1)}
    )
    uncoalesced_shuffle_conf = {
        HOT_KEY_ROWS_SETTING: "1000",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, uncoalesced_shuffle_conf):
        for result_df in [
            asof_join(df, df, "key", "time", found=latest_row("time", "seq")),
            asof_join(
                duplicates_df, df, "key", "time", found=latest_row("time", "seq")
            ),
            salted_join(df, df.select("key").distinct(), "key", spread_by=["seq"]),
        ]:
            partition_sizes = [
                count
                for _, count in result_df.groupBy(spark_partition_id())
                .count()
                .collect()
            ]
            assert sum(partition_sizes) == 4000 and max(partition_sizes) < 800


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = spark.createDataFrame(random_log(4), LOG_SCHEMA)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("b", 3), (None, 4), ("absent", 5)],
        "key string, x int",
    )
    salted_df = salted_join(
        facts_df,
        lookup_df,
        "key",
        how,
        spread_by=["seq"],
        busy=HotKeys(("hot", "a", None)),
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), "id", "full", spread_by=["id"])


@PARAMETRIZE_SKEW_HANDLING
def test_key_totals(spark, busy):
    log = random_log(5)
    totals_df = with_key_totals(
        spark.createDataFrame(log, LOG_SCHEMA), "key", busy, size=F.count("*")
    )
    assert_same_rows(
        totals_df.collect(),
        [(*row, sum(other[0] == row[0] for other in log)) for row in log],
    )


@pytest.mark.parametrize("busy_rows", ["1000", "1"])
def test_collapses_unchanged_runs_into_validity_periods(spark, busy_rows):
    log = random_log(6)
    latest_values = {
        (key, time): value
        for key, time, _, value in sorted(log, key=lambda row: row[2])
        if key and time
    }
    runs = [
        (*state, list(run))
        for state, run in groupby(
            sorted(latest_values),
            lambda key_time: (key_time[0], latest_values[key_time]),
        )
    ]
    expected = [
        (
            key,
            run[0][1],
            next_run[2][0][1] if next_run and next_run[0] == key else None,
            value,
            len(run),
        )
        for (key, value, run), next_run in pairwise([*runs, None])
    ]
    with settings(spark, {HOT_KEY_ROWS_SETTING: busy_rows}):
        periods_df = collapse_unchanged_runs(
            spark.createDataFrame(log, LOG_SCHEMA), "key", "time", "seq", ["value"]
        )
    assert_same_rows(
        collect_sorted_rows(
            periods_df, "key", "valid_from", "valid_to", "value", "observations"
        ),
        expected,
    )


def test_deduplication_keeps_one_intact_row_per_key(spark):
    rows = [
        ("a", None, 9, "x"),
        ("a", "2", 1, "y"),
        ("a", "2", 2, None),
        (None, "1", 3, "z"),
    ]
    df = spark.createDataFrame(
        rows, "key string, version string, seq int, payload string"
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["version", "seq"])) == [
        rows[3],
        rows[0],
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["version", "seq"])) == [
        rows[3],
        rows[2],
    ]


@pytest.mark.parametrize("broadcast_rows", ["1000000", "0"])
def test_range_join_and_effective_lookup(spark, broadcast_rows):
    rng = random.Random(7)
    days = [
        None,
        date(1999, 5, 1),
        date(9999, 12, 31),
        *(date(2025, 1, 1) + timedelta(15 * step) for step in range(9)),
    ]
    rates = [
        (rng.choice(["mx", "mx", "co", None]), rng.choice(days), rng.choice(days), seq)
        for seq in range(30)
    ]
    events = [(country, day) for country in ["mx", "co", "pe", None] for day in days]

    def get_started_rates(country, day):
        return [
            row
            for row in rates
            if country and day and row[0] == country and row[1] and row[1] <= day
        ]

    def get_effective_rate_seq(country, day):
        latest = max(
            get_started_rates(country, day),
            key=lambda row: (row[1], row[3]),
            default=None,
        )
        return latest[3] if latest and (latest[2] is None or day < latest[2]) else None

    expected_matches = [
        (*event, row[3])
        for event in events
        for row in get_started_rates(*event)
        if row[2] is None or event[1] < row[2]
    ]
    input_dfs = (
        spark.createDataFrame(events, "country string, day date"),
        spark.createDataFrame(
            rates, "country string, dt_from date, dt_to date, seq long"
        ),
    )
    with settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        assert_same_rows(
            collect_sorted_rows(
                range_join(*input_dfs, "day", ["country"]), "country", "day", "seq"
            ),
            expected_matches,
        )
        priced_df = effective_lookup(*input_dfs, "day", ["country"], into="rate")
        assert_same_rows(
            collect_sorted_rows(priced_df, "country", "day", "rate.seq"),
            [(*e, get_effective_rate_seq(*e)) for e in events],
        )


def test_spine_join_keeps_exactly_the_spine_keys(spark):
    spine_df = spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    amounts_df = spark.createDataFrame(
        [("a", 1), ("c", 2), (None, 3)], "key string, amount int"
    )
    assert collect_sorted_rows(spine_join(spine_df, [amounts_df], ["key"])) == [
        (None, None),
        ("a", 1),
        ("b", None),
    ]


def test_aggregate_levels_distinguishes_total_from_null_key(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "key string, amount int")
    totals_df = aggregate_levels(df, {"key": ["key"], "total": []}, F.sum("amount"))
    assert collect_sorted_rows(totals_df) == [
        ("key", None, 2),
        ("key", "a", 1),
        ("total", None, 3),
    ]


@pytest.mark.parametrize(
    "wanted", [[], [-(2**63), 5, 2**63 - 1], [*range(0, 600, 3), 90_000]], ids=len
)
def test_ranges_cover_requested_positions_and_skip_largest_gaps(
    spark, large_scale_routes, wanted
):
    stored_df = spark.range(1000).union(spark.range(1000)).toDF(POSITION)
    positions_df = spark.createDataFrame(
        [(position,) for position in wanted * 2], stored_df.schema
    )
    ranges = covering_ranges(positions_df)
    assert len(ranges) == min(len(wanted), MAX_RANGES)
    assert [
        position
        for position in [*wanted, 700]
        if any(low <= position <= high for low, high in ranges)
    ] == wanted
    assert collect_sorted_rows(at_positions(stored_df, positions_df)) == sorted(
        (position,) for position in wanted * 2 if 0 <= position < 1000
    )


def test_scattered_positions_use_bounded_number_of_range_filters(spark):
    result_df = at_positions(
        spark.range(3000).toDF(POSITION), spark.range(0, 3000, 3).toDF(POSITION)
    )
    assert collect_sorted_rows(result_df) == [
        (position,) for position in range(0, 3000, 3)
    ]
    assert (
        result_df._jdf.queryExecution().analyzed().toString().count(">=")
        == MAX_COARSE_RANGES
    )


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).select("id", col("id").cast("string").alias("key"))
    keys_df = df.filter("id % 10 = 0")
    filtered_df = prefilter_by_bitmap(df, keys_df.union(keys_df), "key")
    assert (
        filtered_df.filter("id % 10 = 0").count() == 10_000
        and filtered_df.count() < 10_200
    )
    assert prefilter_by_bitmap(df, keys_df.limit(0), "key").isEmpty()


def test_ranks_across_ranges_with_ties(spark):
    scores = [
        (row_id, float(row_id % 37 if row_id % 3 else 5)) for row_id in range(300)
    ]
    with settings(
        spark, {"spark.sql.adaptive.enabled": "false", HOT_KEY_ROWS_SETTING: "50"}
    ):
        df = spark.createDataFrame(scores, ["id", "score"])
        ranked = collect_sorted_rows(
            with_rank(df, "score", "rank", spread_by=["id"]), "id", "rank"
        )
    assert ranked == [
        (row_id, 1 + sum(other > score for _, other in scores))
        for row_id, score in scores
    ]


@pytest.mark.parametrize("broadcast_rows", ["3", "1000"], ids=["salted", "broadcast"])
def test_connected_components_of_long_chain_star_cycle_and_self_loop(
    spark, broadcast_rows
):
    chain = random.Random(9).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((259, leaf) for leaf in range(200, 259)),
        (300, 301),
        (301, 302),
        (302, 300),
    ]
    random.Random(9).shuffle(edges)
    edges_df = spark.createDataFrame(
        [*edges, (301, 300), (400, 400), (500, None)], "a long, b long"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark,
        {
            HOT_KEY_ROWS_SETTING: "30",
            BROADCAST_ROWS_SETTING: broadcast_rows,
            **no_coalesce_conf,
        },
    ):
        components_df = connected_components(edges_df)
    expected_components = [range(100), range(200, 260), range(300, 303), [400]]
    assert collect_sorted_rows(components_df) == [
        (node, nodes[0]) for nodes in expected_components for node in nodes
    ]
