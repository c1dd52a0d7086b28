"""Test iterative queries against plain Python reference implementations."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise

from leadledger.graphs.queries import customer_identity_groups, lead_resale_rings
from leadledger.journeys.queries import markov_attribution
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    sale,
    fetch_sql_rows,
    touch,
    write_tables,
)


def find_connected_components(edges):
    """Yield the connected components of an undirected graph using breadth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    unvisited = set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        yield component


def group_by_customer(rows):
    return {
        customer: [row[1:] for row in group]
        for customer, group in groupby(rows, lambda row: row[0])
    }


def test_identity_groups_match_reference(spark, either_dir):
    touches = fetch_sql_rows(
        either_dir,
        "SELECT crm_id, lead_id, action FROM touches WHERE crm_id IS NOT NULL",
    )
    registered_ids = {
        crm_id for crm_id, _, action in touches if action == "registration"
    }
    expected = []
    for component in find_connected_components(
        (crm_id, crm_id if lead_id is None else lead_id)
        for crm_id, lead_id, _ in touches
    ):
        crm_ids = {node for node in component if isinstance(node, str)}
        expected += [
            (crm_id, min(crm_ids), len(crm_ids), len(crm_ids & registered_ids))
            for crm_id in crm_ids
        ]
    assert max(size for _, _, size, _ in expected) > 3
    assert_same_rows(customer_identity_groups(spark, either_dir).collect(), expected)


def test_resale_rings_match_reference(spark, either_dir):
    registrations = fetch_sql_rows(
        either_dir,
        """SELECT crm_id, affid FROM touches
           WHERE action = 'registration' AND crm_id IS NOT NULL AND affid IS NOT NULL AND created_at IS NOT NULL
           ORDER BY crm_id, created_at, seq""",
    )
    customer_counts = Counter(partner for _, partner in set(registrations))
    transition_counts = Counter(
        pair
        for path in group_by_customer(registrations).values()
        for pair in set(pairwise(path))
    )
    edges = [
        (a, b)
        for ((a,), (b,)), count in transition_counts.items()
        if a != b and count >= 2 and 10 * count >= customer_counts[a]
    ]
    expected = [
        (partner, min(ring), len(ring), customer_counts[partner])
        for ring in find_connected_components(edges)
        for partner in ring
    ]
    assert expected
    assert_same_rows(lead_resale_rings(spark, either_dir).collect(), expected)


def compute_removal_effects_iteratively(data_dir):
    """Compute each source's Markov removal effect and attribution share by fixed-point iteration."""
    first_sales_sql = "SELECT sub_id_7, min(created_at) FROM conversions WHERE status = 'sale' GROUP BY 1"
    first_sale_times = dict(fetch_sql_rows(data_dir, first_sales_sql))
    touches = fetch_sql_rows(
        data_dir,
        """SELECT crm_id, created_at, utm_source FROM touches
           WHERE crm_id IS NOT NULL AND created_at IS NOT NULL AND utm_source IS NOT NULL ORDER BY 1, 2, seq""",
    )
    start = object()
    converted = object()
    not_converted = object()
    transition_counts = defaultdict(Counter)
    for customer, history in group_by_customer(touches).items():
        first_sale_at = first_sale_times.get(customer)
        path = [
            source
            for touched_at, source in history
            if not first_sale_at or touched_at <= first_sale_at
        ]
        for origin, target in pairwise(
            [start, *path, converted if first_sale_at else not_converted]
            if path
            else []
        ):
            transition_counts[origin][target] += 1

    def compute_conversion_probability(removed_source):
        probs = {converted: 1.0}
        for _ in range(3000):
            for origin, targets in transition_counts.items():
                if origin != removed_source:
                    probs[origin] = (
                        sum(targets[state] * probs.get(state, 0) for state in targets)
                        / targets.total()
                    )
        return probs[start]

    baseline = compute_conversion_probability(None)
    effects = {
        source: 1 - compute_conversion_probability(source) / baseline
        for source in transition_counts
        if source is not start
    }
    return [
        (source, effect, effect / sum(effects.values()))
        for source, effect in effects.items()
    ]


def test_removal_effects_match_reference(spark, either_dir):
    assert_same_rows(
        markov_attribution(spark, either_dir).collect(),
        compute_removal_effects_iteratively(either_dir),
    )


def test_source_names_do_not_collide_with_sentinel_states(spark, tmp_path):
    touches = [
        touch("buyer", "2025-01-01", "start"),
        touch("buyer", "2025-03-01", "late"),
        touch("browser", "2025-01-01", "sale"),
    ]
    no_sales_dir = write_tables(tmp_path / "none", touches=touches)
    assert collect_sorted_rows(markov_attribution(spark, no_sales_dir)) == [
        (name, None, None) for name in ("late", "sale", "start")
    ]
    one_sale_dir = write_tables(
        tmp_path / "one", touches=touches, conversions=[sale("buyer", "2025-02-01", 1)]
    )
    assert collect_sorted_rows(markov_attribution(spark, one_sale_dir)) == [
        ("sale", 0.0, 0.0),
        ("start", 1.0, 1.0),
    ]
