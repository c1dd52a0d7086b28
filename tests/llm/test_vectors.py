"""Test top-k search and embedding groups against brute-force reference implementations."""

import duckdb
import numpy as np
import pytest

from leadledger.llm import queries
from leadledger.llm.e8_lattice import (
    NEIGHBOUR_STEPS,
    LatticeHash,
    nearest_lattice_points,
)
from leadledger.llm.embedding_dedup import embedding_groups
from leadledger.llm.kd_tree import KDTree
from leadledger.llm.vector_search import top_k_search
from tests.llm.corpus import label_connected_components, table, read_table_rows
from tests.support import assert_same_rows, collect_sorted_rows

INVALID_VECTORS = [None, [], [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")]]
LABELLED_SCHEMA = "vec_id long, embedding array<float>, label int"


def find_top_k_brute_force(vectors, query_vectors, k, metric):
    def compute_cost(query, vector):
        if metric == "inner_product":
            return -sum(a * b for a, b in zip(query, vector))
        return sum((a - b) ** 2 for a, b in zip(query, vector))

    for query_id, query in query_vectors:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in vectors
            if vec_id != query_id and len(vector) == len(query)
        ]
        for rank, (cost, vec_id) in enumerate(
            sorted((compute_cost(query, vector), i) for i, vector in candidates)[:k],
            start=1,
        ):
            yield query_id, rank, vec_id, -cost if metric == "inner_product" else cost


def find_pairs_brute_force(rows):
    """Return boolean matrices of near-duplicate pairs and of candidate pairs that collide in the lattice hash."""
    _, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    cells = LatticeHash().cells(unit_vectors, 0.2)
    collisions = (cells[:, None, :, :1] == cells).any(axis=(2, 3))
    return is_similar, collisions | collisions.T


def build_expected_groups(rows, adjacency):
    ids = np.array([row[0] for row in rows])
    component_ids = ids[
        label_connected_components(len(ids), zip(*np.nonzero(adjacency)))
    ]
    return list(
        zip(
            ids.tolist(),
            adjacency.sum(axis=1).tolist(),
            component_ids.tolist(),
            (ids == component_ids).tolist(),
        )
    )


def rotate_vectors(rng, unit_vectors, cosine):
    """Return random unit vectors with the given cosine similarity to the corresponding input vectors."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def random_unit_vectors(rng, count):
    vectors = rng.normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
def test_partitioned_search_matches_brute_force_with_many_ties(
    spark, like_a_cluster, metric
):
    vectors = list(
        enumerate(np.random.default_rng(1).integers(-3, 4, (400, 3)).tolist())
    )
    vectors += [(-5, [3, 3, 3])] * 60 + [(900, [1, 2]), (901, [2, 1])]
    query_vectors = [*vectors[:400:10], vectors[0], vectors[-1], (902, [1])]
    input_dfs = [
        table(spark, rows, "vec_id long, embedding array<int>")
        for rows in (vectors, query_vectors)
    ]
    result_df = top_k_search(
        *input_dfs, k=7, metric=metric, part_values=70, leaf_rows=4
    )
    assert collect_sorted_rows(result_df) == sorted(
        find_top_k_brute_force(vectors, query_vectors, 7, metric)
    )


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
def test_kd_tree_prunes_by_bounding_boxes_and_initial_bounds(metric):
    points = np.random.default_rng(2).normal(size=(20_000, 3))
    first_tree, second_tree = (
        KDTree(points[offset::2], np.arange(offset, len(points), 2), 16)
        for offset in (0, 1)
    )
    infinite_bounds = np.full(20, np.inf)
    first_tree.search(points[:20], infinite_bounds, 5, metric)
    assert first_tree.compared < 0.02 * 20 * 10_000
    second_tree.search(points[:20], -infinite_bounds, 5, metric)
    assert second_tree.compared == 0


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = [(vec_id, [2_000_000_000, vec_id % 3]) for vec_id in range(9)]
    vectors_df = table(
        spark, [*vectors, (50, [2**62, 2**62])], "vec_id long, embedding array<long>"
    )
    result_df = top_k_search(vectors_df, vectors_df, k=3, leaf_rows=2)
    assert collect_sorted_rows(result_df) == sorted(
        find_top_k_brute_force(vectors, vectors, 3, "inner_product")
    )


def test_search_handles_invalid_rows_and_empty_input(spark):
    rows = [
        (1, [1.0, 0.5]),
        (2, [0.0, 0.0]),
        (3, [-2.0, 1.0]),
        (None, [9.0, 9.0]),
        *enumerate(INVALID_VECTORS, start=10),
    ]
    vectors_df = table(
        spark,
        [(*row, "x") for row in rows],
        "vec_id long, embedding array<double>, rank string",
    )
    queries_df = vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)")
    assert collect_sorted_rows(top_k_search(vectors_df, queries_df)) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, -1.5),
    ]
    assert (
        top_k_search(vectors_df, queries_df.limit(0)).collect()
        == top_k_search(vectors_df.limit(0), queries_df).collect()
        == []
    )


def test_search_matches_sql_on_sample_data(spark, large_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.execute(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert collect_sorted_rows(queries.nearest_embeddings(spark, large_dir)) == sorted(
        expected
    )


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(3).normal(0, 4, (500, 8))
    decoded = nearest_lattice_points(points)
    assert len(NEIGHBOUR_STEPS) == 240
    assert (decoded.sum(axis=1) % 2 == 0).all() and (
        decoded % 1 == decoded[:, :1] % 1
    ).all()
    assert ((points - decoded) @ NEIGHBOUR_STEPS.T <= 1).all()


def test_lattice_hash_has_high_recall_at_threshold_and_few_false_positives():
    rng = np.random.default_rng(4)
    unit_vectors = random_unit_vectors(rng, 5_000)
    base_cells, similar_cells, unrelated_cells = (
        LatticeHash().cells(vectors, 0.2)
        for vectors in (
            unit_vectors,
            rotate_vectors(rng, unit_vectors, 0.98),
            unit_vectors[::-1],
        )
    )

    def compute_collision_rate(left, right):
        return (
            ((left[:, :, :1] == right) | (right[:, :, :1] == left))
            .any(axis=(1, 2))
            .mean()
        )

    assert compute_collision_rate(base_cells, similar_cells) >= 0.998
    assert compute_collision_rate(base_cells, unrelated_cells) <= 0.002


def test_embedding_groups_handle_dense_cluster_chains_and_duplicates(
    spark, like_a_cluster
):
    rng = np.random.default_rng(5)
    bases = random_unit_vectors(rng, 40)
    dense_cluster = rotate_vectors(rng, np.repeat(bases[:1], 70, axis=0), 0.99)
    neighbours = rotate_vectors(rng, bases, 0.985)
    parts = [
        bases,
        dense_cluster,
        3 * neighbours,
        rotate_vectors(rng, neighbours, 0.985),
        rotate_vectors(rng, bases, 0.979),
        np.repeat(bases[1:2], 40, 0),
    ]
    vectors = np.vstack(parts).astype(np.float32).tolist()
    rows = [
        (vec_id, vector, int(vec_id % 7 == 0)) for vec_id, vector in enumerate(vectors)
    ]
    result_df = embedding_groups(
        table(spark, rows, LABELLED_SCHEMA), label_column="label", block_rows=16
    )
    is_similar, is_candidate = find_pairs_brute_force(rows)
    assert collect_sorted_rows(result_df) == build_expected_groups(
        rows, is_similar & is_candidate
    )
    assert is_candidate[is_similar].mean() >= 0.998
    assert collect_sorted_rows(result_df, "vec_id", "component_id") == [
        (row[0], row[2]) for row in build_expected_groups(rows, is_similar)
    ]


def test_embedding_groups_handle_edge_cases(spark):
    singletons = [
        *((vector, "a") for vector in [*INVALID_VECTORS, [0.0, -0.0]] * 2),
        ([1.0, 0.0], None),
        ([1.0, 0.0, 0.0], "a"),
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(singletons, start=10)]
    rows += [
        (1, [1e300, 0.0], "a"),
        (2, [1e-300, 0.0], "a"),
        (2, [1e-300, 0.0], "a"),
        (None, [1.0, 0.01], "a"),
    ]
    vectors_df = table(
        spark,
        [(*row, 0) for row in rows],
        "vec_id long, embedding array<double>, label string, node int",
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(singletons))]
    expected += [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    assert_same_rows(
        embedding_groups(vectors_df, label_column="label").collect(), expected
    )
    assert embedding_groups(vectors_df.limit(0)).collect() == []


def test_embedding_groups_match_brute_force_on_sample_data(spark, sample_dir):
    rows = sorted(
        tuple(row.values()) for row in read_table_rows(sample_dir, "embeddings")
    )
    is_similar, _ = find_pairs_brute_force(rows)
    assert collect_sorted_rows(
        queries.near_duplicate_embeddings(spark, sample_dir)
    ) == build_expected_groups(rows, is_similar)
