"""Near-duplicate detection for embeddings using multi-probe lattice LSH.

In each hash table, a vector probes the E8 cell containing its random projection (its home cell) and the nearest
neighbouring cells. Two vectors are a candidate pair if one probes the other's home cell, and are linked if their exact
cosine similarity meets the threshold. A pair may collide in many cells. Each task can determine which is the first,
so links are counted once without being materialized: a task returns a count per vector, and only enough edges to
preserve the connected components.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    exists,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
)

from leadledger.llm.arrays import list_array, list_buffers, lists_to_matrix
from leadledger.llm.columns import is_finite_vector
from leadledger.llm.duplicate_groups import (
    partition_into_tiles,
    assign_component_ids,
    tile_sides,
    rebatch_by_tile,
)
from leadledger.llm.e8_lattice import LatticeHash
from leadledger.operators.arrow_tasks import Batches, arrow_udf, map_arrow
from leadledger.operators.components import label_components
from leadledger.operators.skew import salted_join
from leadledger.sources.tables import store_table
from leadledger.sources.workspace import materialize, scratch_folder

# The two halves of a 128-bit digest of a vector and its label, used to identify exact duplicates.
_DIGEST = ("digest_high", "digest_low")
_CELL = ("cell", "scope")


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize in double precision. Scaling by a power of two first is exact and avoids overflow when squaring."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _probe_cells(
    vectors: pa.Array, hashing: LatticeHash, min_cosine: float
) -> pa.ListArray:
    dims = pc.list_value_length(vectors).to_numpy()
    cells = np.empty((len(vectors), hashing.tables, hashing.cells_per_table), np.int64)
    for dim in np.unique(dims):
        unit_vectors = _normalize_vectors(lists_to_matrix(vectors.filter(dims == dim)))
        cells[dims == dim] = hashing.cells(unit_vectors, math.sqrt(2 - 2 * min_cosine))
    return list_array(
        cells.ravel(),
        np.arange(len(vectors) + 1) * hashing.tables * hashing.cells_per_table,
    )


def _first_shared_cell(
    cells: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the first cell where each candidate pair collides: by table, then `left`'s home cell before `right`'s."""
    first_cells = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    for table in cells.swapaxes(0, 1):
        for target, query in ((left, right), (right, left)):
            if not len(pending):
                return first_cells
            home_cells = table[target[pending], 0]
            collides = (table[query[pending]] == home_cells[:, None]).any(axis=1)
            first_cells[pending[collides]] = home_cells[collides]
            pending = pending[~collides]
    return first_cells


def _link_tiles(batches: Batches, hashing: LatticeHash, min_cosine: float) -> Batches:
    """Yield each linked `node` per tile, with the row `links` counted in that tile and its local component `root`."""
    for batch, offsets in rebatch_by_tile(batches, _CELL):
        nodes, copies, tile_cells = (
            batch[name].to_numpy() for name in ("node", "copies", "cell")
        )
        cells = lists_to_matrix(batch["cells"]).reshape(len(batch), hashing.tables, -1)
        vector_values, vector_offsets = list_buffers(batch["vector"])
        sides = tile_sides(batch)
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for start, end in pairwise(offsets.tolist()):
            unit_vectors = _normalize_vectors(
                vector_values[vector_offsets[start] : vector_offsets[end]].reshape(
                    end - start, -1
                )
            )
            left, right = (
                start + indices
                for indices in np.nonzero(unit_vectors @ unit_vectors.T >= min_cosine)
            )
            in_tile = (nodes[left] < nodes[right]) & (sides[left] + sides[right] == 0)
            in_tile[in_tile] = (
                _first_shared_cell(cells, left[in_tile], right[in_tile])
                == tile_cells[start]
            )
            if in_tile.any():
                left, right = left[in_tile], right[in_tile]
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                roots[start:end] = start + label_components(
                    end - start, left - start, right - start
                )
        linked = np.flatnonzero(link_counts)
        yield pa.record_batch(
            {
                "node": nodes[linked],
                "root": nodes[roots[linked]],
                "links": link_counts[linked],
            }
        )


def _find_links(
    nodes: DataFrame,
    scratch_dir: str,
    hashing: LatticeHash,
    min_cosine: float,
    block_rows: int,
) -> DataFrame:
    """Find links between similar vectors within each cell.

    Cell sizes are computed from the keys alone, so vectors are shuffled only to cells that contain a candidate pair.
    """
    probes = nodes.select("node", "scope", posexplode("cells").alias("visit", "cell"))
    is_home_cell = col("visit") % hashing.cells_per_table == 0
    cell_sizes = probes.groupBy(*_CELL).agg(
        count("*").alias("bucket_rows"), bool_or(is_home_cell).alias("inhabited")
    )
    shared_cells = cell_sizes.filter(col("inhabited") & (col("bucket_rows") > 1)).drop(
        "inhabited"
    )
    shared_cells = store_table(shared_cells, scratch_dir, "shared_cells")

    candidates = salted_join(
        probes.drop("visit"), shared_cells, _CELL, spread_by=["node"]
    )
    members = candidates.join(nodes.select("node", "copies", "vector", "cells"), "node")
    link_tiles = partial(_link_tiles, hashing=hashing, min_cosine=min_cosine)
    links = map_arrow(
        partition_into_tiles(members, _CELL, block_rows),
        link_tiles,
        "node long, root long, links long",
    )
    return store_table(links, scratch_dir, "links")


def _with_vector_digest(
    vectors: DataFrame, id_column: str, vector: Column, label: Column
) -> DataFrame:
    """Select each row's `vec_id`, `vector` and `scope`, plus a digest that is null if the row cannot be linked."""
    is_valid = (
        label.isNotNull()
        & is_finite_vector(vector)
        & exists(vector, lambda component: component != 0)
    )
    scope = xxhash64(label, size(vector))
    digest_columns = (
        when(is_valid, xxhash64(lit(name), scope, vector)).alias(name)
        for name in _DIGEST
    )
    return vectors.select(
        col(id_column).alias("vec_id"),
        vector.alias("vector"),
        scope.alias("scope"),
        *digest_columns,
    )


def embedding_groups(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    min_cosine: float = 0.98,
    hashing: LatticeHash = LatticeHash(),
    block_rows: int = 256,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components by cosine similarity.

    Pairs below `min_cosine` are never linked. Pairs exactly at the threshold are missed about 0.1% of the time, and
    closer pairs far less often. Identical vectors are never missed, as they are deduplicated before the search. Vectors
    are compared only if they have the same length and, when `label_column` is set, the same label. A row has no links
    if its label is null, or if its vector is null, empty, all zeros, or has a null or non-finite component.

    Returns one row per input row, even for null or duplicate IDs, with `vec_id`, `n_links` (links to other rows),
    `component_id` (the smallest ID in the component) and `kept`. Sharing an ID never links rows, but duplicate rows
    are linked to each other. `kept` is true when the ID equals `component_id`, which is null only if all IDs in the
    component are null.

    Args:
        block_rows: Cells with more vectors than this are split across tasks. This does not change the result.
    """
    if not -1 < min_cosine < 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    spark = vectors.sparkSession
    rows = _with_vector_digest(
        vectors,
        id_column,
        col(vector_column),
        col(label_column) if label_column else lit(0),
    )
    probe_udf = arrow_udf(
        spark,
        partial(_probe_cells, hashing=hashing, min_cosine=min_cosine),
        "array<long>",
    )
    distinct_vectors = (
        rows.dropna(subset=_DIGEST[:1])
        .groupBy(*_DIGEST, "scope", "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("cells", probe_udf("vector"))
    )
    with scratch_folder(spark, "embedding_groups") as scratch_dir:
        # Materialize the node IDs before anything depends on them, so a task retry cannot change them.
        nodes = store_table(
            distinct_vectors.withColumn("node", monotonically_increasing_id()),
            scratch_dir,
            "nodes",
        )
        links = _find_links(nodes, scratch_dir, hashing, min_cosine, block_rows)
        components = assign_component_ids(
            nodes,
            links.select(col("node").alias("a"), col("root").alias("b")),
            scratch_dir,
        )
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        groups = nodes.join(link_counts, "node", "left").join(
            components, "node", "left"
        )
        n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
        component_id = coalesce("component_id", "first_id").alias("component_id")
        groups = materialize(
            groups.select(*_DIGEST, n_links, component_id), "vector_groups"
        )

    grouped = salted_join(
        rows.select("vec_id", *_DIGEST), groups, _DIGEST, "left", spread_by=["vec_id"]
    )
    return grouped.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
