"""Connected components by alternating star steps (Kiveris et al., SoCC 2014), with a union-find inside each task.

Every edge points from a node to a smaller one. One step partitions edges by node and contracts each task's edges into
stars rooted at their smallest nodes. The other redirects every edge to the node's grandparent (pointer jumping). The
number of iterations is logarithmic in component size, even for a long chain. A high-degree node's incoming edges are
never gathered into a single task.
"""

from __future__ import annotations

from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, nullif, struct

from leadledger.operators.arrow_tasks import Batches, map_arrow
from leadledger.operators.skew import lookup_join
from leadledger.sources.tables import store_table
from leadledger.sources.workspace import materialize, scratch_folder

# A task contracts the edges of this many Arrow batches at a time, which bounds its memory usage.
BATCHES_PER_CHUNK = 50


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the smallest node reachable over undirected edges (`src`, `dst`)."""
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _contract_to_stars(batches: Batches) -> Batches:
    """Link each node to the smallest node reachable within its chunk. Only isolated roots keep a self-loop."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        endpoints = pa.chunked_array(
            [batch[name] for name in ("node", "parent") for batch in chunk]
        )
        nodes = endpoints.unique().sort()
        root = label_components(
            len(nodes), *pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        )
        leaf_indices = np.flatnonzero(np.bincount(root, minlength=len(nodes)) <= 1)
        yield pa.record_batch(
            {"node": nodes.take(leaf_indices), "parent": nodes.take(root[leaf_indices])}
        )


def _explode_endpoints(stars: DataFrame, parent_ancestor: Column) -> DataFrame:
    """Emit two (`node`, `above`) rows per edge: the child with its parent, and the parent with `parent_ancestor`."""
    child_row = struct(col("node"), nullif(col("parent"), col("node")).alias("above"))
    parent_row = struct(col("parent").alias("node"), parent_ancestor.alias("above"))
    return stars.select(inline(array(child_row, parent_row)))


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return nodes that have a parent and at least one other edge, as `parent`, with their smallest parent as `above`."""
    grouped = _explode_endpoints(stars, lit(None)).groupBy(col("node").alias("parent"))
    node_stats = grouped.agg(F.min("above").alias("above"), F.count("*").alias("links"))
    return node_stats.filter(col("above").isNotNull() & (col("links") > 1)).drop(
        "links"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`: the smallest node connected to it.

    Edges with a null endpoint are ignored. Every iteration is checkpointed to the shared work directory, so losing an
    executor only requires recomputing its part of the current iteration.
    """
    parent_edges = edges.select(
        col("a").alias("node"), col("b").alias("parent")
    ).dropna()
    node_type = parent_edges.schema["node"].dataType.simpleString()
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        for iteration in count():
            stars = store_table(
                map_arrow(
                    parent_edges,
                    _contract_to_stars,
                    f"node {node_type}, parent {node_type}",
                ),
                scratch_dir,
                f"stars_{iteration}",
            )
            unconverged = store_table(
                _find_unconverged_nodes(stars), scratch_dir, f"unsettled_{iteration}"
            )
            if unconverged.isEmpty():
                break
            with_grandparents = lookup_join(
                stars, unconverged, "parent", "left", spread_by=["node"]
            )
            parent_edges = with_grandparents.select(
                "node", coalesce("above", "parent").alias("parent")
            )
            parent_edges = parent_edges.repartition("node").sortWithinPartitions("node")

        components = (
            _explode_endpoints(stars, col("parent"))
            .groupBy("node")
            .agg(F.min("above").alias("component"))
        )
        return materialize(components, "components")
