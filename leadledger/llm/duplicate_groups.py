"""Shared near-duplicate helpers: pairwise comparison within buckets of any size, and connected component labelling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from leadledger.llm.arrays import run_offsets
from leadledger.operators.arrow_tasks import Batches
from leadledger.operators.components import connected_components
from leadledger.operators.skew import salted_join
from leadledger.sources.tables import store_table

TILE_KEYS = ("low_block", "high_block")


def partition_into_tiles(
    members: DataFrame, bucket_keys: Sequence[str], block_rows: int
) -> DataFrame:
    """Repartition to co-locate every pair of a bucket's members without sending a large bucket to a single task.

    `members` has a `node` column and the bucket size in `bucket_rows`, which may be null if it is at most `block_rows`.
    Larger buckets are hashed into blocks of about that size. A tile is one block or a pair of blocks. It covers the
    pairs within its single block or across its two blocks, so every pair in a bucket belongs to exactly one tile.
    """
    num_blocks = coalesce(ceil(col("bucket_rows") / block_rows), lit(1)).cast("int")
    with_blocks = members.withColumn("block", pmod(F.hash("node"), num_blocks))
    with_blocks = with_blocks.withColumn(
        "facing", explode(sequence(lit(0), num_blocks - 1))
    )
    tiled = with_blocks.withColumns(
        {
            "low_block": least("block", "facing"),
            "high_block": greatest("block", "facing"),
        }
    )
    return (
        tiled.drop("facing", "bucket_rows")
        .repartition(*bucket_keys, *TILE_KEYS)
        .sortWithinPartitions(*bucket_keys, *TILE_KEYS)
    )


def rebatch_by_tile(
    batches: Batches, bucket_keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch the output of `partition_into_tiles` so no tile is split, yielding each batch with its tile offsets."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        offsets = run_offsets(
            *(rows[name].to_numpy() for name in (*bucket_keys, *TILE_KEYS))
        )[:-1]
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
        remainder = rows[offsets[-1] :]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def tile_sides(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's side of its tile: -1 for the low block, 1 for the high block, or 0 in a single-block tile.

    A pair belongs to the tile if its sides sum to 0.
    """
    block, low_block, high_block = (
        batch[name].to_numpy() for name in ("block", *TILE_KEYS)
    )
    return (block == high_block).astype(np.int8) - (block == low_block)


def assign_component_ids(
    nodes: DataFrame, edges: DataFrame, scratch_dir: str
) -> DataFrame:
    """Assign each `node` in the edges (`a`, `b`) a `component_id`: its connected component's smallest `first_id`."""
    members = connected_components(edges).join(nodes.select("node", "first_id"), "node")
    members = store_table(members, scratch_dir, "group_members")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_ids = store_table(component_ids, scratch_dir, "group_names")
    return salted_join(members, component_ids, "component", spread_by=["node"]).select(
        "node", "component_id"
    )
