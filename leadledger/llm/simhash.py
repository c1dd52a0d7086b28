"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using exact search over an index of fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. An inverted index maps (position, byte)
to a posting list of fingerprints. Only candidate pairs that share enough posting lists are compared.

A single index would put 1/256 of the corpus in each posting list, so it is sharded by a pair's first matching bytes.
Each fingerprint is replicated to one shard per combination of those positions, and the shard indexes the positions
after them. Candidate pairs stay local to a task, which emits only enough edges to preserve the connected components.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    row_number,
    struct,
)
from xxhash import xxh64_intdigest

from leadledger.llm.arrays import concatenated_ranges, run_offsets, slice_by_budget
from leadledger.llm.columns import DOC_KEY_COLUMNS, pack_documents
from leadledger.llm.duplicate_groups import (
    partition_into_tiles,
    assign_component_ids,
    tile_sides,
    rebatch_by_tile,
)
from leadledger.operators.arrow_tasks import Batches, arrow_udf, map_arrow
from leadledger.operators.components import label_components
from leadledger.operators.skew import lookup_join, salted_join
from leadledger.sources.tables import store_table
from leadledger.sources.workspace import materialize, scratch_folder

FINGERPRINT_BYTES = 8
HASH_SEED = 42
# Maximum number of shingles whose per-bit counts fit in a uint16.
SHINGLE_BATCH_SIZE = 65_535
# Budget for the sum of squared tile sizes indexed together, which bounds the number of candidate pairs.
PAIR_COUNT_BUDGET = 500_000

_SHARD_KEYS = ("positions", "shared_bytes")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(8 * FINGERPRINT_BYTES, np.int64)
    n_shingles = len(words) - width + 1
    for _ in range(0, n_shingles, SHINGLE_BATCH_SIZE):
        hash_batch = np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), ">u8")
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, len(bit_counts))
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [_compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
        pa.int64(),
    )


def _pairs_within_lists(list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with i < j that have the same posting list ID."""
    order = np.argsort(list_ids, kind="stable")
    offsets = run_offsets(list_ids[order])
    indices = np.arange(len(list_ids))
    pair_counts = np.repeat(offsets[1:], np.diff(offsets)) - indices - 1
    return (
        np.repeat(order, pair_counts),
        order[concatenated_ranges(indices + 1, pair_counts)],
    )


def _find_close_pairs(
    rows: pa.RecordBatch, tiles: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs within each tile that pass the matching-byte count filter and the Hamming distance check."""
    hashes = rows["node"].to_numpy().view(np.uint64)
    positions = rows["positions"].to_numpy()
    sides = tile_sides(rows)
    candidates = []
    for position in range(FINGERPRINT_BYTES):
        indexed_rows = np.flatnonzero(positions >> position == 0)
        byte = (hashes[indexed_rows] >> np.uint64(8 * position)).astype(np.uint8)
        left, right = (
            indexed_rows[indices]
            for indices in _pairs_within_lists(tiles[indexed_rows] << 8 | byte)
        )
        candidates.append((left * len(rows) + right)[sides[left] + sides[right] == 0])

    pairs, match_counts = np.unique(np.concatenate(candidates), return_counts=True)
    left, right = np.divmod(pairs, len(rows))
    has_min_matches = (
        match_counts + np.bitwise_count(positions[left])
        >= FINGERPRINT_BYTES - max_distance
    )
    left = left[has_min_matches]
    right = right[has_min_matches]
    within_distance = np.bitwise_count(hashes[left] ^ hashes[right]) <= max_distance
    return left[within_distance], right[within_distance]


def _link_tiles(batches: Batches, max_distance: int) -> Batches:
    for rows, offsets in rebatch_by_tile(batches, _SHARD_KEYS):
        sizes = np.diff(offsets)
        root = np.arange(len(rows))
        for tile_slice in slice_by_budget(sizes**2, PAIR_COUNT_BUDGET):
            span = slice(offsets[tile_slice.start], offsets[tile_slice.stop])
            tiles = np.repeat(
                np.arange(tile_slice.stop - tile_slice.start), sizes[tile_slice]
            )
            root[span] = span.start + label_components(
                len(tiles), *_find_close_pairs(rows[span], tiles, max_distance)
            )
        non_roots = np.flatnonzero(root != np.arange(len(rows)))
        yield pa.record_batch(
            {"a": rows["node"].take(non_roots), "b": rows["node"].take(root[non_roots])}
        )


def _shard_fingerprints(
    fingerprints: DataFrame, min_matches: int, shard_bytes: int
) -> DataFrame:
    """Replicate each `node` per set of `positions` that could be a close pair's first `shard_bytes` matching bytes."""

    def build_shard_key(positions: tuple[int, ...]) -> Column:
        mask = bytes(
            0xFF * (position in positions) for position in range(FINGERPRINT_BYTES)
        )
        shared_bytes = col("node").bitwiseAND(
            int.from_bytes(mask, "little", signed=True)
        )
        return struct(lit(sum(1 << position for position in positions)), shared_bytes)

    position_sets = combinations(
        range(FINGERPRINT_BYTES - min_matches + shard_bytes), shard_bytes
    )
    return fingerprints.select(
        "node", inline(array(*map(build_shard_key, position_sets))).alias(*_SHARD_KEYS)
    )


def link_fingerprints(
    nodes: DataFrame,
    scratch_dir: str,
    max_distance: int,
    *,
    shard_bytes: int | None = None,
    block_rows: int = 512,
) -> DataFrame:
    """Return edges (`a`, `b`) between the distinct 64-bit fingerprints in the `node` column.

    The edges form the same connected components as linking every pair within Hamming distance `max_distance`.
    The tuning arguments below affect only how the work is partitioned.

    Args:
        shard_bytes: Number of bytes in the shard key. Defaults to two, or more if needed to keep shards to about 256
            rows and thus posting lists to about one entry. At least one byte is always left for the count filter.
        block_rows: Shards with more rows than this are split across tasks.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"only distances from 0 to {FINGERPRINT_BYTES - 1} leave a whole byte in common"
        )
    min_matches = FINGERPRINT_BYTES - max_distance
    if shard_bytes is None:
        shard_bytes = max(2, math.ceil(math.log(nodes.count() + 1, 256)) - 1)
    sharded = _shard_fingerprints(nodes, min_matches, min(shard_bytes, min_matches - 1))

    shard_sizes = sharded.groupBy(*_SHARD_KEYS).agg(count("*").alias("bucket_rows"))
    skewed_shards = store_table(
        shard_sizes.filter(col("bucket_rows") > block_rows),
        scratch_dir,
        "crowded_shards",
    )
    sharded = lookup_join(
        sharded,
        skewed_shards,
        ["shared_bytes", "positions"],
        "left",
        spread_by=["node"],
    )
    tiles = partition_into_tiles(sharded, _SHARD_KEYS, block_rows)
    edges = map_arrow(
        tiles, partial(_link_tiles, max_distance=max_distance), "a long, b long"
    )
    return store_table(edges, scratch_dir, "edges")


def simhash_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (the minimum ID in its connected component).

    Words are split on ASCII whitespace, and only A-Z are lowercased. A fingerprint bit is set if it is set in the XXH64
    hashes of more than half of the shingles, including duplicates, so ties produce 0. A text shorter than one shingle
    is treated as a single shingle. Null or blank text has fingerprint 0, which is matched like any other value.
    Fingerprints are linked if their Hamming distance is at most `max_distance`, with no false negatives.

    Returns one row per input row, even for null or duplicate IDs; IDs are never used for matching. `component_id` is
    null only if all IDs in the group are null. Exact duplicates share a fingerprint, which is searched only once.
    """
    spark = docs.sparkSession
    simhash_udf = arrow_udf(
        spark, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )
    rows = docs.select(
        col(id_column).alias("doc_id"),
        simhash_udf(col(text_column).cast("binary")).alias("node"),
    )
    rows = materialize(rows, "fingerprints")
    with scratch_folder(spark, "simhash") as scratch_dir:
        nodes = store_table(
            rows.groupBy("node").agg(F.min("doc_id").alias("first_id")),
            scratch_dir,
            "nodes",
        )
        components = assign_component_ids(
            nodes, link_fingerprints(nodes, scratch_dir, max_distance), scratch_dir
        )
        component_id = coalesce("component_id", "first_id").alias("component_id")
        groups = materialize(
            nodes.join(components, "node", "left").select("node", component_id),
            "fingerprint_groups",
        )
    grouped = salted_join(rows, groups, "node", spread_by=["doc_id"])
    return grouped.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Deduplicate to exactly one row per `simhash_groups` group, returning the row with the minimum ID unchanged.

    Null IDs sort last. Ties on ID are broken by a hash of the text, then by the remaining columns.
    """
    other_cols = struct("*").dropFields(f"`{text_column}`")
    rows = pack_documents(
        docs,
        id_column,
        text_column,
        text=col(text_column),
        others=other_cols.cast("string"),
    )
    rows = rows.withColumn("doc_id", struct(*reversed(DOC_KEY_COLUMNS)))
    groups = simhash_groups(
        rows, shingle_words=shingle_words, max_distance=max_distance
    )
    canonical_ids = (
        groups.filter(col("doc_id") == col("component_id")).select("doc_id").distinct()
    )

    # Spark also applies this window limit before the shuffle, so heavily duplicated rows do not cause skew.
    ranked = rows.withColumn(
        "copy", row_number().over(Window.partitionBy("doc_id").orderBy("others"))
    )
    return (
        ranked.filter(col("copy") == 1)
        .join(canonical_ids, "doc_id", "left_semi")
        .select("row.*")
    )
