"""Exact top-k vector search with one KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches one shard's
tree for one block. Shards are searched in waves of increasing size. Each query's kth best score so far is its bound in
the next wave, which prunes the trees from the root and filters out most candidates before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
)
from pyspark.sql.types import IntegralType

from leadledger.llm.arrays import lists_to_matrix
from leadledger.llm.columns import is_finite_vector
from leadledger.llm.kd_tree import KDTree, Metric
from leadledger.operators.arrow_tasks import ship_package
from leadledger.sources.tables import store_table
from leadledger.sources.workspace import materialize, scratch_folder

# Each wave multiplies the total shards searched by this factor, giving about k * WAVE_GROWTH new candidates per query.
WAVE_GROWTH = 16
QUERY_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class _ShardSearch:
    k: int
    metric: Metric
    exclude_own_id: bool
    leaf_rows: int

    def run(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query": pa.int64(), "id": pa.int64(), "cost": block["limit"].type}
        )
        if not len(shard) or not len(block):
            return schema.empty_table()
        tree = KDTree(
            lists_to_matrix(shard["vector"]), shard["id"].to_numpy(), self.leaf_rows
        )
        batches = []
        for queries in block.to_batches(QUERY_BATCH_SIZE):
            limits = (
                queries["limit"]
                .cast(pa.float64(), safe=False)
                .fill_null(np.inf)
                .to_numpy()
            )
            excluded_ids = queries["id"].to_numpy() if self.exclude_own_id else None
            rows, ids, costs = tree.search(
                lists_to_matrix(queries["vector"]),
                limits,
                self.k,
                self.metric,
                excluded_ids,
            )
            candidates = pa.record_batch(
                [queries["query"].take(rows), ids, costs], schema=schema
            )
            batches.append(candidates.filter(costs <= limits[rows]))
        return pa.Table.from_batches(batches)


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, dtype: str, metric: Metric
) -> DataFrame:
    """Select `id`, `vector`, `width` and a unique `row` id for valid rows whose scores cannot overflow `dtype`."""
    vector = col(vector_column)
    squared_norm = aggregate(
        vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    max_squared_norm = (2.0**63 if dtype == "long" else 2.0**1023) / (
        1 if metric == "inner_product" else 4
    )
    is_valid = (
        col(id_column).isNotNull()
        & is_finite_vector(vector)
        & (squared_norm < max_squared_norm)
    )
    return df.filter(is_valid).select(
        col(id_column).cast("long").alias("id"),
        vector.cast(f"array<{dtype}>").alias("vector"),
        size(vector).alias("width"),
        monotonically_increasing_id().alias("row"),
    )


def _estimate_num_partitions(df: DataFrame, part_values: int) -> int:
    return math.ceil((df.agg(F.sum("width")).first()[0] or 1) / part_values)


def _plan_shard_waves(num_shards: int) -> Iterator[range]:
    start = 0
    while start < num_shards:
        wave = range(start, min(num_shards, max(1, start * WAVE_GROWTH)))
        yield wave
        start = wave.stop


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]), lit(values[-1])))


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(F.hash("row"), lit(num_buckets))


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    metric: Metric = "inner_product",
    exclude_own_id: bool = True,
    part_values: int = 4_000_000,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return up to k nearest vectors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Vectors are ranked by highest inner product or lowest squared distance, with ties broken by the smaller id. Ids must
    be integers. The score is an exact long if both inputs hold integer vectors, and a double otherwise.

    A row is dropped if its id is null, or if its vector is null, empty, has a null or non-finite component, or has a
    norm large enough to overflow the score. Queries are compared only with vectors of the same dimension. Neither
    vectors nor queries are deduplicated. The result is empty if either input is empty.

    Args:
        exclude_own_id: Whether to exclude vectors with the same id as the query.
        part_values: Approximate number of vector components per shard or block. Bounds the memory used by a task.
    """
    if k < 1 or metric not in ("inner_product", "squared_distance"):
        raise ValueError(f"cannot search for the top {k} by {metric}")
    spark = vectors.sparkSession
    ship_package(spark)
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (vectors, queries)
    ]
    dtype = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    search = _ShardSearch(k, metric, exclude_own_id, leaf_rows)
    candidate_schema = f"query long, id long, cost {dtype}"
    rank = row_number().over(Window.partitionBy("query").orderBy("cost", "id"))

    with scratch_folder(spark, "vector_search") as scratch:
        # Materialize the inputs to freeze their row ids, keeping partitioning deterministic across task retries.
        vectors_df = store_table(
            _prepare_vectors(vectors, id_column, vector_column, dtype, metric),
            scratch,
            "points",
        )
        queries_df = store_table(
            _prepare_vectors(queries, id_column, vector_column, dtype, metric),
            scratch,
            "queries",
        )
        queries_df = queries_df.withColumn("query", col("row"))
        num_shards = max(
            _estimate_num_partitions(vectors_df, part_values),
            min(spark.sparkContext.defaultParallelism, WAVE_GROWTH),
        )
        num_blocks = _estimate_num_partitions(queries_df, part_values)

        top_k = queries_df.limit(0).select(
            "query", "id", lit(0).cast(dtype).alias("cost"), lit(0).alias("rank")
        )
        for wave in _plan_shard_waves(num_shards):
            limits = top_k.filter(col("rank") == k).select(
                "query", col("cost").alias("limit")
            )
            wave_queries = queries_df.join(limits, "query", "left").withColumn(
                "block", _hash_bucket(num_blocks)
            )
            wave_vectors = vectors_df.withColumn(
                "shard", _hash_bucket(num_shards)
            ).filter(col("shard").between(wave[0], wave[-1]))
            candidates = (
                wave_vectors.withColumn("block", _explode_range(range(num_blocks)))
                .groupBy("shard", "block", "width")
                .cogroup(
                    wave_queries.withColumn("shard", _explode_range(wave)).groupBy(
                        "shard", "block", "width"
                    )
                )
                .applyInArrow(
                    lambda shard, block: search.run(shard, block), candidate_schema
                )
            )
            ranked = candidates.unionByName(top_k.drop("rank")).withColumn("rank", rank)
            top_k = store_table(
                ranked.filter(col("rank") <= k), scratch, f"best_{wave.stop}"
            )

        score = 0 - col("cost") if metric == "inner_product" else col("cost")
        results = top_k.join(
            queries_df.select("query", col("id").alias("query_id")), "query"
        )
        results = results.select(
            "query_id", "rank", col("id").alias("vec_id"), score.alias("score")
        )
        return materialize(results, "top_k")
