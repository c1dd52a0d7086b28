"""Store a corpus in Parquet as a single stream of token IDs with random access.

The `tokens` table has one row per document, with its metadata and an array of token IDs. Each file is a shard holding a
sorted range of document IDs. Row groups and pages are kept small, and Parquet page indexes store per-page min/max
statistics, so filters on ID or offset skip non-matching pages. Metadata-only queries read no token data.

The `shards` table has one row per file, with the global offset of its first token. Offsets within a file are relative
to the start of that file, so all files can be written in parallel in a single tokenization pass.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from leadledger.llm.arrays import list_array, list_buffers, slice_by_budget
from leadledger.llm.columns import clean_text
from leadledger.llm.segments import BATCH_BYTES
from leadledger.llm.tokenizer_files import TokenizerFile
from leadledger.operators.arrow_tasks import Batches, arrow_udf, map_arrow
from leadledger.operators.joins import broadcast_if_small
from leadledger.sources.tables import read_table, table_path

_ENCODED_SCHEMA = "shard int, shard_offset long, n_tokens long, token_ids array<int>"


@dataclass(frozen=True)
class ShardLayout:
    """Parquet layout of a shard. Dictionary encoding suits natural text; delta encoding suits IDs close in value."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            # With dictionary encoding disabled, Parquet v2 stores integers as DELTA_BINARY_PACKED.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary too much to estimate page sizes, so check the size after every row.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 1,
        }


def _encode_shard(batches: Batches, tokenizer: TokenizerFile, eos_id: int) -> Batches:
    shard_id = TaskContext.get().partitionId()
    shard_offset = 0
    for batch in batches:
        for chunk in slice_by_budget(
            pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
        ):
            docs = batch[chunk]
            ids, offsets = list_buffers(tokenizer.encode(docs["text"]))
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            encoded = {
                "shard": np.full(len(docs), shard_id, np.int32),
                "shard_offset": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": list_array(ids, offsets),
            }
            yield pa.record_batch(
                {name: docs[name] for name in docs.schema.names if name != "text"}
                | encoded
            )
            shard_offset += len(ids)


def write_token_shards(
    docs: DataFrame,
    stream_dir: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    metadata: Sequence[str] = (),
    layout: ShardLayout = ShardLayout(),
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and write the token IDs in ascending document ID order.

    Null or empty text produces only the EOS token. All rows are written, including duplicates. Null IDs sort last, and
    ties on ID are broken by a hash of the text. Empty input produces an empty stream. Raises an error if `stream_dir`
    already contains a stream. The `shards` table is written last, so its presence marks the stream as complete.

    Args:
        metadata: Columns to store with the token IDs. They are nested in a `metadata` struct to avoid name collisions.
        shards: Number of output files. By default, Spark sizes them like any other shuffle partitions.

    Returns:
        The `shards` table, with columns `shard`, `first_id`, `last_id`, `documents`, `n_tokens` and `start`.
    """
    spark = docs.sparkSession
    passthrough = [
        col(id_column).alias("doc_id"),
        *([struct(*metadata).alias("metadata")] if metadata else []),
    ]
    rows = docs.select(*passthrough, col(text_column).alias("text"))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    partitioned = (
        rows.repartitionByRange(shards, *sort_keys)
        if shards
        else rows.repartitionByRange(*sort_keys)
    )

    tokenizer = spark.sparkContext.broadcast(TokenizerFile(tokenizer_file))
    encoded = map_arrow(
        partitioned.sortWithinPartitions(*sort_keys).withColumn(
            "text", clean_text("text")
        ),
        lambda batches: _encode_shard(batches, tokenizer.value, eos_id),
        f"{rows.drop('text').schema.toNullable().toDDL()}, {_ENCODED_SCHEMA}",
    )
    encoded.write.options(**layout.writer_options()).parquet(
        table_path(stream_dir, "tokens")
    )

    shard_stats = (
        read_table(spark, stream_dir, "tokens")
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            count("*").alias("documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    # With one row per file, this unpartitioned window is bounded by the shuffle partition count, not the data size.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("start", start).write.parquet(
        table_path(stream_dir, "shards")
    )
    return read_table(spark, stream_dir, "shards")


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    joined = tokens.join(broadcast_if_small(shards.select("shard", "start")), "shard")
    return joined.withColumn("start", col("start") + col("shard_offset")).drop(
        "shard", "shard_offset"
    )


def read_token_shards(spark: SparkSession, stream_dir: str) -> DataFrame:
    """Read each document's `doc_id`, optional `metadata`, `n_tokens`, `token_ids` and global token offset `start`.

    Filters and projections on the result are pushed down to the Parquet scan.
    """
    return _with_global_offsets(
        read_table(spark, stream_dir, "tokens"), read_table(spark, stream_dir, "shards")
    )


def read_token_range(
    spark: SparkSession, stream_dir: str, start: int, end: int
) -> DataFrame:
    """Read the token range [`start`, `end`), with the same schema as `read_token_shards`.

    The first and last documents are trimmed to the range. They are located using the metadata columns, so only the
    pages spanning those documents and the ones in between are read. A range outside the stream returns no rows.
    """
    tokens = read_table(spark, stream_dir, "tokens")
    shards = read_table(spark, stream_dir, "shards")
    low = greatest("start", lit(start))
    high = least(col("start") + col("n_tokens"), lit(end))
    shard_position = struct("shard", "start")
    first, last = (
        shards.filter(low < high)
        .agg(F.min(shard_position), F.max(shard_position))
        .first()
    )
    if first is None:
        return _with_global_offsets(tokens.limit(0), shards)

    shard = col("shard")
    offset = col("shard_offset")
    start_candidates = tokens.filter(
        (shard == first.shard) & (offset <= max(start - first.start, 0))
    )
    [first_doc_offset] = start_candidates.agg(F.max(offset)).first()
    start_filter = (shard > first.shard) | (
        (shard == first.shard) & (offset >= first_doc_offset)
    )
    end_filter = (shard < last.shard) | (
        (shard == last.shard) & (offset < end - last.start)
    )
    ids = F.slice(
        "token_ids", (low - col("start") + 1).cast("int"), (high - low).cast("int")
    )
    docs_in_range = _with_global_offsets(
        tokens.filter(start_filter & end_filter), shards
    )
    return docs_in_range.withColumns(
        {"start": low, "n_tokens": high - low, "token_ids": ids}
    )


def _compute_checksums(lists: pa.Array) -> pa.Array:
    ids, offsets = list_buffers(lists)
    ids = ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.int64(),
    )


def ids_checksum(spark: SparkSession, ids_column: str) -> Column:
    """Compute the CRC-32 of each ID list as little-endian int32 values, to verify a stream copy against its source."""
    return arrow_udf(spark, _compute_checksums, "long")(ids_column)
