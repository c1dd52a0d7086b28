"""Parquet tables written in numbered batches, so that jobs can safely restart after failing at any point.

Each batch is written to its own directory and committed by a marker file. Rewriting a committed batch is a no-op,
and rewriting an uncommitted one overwrites its partial output. A job is therefore idempotent if it computes batch n
only from its input and from batches up to n. Each table supports one writer at a time.

Files are sorted by a position derived from the row keys, so reads can skip pages unrelated to the job's input.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit, xxhash64
from pyspark.sql.types import StructField, StructType

from leadledger.functions.numbers import or_zero
from leadledger.operators.dedup import last_per_key
from leadledger.operators.joins import union_by_name
from leadledger.operators.selection import POSITION, at_positions
from leadledger.sources.files import list_folder, write_marker
from leadledger.sources.schemas import LONG
from leadledger.sources.tables import store_table
from leadledger.sources.workspace import scratch_folder

# An upsert table compacts a generation once it has this many batches. This keeps write and read amplification
# logarithmic in the total number of batches.
COMPACT_EVERY = 16
# A Parquet page is the smallest unit of data skipping.
PAGE_ROWS = 1_000


class BatchLog:
    """An append-only table in `<folder>/<name>`. Selective reads require `position`, a long-typed column expression."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        position: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/{name}"
        self.schema = schema
        self._position = position

    def numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted(self._generations())

    def append(self, number: int, df: DataFrame) -> DataFrame:
        """Write batch `number` unless it is already committed, and return its stored rows."""
        if self._is_new(number):
            self._commit(number, df)
        return self.batch(number)

    def batch(self, number: int) -> DataFrame:
        """Read batch `number`, or return an empty DataFrame if it is not committed."""
        return self._read([number] if number in self._generations() else []).drop(
            "batch"
        )

    def read(
        self, through: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read all committed batches, or those up to and including `through`.

        `like` limits the read to the positions of its rows. It must be materialized and have the position's columns.
        """
        return self._read(list(self._needed(through)), like).drop("batch")

    def stored_rows(self, through: int | None = None) -> int:
        """Count the rows read by a full table scan, including superseded versions."""
        return self._read(list(self._needed(through))).count()

    def _generations(self) -> dict[int, int]:
        markers = (
            name.partition(".")
            for name in list_folder(self.spark, f"{self.path}/_complete")
        )
        return {
            int(number): int(generation)
            for number, _, generation in markers
            if number.isdigit()
        }

    def _needed(self, through: int | None) -> dict[int, int]:
        """Map active batches to their generations. A compacted batch supersedes earlier ones of lower generations."""
        active = {}
        for number, generation in sorted(self._generations().items(), reverse=True):
            if (through is None or number <= through) and generation >= next(
                reversed(active.values()), 0
            ):
                active[number] = generation
        return active

    def _is_new(self, number: int) -> bool:
        committed = self.numbers()
        if number not in committed and number < max(committed, default=0):
            raise ValueError(
                f"batch {number} is out of order for {self.path}, which has the batches {committed[-3:]}"
            )
        return number not in committed

    def _commit(self, number: int, df: DataFrame, generation: int = 0) -> None:
        output_df = df.select(*self.schema.names)
        if output_df.schema.simpleString() != self.schema.simpleString():
            # Cast only on a mismatch: `to` rebuilds every array element by element, even if its type already matches.
            output_df = output_df.to(self.schema)
        if self._position is not None:
            output_df = output_df.withColumn(
                POSITION, self._position
            ).sortWithinPartitions(POSITION)
        writer = output_df.write.mode("overwrite").option(
            "parquet.page.row.count.limit", PAGE_ROWS
        )
        writer.parquet(f"{self.path}/batch={number}")
        write_marker(self.spark, f"{self.path}/_complete/{number}.{generation}")

    def _read(
        self, batch_numbers: Sequence[int], like: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch", LONG)])
        if not batch_numbers:
            # Unlike an empty Python list, this is known by the optimiser to be empty, so joins on it are eliminated.
            return self.spark.range(0).select().limit(0).to(schema)
        paths = (f"{self.path}/batch={number}" for number in batch_numbers)
        df = (
            self.spark.read.schema(schema.add(POSITION, LONG))
            .option("basePath", self.path)
            .parquet(*paths)
        )
        if like is not None:
            df = at_positions(df, like.select(self._position.alias(POSITION)).dropna())
        return df.drop(POSITION)


class UpsertTable(BatchLog):
    """A merge-on-read table with one row per key. Batches hold only changed rows; reads return the latest version.

    The position must depend only on the key columns, and defaults to their hash.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        position: Column | None = None,
    ) -> None:
        super().__init__(
            spark,
            folder,
            name,
            schema,
            xxhash64(*keys) if position is None else position,
        )
        self.keys = list(keys)

    def read(
        self, through: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally as of batch `through`. `like` filters keys before deduplication."""
        batch_numbers = list(self._needed(through))
        versions_df = self._read(batch_numbers, like)
        latest_df = (
            last_per_key(versions_df, self.keys, ["batch"])
            if len(batch_numbers) > 1
            else versions_df
        )
        return latest_df.select(*self.schema.names)

    def upsert(self, number: int, updates_df: DataFrame) -> None:
        """Upsert `updates_df`, which must have at most one row per key, unless batch `number` is already committed."""
        if not self._is_new(number):
            return
        active, generation = self._needed(number), 0
        while list(active.values()).count(generation) >= COMPACT_EVERY:
            generation += 1
        if generation:
            existing_df = self._read(
                [batch for batch in active if active[batch] < generation]
            )
            versions_df = existing_df.unionByName(
                updates_df.select(*self.schema.names, lit(number).alias("batch"))
            )
            updates_df = last_per_key(versions_df, self.keys, ["batch"])
        self._commit(number, updates_df, generation)


class RunningTotals(UpsertTable):
    """An upsert table whose non-key columns are running sums."""

    def add(self, number: int, deltas_df: DataFrame) -> None:
        """Add signed deltas to the totals from before batch `number`. A key may have multiple delta rows."""
        sum_exprs = [
            or_zero(F.sum(name)).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        with scratch_folder(self.spark, "totals") as scratch_dir:
            deltas_df = store_table(
                deltas_df.groupBy(*self.keys).agg(*sum_exprs).to(self.schema),
                scratch_dir,
                "changes",
            )
            combined_df = union_by_name(
                [
                    self.read(number - 1, like=deltas_df),
                    deltas_df.withColumn("_changed", lit(True)),
                ]
            )
            totals_df = combined_df.groupBy(*self.keys).agg(
                *sum_exprs, bool_or("_changed").alias("_changed")
            )
            self.upsert(number, totals_df.filter("_changed"))


def require_no_partial_batch(
    number: int, first_written: Iterable[BatchLog], last_written: BatchLog
) -> None:
    """Raise if a batch other than `number` was committed to only some of a job's tables.

    Continuing would leave the tables permanently inconsistent.
    """
    started = {batch for log in first_written for batch in log.numbers()}
    unfinished = started - {number, *last_written.numbers()}
    if unfinished:
        raise ValueError(
            f"batch {min(unfinished)} was not finished; apply it again before batch {number}"
        )
