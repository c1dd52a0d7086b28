"""Data skipping for reading a small set of keys from a large stored table.

The table has a `position` column, a numeric sort key derived from its keys, and every file is sorted by it. The
requested positions are covered by a few range predicates, so Parquet statistics can prune row groups and pages.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    unix_date,
    xxhash64,
)

from leadledger.functions.predicates import any_of
from leadledger.functions.times import to_day
from leadledger.operators.skew import lookup_join

Ranges = list[tuple[int, int]]

POSITION = "position"
# Fewer ranges scan more data but give the same result: the ranges always cover all requested positions.
MAX_RANGES = 64
# The range predicates are evaluated for every scanned row, so fine ranges are only worthwhile if they are
# `_MIN_PRUNING_FACTOR` times narrower than the coarse ones.
MAX_COARSE_RANGES = 8
_MIN_PRUNING_FACTOR = 4
_CELL_BITS = 14
_KEY_BITS_PER_DAY = 40
_BITMAP_WORDS = 1 << 18


def day_key_position(time_col: str, *keys: str) -> Column:
    """Build a position that clusters rows by day, then by key hash within each day."""
    key_bits = shiftrightunsigned(xxhash64(*keys), 64 - _KEY_BITS_PER_DAY)
    return (
        shiftleft(unix_date(to_day(time_col)).cast("long"), _KEY_BITS_PER_DAY)
        + key_bits
    )


def _merge_ranges(ranges: Ranges, max_ranges: int) -> Ranges:
    """Merge ascending ranges across their smallest gaps until at most `max_ranges` remain."""
    gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = [0, *sorted(gap_indices[: max_ranges - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise(split_points)
        if start < end
    ]


def _total_width(ranges: Ranges) -> int:
    return sum(upper - lower + 1 for lower, upper in ranges)


def covering_ranges(wanted: DataFrame) -> Ranges:
    """Return at most `MAX_RANGES` inclusive ranges that cover all positions and exclude the largest gaps."""
    bounds = F.min(POSITION), F.max(POSITION)
    min_position, max_position = wanted.agg(*bounds).first()
    if min_position is None:
        return []
    bucket = shiftright(
        POSITION, max(0, (max_position - min_position).bit_length() - _CELL_BITS)
    )
    return _merge_ranges(
        sorted(row[1:] for row in wanted.groupBy(bucket).agg(*bounds).collect()),
        MAX_RANGES,
    )


def at_positions(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the stored rows whose position occurs in `wanted`. Evaluates `wanted` several times."""
    fine_ranges = covering_ranges(wanted)
    coarse_ranges = _merge_ranges(fine_ranges, MAX_COARSE_RANGES)
    ranges = (
        fine_ranges
        if _total_width(fine_ranges) * _MIN_PRUNING_FACTOR < _total_width(coarse_ranges)
        else coarse_ranges
    )
    pruned_df = stored.filter(
        any_of([col(POSITION).between(*bounds) for bounds in ranges])
    )
    return lookup_join(
        pruned_df, wanted.distinct(), POSITION, "left_semi", spread_by=stored.columns
    )


def prefilter_by_bitmap(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key occurs in `wanted`, plus possible false positives, without shuffling `df`.

    The requested keys are hashed into a fixed-size broadcast bitmap. The false positive rate grows as it fills up.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0),
        "left_semi",
    )
