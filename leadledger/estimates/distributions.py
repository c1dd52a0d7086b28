"""Approximate distributions: time-to-sale quantiles and heavy hitters in the touch log."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
PERCENTILES = (50, 90, 99)

TOUCH_DIMENSIONS = ("crm_id", "affid", "utm_campaign", "utm_term")
# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 512


def lag_quantiles(lags: DataFrame) -> DataFrame:
    """Compute the sale count and lag `PERCENTILES` per partner from the output of `lifecycle.sale_lags`."""
    quantiles = percentile_approx(
        "lag_seconds",
        [percentile / 100 for percentile in PERCENTILES],
        QUANTILE_ACCURACY,
    )
    return lags.groupBy("partner_id").agg(
        count("*").alias("sales"),
        *(
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(PERCENTILES)
        ),
    )


def frequent_values(
    df: DataFrame, dimensions: Sequence[str] = TOUCH_DIMENSIONS, min_share: float = 0.01
) -> DataFrame:
    """Find the values that make up at least `min_share` of each given string column's non-null rows, in one pass.

    A frequent-items sketch tracking m values has an error of at most 3.5 / m of the rows. With m = 100 / min_share that
    is under 5% of `min_share`, so a threshold at 95% of it misses no frequent value and includes none below 90%.
    """
    max_items_tracked = lit(math.ceil(100 / min_share))
    num_candidates = lit(math.ceil(2 / min_share))
    sketch = call_function("approx_top_k_accumulate", col("value"), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_k = inline(
        call_function("approx_top_k_estimate", col("sketch"), num_candidates)
    )
    return (
        df.unpivot([], list(dimensions), "dimension", "value")
        .filter(col("value").isNotNull())
        .groupBy(
            "dimension", (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
        )
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("dimension")
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select("dimension", top_k.alias("value", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * (0.95 * min_share))
    )
