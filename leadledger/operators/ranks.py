"""Global ranking without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, spark_partition_id

from leadledger.operators.skew import salted_join
from leadledger.sources.workspace import materialize


def with_rank(
    df: DataFrame, score_col: str, into: str, spread_by: Sequence[str]
) -> DataFrame:
    """Rank rows with a non-null score in descending order, like SQL `RANK`. `df` is evaluated several times.

    Distinct scores are range-partitioned, ranked within each partition and offset by the row count of the preceding
    partitions. `spread_by` names the columns used for salting, which should vary among rows with the same score.
    """
    score_counts = df.groupBy(score_col).count().repartitionByRange(desc(score_col))
    score_counts = materialize(
        score_counts.withColumn("range", spark_partition_id()), "score_ranges"
    )
    # One row per shuffle partition regardless of table size, so the unpartitioned window below is safe.
    partition_sizes = score_counts.groupBy("range").agg(F.sum("count").alias("size"))
    offsets = partition_sizes.select(
        "range",
        (F.sum("size").over(Window.orderBy("range")) - col("size")).alias("offset"),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("range").orderBy(desc(score_col))
    ) - col("count")
    ranks = score_counts.join(broadcast(offsets), "range").select(
        score_col, (col("offset") + preceding_count + 1).alias(into)
    )
    return salted_join(df, ranks, score_col, spread_by=spread_by)
