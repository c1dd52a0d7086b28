"""Partner segmentation with k-means clustering."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from leadledger.concurrency import run_in_parallel
from leadledger.functions.metrics import KEYS
from leadledger.functions.numbers import ratio
from leadledger.sources.workspace import materialize

FEATURES = ("unique_pct", "cr_pct", "epl_total", "cost_per_lead")
# Ratios based on fewer leads than this are mostly noise.
MIN_LEADS = 20
# k-means only finds a local optimum, so run it with this many seeds and keep the best result.
RESTARTS = 8
ROWS_PER_TASK = 50_000


def _fit_best_kmeans(
    points: DataFrame, num_rows: int, num_segments: int
) -> KMeansModel:
    # Initialisation samples rows by position, so fix the partitioning and sort order to make clusters reproducible.
    partitioned = (
        points.repartition(math.ceil(num_rows / ROWS_PER_TASK), *KEYS)
        .sortWithinPartitions(*KEYS)
        .persist()
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=100, predictionCol="segment"
        ).fit(partitioned)

    try:
        models = run_in_parallel(points.sparkSession, range(RESTARTS), fit)
    finally:
        partitioned.unpersist()
    return min(
        models.values(),
        key=lambda model: round(model.summary.trainingCost / num_rows, 9),
    )


def segment_partners(unrounded_mart: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return the `FEATURES` and a zero-based `segment` for every mart key with at least `MIN_LEADS` leads.

    Features are standardised to zero mean and unit variance. Constant features are excluded from clustering.
    """
    eligible = unrounded_mart.filter(col("all_leads") >= MIN_LEADS)
    profiles = eligible.withColumn(
        "cost_per_lead", ratio("cost_tot", "all_leads")
    ).select(*KEYS, *FEATURES)
    profiles = materialize(profiles, "profiles")
    feature_stats = (
        profiles.unpivot([], list(FEATURES), "name", "value")
        .groupBy("name")
        .agg(
            count("*").alias("rows"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("deviation"),
        )
        .filter(col("deviation") > 1e-12 * F.abs("mean"))
        .collect()
    )
    if not feature_stats:
        return profiles.withColumn("segment", lit(0))

    scaled_features = [
        (col(feature.name) - feature.mean) / feature.deviation
        for feature in sorted(feature_stats)
    ]
    points = profiles.withColumn("features", array_to_vector(array(*scaled_features)))
    return (
        _fit_best_kmeans(points, feature_stats[0].rows, num_segments)
        .transform(points)
        .drop("features")
    )
