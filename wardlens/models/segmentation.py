"""Clusters rows into segments with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.sources.scratch import materialize

SEED = 7
MAX_ITERATIONS = 40

# Convergence tolerance in standard deviations: fitting stops once no centroid moves farther.
TOLERANCE = 0.01


def assign_segments(
    df: DataFrame, feature_cols: Sequence[str], num_segments: int
) -> DataFrame:
    """Add ``segment``, a zero-based k-means cluster id computed from ``feature_cols``.

    The features are skewed and have different units, so each is transformed with ``log1p`` and
    standardised. Segments are numbered in ascending order of their centroid's first feature.
    """
    df = materialize(df)
    log_cols = [F.log1p(col_name) for col_name in feature_cols]
    stat_exprs = [
        F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
        for col in log_cols
    ]
    stats = df.agg(*stat_exprs).first()
    if not any(has_variance for _, _, has_variance in stats):
        return df.withColumn("segment", F.lit(0))

    scaled_cols = [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_cols, stats)
    ]
    features_df = df.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    model = KMeans(
        k=num_segments, seed=SEED, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(features_df)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    segment_col = F.get(F.lit(segment_ids), "prediction").alias("segment")
    return model.transform(features_df).select(*df.columns, segment_col)
