"""K-means segmentation of authors by their shares of positive and negative posts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.labels import is_negative, is_positive
from moodwire.workspace import truncate_lineage

_FEATURE_COLUMNS = ("positive_share", "negative_share")
# Clustering has converged when every centroid is within this distance of its members' mean.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 300
_MAX_ATTEMPTS = 20

Point = tuple[float, float]


def segment_users(posts: DataFrame, segments: int = 4) -> DataFrame:
    """Return each author's positive and negative post shares, k-means segment and centroid.

    No segment is empty, so fewer are returned if there are too few distinct pairs of shares.
    Segments are numbered from the most negative to the most positive.
    """
    authors = truncate_lineage(
        posts.groupBy("user").agg(
            (F.count_if(is_positive()) / F.count("*")).alias("positive_share"),
            (F.count_if(is_negative()) / F.count("*")).alias("negative_share"),
        )
    )
    # Most authors share a few simple fractions, so cluster distinct points weighted by count.
    points = truncate_lineage(
        authors.groupBy(*_FEATURE_COLUMNS)
        .count()
        .sortWithinPartitions(*_FEATURE_COLUMNS)
    )
    return _assign_segments(authors, _fit_centroids(points, segments))


def _fit_centroids(points: DataFrame, segments: int) -> list[Point]:
    sample = [
        tuple(row)
        for row in points.select(*_FEATURE_COLUMNS).limit(segments + 1).collect()
    ]
    if len(sample) <= segments:
        return sample or [(0.0, 0.0)]
    vectors = points.withColumn("features", array_to_vector(F.array(*_FEATURE_COLUMNS)))
    kmeans = KMeans(
        k=segments,
        weightCol="count",
        tol=_CONVERGENCE_TOLERANCE / 2,
        maxIter=_MAX_ITERATIONS,
    )
    for seed in range(_MAX_ATTEMPTS):
        cluster_centers = kmeans.setSeed(seed).fit(vectors).clusterCenters()
        centroids = [tuple(centroid.tolist()) for centroid in cluster_centers]
        if _count_converged_segments(_assign_segments(points, centroids)) == segments:
            return centroids
    raise ArithmeticError(f"found no settled division into {segments} segments")


def _assign_segments(df: DataFrame, centroids: list[Point]) -> DataFrame:
    def build_candidate(segment: int, positive: float, negative: float) -> Column:
        distance = F.hypot(
            F.col("positive_share") - positive, F.col("negative_share") - negative
        )
        return F.struct(
            distance.alias("distance"),
            F.lit(segment).alias("segment"),
            F.lit(positive).alias("centre_positive"),
            F.lit(negative).alias("centre_negative"),
        )

    numbered = enumerate(
        sorted(centroids, key=lambda point: (point[0] - point[1], point))
    )
    nearest = F.array_min(
        F.array(*(build_candidate(i, *centroid) for i, centroid in numbered))
    )
    return (
        df.withColumn("nearest", nearest)
        .select(*df.columns, "nearest.*")
        .drop("distance")
    )


def _count_converged_segments(points: DataFrame) -> int:
    def mean_offset(polarity: str) -> Column:
        deviation = F.col(f"{polarity}_share") - F.col(f"centre_{polarity}")
        return F.sum(deviation * F.col("count")) / F.sum("count")

    is_converged = (
        F.hypot(mean_offset("positive"), mean_offset("negative"))
        <= _CONVERGENCE_TOLERANCE
    )
    return (
        points.groupBy("segment")
        .agg(is_converged.alias("settled"))
        .filter("settled")
        .count()
    )
