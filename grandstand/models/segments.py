"""Cluster viewers into segments by their distribution of emoji types."""

from itertools import islice

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grandstand.operators.counts import listed_type_counts
from grandstand.operators.events import is_listed
from grandstand.operators.users import filter_known_users
from grandstand.schemas import LISTED_TYPES
from grandstand.session import cut_lineage
from grandstand.sinks.tables import SnapshotTable

NUM_SEGMENTS = 4
_STARTS_PER_TRY = 20


def _distance(point: list) -> Column:
    return F.sqrt(
        sum((F.col(name) - value) ** 2 for name, value in zip(LISTED_TYPES, point))
    )


def _fit_centroids(
    profiles: DataFrame, num_segments: int, num_runs: int
) -> list[list[float]]:
    """Return the lowest-cost centroids from ``num_runs`` k-means runs on the distinct profiles, weighted by count."""
    points = cut_lineage(profiles.groupBy(*LISTED_TYPES).count())
    sample_points = points.select(*LISTED_TYPES).take(num_segments + 1)
    if len(sample_points) <= num_segments:
        return sorted(map(list, sample_points))
    vectors = points.select(
        array_to_vector(F.array(*LISTED_TYPES)).alias("features"), "count"
    )
    estimator = KMeans(k=num_segments, weightCol="count", maxIter=100, tol=5e-4)
    models = (
        estimator.setSeed(seed).fit(vectors)
        for seed in range(num_runs * _STARTS_PER_TRY)
    )
    # A poor initialization can leave a cluster empty. Such runs do not count towards num_runs.
    valid_models = (
        model
        for model in models
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments
    )
    best_model = min(
        islice(valid_models, num_runs),
        key=lambda model: model.summary.trainingCost,
        default=None,
    )
    if best_model is None:
        raise RuntimeError(
            f"The profiles are too much alike for {num_segments} segments; ask for fewer"
        )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def segment_users(
    reactions: DataFrame,
    summary_table: SnapshotTable,
    num_segments: int = NUM_SEGMENTS,
    min_reactions: int = 10,
    num_runs: int = 3,
) -> DataFrame:
    """Segment users with at least ``min_reactions`` listed reactions using k-means on their emoji type shares.

    Overwrites ``summary_table`` with each segment's size and mean profile. ``distance`` is the user's
    Euclidean distance from their segment's mean.
    """
    user_counts = filter_known_users(reactions.filter(is_listed())).groupBy("user_id")
    user_counts = user_counts.agg(
        F.count("*").alias("reactions"), *listed_type_counts()
    )
    shares = {name: F.col(name) / F.col("reactions") for name in LISTED_TYPES}
    profiles = cut_lineage(
        user_counts.filter(F.col("reactions") >= min_reactions).withColumns(shares)
    )

    distances = F.array(
        *map(_distance, _fit_centroids(profiles, num_segments, num_runs))
    ).cast("array<double>")
    assignments = profiles.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
    summary = assignments.groupBy("segment").agg(
        F.count("*").alias("users"), *[F.avg(name).alias(name) for name in LISTED_TYPES]
    )
    segment_means = summary_table.replace(summary).select(
        "segment", F.struct(*LISTED_TYPES).alias("mean")
    )
    distance = _distance([F.col("mean")[name] for name in LISTED_TYPES])
    return assignments.join(segment_means, "segment").select(
        "user_id", "reactions", "segment", distance.alias("distance")
    )
