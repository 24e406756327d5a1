"""Clustering of cities into peer groups by historical air quality and climate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from airshed.models.features import with_feature_vector
from airshed.plans.checkpoints import checkpoint
from airshed.plans.frames import with_columns, project, aggregate_by
from airshed.schemas import DAILY_MEASURE_FIELDS

_PROFILE_FEATURES = [f"average_{measure}" for measure in DAILY_MEASURE_FIELDS]

# k-means can converge to a poor local optimum. Restart it until no cluster is empty and at most this fraction of the
# variance is unexplained.
_MAX_UNEXPLAINED_VARIANCE = 0.45
_MAX_KMEANS_RUNS = 10


def standardise_profiles(baselines: DataFrame) -> DataFrame:
    """Convert each city's averages to z-scores across all cities. `baselines` is scanned twice."""
    moments = ", ".join(
        f"struct(avg({feature}) AS mean, stddev_pop({feature}) AS spread) AS {feature}"
        for feature in _PROFILE_FEATURES
    )
    z_scores = {
        c: f"coalesce(try_divide({c} - overall.{c}.mean, overall.{c}.spread), 0D)"
        for c in _PROFILE_FEATURES
    }
    global_stats = baselines.selectExpr(f"struct({moments})").scalar()
    return project(
        baselines.withColumn("overall", global_stats), "city_key", **z_scores
    )


def assign_peer_groups(baselines: DataFrame, num_groups: int = 5) -> DataFrame:
    """Assign each city a `peer_group` using k-means, and compute its distance from the group's centroid."""
    profiles = checkpoint(
        with_feature_vector(
            standardise_profiles(checkpoint(baselines)), _PROFILE_FEATURES
        )
    )
    squared_norm = " + ".join(f"pow({feature}, 2)" for feature in _PROFILE_FEATURES)
    distinct_count, total_sum_squares = profiles.selectExpr(
        f"count(DISTINCT {', '.join(_PROFILE_FEATURES)})", f"sum({squared_norm})"
    ).first()
    if min(num_groups, distinct_count) < 2:
        assignments = with_columns(profiles, peer_group="0")
    else:
        assignments = _fit_best_kmeans(
            profiles, min(num_groups, distinct_count), total_sum_squares
        ).transform(profiles)

    centroids = aggregate_by(
        assignments,
        ["peer_group"],
        **{f"centre_{feature}": f"avg({feature})" for feature in _PROFILE_FEATURES},
    )
    squared_distance = " + ".join(
        f"pow({feature} - centre_{feature}, 2)" for feature in _PROFILE_FEATURES
    )
    joined_df = assignments.join(broadcast(centroids), "peer_group")
    return project(
        joined_df, "city_key", "peer_group", centre_distance=f"sqrt({squared_distance})"
    )


def _fit_best_kmeans(
    profiles: DataFrame, num_groups: int, total_sum_squares: float
) -> KMeansModel:
    models_by_score = {}
    for seed in range(_MAX_KMEANS_RUNS):
        model = KMeans(
            k=num_groups, seed=seed, maxIter=100, predictionCol="peer_group"
        ).fit(profiles)
        empty_clusters = num_groups - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        models_by_score[empty_clusters, model.summary.trainingCost] = model
        if min(models_by_score) <= (0, _MAX_UNEXPLAINED_VARIANCE * total_sum_squares):
            break
    return models_by_score[min(models_by_score)]
