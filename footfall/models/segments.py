"""Cluster users by activity level and action mix."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.actions import is_action, is_click
from footfall.operators.records import require_columns
from footfall.sources.scratch import materialize

# Grid cell width in standard deviations. Users in the same cell are aggregated into one weighted training point.
_CELL_WIDTH = 0.02


def segment_users(
    events: DataFrame, num_segments: int = 4, num_restarts: int = 8
) -> DataFrame:
    """Return each user's event count, click and scroll shares, and k-means ``segment``, numbered by ascending activity.

    k-means converges to local optima, so the best of several restarts is used. Training runs on a fine grid
    over the feature space, whose size levels off long before the user count does.
    """
    require_columns(events, "user")
    distinct_events = (
        events.where(F.col("user").isNotNull())
        .select("event_id", "user", "action")
        .distinct()
    )
    user_stats = materialize(
        distinct_events.groupBy("user").agg(
            F.count("*").alias("events"),
            (F.count_if(is_click()) / F.count("*")).alias("click_share"),
            (F.count_if(is_action("scroll")) / F.count("*")).alias("scroll_share"),
        )
    )
    raw_features = [F.log("events"), F.col("click_share"), F.col("scroll_share")]
    moments = user_stats.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in raw_features]
    ).first()
    if moments[0][0] is None:
        return user_stats.withColumn("segment", F.lit(0))
    features = [
        (feature - mean) / (stddev or float("inf"))
        for feature, (mean, stddev) in zip(raw_features, moments)
    ]

    cells = user_stats.groupBy(
        *[F.floor(feature / _CELL_WIDTH) for feature in features]
    ).agg(
        array_to_vector(F.array(*map(F.avg, features))).alias("features"),
        F.count("*").alias("weight"),
    )
    model = _fit_best_model(
        materialize(cells.select("features", "weight")), num_segments, num_restarts
    )
    centroids = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda index: tuple(centroids[index])
    )
    segment = (
        F.array_position(F.lit(clusters_by_activity), F.col("prediction")).cast("int")
        - 1
    )
    predictions = model.transform(
        user_stats.withColumn("features", array_to_vector(F.array(*features)))
    )
    return predictions.select(*user_stats.columns, segment.alias("segment"))


def _fit_best_model(
    points: DataFrame, num_segments: int, num_restarts: int
) -> KMeansModel:
    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, weightCol="weight", maxIter=60, tol=1e-2
        ).fit(points)

    with ThreadPoolExecutor(num_restarts) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(points.sparkSession)(fit_kmeans), seed
            )
            for seed in range(num_restarts)
        ]
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
