"""Clustering of segments into terrain types by distance and grade."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    lit,
    log,
    stddev_pop,
    struct,
)

from lapledger.analytics.views import SEGMENT_KEY, grade, filter_known_segments
from lapledger.models.features import clamp
from lapledger.scratch import materialize


def cluster_by_terrain(
    details: DataFrame, num_clusters: int = 4, num_inits: int = 3
) -> DataFrame:
    """Assign a ``cluster_no`` to every segment that has a grade, numbered from flattest to steepest.

    Runs k-means on standardised log distance and grade. K-means can converge to a poor local
    optimum, so the lowest-cost model from ``num_inits`` initialisations is used.
    """
    segments = materialize(
        filter_known_segments(details)
        .groupBy(*SEGMENT_KEY)
        .agg(grade())
        .where(col("grade").isNotNull())
    )
    # Clamp the grade, since a near-zero distance gives a value that would overflow when squared.
    features = [log("segment_distance"), clamp(col("grade"), -1e100, 1e100)]
    feature_stats = segments.agg(
        *[struct(F.mean(feature), stddev_pop(feature)) for feature in features]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return segments.withColumn("cluster_no", lit(0))

    scaled_features = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    features_df = segments.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    models = [
        KMeans(k=num_clusters, seed=seed, maxIter=30, tol=0.01).fit(features_df)
        for seed in range(num_inits)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = best_model.clusterCenters()
    clusters_by_grade = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][1]
    )
    cluster_no = array_position(lit(clusters_by_grade), col("prediction")) - 1
    return best_model.transform(features_df).select(
        *SEGMENT_KEY, "grade", cluster_no.cast("int").alias("cluster_no")
    )
