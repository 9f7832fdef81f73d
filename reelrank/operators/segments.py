"""User segmentation by k-means clustering of user vectors."""

from __future__ import annotations

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.scratch import checkpoint_measured

Centroids = list[list[float]]


def segment_users(
    users: DataFrame, segment_count: int = 8, seed: int = 42
) -> DataFrame:
    """Cluster users and return ``user_id, segment, distance``.

    ``distance`` is the Euclidean distance to the segment's mean vector. Clustering runs on the
    distinct vectors, weighted by user count. No segment is empty as long as there are enough
    distinct vectors.
    """
    points, metrics = checkpoint_measured(
        users.groupBy("features").agg(F.count("*").alias("weight")),
        count=F.count("*"),
        rank=F.max(F.size("features")),
    )
    if metrics["count"] <= segment_count:
        centroids = sorted(row.features for row in points.collect()) or [[]]
    elif segment_count == 1:
        centroids = [[0.0] * metrics["rank"]]
    else:
        kmeans = KMeans(
            k=segment_count, seed=seed, weightCol="weight", maxIter=30, tol=1e-3
        )
        model = kmeans.fit(points.withColumn("features", array_to_vector("features")))
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    means = _segment_means(points, centroids)
    while len(means) < min(segment_count, metrics["count"]):
        centroids = [centroids[segment] for segment in sorted(means)]
        farthest = points.orderBy(
            F.desc(_nearest_centroid(centroids)["gap"]), "features"
        )
        centroids.append(farthest.first().features)
        means = _segment_means(points, centroids)

    segment_mean = F.get(
        _centroids_literal([means.get(i, []) for i in range(len(centroids))]), "segment"
    )
    return users.withColumn("segment", _nearest_centroid(centroids)["segment"]).select(
        "user_id", "segment", F.sqrt(_squared_distance(segment_mean)).alias("distance")
    )


def _centroids_literal(centroids: Centroids) -> Column:
    return F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")


def _squared_distance(centroid: Column) -> Column:
    diffs = F.zip_with("features", centroid, lambda x, y: x - y)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the nearest centroid's squared distance (``gap``) and index (``segment``)."""
    distances = F.transform(
        _centroids_literal(centroids),
        lambda centroid, i: F.struct(
            _squared_distance(centroid).alias("gap"), i.alias("segment")
        ),
    )
    return F.array_min(distances)


def _segment_means(points: DataFrame, centroids: Centroids) -> dict[int, list[float]]:
    """Compute the weighted mean vector of each non-empty segment."""
    weight = F.col("weight").cast("double")
    mean = [
        F.sum(weight * F.col("features")[i]) / F.sum(weight)
        for i in range(len(centroids[0]))
    ]
    return dict(
        points.groupBy(_nearest_centroid(centroids)["segment"])
        .agg(F.array(*mean))
        .collect()
    )
