"""User segmentation: cluster users by the genre distribution of the items they rated."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    map_from_entries,
    sort_array,
    struct,
)
from pyspark.sql.types import StructField, StructType

from corate.operators.catalog import genre_set
from corate.operators.ordering import with_position
from corate.operators.skew import lookup_join
from corate.storage.scratch import materialize, scratch_path


class Segmentation(NamedTuple):
    """Result of clustering users.

    Attributes:
        users: ``user_id``, ``profile_items``, ``segment`` and the ``distance`` to its centroid.
        segments: ``segment``, its number of ``users``, and its centroid ``profile`` keyed by genre.
    """

    users: DataFrame
    segments: DataFrame


def _build_sparse_features(shares: DataFrame) -> DataFrame:
    """Encode each user's genre shares as a sparse ``features`` vector, one dimension per genre."""
    spark = shares.sparkSession
    genre_index = with_position(shares.select("genre").distinct(), ["genre"])
    entries = sort_array(collect_list(expr("struct(int(position) AS place, share)")))
    user_entries = (
        lookup_join(shares, genre_index, "genre")
        .groupBy("user_id")
        .agg(entries.alias("entries"))
    )
    # The struct matches the Parquet layout of a sparse vector, so it reads back as a VectorUDT.
    fields_sql = "entries.place AS indices, entries.share AS `values`"
    vector_sql = f"struct(0Y AS type, {genre_index.count()} AS size, {fields_sql})"
    path = scratch_path(spark, "points")
    user_entries.selectExpr("user_id", f"{vector_sql} AS features").write.parquet(path)
    schema = StructType(
        [user_entries.schema["user_id"], StructField("features", VectorUDT())]
    )
    return spark.read.schema(schema).parquet(path)


def _summarize_segments(shares: DataFrame, labels: DataFrame) -> Segmentation:
    """Compute each segment's centroid and each user's Euclidean distance to their centroid."""
    labeled = lookup_join(shares, labels, "user_id")
    sizes = labels.groupBy("segment").agg(count("*").alias("users"))
    totals = labeled.groupBy("segment", "genre").agg(F.sum("share").alias("total"))
    centroids = materialize(
        lookup_join(totals, sizes, "segment").selectExpr("*", "total / users AS mean")
    )
    centroid_stats = centroids.groupBy("segment").agg(
        expr("sum(mean * mean) AS whole"), expr("count(*) AS kinds")
    )
    joined = lookup_join(labeled, centroids, ["segment", "genre"])
    by_user = joined.groupBy("user_id", "profile_items", "segment")
    user_stats = by_user.agg(
        expr("sum(pow(share - mean, 2)) AS apart"),
        expr("sum(mean * mean) AS covered"),
        expr("count(*) AS own_kinds"),
    )
    # Each genre missing from a user's profile contributes its squared centroid value.
    distance = "sqrt(apart + IF(own_kinds < kinds, greatest(whole - covered, 0), 0)) AS distance"
    profile = map_from_entries(collect_list(struct("genre", "mean"))).alias("profile")
    return Segmentation(
        lookup_join(user_stats, centroid_stats, "segment").selectExpr(
            "user_id", "profile_items", "segment", distance
        ),
        centroids.groupBy("segment", "users").agg(profile),
    )


def cluster_users_by_genre(
    ratings: DataFrame,
    catalog: DataFrame,
    segments: int = 8,
    min_items: int = 5,
    seed: int = 0,
) -> Segmentation:
    """Run k-means on the users who rated at least ``min_items`` items that have a genre.

    Args:
        ratings: One row per user and item.
    """
    items = catalog.select("item", genre_set().alias("genres")).filter(
        "size(genres) > 0"
    )
    rated = lookup_join(ratings.select("user_id", "item"), items, "item")
    user_counts = rated.groupBy("user_id").agg(count("*").alias("profile_items"))
    weights = (
        rated.selectExpr(
            "user_id", "1 / size(genres) AS part", "explode(genres) AS genre"
        )
        .groupBy("user_id", "genre")
        .agg(F.sum("part").alias("weight"))
    )
    active = lookup_join(
        weights, user_counts.filter(col("profile_items") >= min_items), "user_id"
    )
    shares = materialize(active.withColumn("share", expr("weight / profile_items")))
    if shares.isEmpty():
        return _summarize_segments(shares, shares.selectExpr("user_id", "0 AS segment"))
    features = _build_sparse_features(shares)
    kmeans = KMeans(
        k=segments, predictionCol="segment", tol=1e-3, maxIter=40, seed=seed
    )
    labels = kmeans.fit(features).transform(features).select("user_id", "segment")
    return _summarize_segments(shares, materialize(labels))
