"""Recommendation and rating prediction queries.

Shop similarities use the latest rating per user and item, subject to the thresholds in
``config.SHOP``. Neighbor lists contain each item's top 10 neighbors by positive regularized
correlation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corate.config import SHOP
from corate.operators import catalog, matrix, prediction, recommend, sequences, variants
from corate.operators.extraction import CHECKIN, extract_ratings
from corate.operators.ranking import top_neighbors
from corate.operators.similarity import (
    compute_audience_similarities,
    compute_entry_similarities,
)
from corate.plans import inputs
from corate.sources.warehouse import load_table
from corate.storage.tables import publish


def user_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Publish the top ``k`` unseen shop items per user, using item-based collaborative filtering.

    Each rated item contributes rating times similarity to its 10 nearest neighbors. ``score`` is
    the sum of the contributions, and ``because_item_id`` is the largest contributor.
    """
    ratings = inputs.load_shop_ratings(spark, data_dir)
    recommendations = recommend.recommend_from_item_neighbors(
        ratings, inputs.compute_shop_neighbors(ratings), k
    ).selectExpr(
        "user_id", "rank", "item AS item_id", "score", "because_item AS because_item_id"
    )
    return publish(recommendations, inputs.resolve_output_dir(spark, output))


def because_you_rated(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Recommend unseen shop items similar to each user's most recently rated item.

    Intended for display right after a rating. All positively correlated neighbors of that item are
    candidates, so a user who has seen the nearest ones still gets a full list.
    """
    ratings = inputs.load_shop_ratings(spark, data_dir, with_order=True)
    return recommend.recommend_from_last_item(
        ratings, compute_entry_similarities(ratings, SHOP), k
    ).selectExpr(
        "user_id", "rank", "last_item AS last_item_id", "item AS item_id", "similarity"
    )


def user_based_recommendations(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Recommend unseen shop items to each user, using user-based collaborative filtering.

    Each of the 10 most similar users contributes rating times similarity to the items they rated.
    ``score`` is the sum of the contributions and ``peers`` is the number of contributing users.
    """
    ratings = inputs.load_peer_ratings(spark, data_dir)
    similarities = variants.compute_user_similarities(ratings, correlation_only=True)
    peers = top_neighbors(similarities, positive_only=True)
    recommendations = recommend.recommend_from_peers(ratings, peers, k)
    return recommendations.selectExpr(
        "user_id", "rank", "item AS item_id", "score", "peers"
    )


def story_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Recommend unread stories to each reader, using only visits as implicit feedback.

    Each visited story contributes its Jaccard similarity to its 10 nearest neighbors. ``score`` is
    the sum of the contributions and ``sources`` is the number of contributing stories.
    """
    readers = inputs.load_story_readers(spark, data_dir)
    neighbors = top_neighbors(
        compute_audience_similarities(readers), "jaccard_similarity"
    )
    recommendations = recommend.recommend_from_item_neighbors(readers, neighbors, k)
    return recommendations.selectExpr(
        "user_id", "rank", "item AS story_id", "score", "sources"
    )


def next_place_transitions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the most common next check-ins within 24 hours for each New York venue.

    Unlike similarities, transitions are directed. Destinations are ranked by distinct users
    (``movers``), so one user's repeated trips cannot dominate the ranking.
    """
    extracted_ratings = extract_ratings(
        load_table(spark, data_dir, "messages"), [CHECKIN]
    )
    checkins = extracted_ratings.selectExpr(
        "user_id", "item", "created_at AS at", "message_id AS event_id"
    )
    transitions = sequences.rank_next_places(checkins.distinct(), k=k)
    return transitions.withColumnsRenamed({"item": "venue", "item2": "next_venue"})


def genre_top_rated(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-rated items per genre, as a fallback for cold-start users.

    ``score`` is a Bayesian average with a prior of 10 ratings at the global mean, so an item cannot
    rank first on a single five-star rating.
    """
    ratings = inputs.load_shop_ratings(spark, data_dir)
    titles = inputs.catalog(spark, data_dir)
    top_items = catalog.top_rated_by_genre(ratings, titles, k)
    return top_items.selectExpr(
        "genre", "rank", "item AS item_id", "num_raters", "score"
    )


def cold_start_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return genre-based neighbors for items with too few raters for collaborative filtering.

    Candidates are items that meet the minimum rater count. They are ranked by the Jaccard
    similarity of their genres, with ties broken by rater count.
    """
    ratings = inputs.load_shop_ratings(spark, data_dir)
    titles = inputs.catalog(spark, data_dir)
    neighbors = catalog.cold_start_neighbors(ratings, titles, SHOP.min_raters, k)
    return neighbors.toDF(
        "item_id", "rank", "neighbor_id", "genre_jaccard", "neighbor_raters"
    )


def genre_affinity_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-genre affinity as the product of the user-item and item-genre matrices.

    An item's rating is split evenly among its genres. One row per user and genre, with the sum as
    ``affinity`` and the number of items as ``terms``.
    """
    ratings = inputs.load_shop_ratings(spark, data_dir).select(
        "user_id", "item", "rating"
    )
    product = matrix.multiply(
        ratings, catalog.genre_shares(inputs.catalog(spark, data_dir))
    )
    return product.toDF("user_id", "genre", "terms", "affinity")


def neighbor_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active user's last rating from their earlier ratings of similar items.

    The last rating is held out and returned as ``actual``, so prediction error can be measured.
    ``neighbors`` is the number of items used for each prediction.
    """
    training, targets = inputs.load_shop_holdout(spark, data_dir)
    similarities = compute_entry_similarities(training, SHOP)
    predictions = prediction.predict_from_neighbors(targets, training, similarities)
    return predictions.withColumnsRenamed(inputs.ITEM_PAIR_ALIASES)


def slope_one_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active user's last rating from the mean rating differences between items.

    Weighted Slope One applies no threshold, so it serves as a baseline where co-ratings are sparse.
    ``support`` is the number of co-ratings used to predict the held-out ``actual`` rating.
    """
    training, targets = inputs.load_shop_holdout(spark, data_dir)
    return prediction.predict_slope_one(targets, training).withColumnsRenamed(
        inputs.ITEM_PAIR_ALIASES
    )
