"""Top-k queries for the most similar pairs and the nearest neighbors of items and users."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from corate.config import BOOKS, PLACES, REVIEWS, SONGS
from corate.operators import extraction, ranking, recommend, similarity, variants
from corate.plans import inputs
from corate.storage.scratch import materialize

BOOK_MEASURES = {
    "correlation": "correlation",
    "cosine": "cosine_similarity",
    "jaccard": "jaccard_similarity",
}
POSTED_ITEM_SOURCES = {
    "song": (extraction.SONG, SONGS),
    "venue": (extraction.CHECKIN, PLACES),
    "film": (extraction.REVIEW, REVIEWS),
}


def top_pairs(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Rank book pairs by raw and regularized correlation to show the effect of shrinkage.

    Raw correlation favors pairs with two or three co-ratings, which easily reach 1. Returns the top
    ``k`` rows per ``measure``, with each pair's ``rank``, ``score`` and ``size``.
    """
    entries = materialize(
        similarity.aggregate_repeated_ratings(inputs.load_book_ratings(spark, data_dir))
    )
    ranked_pairs = variants.get_most_correlated_pairs(entries, BOOKS, k)
    return ranked_pairs.selectExpr(
        "measure", "rank", "item", "item2", "similarity AS score", "size"
    )


def similar_to_item(
    spark: SparkSession,
    data_dir: str,
    item: str | None = None,
    measure: str | Mapping[str, str] | None = None,
    k: int = 10,
    kind: str = "book",
) -> DataFrame:
    """Return the nearest neighbors of ``item``, by default the most rated in the popularity band.

    Only pairs involving that item are generated. Returns the top ``k`` neighbors per measure, by
    default correlation, cosine and Jaccard. Uses book ratings unless ``kind`` is ``song``,
    ``venue`` or ``film``, in which case ratings are extracted from the messages.
    """
    if kind == "book":
        ratings = inputs.load_book_ratings(spark, data_dir)
        config = BOOKS
    else:
        message_format, config = POSTED_ITEM_SOURCES[kind]
        ratings = extraction.message_ratings(
            inputs.messages(spark, data_dir), message_format
        )
    ratings = materialize(ratings)
    item_stats = materialize(
        similarity.filter_popularity_band(
            similarity.compute_item_stats(ratings), config
        )
    )
    if item is None:
        item = ranking.get_most_rated_item(item_stats)
    similarities = similarity.compute_similarities_for_item(
        ratings, item, config, item_stats
    )
    return ranking.similar_to(
        similarities, item, measure or BOOK_MEASURES, k
    ).selectExpr(
        "measure", "rank", "item", "item2 AS neighbor", "similarity AS score", "size"
    )


def top_neighbors(
    spark: SparkSession,
    data_dir: str,
    measure: str = "regularized_correlation",
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` neighbors of each shop item ("people who liked this also liked").

    One row per ``item_id`` and ``rank``, with the ``neighbor_id``, the score and the supporting
    counts. Items with few candidate pairs may have neighbors with a negative score.
    """
    neighbors = ranking.top_neighbors(
        inputs.compute_shop_similarities(spark, data_dir), measure, k
    )
    columns = (
        "item",
        "rank",
        "item2",
        "similarity",
        "size",
        "num_raters",
        "num_raters2",
    )
    return neighbors.select(*columns).withColumnsRenamed(inputs.ITEM_NEIGHBOR_ALIASES)


def diversified_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Re-rank each item's neighbors for diversity, so a single series does not dominate its list.

    Neighbors are selected greedily from the item's 20 nearest, penalizing similarity to those
    already selected. ``rank`` is the selection order, and ``similarity`` is the unpenalized
    regularized correlation with the item.
    """
    neighbors = recommend.diversify(
        inputs.compute_shop_similarities(spark, data_dir), k
    )
    return neighbors.withColumnsRenamed(inputs.ITEM_NEIGHBOR_ALIASES)


def user_similarities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` users with the most similar ratings for each shop user.

    Runs the item similarity job with users and items transposed. Items with over 1,000 raters are
    excluded, two users need at least 5 of the remaining items in common, and only positive scores
    are returned.
    """
    similarities = variants.compute_user_similarities(
        inputs.load_peer_ratings(spark, data_dir)
    )
    peers = ranking.top_neighbors(similarities, k=k, positive_only=True)
    neighbors = peers.select("item", "rank", "item2", "similarity", "size")
    return neighbors.withColumnsRenamed(inputs.USER_NEIGHBOR_ALIASES)


def songs_for_artist(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each artist, return the ``k`` songs by other artists with the highest listener overlap.

    An artist's listeners are the users who rated any of their songs, which yields results even when
    per-song data is too sparse. ``size`` is the number of shared listeners and is at least 5.
    """
    posts = inputs.load_song_posts(spark, data_dir)
    listens = posts.selectExpr("user_id", "artist AS `group`", "song AS item")
    top_songs = recommend.recommend_for_groups(
        materialize(listens.distinct()), SONGS, k
    )
    return top_songs.withColumnsRenamed({"group": "artist", "item": "song"})
