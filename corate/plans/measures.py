"""Similarity queries that use alternative measures or normalized items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corate.config import SimilarityConfig
from corate.operators import variants
from corate.operators.cleaning import normalize_item_titles
from corate.operators.similarity import compute_entry_similarities
from corate.plans import inputs
from corate.sources.ratings import as_ratings, aggregate_ratings

MERGED_MOVIES_CONFIG = SimilarityConfig(
    min_raters=2, max_raters=1000, min_intersection=2
)
ARTISTS_CONFIG = SimilarityConfig(min_raters=2, max_raters=None, min_intersection=5)


def full_vector_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity over the full rating vectors of shop items.

    The standard cosine uses only common raters and is close to 1 for almost any pair. This variant
    treats missing ratings as 0, so users who rated only one of the two items lower the score.
    """
    pairs = variants.compute_full_vector_cosine(
        inputs.load_shop_ratings(spark, data_dir)
    )
    return pairs.withColumnsRenamed(inputs.ITEM_PAIR_ALIASES)


def adjusted_cosine_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shop item similarities after mean-centering each user's ratings.

    Without centering, a few users who rate everything five stars make all their items look similar.
    ``adjusted_cosine`` is null when either centered vector has effectively zero norm.
    """
    pairs = variants.adjusted_cosine(inputs.load_shop_ratings(spark, data_dir))
    return pairs.withColumnsRenamed(inputs.ITEM_PAIR_ALIASES)


def rank_correlation_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation between shop items.

    Ratings are treated as ordinal, so an outlier such as 10 or -1 has no more influence than a
    5 or a 1. Ranks are computed among each pair's common raters.
    """
    pairs = variants.rank_correlation(inputs.load_shop_ratings(spark, data_dir))
    return pairs.withColumnsRenamed(inputs.ITEM_PAIR_ALIASES)


def merged_title_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie similarities on normalized titles, keeping each user's highest rating.

    Differences in case, whitespace and Unicode form would otherwise split a movie's raters across
    several items. Returns the nine similarity columns, with normalized titles.
    """
    normalized = normalize_item_titles(inputs.load_movie_ratings(spark, data_dir))
    return compute_entry_similarities(
        aggregate_ratings(normalized, "max"), MERGED_MOVIES_CONFIG
    )


def artist_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute artist similarities, for when song-level ratings are too sparse.

    A user's rating of an artist is the mean of all the ratings they posted for that artist's songs.
    Returns the four similarity scores for each artist pair with at least 5 common listeners.
    """
    ratings = as_ratings(
        inputs.load_song_posts(spark, data_dir), item="artist", rating="stars"
    )
    pairs = compute_entry_similarities(
        aggregate_ratings(ratings, "avg"), ARTISTS_CONFIG
    )
    return pairs.withColumnsRenamed({"item": "artist", "item2": "artist2"})
