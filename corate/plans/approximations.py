"""Approximate queries using hashing, sampling and sketches, for when exact joins are too costly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corate.config import SHOP
from corate.functions.scalars import week_start
from corate.operators import approximate, sketches
from corate.operators.variants import compute_sampled_similarities
from corate.plans import inputs
from corate.storage.tables import publish


def approx_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find story pairs with high reader overlap, regardless of popularity.

    MinHash generates candidate pairs among stories with at least 5 readers. Pairs with a Jaccard
    similarity of at least 0.3 are returned; a few near that threshold may be missed.
    """
    pairs = approximate.jaccard_pairs(inputs.load_story_readers(spark, data_dir))
    estimates = pairs.selectExpr(
        "item", "item2", "jaccard_similarity AS jaccard_estimate"
    )
    return estimates.withColumnsRenamed(inputs.STORY_PAIR_ALIASES)


def approx_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop item pairs with high full-vector cosine similarity, including bestsellers.

    Candidate pairs are generated from a sample of the ratings. Pairs with a cosine similarity of
    at least 0.3 are returned; a few near that threshold may be missed.
    """
    pairs = approximate.cosine_pairs(inputs.load_shop_ratings(spark, data_dir))
    return pairs.toDF("item_id", "item_id2", "cosine_estimate")


def approx_similar_users(
    spark: SparkSession, data_dir: str, k: int = 5, quality: float = 0.98
) -> DataFrame:
    """Find each reader's approximate nearest neighbors, avoiding a self-join on popular stories.

    Readers of at least 5 stories get up to ``k`` neighbors. The reported Jaccard similarities are
    exact, but a slightly better neighbor may exist: the search stops once the neighbor lists of a
    sample of readers reach the fraction ``quality`` of their best possible scores.
    """
    pairs = approximate.nearest_users(
        inputs.load_story_readers(spark, data_dir), k, quality=quality
    )
    neighbors = pairs.select("item", "item2", "rank", "jaccard_similarity")
    return neighbors.withColumnsRenamed(inputs.USER_NEIGHBOR_ALIASES)


def approx_story_audiences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily reader sketches per story and estimate weekly distinct readers from them.

    Daily distinct counts are not additive because readers return, but sketches can be merged over
    any period. Weeks start on Monday.
    """
    daily_sketches = sketches.build_daily_audience_sketches(
        inputs.story_visits(spark, data_dir)
    )
    stored_sketches = publish(daily_sketches, inputs.resolve_output_dir(spark, output))
    weekly_counts = sketches.estimate_audience_sizes(
        stored_sketches, week_start(col("day"))
    )
    return weekly_counts.toDF("story_id", "week_start", "readers_estimate")


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, k: int = 50
) -> DataFrame:
    """Estimate the audience overlap between the most visited stories.

    The exact jobs exclude these stories as too popular. Returns one row per story pair, estimated
    from a sketch of each audience.
    """
    pairs = sketches.estimate_top_item_overlaps(inputs.story_visits(spark, data_dir), k)
    estimate_columns = ("union_estimate", "size_estimate", "jaccard_estimate")
    return pairs.toDF("story_id", "story_id2", *estimate_columns)


def approx_threshold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the rating counts per book and per user, to help choose thresholds.

    Returns one row per ``subject`` (``item`` or ``user``) and ``percent``. Runs in a single pass
    without generating pairs.
    """
    return sketches.estimate_count_quantiles(inputs.load_book_ratings(spark, data_dir))


def capped_user_similarities(
    spark: SparkSession, data_dir: str, items_per_user: int = 100
) -> DataFrame:
    """Compute shop item similarities, randomly downsampling the items of very active users.

    This bounds both the cost and the influence of any single account. Rater counts still cover
    all ratings, and pairs that involve no downsampled user are exact.
    """
    pairs = compute_sampled_similarities(
        inputs.load_shop_ratings(spark, data_dir), SHOP, items_per_user
    )
    columns = (
        "item",
        "item2",
        "size",
        "regularized_correlation",
        "num_raters",
        "num_raters2",
    )
    return pairs.select(*columns).withColumnsRenamed(inputs.ITEM_PAIR_ALIASES)
