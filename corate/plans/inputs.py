"""Shared input DataFrames derived from the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from corate.config import PEERS, SHOP
from corate.operators.extraction import SONG, extract_groups
from corate.operators.prediction import Split, hold_out_last
from corate.operators.ranking import top_neighbors
from corate.operators.similarity import (
    compute_audience_similarities,
    compute_entry_similarities,
    with_rater_counts,
)
from corate.sources.messages import as_messages
from corate.sources.ratings import accepted, get_interactions, get_latest_ratings
from corate.sources.tsv import parse_rating_lines
from corate.sources.visits import get_valid_visits
from corate.sources.warehouse import load_table
from corate.storage.scratch import materialize, scratch_path

# Output aliases for the generic ``item`` and ``item2`` columns.
ITEM_PAIR_ALIASES = {"item": "item_id", "item2": "item_id2"}
ITEM_NEIGHBOR_ALIASES = {"item": "item_id", "item2": "neighbor_id"}
STORY_PAIR_ALIASES = {"item": "story_id", "item2": "story_id2"}
STORY_NEIGHBOR_ALIASES = {"item": "story_id", "item2": "neighbor_id"}
USER_NEIGHBOR_ALIASES = {"item": "user_id", "item2": "neighbor_id"}


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch directory path."""
    return output or scratch_path(spark, "output")


def load_shop_ratings(
    spark: SparkSession, data_dir: str, with_order: bool = False
) -> DataFrame:
    """Load and materialize the latest shop rating for each user and item."""
    return get_latest_ratings(load_table(spark, data_dir, "ratings"), with_order)


def load_peer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the shop ratings of items within the ``PEERS`` rater count bounds."""
    return materialize(
        with_rater_counts(load_shop_ratings(spark, data_dir), PEERS).drop("num_raters")
    )


def load_shop_holdout(spark: SparkSession, data_dir: str) -> Split:
    """Split the shop ratings, holding out each active user's last rating as ``actual``."""
    training, held_out = hold_out_last(
        load_shop_ratings(spark, data_dir, with_order=True)
    )
    return Split(training, held_out.selectExpr("user_id", "item", "rating AS actual"))


def compute_shop_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four similarity scores for shop item pairs."""
    return compute_entry_similarities(load_shop_ratings(spark, data_dir), SHOP)


def compute_shop_neighbors(ratings: DataFrame) -> DataFrame:
    """Compute each shop item's top ten neighbors by positive regularized correlation."""
    return top_neighbors(compute_entry_similarities(ratings, SHOP), positive_only=True)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop catalog with ``item``, ``title`` and ``genres`` columns."""
    return load_table(spark, data_dir, "item_titles").withColumnRenamed(
        "item_id", "item"
    )


def story_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the story visits that have non-null user and story IDs."""
    return get_valid_visits(load_table(spark, data_dir, "story_visits"))


def load_story_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the distinct reader-story interactions."""
    return get_interactions(story_visits(spark, data_dir))


def compute_story_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of story pairs with common readers."""
    return compute_audience_similarities(load_story_readers(spark, data_dir))


def load_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid ratings from the book exports, including duplicates."""
    return accepted(
        parse_rating_lines(load_table(spark, data_dir, "book_rating_lines"))
    )


def load_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid ratings from the movie exports, including duplicates."""
    return accepted(
        parse_rating_lines(load_table(spark, data_dir, "movie_rating_lines"))
    )


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the author and text of all messages, including duplicates."""
    return as_messages(load_table(spark, data_dir, "messages"))


def load_song_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract song ratings from messages as ``user_id``, ``song``, ``artist`` and ``stars``."""
    matches = extract_groups(
        messages(spark, data_dir), SONG, {"title": 1, "artist": 2, "stars": 3}
    )
    posts = matches.withColumn(
        "song", concat_ws(SONG.separator, "title", "artist")
    ).drop("title")
    return posts.filter(col("user_id").isNotNull() & ~col("song").contains("\t"))
