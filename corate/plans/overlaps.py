"""Implicit-feedback similarity queries for stories, parts, tags and venues.

Unless noted otherwise, queries use the ``config.IMPLICIT`` thresholds. Each pair includes the
number of common users (``size``), each item's user count and the ``jaccard_similarity``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from corate.config import IMPLICIT
from corate.operators import extraction, itemsets, sequences, variants
from corate.operators.extraction import MessageFormat
from corate.operators.similarity import compute_audience_similarities
from corate.plans import inputs
from corate.sources.ratings import get_interactions, get_purchases
from corate.sources.visits import to_visits
from corate.sources.warehouse import load_table
from corate.storage.scratch import materialize


def story_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute story similarities from reader overlap.

    Each reader is counted once per story. Returns one row per pair with at least 2 common readers,
    among stories with 2 to 1,000 readers.
    """
    return inputs.compute_story_pairs(spark, data_dir).withColumnsRenamed(
        inputs.STORY_PAIR_ALIASES
    )


def session_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute story similarities from co-occurrence within sessions.

    A gap of more than 30 minutes ends a session. Sessions replace readers, including in the counts,
    so pairs reflect a shared topic rather than all of a user's interests over several weeks.
    """
    sessions = sequences.sessionize_visits(inputs.story_visits(spark, data_dir))
    return compute_audience_similarities(sessions).withColumnsRenamed(
        inputs.STORY_PAIR_ALIASES
    )


def time_decayed_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decayed story similarities, weighting visits with a one-week half-life.

    Only each reader's latest visit to a story is used. ``decayed_overlap`` is the dot product of
    two stories' weight vectors, and ``decayed_cosine`` is their cosine over all readers.
    """
    weights = variants.compute_recency_weights(
        to_visits(load_table(spark, data_dir, "story_visits"))
    )
    pairs = variants.compute_full_vector_cosine(weights, IMPLICIT)
    return pairs.toDF(
        "story_id", "story_id2", "size", "decayed_overlap", "decayed_cosine"
    )


def story_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between stories, with confidence, lift and significance.

    Each pair with at least 5 common readers yields a rule in both directions. Front-page stories
    are included because ``lift`` and ``log_likelihood_ratio`` already account for popularity.
    """
    rules = variants.compute_association_rules(
        inputs.load_story_readers(spark, data_dir)
    )
    return rules.withColumnsRenamed(inputs.STORY_PAIR_ALIASES)


def frequent_story_sets(
    spark: SparkSession, data_dir: str, min_readers: int = 10, max_size: int = 4
) -> DataFrame:
    """Mine frequent itemsets of stories read by the same users.

    Unlike pairs, itemsets can recommend a whole collection of stories. Returns one row per itemset
    of 2 to ``max_size`` stories, with its sorted ``story_ids`` and support count (``readers``).
    """
    story_sets = itemsets.frequent_itemsets(
        inputs.load_story_readers(spark, data_dir), min_readers, max_size
    )
    return story_sets.toDF("story_ids", "set_size", "readers")


def purchase_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute part similarities from customer overlap, within or across orders.

    This shows how to use tables that have no ratings: a purchase counts as implicit feedback, and
    the quantity is ignored.
    """
    orders, line_items = (
        load_table(spark, data_dir, name) for name in ("orders", "lineitem")
    )
    pairs = compute_audience_similarities(get_purchases(orders, line_items))
    return pairs.withColumnsRenamed({"item": "part_id", "item2": "part_id2"})


def hashtag_similarities(
    spark: SparkSession,
    data_dir: str,
    pattern: str = extraction.HASHTAG_PATTERN,
    item_groups: Sequence[int] = (1,),
    fold_case: bool = True,
) -> DataFrame:
    """Compute hashtag similarities from user overlap. Set ``pattern`` to extract other items.

    Only the first match in each message is used, and its ``item_groups`` capture groups form the
    tag; see ``MessageFormat``. Returns one row per tag pair with at least 2 common users.
    """
    message_format = MessageFormat(
        "tag", pattern, item_groups=tuple(item_groups), fold_case=fold_case
    )
    user_tags = get_interactions(
        extraction.extract_ratings(inputs.messages(spark, data_dir), [message_format])
    )
    return compute_audience_similarities(user_tags).withColumnsRenamed(
        {"item": "tag", "item2": "tag2"}
    )


def city_location_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute venue similarities within each city.

    Branches of a chain in different cities are separate venues. All cities are processed in a
    single pass. Returns one row per ``city`` and venue pair with at least 2 common visitors.
    """
    messages = inputs.messages(spark, data_dir)
    groups = {"venue": 1, "city": 2}
    checkins = extraction.extract_groups(messages, extraction.CHECKIN_ANYWHERE, groups)
    # Include the city in the user key so that no pair spans two cities.
    city_checkins = checkins.filter(
        col("user_id").isNotNull() & ~col("venue").contains("\t")
    ).select(
        struct("city", "user_id").alias("user_id"),
        struct("city", "venue").alias("item"),
    )
    pairs = compute_audience_similarities(get_interactions(city_checkins))
    venue_pairs = pairs.select("item.*", col("item2.venue").alias("venue2"), "*")
    return venue_pairs.drop("item", "item2")


def cross_domain_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute song-film similarities from user overlap, for cross-domain recommendations.

    Only (``song``, ``film``) pairs are generated, and they are scored by Jaccard similarity.
    """
    formats = (extraction.SONG, extraction.REVIEW)
    ratings = extraction.extract_ratings(inputs.messages(spark, data_dir), formats)
    interactions = materialize(ratings.drop("rating").distinct())
    songs, films = (interactions.filter(col("kind") == fmt.kind) for fmt in formats)
    return variants.compute_cross_similarities(songs, films).selectExpr(
        "item AS song",
        "item2 AS film",
        "size",
        "num_raters AS song_raters",
        "num_raters2 AS film_raters",
        "jaccard_similarity",
    )
