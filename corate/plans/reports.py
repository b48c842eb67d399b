"""Data quality reports for the inputs and evaluation reports for the recommendations.

Shop similarities use the latest rating per user and item, subject to the thresholds in
``config.SHOP``. Neighbor lists contain each item's top 10 neighbors by positive regularized
correlation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from corate.config import SHOP
from corate.functions.scalars import to_microseconds
from corate.operators import (
    changes,
    cleaning,
    evaluation,
    history,
    profiling,
    recommend,
)
from corate.operators.ordering import score_desc, top_k_overall
from corate.operators.prediction import hold_out_last
from corate.operators.ranking import top_neighbors
from corate.operators.similarity import compute_entry_similarities
from corate.operators.skew import lookup_join
from corate.plans import inputs
from corate.sources.ratings import get_latest_ratings
from corate.sources.warehouse import load_table
from corate.storage.scratch import materialize

MEASURES = {
    "correlation": "correlation",
    "regularized": "regularized_correlation",
    "cosine": "cosine_similarity",
    "jaccard": "jaccard_similarity",
}

# Maps each event log table to its (event ID, event time) columns.
EVENT_LOGS = {
    "messages": ("message_id", "created_at"),
    "ratings": ("rating_id", "rated_at"),
    "rating_changes": ("change_id", "changed_at"),
    "story_visits": ("visit_id", "visited_at"),
}


def _drop_last_days(days: int, rating_log: DataFrame) -> DataFrame:
    """Return the rating log as of ``days`` days before its latest event."""
    rated_at = unix_micros("rated_at")
    return rating_log.filter(
        rated_at
        <= rating_log.select(F.max(rated_at)).scalar()
        - to_microseconds(timedelta(days))
    )


def text_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by text length.

    Lengths are in Unicode code points. All rows are counted, and null texts have a null length.
    """
    return profiling.count_text_lengths(inputs.messages(spark, data_dir))


def extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate rating messages and extraction misses per day and format.

    The extraction patterns fail silently when an app changes its wording, which this report
    exposes. ``candidates`` contain the format's keyword (case-insensitive) and are either
    ``matched`` or ``missed``.
    """
    return profiling.count_extraction_misses(load_table(spark, data_dir, "messages"))


def item_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shop item's raters, repeated and invalid ratings, and default popularity band.

    Helps diagnose why an item is missing from the similarities: its ``band`` is ``rare``, ``kept``
    or ``popular``. Rows without an item are reported under a null ID.
    """
    return profiling.profile_items(load_table(spark, data_dir, "ratings"))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of event arrival delays for each log.

    Use it to choose watermark delays for the streaming jobs. One row per ``log`` and
    ``delay_hours``, a bucket boundary that doubles with each bucket.
    """
    histograms = (
        profiling.compute_arrival_delays(
            load_table(spark, data_dir, table_name), *columns
        ).select(lit(table_name).alias("log"), "*")
        for table_name, columns in EVENT_LOGS.items()
    )
    return reduce(DataFrame.union, histograms)


def rating_bursts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` most anomalous spikes in a shop item's daily rater count.

    A coordinated campaign adds many similar raters at once and distorts correlations, so these
    (item, day) pairs should be reviewed first. A ``surprise`` below about 15 may be due to chance.
    """
    bursts = history.detect_rating_bursts(
        changes.log_events(load_table(spark, data_dir, "ratings"))
    )
    top_bursts = top_k_overall(bursts, [score_desc("surprise"), "item", "day"], k)
    return top_bursts.withColumnsRenamed(inputs.ITEM_PAIR_ALIASES)


def heavy_user_report(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` users who generate the most rating pairs in the book job.

    The job's cost is quadratic in a user's rating count, so a few accounts can dominate it.
    ``share`` is the user's fraction of all ``rating_pairs``.
    """
    heavy_users = profiling.get_heaviest_users(
        inputs.load_book_ratings(spark, data_dir), k=k
    )
    return heavy_users.select(
        "rank", "user_id", "rating_rows", "distinct_items", "rating_pairs", "share"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost and coverage of each threshold combination on the shop ratings.

    One row per combination of the three thresholds. ``rating_pairs`` measures compute cost, while
    ``pairs`` and ``covered_items`` measure coverage.
    """
    return profiling.sweep_thresholds(inputs.load_shop_ratings(spark, data_dir))


def copied_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts with identical ratings, which inflate overlap and correlation.

    One row per account whose full profile of 5 or more items duplicates another account's.
    ``group_id`` is the smallest user ID in the group.
    """
    return cleaning.find_duplicate_profiles(inputs.load_shop_ratings(spark, data_dir))


def copied_profile_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similarities that duplicate accounts create or distort.

    Each group of identical accounts is deduplicated to one, and pairs involving its items are
    recomputed. Each row compares a pair before (old) and after (new) deduplication.
    """
    ratings = inputs.load_shop_ratings(spark, data_dir)
    duplicate_users = cleaning.find_duplicate_profiles(ratings).filter(
        "user_id != group_id"
    )
    return changes.effect_of_removing(
        duplicate_users, ratings, SHOP
    ).withColumnsRenamed(inputs.ITEM_PAIR_ALIASES)


def prior_count_tuning(
    spark: SparkSession,
    data_dir: str,
    prior_counts: Sequence[float] = (0, 2, 5, 10, 25, 50, 100),
) -> DataFrame:
    """Evaluate prior counts (virtual co-ratings) for the regularized correlation on shop data.

    Uses two-fold cross-validation, splitting users by even and odd ID. One row per ``prior_count``;
    lower ``rmse`` is better.
    """
    has_even_id = col("user_id").bitwiseAND(1) == 0
    ratings = inputs.load_shop_ratings(spark, data_dir)
    return evaluation.prior_count_errors(ratings, has_even_id, SHOP, prior_counts)


def recommendation_backtest(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    k: int = 10,
    like_threshold: float = 4.0,
) -> DataFrame:
    """Backtest recommendations as of ``days`` days ago against the items users have liked since.

    Recommendations use only ratings up to the cutoff. One row per ``method`` (``neighbors`` or
    ``popularity``), with its precision, recall and NDCG over the users known at the cutoff.
    """
    rating_log = load_table(spark, data_dir, "ratings")
    training = get_latest_ratings(_drop_last_days(days, rating_log))
    likes = get_latest_ratings(rating_log).filter(col("rating") >= like_threshold)
    new_likes = likes.join(training, ["user_id", "item"], "left_anti")
    known_users = training.select("user_id").distinct()
    ground_truth = materialize(
        lookup_join(new_likes, known_users, "user_id", "left_semi")
    )
    recommendations_by_method = {
        "neighbors": recommend.recommend_from_item_neighbors(
            training, inputs.compute_shop_neighbors(training), k
        ),
        "popularity": recommend.recommend_most_popular(training, k),
    }
    reports = (
        evaluation.list_accuracy(recommendations, ground_truth, k).select(
            lit(method).alias("method"), "*"
        )
        for method, recommendations in recommendations_by_method.items()
    )
    return reduce(DataFrame.union, reports)


def measure_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap between the shop neighbor lists of the four similarity measures.

    Measures that agree are interchangeable. One row per pair of measures, comparing their top-10
    lists over the items that have a list under both.
    """
    neighbors = top_neighbors(
        inputs.compute_shop_similarities(spark, data_dir), MEASURES
    )
    return evaluation.measure_agreement(neighbors, MEASURES)


def measure_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each similarity measure on next-item prediction.

    Each active user's last rated item is held out and looked up in the top 10 neighbors of their
    previous item. One row per measure, with its ``hits`` and ``mean_reciprocal_rank``.
    """
    split = hold_out_last(inputs.load_shop_ratings(spark, data_dir, with_order=True))
    neighbors = top_neighbors(
        compute_entry_similarities(split.training, SHOP), MEASURES
    )
    return evaluation.next_item_accuracy(split, neighbors, MEASURES)


def neighbor_churn(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Report the churn in each shop item's neighbor list over the last ``days`` days of the log.

    Use as a sanity check before publishing a refresh: low ``kept`` counts across the catalog more
    likely indicate a change in the input data than in user preferences.
    """
    rating_log = load_table(spark, data_dir, "ratings")
    old_neighbors = inputs.compute_shop_neighbors(
        get_latest_ratings(_drop_last_days(days, rating_log))
    )
    new_neighbors = inputs.compute_shop_neighbors(get_latest_ratings(rating_log))
    return evaluation.list_churn(old_neighbors, new_neighbors).withColumnsRenamed(
        inputs.ITEM_PAIR_ALIASES
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the catalog has neighbors or is recommended, by item popularity.

    One row per ``popularity_class``, the number of digits in an item's rater count. ``slots`` shows
    how neighbor list positions are distributed across the classes.
    """
    ratings = inputs.load_shop_ratings(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return evaluation.catalog_coverage(
        inputs.compute_shop_neighbors(ratings), ratings, catalog
    )
