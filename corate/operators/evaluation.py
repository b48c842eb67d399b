"""Evaluation metrics for neighbor lists: accuracy, agreement, churn and coverage.

``neighbors`` is the output of ``top_neighbors``, so the number of rows per item is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    max_by,
    posexplode,
    size,
    sqrt,
    struct,
    when,
)

from corate.config import SimilarityConfig
from corate.functions.measures import shrink_toward_prior
from corate.operators.ordering import collect_in_rank_order
from corate.operators.prediction import Split
from corate.operators.similarity import compute_entry_similarities, rater_counts
from corate.operators.skew import lookup_join


def _collect_neighbors_by_measure(neighbors: DataFrame) -> DataFrame:
    """Return a ``lists`` map per item, from each measure to its neighbors in rank order."""
    ordered = neighbors.groupBy("item", "measure").agg(
        collect_in_rank_order("item2").alias("list")
    )
    lists = map_from_entries(collect_list(struct("measure", "list")))
    return ordered.groupBy("item").agg(lists.alias("lists"))


def _aggregate_report(df: DataFrame, metric_structs: Iterable[Column]) -> DataFrame:
    """Aggregate ``df`` into one output row per struct of aggregates, even if it is empty."""
    return df.agg(array(*metric_structs).alias("lines")).select(inline("lines"))


def measure_agreement(neighbors: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Count shared neighbors and matching top-1 neighbors for each pair of measures."""

    def build_metrics(measure: str, measure2: str) -> Column:
        left = col("lists")[measure]
        right = col("lists")[measure2]
        num_shared = array_size(array_intersect(left, right))
        return struct(
            lit(measure).alias("measure"),
            lit(measure2).alias("measure2"),
            count(num_shared).alias("compared_items"),
            coalesce(F.sum(num_shared), lit(0)).alias("shared_neighbors"),
            count_if(left[0] == right[0]).alias("same_first"),
        )

    metric_structs = (
        build_metrics(*pair) for pair in combinations(sorted(measures), 2)
    )
    return _aggregate_report(_collect_neighbors_by_measure(neighbors), metric_structs)


def next_item_accuracy(
    split: Split, neighbors: DataFrame, measures: Iterable[str]
) -> DataFrame:
    """Compute hits and mean reciprocal rank per measure for next-item prediction.

    Each user's held-out item is looked up in the neighbor list of their latest training item.
    """
    latest_items = split.training.groupBy("user_id").agg(
        max_by("item", struct("rated_at", "rating_id")).alias("item")
    )
    transitions = split.held_out.selectExpr("user_id", "item AS next_item").join(
        latest_items, "user_id"
    )

    def build_metrics(measure: str) -> Column:
        position = array_position(col("lists")[measure], col("next_item"))
        reciprocal_rank = when(position > 0, 1 / position).otherwise(0.0)
        return struct(
            lit(measure).alias("measure"),
            count("*").alias("test_users"),
            count_if(position > 0).alias("hits"),
            avg(reciprocal_rank).alias("mean_reciprocal_rank"),
        )

    return _aggregate_report(
        lookup_join(
            transitions, _collect_neighbors_by_measure(neighbors), "item", "left"
        ),
        map(build_metrics, measures),
    )


def list_accuracy(
    recommendations: DataFrame, ground_truth: DataFrame, k: int
) -> DataFrame:
    """Evaluate top-``k`` recommendations against each user's relevant items.

    Args:
        recommendations: ``user_id``, ``item`` and ``rank``.
        ground_truth: Distinct ``user_id`` and ``item`` rows. Their users are the ``test_users``.

    Returns:
        One row with the total ``hits`` of all test users and their mean ``precision``, ``recall``
        and ``ndcg``, which gives more weight to higher-ranked hits.
    """
    discounts = [1 / math.log2(rank + 1) for rank in range(1, k + 1)]
    user_metrics = (
        ground_truth.select("user_id", "item")
        .join(recommendations, ["user_id", "item"], "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("wanted"),
            count("rank").alias("hits"),
            coalesce(F.sum(1 / log2(col("rank") + 1)), lit(0.0)).alias("gain"),
        )
    )
    ideal_dcg = lit(list(accumulate(discounts)))[least("wanted", lit(k)) - 1]
    return user_metrics.agg(
        count("*").alias("test_users"),
        coalesce(F.sum("hits"), lit(0)).alias("hits"),
        avg(col("hits") / k).alias("precision"),
        avg(col("hits") / col("wanted")).alias("recall"),
        avg(col("gain") / ideal_dcg).alias("ndcg"),
    )


def prior_count_errors(
    ratings: DataFrame,
    in_first_fold: Column,
    config: SimilarityConfig,
    prior_counts: Sequence[float],
) -> DataFrame:
    """Evaluate each candidate ``prior_count`` with two-fold cross-validation over users.

    Each fold is scored separately with the configured thresholds. A pair's regularized correlation
    in one fold is used to predict its raw correlation in the other. The prior count with the
    lowest ``rmse`` over these ``pairs`` gives the best amount of shrinkage.

    Args:
        in_first_fold: A predicate on ``user_id`` that is independent of user preferences.
    """
    item_with_fold = struct(in_first_fold.alias("is_first"), "item").alias("item")
    scored = compute_entry_similarities(
        ratings.select("user_id", item_with_fold, "rating"), config
    )
    is_first = col("item.is_first")
    fold_aggs = (
        F.max(when(in_fold, col(name))).alias(name + suffix)
        for in_fold, suffix in ((is_first, ""), (~is_first, "2"))
        for name in ("size", "correlation")
    )
    pairs = scored.groupBy("item.item", col("item2.item").alias("item2")).agg(
        *fold_aggs
    )
    comparable = pairs.filter("correlation IS NOT NULL AND correlation2 IS NOT NULL")

    def build_metrics(prior_count: float) -> Column:
        def residual(train_suffix: str, test_suffix: str) -> Column:
            train_stats = col(f"correlation{train_suffix}"), col(f"size{train_suffix}")
            prediction = shrink_toward_prior(
                *train_stats, prior_count, config.prior_correlation
            )
            return prediction - col(f"correlation{test_suffix}")

        return struct(
            lit(float(prior_count)).alias("prior_count"),
            count("*").alias("pairs"),
            sqrt(avg(residual("", "2") ** 2 + residual("2", "") ** 2) / 2).alias(
                "rmse"
            ),
        )

    return _aggregate_report(comparable, map(build_metrics, prior_counts))


def list_churn(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare each item's old and new neighbors: list sizes, overlap (``kept``) and top-1 match."""
    builds = old.withColumn("measure", lit("old")).union(
        new.withColumn("measure", lit("new"))
    )
    before, after = (coalesce(col("lists")[build], array()) for build in ("old", "new"))
    return _collect_neighbors_by_measure(builds).select(
        "item",
        size(before).alias("old_neighbors"),
        size(after).alias("new_neighbors"),
        size(array_intersect(before, after)).alias("kept"),
        get(before, 0).eqNullSafe(get(after, 0)).alias("same_first"),
    )


def catalog_coverage(
    neighbors: DataFrame, ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count the catalog items that have neighbors and those that are recommended, by popularity.

    An item's ``popularity_class`` is the number of digits in its rater count, or 0 if unrated.
    """
    endpoints = neighbors.select(
        posexplode(array("item", "item2")).alias("end", "item")
    )
    degrees = endpoints.groupBy("item").agg(
        expr("count_if(end = 0) AS gets"), expr("count_if(end = 1) AS slots")
    )
    num_digits = coalesce(length(col("num_raters").cast("string")), lit(0))
    return (
        catalog.join(rater_counts(ratings), "item", "left")
        .join(degrees, "item", "left")
        .fillna(0, ["gets", "slots"])
        .groupBy(num_digits.alias("popularity_class"))
        .agg(
            count("*").alias("catalog_items"),
            expr("count_if(gets > 0) AS with_neighbors"),
            expr("count_if(slots > 0) AS recommended"),
            F.sum("slots").alias("slots"),
        )
    )
