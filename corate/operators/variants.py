"""Alternative similarity measures, each addressing a limitation of the four standard scores.

All take a materialized table with one row per user and item.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from corate.config import IMPLICIT, PEERS, SHOP, SimilarityConfig
from corate.functions import measures
from corate.functions.scalars import to_microseconds
from corate.operators.ordering import SCORE_PRECISION, top_k
from corate.operators.pairing import Between, product_of, rows_of_pairs
from corate.operators.ranking import symmetrize_pairs, top_pairs
from corate.operators.similarity import (
    compute_entry_similarities,
    compute_item_pair_sums,
    prepare_scoring_items,
    filter_and_encode_items,
    compute_pair_statistics,
    compute_item_stats,
    rater_counts,
    with_jaccard,
)
from corate.operators.skew import lookup_join
from corate.storage.scratch import materialize, materialize_with_metrics

# A centered vector with a smaller sum of squares contains only floating-point noise.
MIN_CENTERED_NORM_SQ = 1e-12


def compute_full_vector_cosine(
    ratings: DataFrame, config: SimilarityConfig = SHOP
) -> DataFrame:
    """Compute cosine with missing ratings as 0, so raters of only one item lower the score."""
    counts = rater_counts(
        ratings, F.sum(col("rating") * col("rating")).alias("norm_sq")
    )
    terms = {"dot_product": product_of("rating")}
    values = {"rating": col("rating")}
    pairs = compute_item_pair_sums(
        ratings, config, terms, values, items=filter_and_encode_items(counts, config)
    )
    cosine = measures.cosine(col("dot_product"), col("norm_sq"), col("norm_sq2"))
    return pairs.select(
        "item", "item2", "size", "dot_product", cosine.alias("cosine_similarity")
    )


def adjusted_cosine(ratings: DataFrame, config: SimilarityConfig = SHOP) -> DataFrame:
    """Compute cosine over common raters after subtracting each user's mean rating."""
    user_means_df = ratings.groupBy("user_id").agg(avg("rating").alias("mean"))
    centered_df = lookup_join(ratings, user_means_df, "user_id").select(
        "user_id", "item", (col("rating") - col("mean")).alias("rating")
    )
    xy, xx, yy = map(col, ("dot_product", "rating_norm_sq", "rating2_norm_sq"))
    score = when(least(xx, yy) >= MIN_CENTERED_NORM_SQ, measures.cosine(xy, xx, yy))
    statistics = compute_pair_statistics(materialize(centered_df), config)
    return statistics.select("item", "item2", "size", score.alias("adjusted_cosine"))


def _centered_rank(rating_col: str) -> Column:
    """Return twice the difference between a value's average rank and its pair's mean rank."""
    window = Window.partitionBy("item", "item2").orderBy(rating_col)
    tie_count = F.sum("users").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (2 * F.sum("users").over(window) - tie_count - col("size")).cast("double")


def rank_correlation(ratings: DataFrame, config: SimilarityConfig = SHOP) -> DataFrame:
    """Compute Spearman correlation, which treats ratings as ordinal and is robust to outliers.

    Raters who gave the same two values are aggregated before ranking, so a pair's window holds
    one row per combination of values, regardless of its number of raters.
    """
    ratings = ratings.select("user_id", "item", "rating")
    pairs = materialize(
        compute_item_pair_sums(ratings, config).select("item", "item2", "size")
    )
    ranked_df = (
        rows_of_pairs(pairs, ratings)
        .groupBy("item", "item2", "size", "rating", "rating2")
        .agg(count("*").alias("users"))
        .withColumns({"x": _centered_rank("rating"), "y": _centered_rank("rating2")})
    )
    xy, xx, yy = (
        F.sum(expr(f"users * {product}")) for product in ("x * y", "x * x", "y * y")
    )
    score = measures.cosine(xy, xx, yy).alias("rank_correlation")
    return ranked_df.groupBy("item", "item2", "size").agg(score)


def get_most_correlated_pairs(
    entries: DataFrame, config: SimilarityConfig, k: int = 100
) -> DataFrame:
    """The ``top_pairs`` by ``correlation`` and by ``regularized_correlation``.

    However often one user rates two items, their ratings alone have no correlation. The pairs
    with two or more users are therefore ranked first, which spares a heavy user nearly all of
    theirs. Only if those do not fill the lists with better scores are the others formed too.
    """
    score_cols = {name: name for name in ("correlation", "regularized_correlation")}
    items = prepare_scoring_items(entries, config)
    multi_user_config = replace(
        config, min_common_users=max(config.min_common_users, 2)
    )
    exceeds_single_user_score = (
        col("similarity") > max(config.prior_correlation, 0) + SCORE_PRECISION
    )
    top_pairs_df, metrics = materialize_with_metrics(
        top_pairs(
            compute_entry_similarities(entries, multi_user_config, items=items),
            score_cols,
            k,
        ),
        certain=count_if(exceeds_single_user_score),
    )
    if metrics["certain"] == k * len(score_cols):
        return top_pairs_df
    return top_pairs(
        compute_entry_similarities(entries, config, items=items), score_cols, k
    )


def compute_association_rules(audiences: DataFrame, min_size: int = 5) -> DataFrame:
    """Compute association rules ``item`` -> ``item2``, with scores that correct for popularity."""
    total_users = lit(audiences.select("user_id").distinct().count()).cast("bigint")
    pairs = compute_item_pair_sums(
        audiences, SimilarityConfig(min_intersection=min_size).without_band()
    )
    size, num_users, num_users2 = map(col, ("size", "num_raters", "num_raters2"))
    return symmetrize_pairs(pairs).select(
        "item",
        "item2",
        size,
        (size / num_users).alias("confidence"),
        (
            size.cast("double") * total_users / (num_users.cast("double") * num_users2)
        ).alias("lift"),
        measures.log_likelihood_ratio(size, num_users, num_users2, total_users).alias(
            "log_likelihood_ratio"
        ),
    )


def compute_recency_weights(
    visits: DataFrame, half_life: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute ratings that decay exponentially with the age of a user's last visit to an item.

    Args:
        visits: ``user_id``, ``item`` and the timestamp ``at``. Age is measured from the latest
            timestamp in the log, including rows with null ids.
    """
    max_timestamp = F.max(unix_micros("at"))
    age = visits.select(max_timestamp).scalar() - col("last_visit")
    last_visits_df = (
        visits.dropna()
        .groupBy("user_id", "item")
        .agg(max_timestamp.alias("last_visit"))
    )
    weight = F.pow(0.5, age / to_microseconds(half_life))
    return materialize(last_visits_df.select("user_id", "item", weight.alias("rating")))


def compute_user_similarities(
    ratings: DataFrame, config: SimilarityConfig = PEERS, correlation_only: bool = False
) -> DataFrame:
    """Compute the four scores between users, who appear as ``item`` and ``item2``.

    Users are not filtered by activity level. An item with n raters produces n(n - 1)/2 pairs
    here, so filter out the most popular items first, as ``with_rater_counts`` does.
    See ``compute_entry_similarities`` for ``correlation_only``.
    """
    transposed_df = ratings.selectExpr("item AS user_id", "user_id AS item", "rating")
    return compute_entry_similarities(
        transposed_df,
        config.without_band(),
        correlation_only=correlation_only,
        try_lists=True,
    )


def compute_sampled_similarities(
    ratings: DataFrame,
    config: SimilarityConfig = SHOP,
    items_per_user: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Compute the four scores from a uniform sample of each heavy user's items.

    Rater counts come from the full data. Sampling is hash-based, so it depends on neither row
    order nor partitioning.
    """
    items = filter_and_encode_items(compute_item_stats(ratings), config)
    sample_order = [xxhash64(lit(seed), "user_id", "item"), "item"]
    sample_df = top_k(
        lookup_join(ratings, items.table, "item"),
        "user_id",
        sample_order,
        items_per_user,
    )
    entries = materialize(sample_df.select("user_id", "item", "rating"))
    return compute_entry_similarities(entries, config, items=items)


def compute_cross_similarities(
    first: DataFrame,
    second: DataFrame,
    config: SimilarityConfig = IMPLICIT,
    band_on_first: bool = True,
) -> DataFrame:
    """Compute Jaccard between each ``item`` of one catalog and each ``item2`` of another.

    Args:
        first: Materialized, deduplicated ``user_id`` and ``item`` rows.
        second: The same for the other catalog, with items of the same type.
        band_on_first: Whether the popularity band also applies to the first catalog.
    """

    def tag_with_catalog(audiences: DataFrame, is_second: bool) -> DataFrame:
        item = struct(lit(is_second).alias("is_second"), col("item").alias("key"))
        return audiences.select("user_id", item.alias("item"))

    combined_df = tag_with_catalog(first, False).union(tag_with_catalog(second, True))
    is_second = col("item.is_second")
    is_eligible = config.in_band(col("num_raters")) | ~(is_second | lit(band_on_first))
    items = filter_and_encode_items(
        rater_counts(combined_df).filter(is_eligible), config.without_band()
    )
    pairs = compute_item_pair_sums(
        combined_df, config, items=items, between=Between(is_second, ~is_second)
    )
    return with_jaccard(
        pairs.withColumns({"item": col("item.key"), "item2": col("item2.key")})
    )
