"""Recommendations that use catalog metadata: ``item``, ``title`` and a list of ``genres``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    size,
    sort_array,
)

from corate.functions import measures
from corate.operators.ordering import score_desc, collect_in_rank_order, top_k
from corate.operators.pairing import as_second
from corate.operators.ranking import symmetrize_pairs, unpivot_measures
from corate.operators.similarity import rater_counts
from corate.operators.skew import lookup_join, tiled_join
from corate.storage.scratch import materialize


def genre_set() -> Column:
    """Return an item's distinct, non-null genres, sorted by name."""
    return sort_array(array_distinct(array_compact("genres")))


def genre_shares(catalog: DataFrame) -> DataFrame:
    """Return one row per ``item`` and ``genre``, splitting ``share`` evenly among its genres."""
    item_genres = catalog.select("item", genre_set().alias("genres"))
    exploded = item_genres.select("item", "genres", explode("genres").alias("genre"))
    return exploded.select("item", "genre", (1 / size("genres")).alias("share"))


def top_rated_by_genre(
    ratings: DataFrame, catalog: DataFrame, k: int = 10, prior_count: float = 10.0
) -> DataFrame:
    """Return the top ``k`` items per genre by mean rating, shrunk toward the global mean."""
    global_mean = ratings.select(avg("rating")).scalar()
    score = measures.shrink_toward_prior(
        avg("rating"), count("*"), prior_count, global_mean
    )
    items = rater_counts(ratings, score.alias("score"))
    candidates = genre_shares(catalog).drop("share").join(items, "item")
    return top_k(candidates, "genre", [score_desc("score"), "item"], k)


def cold_start_neighbors(
    ratings: DataFrame, catalog: DataFrame, min_raters: int = 3, k: int = 5
) -> DataFrame:
    """For each item below ``min_raters``, find the ``k`` warm items with the most similar genres.

    Items with the same genre set share the same neighbors, and only the ``k`` most rated items of
    a set can be neighbors. The join therefore compares genre sets instead of all item pairs.
    """
    items = materialize(
        catalog.select("item", genre_set().alias("genres"))
        .filter(size("genres") > 0)
        .join(rater_counts(ratings), "item", "left")
        .fillna({"num_raters": 0})
    )
    is_warm = col("num_raters") >= min_raters
    cold_items = items.filter(~is_warm).select("item", "genres")
    candidates = top_k(
        items.filter(is_warm), "genres", [desc("num_raters"), "item"], k
    ).drop("rank")
    matches = tiled_join(
        cold_items.select("genres").distinct().withColumn("genre", explode("genres")),
        as_second(candidates).withColumn("genre", explode("genres2")),
        "genre",
    )
    shared_genres = array_intersect("genres", "genres2")
    jaccard = measures.jaccard(size(shared_genres), size("genres"), size("genres2"))
    deduplicated = matches.filter(col("genre") == array_min(shared_genres)).withColumn(
        "similarity", jaccard
    )
    neighbors = top_k(
        deduplicated, "genres", [desc("similarity"), desc("num_raters2"), "item2"], k
    )
    return lookup_join(cold_items, neighbors, "genres").select(
        "item", "rank", "item2", "similarity", "num_raters2"
    )


def titled_neighbor_lists(
    similarities: DataFrame,
    catalog: DataFrame,
    measure: str = "regularized_correlation",
    k: int = 10,
) -> DataFrame:
    """Return the ids and titles of each catalog item's top neighbors, skipping untitled ones."""
    titles = catalog.select("item", "title")
    directed = symmetrize_pairs(
        unpivot_measures(similarities, measure, positive_only=True)
    )
    with_titles = lookup_join(directed, as_second(titles.dropna()), "item2")
    neighbor_lists = (
        top_k(with_titles, "item", [score_desc("similarity"), "item2"], k)
        .groupBy("item")
        .agg(
            collect_in_rank_order("item2").alias("ids"),
            collect_in_rank_order("title2").alias("titles"),
        )
    )
    return titles.join(neighbor_lists, "item", "left").select(
        "item",
        "title",
        coalesce("ids", array()).alias("neighbor_ids"),
        coalesce("titles", array()).alias("neighbor_titles"),
    )
