"""Graph queries over the item similarity graph and the bipartite user-item graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corate.operators import graph
from corate.operators.cleaning import filter_k_core
from corate.operators.ranking import (
    symmetrize_pairs,
    get_most_rated_item,
    build_neighbor_edges,
)
from corate.operators.similarity import rater_counts
from corate.operators.taxonomy import build_taxonomy
from corate.plans import inputs
from corate.storage.scratch import materialize


def _load_story_edges(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.0
) -> DataFrame:
    similarity = col("jaccard_similarity")
    pairs = inputs.compute_story_pairs(spark, data_dir).filter(
        similarity >= min_similarity
    )
    return pairs.withColumn("length", 1 - similarity)


def similarity_components(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.2
) -> DataFrame:
    """Find the connected components of the story similarity graph.

    Returns one row per story that has an edge of at least ``min_similarity``. Each component is
    identified by its smallest story ID.
    """
    components = graph.connected_components(
        _load_story_edges(spark, data_dir, min_similarity)
    )
    return graph.with_group_size(components).toDF(
        "story_id", "component_id", "component_size"
    )


def min_plus_product(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.1
) -> DataFrame:
    """Compute two-hop distances between stories, including pairs with no common readers.

    Edge length is the Jaccard distance (1 minus the similarity). Squaring the distance matrix in
    min-plus algebra gives the shortest ``distance`` over exactly two edges.
    """
    pairs = graph.two_hop_distances(_load_story_edges(spark, data_dir, min_similarity))
    return pairs.withColumnsRenamed(inputs.STORY_PAIR_ALIASES)


def min_plus_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each story in the graph to its nearest hub, one of the top 1% by reader count.

    This groups niche stories under a popular one. Edge length is the Jaccard distance;
    ``distance`` and ``hub_id`` are null when no hub is reachable.
    """
    edges = materialize(_load_story_edges(spark, data_dir))
    stories = symmetrize_pairs(edges).select("item", "num_raters").distinct()
    hub_assignments = graph.nearest_hubs(edges, graph.most_popular(stories, one_in=100))
    return hub_assignments.toDF("story_id", "distance", "hub_id")


def walk_from_item(
    spark: SparkSession, data_dir: str, seed: int | None = None
) -> DataFrame:
    """Score each story's proximity to a seed story using a random walk with restart.

    ``seed`` defaults to the most read story. ``score`` is the probability of being at a story after
    ten steps on the reader-story graph, so even stories sharing no reader with the seed are ranked.
    """
    readers = inputs.load_story_readers(spark, data_dir)
    if seed is None:
        seed = get_most_rated_item(rater_counts(readers))
    return graph.random_walk_with_restart(readers, seed).withColumnsRenamed(
        inputs.STORY_PAIR_ALIASES
    )


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the shop's item recommendation graph.

    Returns one row per item that has neighbors. Scores sum to 1; a few dominant scores indicate
    that the recommendations concentrate traffic on the same items.
    """
    neighbors = inputs.compute_shop_neighbors(inputs.load_shop_ratings(spark, data_dir))
    return graph.pagerank(neighbors).withColumnsRenamed(inputs.ITEM_PAIR_ALIASES)


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of shop items that mostly recommend each other.

    Runs ten iterations of label propagation over the neighbor lists. Unlike with connected
    components, a single spurious edge does not merge two communities.
    """
    edges = build_neighbor_edges(
        inputs.compute_shop_neighbors(inputs.load_shop_ratings(spark, data_dir))
    )
    communities = graph.with_group_size(graph.propagate_labels(edges))
    return communities.toDF("item_id", "community_id", "community_size")


def item_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all shop items hierarchically, from close neighbors up to broad categories.

    Returns one row per node, with its parent, size, dominant genre and a representative title. See
    ``build_taxonomy`` for the columns.
    """
    ratings = inputs.load_shop_ratings(spark, data_dir)
    edges = build_neighbor_edges(inputs.compute_shop_neighbors(ratings))
    tree = build_taxonomy(edges, rater_counts(ratings), inputs.catalog(spark, data_dir))
    return tree.withColumnsRenamed(inputs.ITEM_PAIR_ALIASES)


def ratings_dense_core(
    spark: SparkSession, data_dir: str, min_items: int = 10, min_raters: int = 10
) -> DataFrame:
    """Return the k-core of the shop ratings, where there is enough data for reliable scores.

    Both minimum counts hold in the result itself, which a single filter pass would not guarantee.
    """
    ratings = inputs.load_shop_ratings(spark, data_dir).select(
        "user_id", "item", "rating"
    )
    return filter_k_core(ratings, min_items, min_raters).withColumnsRenamed(
        inputs.ITEM_PAIR_ALIASES
    )
