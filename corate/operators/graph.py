"""Graph algorithms over the item similarity graph.

``links`` is an undirected edge list with one row per pair and ``item < item2``. Each step is a
join followed by an aggregation, so no task has to hold a node's full adjacency list.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
)

from corate.operators.matrix import MIN_PLUS, multiply
from corate.operators.ordering import with_position
from corate.operators.ranking import symmetrize_pairs
from corate.operators.skew import lookup_join, make_reusable_lookup
from corate.storage.scratch import iterate_until_converged, materialize, repeat

# Probability that a random walk follows another edge instead of restarting.
DAMPING = 0.85


def with_group_size(members: DataFrame) -> DataFrame:
    """Add the ``size`` of each label's group to rows of ``item`` and ``label``."""
    labels = materialize(members)
    return lookup_join(
        labels, labels.groupBy("label").agg(count("*").alias("size")), "label"
    )


def _large_small_star_step(links: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step (Kiveris et al., 2014).

    Large-star connects each node's larger neighbors to the minimum node in its neighborhood.
    Small-star then does the same for its smaller neighbors and the node itself.
    """
    min_neighbors = links.groupBy(col("item2").alias("item")).agg(
        F.min("item").alias("low")
    )
    large_star = lookup_join(links, min_neighbors, "item", "left").selectExpr(
        "coalesce(low, item) AS item", "item2"
    )
    new_min_neighbors = large_star.groupBy("item2").agg(F.min("item").alias("low"))
    joined = lookup_join(large_star, new_min_neighbors, "item2")
    return joined.selectExpr(
        "low AS item", "IF(item = low, item2, item) AS item2"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    nodes = symmetrize_pairs(links).groupBy("item")
    flagged = nodes.agg(
        expr("count(*) > 1 AND bool_or(item2 < item)").alias("is_tangled")
    )
    return flagged.filter("is_tangled").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Assign each linked ``item`` the smallest item in its connected component as its ``label``.

    The number of iterations grows with the logarithm of component size, not with the diameter.
    """
    stars = iterate_until_converged(
        links.select("item", "item2"), _large_small_star_step, _is_star_forest
    )
    label = F.min(least("item", "item2")).alias("label")
    return symmetrize_pairs(stars).groupBy("item").agg(label)


def propagate_labels(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Run label propagation: each ``item`` repeatedly takes its neighbors' most common ``label``.

    An item's own label is also counted, and ties resolve to the smallest label.
    """
    directed = symmetrize_pairs(links.select("item", "item2"))
    edges = directed.select(
        "item", explode(array("item", "item2")).alias("item2")
    ).distinct()
    edges = materialize(edges)
    join_edges = make_reusable_lookup(edges, "item")

    def update_labels(labels: DataFrame) -> DataFrame:
        counts = join_edges(labels).groupBy(col("item2").alias("item"), "label").count()
        return counts.groupBy("item").agg(
            expr("min_by(label, struct(-count, label)) AS label")
        )

    initial_labels = edges.filter("item = item2").selectExpr("item", "item AS label")
    return repeat(initial_labels, update_labels, iterations, store_every=5)


def pagerank(
    neighbors: DataFrame, iterations: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Compute the similarity-weighted PageRank ``score`` of each ``item``.

    Args:
        neighbors: Bounded-length neighbor lists with positive similarities, such as the output of
            ``top_neighbors``.
    """
    probability = col("similarity") / F.sum("similarity").over(
        Window.partitionBy("item")
    )
    edges = materialize(
        neighbors.select("item", "item2", "rank", probability.alias("share"))
    )
    nodes = edges.filter("rank = 1").select("item")
    initial_score = 1 / max(nodes.count(), 1)
    # Add zero-weight self-loops so that items with no incoming edges stay in the result.
    edges = edges.drop("rank").union(nodes.selectExpr("item", "item", "0D"))
    join_edges = make_reusable_lookup(edges, "item")
    score = (1 - damping) * initial_score + damping * F.sum(col("score") * col("share"))

    def update_scores(scores: DataFrame) -> DataFrame:
        contributions = join_edges(scores).groupBy(col("item2").alias("item"))
        return contributions.agg(score.alias("score"))

    return repeat(
        nodes.withColumn("score", lit(initial_score)), update_scores, iterations
    )


def random_walk_with_restart(
    interactions: DataFrame,
    seed: object,
    iterations: int = 10,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute each item's ``score`` under a random walk that restarts at the ``seed`` item.

    The walk runs directly on the bipartite graph of materialized ``user_id`` and ``item`` rows, so
    no item pairs are generated.
    """
    items = interactions.groupBy("item").agg(count("*").alias("users"))
    users = interactions.groupBy("user_id").agg(count("*").alias("items"))
    edges = materialize(
        lookup_join(lookup_join(interactions, items, "item"), users, "user_id")
    )
    by_item = make_reusable_lookup(edges.select("user_id", "item", "users"), "item")
    by_user = make_reusable_lookup(edges.select("user_id", "item", "items"), "user_id")
    is_seed = col("item") == lit(seed)
    score = damping * expr("sum(score / items)") + when(is_seed, 1 - damping).otherwise(
        0.0
    )

    def update_scores(scores: DataFrame) -> DataFrame:
        user_scores = (
            by_item(scores).groupBy("user_id").agg(expr("sum(score / users) AS score"))
        )
        return by_user(user_scores).groupBy("item").agg(score.alias("score"))

    initial_scores = items.filter(is_seed).select("item", lit(1.0).alias("score"))
    scores = repeat(initial_scores, update_scores, iterations, store_every=3)
    return items.select("item").join(scores, "item", "left").fillna({"score": 0.0})


def two_hop_distances(links: DataFrame) -> DataFrame:
    """Compute the shortest two-hop ``distance`` for each pair of items with a common neighbor.

    ``links`` must have a ``length`` column. In the result, ``go_betweens`` is the number of common
    neighbors and ``linked`` indicates whether the pair also has a direct edge.
    """
    edges = materialize(links.select("item", "item2", "length"))
    matrix = symmetrize_pairs(edges)
    squared = multiply(matrix, matrix, MIN_PLUS).toDF(
        "item", "item2", "go_betweens", "distance"
    )
    pairs = squared.filter("item < item2").join(edges, ["item", "item2"], "left")
    return pairs.withColumn("linked", col("length").isNotNull()).drop("length")


def most_popular(items: DataFrame, one_in: int) -> DataFrame:
    """Return the top ``1 / one_in`` of items by ``num_raters``, rounding the count up."""
    ranked = with_position(items, [desc("num_raters"), "item"])
    return ranked.filter(col("position") < math.ceil(ranked.count() / one_in)).select(
        "item"
    )


def nearest_hubs(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Find each linked item's nearest ``hub`` and its ``distance``; null if none is reachable.

    Uses frontier-based Bellman-Ford: only items whose distance just improved relax their edges.

    Args:
        links: Materialized edge list with a non-negative ``length`` column.
    """
    edges = symmetrize_pairs(links.select("item", "item2", "length"))
    join_edges = make_reusable_lookup(edges, "item")

    def relax(distances: DataFrame) -> DataFrame:
        frontier = join_edges(distances.filter("is_new"))
        candidates = frontier.selectExpr("item2", "distance + length", "true", "hub")
        # Prefer the existing path on ties so that zero-length edges cannot prevent convergence.
        best = F.min(struct("distance", "is_new", "hub")).alias("best")
        paths = distances.withColumn("is_new", lit(False)).union(candidates)
        return paths.groupBy("item").agg(best).select("item", "best.*")

    sources = hubs.selectExpr("item", "0D AS distance", "true AS is_new", "item AS hub")
    reachable = iterate_until_converged(
        sources, relax, lambda df: df.filter("is_new").isEmpty()
    )
    return (
        edges.select("item").distinct().join(reachable.drop("is_new"), "item", "left")
    )
