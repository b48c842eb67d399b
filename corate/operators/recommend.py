"""Generate recommendations from similarities.

``ratings`` are materialized tables with one row per user and item, ``similarities`` are scored
pairs, and ``neighbors`` are the output of ``top_neighbors``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    inline,
    lit,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    when,
)

from corate.config import SimilarityConfig
from corate.operators.ordering import score_desc, join_list_prefixes, top_k
from corate.operators.pairing import swap_where
from corate.operators.ranking import symmetrize_pairs, unpivot_measures, top_neighbors
from corate.operators.similarity import rater_counts
from corate.operators.skew import JoinLoad, lookup_join, estimate_num_tasks, tiled_join
from corate.operators.variants import compute_cross_similarities
from corate.storage.scratch import materialize, materialize_with_count

_SCORE_COLUMN = "regularized_correlation"
# Votes are guaranteed to preserve rating order if ratings have at most three decimals and the
# similarity is at least this minimum. Otherwise different ratings could round to equal scores.
_COARSE_RATING_TYPE = "decimal(9, 3)"
_MIN_ORDERING_SIMILARITY = 1e-5


def _rank_unseen_items(
    votes: DataFrame, seen: DataFrame, k: int, *extra_aggs: Column
) -> DataFrame:
    """Sum the votes per user and item, and return each user's top ``k`` unseen items."""
    scored = votes.groupBy("user_id", "item").agg(
        F.sum("vote").alias("score"), *extra_aggs
    )
    unseen = scored.join(
        seen.select("user_id", "item"), ["user_id", "item"], "left_anti"
    )
    return top_k(unseen, "user_id", [score_desc("score"), "item"], k)


def recommend_from_item_neighbors(
    ratings: DataFrame, neighbors: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend each user's top ``k`` unseen items among the neighbors of items they have rated.

    Each rated item contributes a vote of rating times similarity to its neighbors, or just the
    similarity if there is no ``rating`` column. ``sources`` is the number of votes for an item,
    and ``because_item`` is the rated item that contributed the most.
    """
    rating = col("rating") if "rating" in ratings.columns else lit(1.0)
    votes = lookup_join(
        ratings, neighbors.select("item", "item2", "similarity"), "item"
    ).select(
        "user_id",
        col("item").alias("source"),
        col("item2").alias("item"),
        (rating * col("similarity")).alias("vote"),
    )
    top_source = F.min(struct(score_desc("vote"), "source"))["source"].alias(
        "because_item"
    )
    return _rank_unseen_items(
        votes, ratings, k, count("*").alias("sources"), top_source
    )


def _find_dominant_peers(
    peer_edges: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Find each follower's most active peer, if their ratings can be pruned to the top ``depth``.

    ``depth`` is ``k`` plus the number of ratings by the follower and their other peers. At least
    ``k`` of the peer's top ``depth`` items are therefore unseen and scored by this peer alone, and
    they outrank every lower-rated item that only this peer has rated.
    """
    is_coarse = col("rating").eqNullSafe(col("rating").try_cast(_COARSE_RATING_TYPE))
    user_stats = materialize(
        ratings.groupBy("user_id").agg(
            count("*").alias("items"), bool_and(is_coarse).alias("is_coarse")
        )
    )
    most_active_peer = F.max(
        struct("items", "user_id", "similarity", "is_coarse")
    ).alias("peer")
    return (
        lookup_join(peer_edges, user_stats, "user_id")
        .groupBy("follower")
        .agg(most_active_peer, F.sum("items").alias("peer_items"))
        .join(
            user_stats.selectExpr("user_id AS follower", "items AS own_items"),
            "follower",
            "left",
        )
        .select("*", "peer.*")
        .withColumn("depth", expr("coalesce(own_items, 0) + peer_items - items") + k)
        .filter(col("is_coarse") & (col("similarity") >= _MIN_ORDERING_SIMILARITY))
        .filter("items > 2 * depth")
        .select("follower", "user_id", "similarity", "depth")
    )


def _join_pruned_peer_ratings(
    peer_edges: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Join followers to their peers' ratings, pruning items that cannot reach the top ``k``."""
    dominant_peers = materialize(_find_dominant_peers(peer_edges, ratings, k))
    other_peers = materialize(
        peer_edges.join(dominant_peers, ["follower", "user_id"], "left_anti")
    )
    other_ratings = tiled_join(other_peers, ratings, "user_id")

    dominant_ratings = lookup_join(
        ratings, dominant_peers.select("user_id").distinct(), "user_id", "left_semi"
    )
    top_rated = join_list_prefixes(
        dominant_peers, dominant_ratings, "user_id", [desc("rating"), "item"]
    )
    candidates = top_rated.select("follower", "item").union(
        other_ratings.select("follower", "item")
    )
    probes = lookup_join(
        candidates, dominant_peers.drop("depth"), "follower"
    ).distinct()
    return other_ratings.unionByName(
        lookup_join(probes, dominant_ratings, ["user_id", "item"])
    )


def _rank_from_peer_baskets(
    peer_edges: DataFrame, ratings: DataFrame, load: JoinLoad, k: int
) -> DataFrame:
    """Shuffle peer ratings to each follower's partition as arrays, then sum and rank the votes.

    This avoids shuffling one row per vote. The follower's own items are included so that they can
    be filtered out in the same partition.
    """
    peer_baskets = tiled_join(
        peer_edges, ratings, "user_id", load, packed_as="basket"
    ).selectExpr(
        "follower",
        "similarity",
        "basket.item AS items",
        "basket.rating AS stars",
        "false is_own",
    )
    seen_items = ratings.dropna(subset=["user_id", "item"]).selectExpr(
        "user_id AS follower", "array(item) AS items", "true AS is_own"
    )
    scored = (
        peer_baskets.unionByName(seen_items, allowMissingColumns=True)
        .repartition(
            estimate_num_tasks(ratings, load.joined_rows, prefer_small=True), "follower"
        )
        .selectExpr("*", "posexplode(items) AS (at, item)")
        .groupBy("follower", "item")
        .agg(
            expr("sum(stars[at] * similarity) AS score"),
            count("*").alias("peers"),
            bool_or("is_own").alias("is_seen"),
        )
    )
    unseen = (
        scored.filter("NOT is_seen")
        .drop("is_seen")
        .withColumnRenamed("follower", "user_id")
    )
    return top_k(unseen, "user_id", [score_desc("score"), "item"], k)


def recommend_from_peers(
    ratings: DataFrame, peers: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend each user's top ``k`` unseen items among those rated by the most similar users.

    Each peer contributes a vote of rating times similarity to the items they rated, and the
    ``peers`` column counts the votes. A user who has rated everything may be everyone's peer and
    skew the join, so such a user's ratings are pruned to their top-rated items and the items
    rated by the other peers. Pruning does not change the result.

    Args:
        peers: The neighbor lists of users.
    """
    ratings = ratings.select("user_id", "item", "rating")
    peer_edges = materialize(
        peers.selectExpr("item AS follower", "item2 AS user_id", "similarity")
    )
    load = JoinLoad.of_join(peer_edges, ratings, "user_id")
    if load.hot_rows <= 2 * load.light_rows:
        return _rank_from_peer_baskets(peer_edges, ratings, load, k)
    peer_ratings = _join_pruned_peer_ratings(peer_edges, ratings, k)
    votes = peer_ratings.selectExpr(
        "follower AS user_id", "item", "rating * similarity AS vote"
    )
    return _rank_unseen_items(votes, ratings, k, count("*").alias("peers"))


def recommend_from_last_item(
    ratings: DataFrame, similarities: DataFrame, k: int = 5
) -> DataFrame:
    """Recommend the ``k`` unseen items most similar to each user's most recently rated item.

    A user with d ratings has seen fewer than d of that item's neighbors, so the result is within
    its top d + k. Only those are fetched, which keeps the cost linear in the number of ratings.
    """
    positive_pairs = unpivot_measures(similarities, _SCORE_COLUMN, positive_only=True)
    directed_pairs = symmetrize_pairs(
        materialize(positive_pairs.select("item", "item2", "similarity"))
    )
    requests = ratings.groupBy("user_id").agg(
        max_by("item", struct("rated_at", "rating_id")).alias("item"),
        (count("*") + k).alias("depth"),
    )
    neighbors = join_list_prefixes(
        requests, directed_pairs, "item", [score_desc("similarity"), "item2"]
    )
    candidates = neighbors.selectExpr(
        "user_id", "item AS last_item", "item2 AS item", "similarity", "position"
    )
    unseen = candidates.join(
        ratings.select("user_id", "item"), ["user_id", "item"], "left_anti"
    )
    return top_k(unseen, "user_id", ["position"], k).drop("position")


def recommend_most_popular(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Recommend each user's ``k`` most rated unseen items, as a popularity baseline."""
    requests = ratings.groupBy("user_id").agg((count("*") + k).alias("depth"))
    candidates = join_list_prefixes(
        requests, rater_counts(ratings), [], [desc("num_raters"), "item"]
    )
    unseen = candidates.join(
        ratings.select("user_id", "item"), ["user_id", "item"], "left_anti"
    )
    return top_k(unseen, "user_id", ["position"], k).select(
        "user_id", "rank", "item", "num_raters"
    )


def recommend_for_groups(
    audiences: DataFrame, config: SimilarityConfig, k: int = 10
) -> DataFrame:
    """Recommend the top ``k`` items outside each group of items, such as an artist's songs.

    A group's audience is the union of its items' users, and is compared with each item's audience
    by Jaccard similarity.

    Args:
        audiences: Materialized distinct rows of ``user_id``, ``item`` and the item's ``group``.
        config: Similarity settings. The popularity band applies to items, not to groups.
    """
    composite_key = struct("group", "item").alias("item")
    null_item = lit(None).cast(audiences.schema["item"].dataType)
    groups = materialize(
        audiences.withColumn("item", null_item)
        .select("user_id", composite_key)
        .distinct()
    )
    items = audiences.select("user_id", composite_key)
    pairs = compute_cross_similarities(groups, items, config, band_on_first=False)
    candidates = pairs.filter("item.group != item2.group").select(
        "item.group", "item2.item", "size", "jaccard_similarity"
    )
    top_items = top_k(candidates, "group", [desc("jaccard_similarity"), "item"], k)
    return top_items.select("group", "rank", "item", "size", "jaccard_similarity")


def _get_candidate_similarities(pools: DataFrame, pairs: DataFrame) -> DataFrame:
    """Look up the ``similarity``, if any, of each unordered pair of an ``owner``'s candidates."""
    candidate_pairs = (
        pools.selectExpr("owner", "pool.item AS items")
        .selectExpr("*", "posexplode(items) AS (at, item)")
        .selectExpr(
            "owner", "item", "explode(slice(items, at + 2, size(items))) AS item2"
        )
    )
    # Force a sort-merge join: Spark underestimates the exploded pairs and must not broadcast them.
    ordered_pairs = swap_where(pairs, "item > item2", ["item"]).hint("merge")
    return lookup_join(candidate_pairs, ordered_pairs, ["item", "item2"])


def diversify(
    similarities: DataFrame, k: int = 5, pool_size: int = 20, penalty: float = 0.5
) -> DataFrame:
    """Build diverse neighbor lists using maximal marginal relevance (MMR).

    From an item's ``pool_size`` nearest neighbors, each step selects the candidate with the highest
    similarity minus ``penalty`` times its maximum similarity to an already selected candidate.
    All steps run in one pass over windows of at most ``pool_size`` rows.
    """
    positive_pairs = unpivot_measures(similarities, _SCORE_COLUMN, positive_only=True)
    pairs = materialize(positive_pairs.select("item", "item2", "similarity"))
    owner_window = Window.partitionBy("owner")
    candidate = struct(col("item2").alias("item"), col("similarity").alias("relevance"))
    pools, num_owners = materialize_with_count(
        top_neighbors(pairs, "similarity", pool_size)
        .groupBy(col("item").alias("owner"))
        .agg(sort_array(collect_list(candidate)).alias("pool"))
    )
    # A pair's similarity applies to both candidates. Symmetrize only after the shuffle by owner.
    symmetrize_expr = "stack(2, item, item2, item2, item) AS (item, rival)"
    similarity_entry = when(col("rival").isNotNull(), struct("rival", "similarity"))
    state = (
        pools.select("owner", inline("pool"))
        .unionByName(
            _get_candidate_similarities(pools, pairs), allowMissingColumns=True
        )
        .repartition(
            estimate_num_tasks(pools, num_owners * pool_size**2, prefer_small=True),
            "owner",
        )
        .selectExpr("owner", "relevance", "similarity", symmetrize_expr)
        .filter("item IS NOT NULL")
        .groupBy("owner", "item")
        .agg(
            F.max("relevance").alias("relevance"),
            map_from_entries(collect_list(similarity_entry)).alias("resembles"),
        )
        .withColumns({"redundancy": lit(0.0), "rank": lit(None).cast("int")})
    )
    mmr_score = col("relevance") - penalty * col("redundancy")
    sort_key = when(col("rank").isNull(), struct(score_desc(mmr_score), "item"))
    for rank in range(1, k + 1):
        state = state.withColumn(
            "pick", F.min(sort_key).over(owner_window)["item"]
        ).withColumns(
            {
                "rank": when(col("item") == col("pick"), rank).otherwise(col("rank")),
                "redundancy": greatest("redundancy", col("resembles")[col("pick")]),
            }
        )
    selected = state.filter("rank IS NOT NULL")
    return selected.selectExpr(
        "owner AS item", "rank", "item AS item2", "relevance AS similarity"
    )
