"""Dense item embeddings learned from users' visit sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from corate.models.blocks import Blocks, Placement, block_numbers, send
from corate.models.search import best_matches
from corate.models.vectors import random_vector, unit_length
from corate.operators.ranking import symmetrize_pairs
from corate.operators.sequences import join_next_visits
from corate.operators.skew import lookup_join
from corate.storage.scratch import materialize, repeat

# Self-loop weight: the fraction of its own vector that an item retains in each iteration.
INERTIA = 0.3


def _contexts(visits: DataFrame, items: DataFrame, window_size: int) -> DataFrame:
    """Compute the normalized weight (``share``) of each ``item2`` in the context of ``item``.

    Weights grow quadratically with the number of users, which suppresses chance co-occurrences.
    They are divided by the popularity of ``item2``, since popular items would otherwise pull all
    vectors together.
    """
    visit_pairs = join_next_visits(
        lookup_join(visits, items, "item", "left_semi").distinct(), window_size
    )
    cooccurrences = (
        symmetrize_pairs(
            visit_pairs.select("user_id", "item", "item2").filter("item != item2")
        )
        .groupBy("item", "item2")
        .agg(count_distinct("user_id").alias("people"))
    )
    with_popularity = lookup_join(
        cooccurrences, items.withColumnRenamed("item", "item2"), "item2"
    )
    edges = materialize(
        with_popularity.selectExpr("item", "item2", "people / users * people AS tie")
    )
    totals = edges.groupBy("item").agg(F.sum("tie").alias("total"))
    normalized_weight = ((1 - INERTIA) * col("tie") / col("total")).alias("share")
    neighbor_weights = lookup_join(edges, totals, "item").select(
        "item", "item2", normalized_weight
    )
    return materialize(
        neighbor_weights.union(items.select("item", "item", lit(INERTIA)))
    )


def embed_items(
    visits: DataFrame,
    dim: int = 32,
    min_users: int = 5,
    window_size: int = 5,
    num_iterations: int = 3,
) -> DataFrame:
    """Compute a unit-length ``vector`` for each item with at least ``min_users`` users.

    Vectors are initialized randomly. Each iteration moves them toward the vectors of items that
    co-occur within ``window_size`` visits. This is a random projection of short walks along visit
    sequences (FastRP, Chen et al., 2019). It captures what skip-gram models learn from such
    walks, without requiring the vocabulary to fit on one machine.

    Args:
        visits: Rows of ``user_id``, ``item``, the timestamp ``at`` and an ``event_id``.
    """
    user_counts = visits.groupBy("item").agg(count_distinct("user_id").alias("users"))
    items = materialize(user_counts.filter(col("users") >= min_users))
    contexts = _contexts(visits, items, window_size)
    placement = Placement(contexts, "item", "item2", block_numbers(contexts, 8 * dim))
    weight_matrix = Blocks(contexts, placement, "share")
    routes = materialize(placement.routes(contexts))

    def propagate(vectors: DataFrame) -> DataFrame:
        return weight_matrix.times(send(vectors.join(routes, "id")), dim).drop("blocks")

    initial_vectors = items.select(
        col("item").alias("id"), random_vector("item", dim).alias("vector")
    )
    return unit_length(
        repeat(initial_vectors, propagate, num_iterations)
    ).withColumnRenamed("id", "item")


def nearest_by_cosine(
    vectors: DataFrame, k: int = 5, num_probes: int | None = None
) -> DataFrame:
    """Find the ``k`` nearest neighbors (``item2``) of each ``item`` by cosine similarity.

    ``vectors`` must be a materialized table of unit vectors.
    """
    queries = vectors.selectExpr("item AS query", "vector")
    matches = best_matches(
        queries, vectors, vectors.selectExpr("item AS query", "item"), k, num_probes
    )
    return matches.selectExpr(
        "query AS item", "rank", "item AS item2", "score AS cosine_similarity"
    )
