"""Tests for the four similarity measures, thresholds and rankings, using hand-checkable tables."""

import math
import re
import statistics
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, spark_partition_id

from corate import (
    SimilarityConfig,
    item_similarities,
    similar_to,
    top_neighbors,
    top_pairs,
)
from corate.config import DEFAULT, MOVIES
from corate.operators import similarity
from corate.operators.pairing import deferral
from corate.operators.variants import get_most_correlated_pairs
from corate.storage.scratch import materialize
from tests.support import (
    RATINGS_SCHEMA,
    TINY_RATINGS,
    assert_rows,
    brute_force_similarities,
    get_executed_plan,
    collect_tuples,
)

TINY_SCORES = [
    ("A", "B", 0.838628, 0.193530, 0.966092, 0.6, 3, 4, 4),
    ("A", "C", -1.0, -0.230769, 0.507093, 0.75, 3, 4, 3),
    ("A", "D", None, None, 0.993884, 0.5, 2, 4, 2),
    ("A", "E", None, None, 1.0, 0.25, 1, 4, 1),
    ("B", "C", -0.838628, -0.193530, 0.653197, 0.75, 3, 4, 3),
    ("B", "D", None, None, 0.993884, 0.5, 2, 4, 2),
    ("B", "Z", None, None, None, 0.25, 1, 4, 1),
    ("C", "D", None, None, 0.948683, 0.666667, 2, 3, 2),
]


@pytest.fixture(scope="module")
def scores(table):
    return materialize(item_similarities(table(RATINGS_SCHEMA, TINY_RATINGS), MOVIES))


def test_scores_without_thresholds(scores):
    assert_rows(scores, TINY_SCORES, tolerance=1e-6)


@pytest.mark.parametrize(
    ("config", "kept"),
    [
        (SimilarityConfig(2, 1000, 2), "AB AC AD BC BD CD"),
        (SimilarityConfig(3, 1000, 1), "AB AC BC"),
        (SimilarityConfig(2, 3, 1), "CD"),
        (SimilarityConfig(2, 1000, 3), "AB AC BC"),
        (DEFAULT, ""),
    ],
)
def test_thresholds_are_inclusive_and_do_not_change_scores(table, config, kept):
    expected = [row for row in TINY_SCORES if row[0] + row[1] in kept.split()]
    assert_rows(
        item_similarities(table(RATINGS_SCHEMA, TINY_RATINGS), config),
        expected,
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        ("u1 A 5; u1 A 5; u1 B 4; u2 A 2; u2 B 1", (1.0, 0.994937, 1.5, 3, 3, 2)),
        ("u1 A 5; u1 A 3; u1 B 4; u1 B 2", (0.0, 0.920358, None, 4, 2, 2)),
        (
            "u1 A 1; u1 A 2; u1 A 3; u1 B 1; u1 B 2; u1 B 3",
            (0.0, 0.857143, -3.0, 9, 3, 3),
        ),
    ],
)
def test_repeated_ratings_are_scored_as_cross_product(table, lines, expected):
    rows = [
        (user, item, float(rating))
        for user, item, rating in map(str.split, lines.split(";"))
    ]
    scores_df = item_similarities(table(RATINGS_SCHEMA, rows), MOVIES).drop(
        "regularized_correlation"
    )
    assert_rows(scores_df, [("A", "B", *expected)], tolerance=1e-6)


def test_duplicate_ratings_are_aggregated_before_pairing(spark):
    duplicates_df = spark.range(2_000_000).selectExpr(
        "'u' AS user_id", "id % 2 AS item", "4D AS rating"
    )
    scores_df = item_similarities(duplicates_df, MOVIES).select(
        "size", "correlation", "cosine_similarity"
    )
    assert_rows(scores_df, [(10**12, None, 1.0)])


def test_correlation_is_null_for_constant_but_not_near_constant_fractional_ratings(
    spark,
):
    ratings_df = spark.range(5000).selectExpr(
        "id AS user_id",
        """stack(5, 'varied', double(id % 5), 'all 4.7', 4.7D,
            'three 0.7', IF(id < 3, 0.7D, NULL), 'five 0.7', IF(id < 5, 0.7D, NULL),
            'one differs', IF(id = 4, 4.8D, 4.7D)) AS (item, rating)""",
    )
    scores_df = item_similarities(ratings_df.dropna(), MOVIES).filter(
        "correlation IS NOT NULL"
    )
    correlations_df = scores_df.select("item", "item2", "correlation")
    assert_rows(correlations_df, [("one differs", "varied", 0.020002)], tolerance=1e-6)


EXTREME_RATINGS = {
    "ten thousand": [10000.1, 10000.2, 10000.3],
    "hundred million": [1e8 + 1, 1e8 + 2, 1e8 + 3],
    "negative": [-1e8 - 3, -1e8 - 2, -1e8 - 1],
    "huge": [1e200, 2e200, 3e200],
    "tiny": [1e-200, 2e-200, 3e-200],
    "constant": [4.7, 4.7, 4.7],
    "varied": [2.0, 1.0, 5.0],
}


@pytest.mark.parametrize(
    "defer_above", [None, 1, 0], ids=["stripes", "tiles", "deferral"]
)
def test_scores_are_numerically_stable_at_extreme_magnitudes(
    table, request, monkeypatch, defer_above
):
    if defer_above is not None:
        request.getfixturevalue("small_tiles")
        monkeypatch.setattr(deferral, "DEFER_ABOVE_SHARE", defer_above)
    rows = [
        (f"u{n}", item, x)
        for item, xs in EXTREME_RATINGS.items()
        for n, x in enumerate(xs)
    ]
    scores_df = item_similarities(
        table(RATINGS_SCHEMA, rows), SimilarityConfig(1, None, 3)
    )
    *other_items, (_, ys) = EXTREME_RATINGS.items()
    expected_correlation = statistics.correlation([1, 2, 3], ys)
    expected = [
        (
            item,
            expected_correlation if xs[0] < xs[1] else None,
            math.sumprod(xs, ys) / math.hypot(*xs) / 30**0.5,
        )
        for item, xs in other_items
    ]
    result_df = scores_df.filter("item2 = 'varied'").select(
        "item", "correlation", "cosine_similarity"
    )
    assert_rows(result_df, expected)


def test_correlation_is_defined_with_one_outlier_among_millions_of_co_ratings(spark):
    ratings_df = spark.range(4001).selectExpr(
        "id div 4000 AS user_id",
        "explode(array('A', 'B')) AS item",
        "5D - id div 4000 AS rating",
    )
    pair_stats_df = similarity.compute_pair_statistics(
        similarity.aggregate_repeated_ratings(ratings_df)
    )
    for scores_df in (
        item_similarities(ratings_df),
        similarity.score_pairs(pair_stats_df),
    ):
        assert_rows(scores_df.select("size", "correlation"), [(16_000_001, 1.0)])


def test_unused_columns_are_pruned_before_pairing(table):
    ratings_df = materialize(
        table(RATINGS_SCHEMA, TINY_RATINGS).withColumn("remark", lit("unused"))
    )
    assert "remark" not in get_executed_plan(
        similarity.compute_entry_similarities(ratings_df, MOVIES)
    )


def test_null_user_id_raises_error(table):
    with pytest.raises(PySparkException, match="empty_key"):
        item_similarities(
            table(RATINGS_SCHEMA, [*TINY_RATINGS, (None, "A", 1.0)]), MOVIES
        )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    ratings=st.lists(
        st.tuples(
            st.sampled_from(["u1", "U1", "u2", "u3", "u4"]),
            st.sampled_from(["9", "10", "a", "A", "é", "～", "🌙"]),
            st.sampled_from([-1.0, 0.0, 1.1, 3.0, 4.7, 99.0]),
        ),
        min_size=12,
        max_size=40,
    ),
    config=st.builds(
        SimilarityConfig,
        st.integers(1, 3),
        st.none() | st.integers(4, 9),
        st.integers(1, 3),
        st.sampled_from([0.0, 10.0]),
        st.sampled_from([0.0, 0.3]),
    ),
    partitions=st.integers(1, 5),
)
def test_scores_match_brute_force_for_arbitrary_ratings(
    table, ratings, config, partitions
):
    scores_df = item_similarities(
        table(RATINGS_SCHEMA, ratings).repartition(partitions), config
    )
    assert_rows(scores_df, brute_force_similarities(ratings, config))


@pytest.mark.parametrize("hot_above", [0, 2, 3])
def test_hot_items_are_shuffled_by_pair_without_changing_scores(
    table, monkeypatch, hot_above
):
    stripe_plan = get_executed_plan(
        item_similarities(table(RATINGS_SCHEMA, TINY_RATINGS), MOVIES)
    )
    monkeypatch.setattr(similarity, "MAX_USERS_PER_STRIPED_ITEM", hot_above)
    scores_df = item_similarities(table(RATINGS_SCHEMA, TINY_RATINGS), MOVIES)
    assert_rows(scores_df, TINY_SCORES, tolerance=1e-6)
    pair_shuffle_pattern = re.compile(r"Exchange hashpartitioning\(item#\w+, item2#")
    hot_item_plan = get_executed_plan(scores_df)
    assert pair_shuffle_pattern.search(
        hot_item_plan
    ) and not pair_shuffle_pattern.search(stripe_plan)
    assert "Python" not in stripe_plan + hot_item_plan


def test_hot_item_pairs_are_distributed_across_partitions(spark):
    skewed_df = spark.range(1, 30_001).selectExpr(
        "id AS user_id", "explode(array(0, id)) AS item"
    )
    pairs_df = similarity.compute_item_pair_sums(skewed_df, MOVIES)
    partition_sizes = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 1.5 * 30_000 / spark.sparkContext.defaultParallelism


def test_large_catalog_scores_match_brute_force(table, monkeypatch, small_tiles):
    monkeypatch.setattr(similarity, "LARGE_CATALOG", 1)
    rows = TINY_RATINGS + [("critic", item, 2.0) for item in "ABCDEF"]
    scores_df = item_similarities(table(RATINGS_SCHEMA, rows), MOVIES)
    assert_rows(scores_df, brute_force_similarities(rows, MOVIES))


def test_single_item_neighbors_match_all_pairs_result(table, scores):
    item_scores_df = similarity.compute_similarities_for_item(
        table(RATINGS_SCHEMA, TINY_RATINGS), "C", MOVIES
    )
    assert_rows(
        similar_to(item_scores_df, "C"), collect_tuples(similar_to(scores, "C"))
    )


def test_regularize_applies_new_prior_to_existing_scores(scores):
    config = replace(MOVIES, prior_count=50, prior_correlation=0.5)
    assert_rows(
        similarity.regularize(scores, 50, 0.5),
        brute_force_similarities(TINY_RATINGS, config),
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"min_raters": -1},
        {"max_raters": 2},
        {"prior_count": -1},
        {"prior_correlation": 2},
    ],
)
def test_invalid_config_raises_value_error(wrong):
    with pytest.raises(ValueError):
        SimilarityConfig(**wrong)


def test_similar_to_matches_item_on_either_side_of_pair(scores):
    neighbors_df = similar_to(scores, "C", "jaccard_similarity")
    result_df = neighbors_df.select(
        "rank", "item", "item2", "num_raters", "num_raters2"
    )
    assert collect_tuples(result_df) == [
        (1, "C", "A", 3, 4),
        (2, "C", "B", 3, 4),
        (3, "C", "D", 3, 2),
    ]


def test_top_pairs_excludes_null_scores(scores):
    result_df = top_pairs(scores, "correlation", k=5).select("rank", "item", "item2")
    assert collect_tuples(result_df) == [(1, "A", "B"), (2, "B", "C"), (3, "A", "C")]


@pytest.mark.parametrize("k", [100, 5000])
def test_top_pairs_uses_take_ordered_without_hash_shuffle(spark, k):
    pairs_df = spark.range(20_000).selectExpr(
        "id item", "id + 1 item2", "id / 7 up", "-id / 7 down"
    )
    top_df = top_pairs(pairs_df, {"rising": "up", "falling": "down"}, k)
    plan = get_executed_plan(top_df)
    assert plan.count("TakeOrderedAndProject") == 2 and "hashpartitioning" not in plan
    last_rank_df = top_df.filter(col("rank") == k).select("measure", "item")
    assert_rows(last_rank_df, [("rising", 20_000 - k), ("falling", k - 1)])


@pytest.mark.parametrize("k", [1, 2])
def test_single_user_pair_ranks_between_positive_and_negative_correlations(table, k):
    conflicting_ratings = [
        ("u7", item, rating) for item in "XY" for rating in (1.0, 5.0)
    ]
    entries_df = similarity.aggregate_repeated_ratings(
        table(RATINGS_SCHEMA, TINY_RATINGS + conflicting_ratings)
    )
    result_df = get_most_correlated_pairs(entries_df, MOVIES, k).filter(
        "measure = 'correlation'"
    )
    assert (
        collect_tuples(result_df.select("rank", "item", "item2"))
        == [(1, "A", "B"), (2, "X", "Y")][:k]
    )


def test_top_neighbors_filters_to_positive_scores(scores):
    neighbors_df = top_neighbors(scores, positive_only=True).select("item", "item2")
    assert collect_tuples(neighbors_df) == [("A", "B"), ("B", "A")]


def test_tie_breaking_ignores_floating_point_error(table):
    rows = [(1, 3, 0.1 + 0.2), (1, 2, 0.3), (1, 4, 0.30001)]
    pairs_df = table("item int, item2 int, score double", rows)
    assert collect_tuples(similar_to(pairs_df, 1, "score").select("rank", "item2")) == [
        (1, 4),
        (2, 2),
        (3, 3),
    ]
