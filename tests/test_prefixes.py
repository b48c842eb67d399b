"""Test that user-list intersection matches the stripes scores and is used when it shuffles less."""

import pytest

from corate import SimilarityConfig
from corate.operators import similarity
from corate.operators.pairing import prefixes
from corate.operators.similarity import compute_entry_similarities
from corate.operators.variants import compute_user_similarities
from tests.support import (
    NUMERIC_ID_RATINGS_SCHEMA,
    assert_rows,
    brute_force_similarities,
    get_executed_plan,
    random_ratings,
    collect_tuples,
)
from tests.traffic import measure_shuffle_bytes

RATING_ROWS = random_ratings(seed=1)


@pytest.fixture
def always_lists(monkeypatch):
    monkeypatch.setattr(prefixes, "LIST_BELOW_SHARE", float("inf"))


@pytest.mark.parametrize(
    ("min_size", "listed_up_to", "hot_above"),
    [(1, 64, 99), (3, 64, 99), (3, 5, 99), (2, 5, 6)],
)
def test_list_stripe_and_hot_item_strategies_match_brute_force(
    table, monkeypatch, always_lists, min_size, listed_up_to, hot_above
):
    monkeypatch.setattr(prefixes, "MAX_LISTED_USERS", listed_up_to)
    monkeypatch.setattr(similarity, "MAX_USERS_PER_STRIPED_ITEM", hot_above)
    config = SimilarityConfig(1, None, min_size)
    scores_df = compute_entry_similarities(
        table(NUMERIC_ID_RATINGS_SCHEMA, RATING_ROWS), config, try_lists=True
    )
    assert "array_intersect" in get_executed_plan(scores_df)
    assert_rows(scores_df, brute_force_similarities(RATING_ROWS, config))


def test_list_strategy_supports_string_ids(table, always_lists):
    string_id_rows = [
        (f"user {user}", str(item), rating) for user, item, rating in RATING_ROWS
    ]
    entries_df = table("user_id string, item string, rating double", string_id_rows)
    config = SimilarityConfig(1, None, 2)
    scores_df = compute_entry_similarities(entries_df, config, try_lists=True)
    assert_rows(scores_df, brute_force_similarities(string_id_rows, config))


@pytest.mark.parametrize(
    "odd",
    [
        [(None, item, 2.0) for item in range(5)],
        [(user, None, 2.0) for user in range(5)],
        [(99, item, None) for item in range(5)],
        RATING_ROWS[:5],
    ],
    ids=["no user", "no item", "no rating", "repeats"],
)
def test_list_strategy_matches_stripes_on_nulls_and_duplicates(
    table, always_lists, odd
):
    entries_df = table(NUMERIC_ID_RATINGS_SCHEMA, RATING_ROWS + odd)
    config = SimilarityConfig(1, None, 2)
    stripe_rows = collect_tuples(compute_entry_similarities(entries_df, config))
    assert_rows(
        compute_entry_similarities(entries_df, config, try_lists=True), stripe_rows
    )


def test_empty_ratings_produce_no_user_similarities(table, always_lists):
    assert compute_user_similarities(table(NUMERIC_ID_RATINGS_SCHEMA, [])).isEmpty()


def make_user_histories(spark, num_users, ratings_per_user, num_items):
    """Generate about ``ratings_per_user`` ratings for each user, with items sampled uniformly."""
    column_exprs = (
        f"id div {ratings_per_user} AS user_id",
        f"pmod(xxhash64(id), {num_items}) AS item",
    )
    interactions_df = (
        spark.range(num_users * ratings_per_user).selectExpr(*column_exprs).distinct()
    )
    return interactions_df.selectExpr("*", "pmod(hash(user_id, item), 5D) AS rating")


def test_list_strategy_reduces_shuffle_for_short_histories_of_popular_items(
    spark, monkeypatch
):
    def collect_user_similarities():
        return collect_tuples(
            compute_user_similarities(
                make_user_histories(spark, 4000, 7, 60), correlation_only=True
            )
        )

    default_rows, default_shuffle_bytes = measure_shuffle_bytes(
        spark, collect_user_similarities
    )
    monkeypatch.setattr(prefixes, "LIST_BELOW_SHARE", 0)
    stripe_rows, stripe_shuffle_bytes = measure_shuffle_bytes(
        spark, collect_user_similarities
    )
    assert default_rows and default_rows == stripe_rows
    assert default_shuffle_bytes < stripe_shuffle_bytes / 2


def test_long_histories_of_rare_items_use_stripes(spark):
    assert "array_intersect" not in get_executed_plan(
        compute_user_similarities(make_user_histories(spark, 100, 40, 1000))
    )
