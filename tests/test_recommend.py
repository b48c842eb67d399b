"""Tests for recommendation and frequent itemset edge cases not covered by the sample tables."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from corate.operators import recommend
from corate.operators.itemsets import frequent_itemsets
from tests.support import (
    INTERACTIONS_SCHEMA,
    NUMERIC_ID_RATINGS_SCHEMA,
    assert_rows,
    at,
    random_ratings,
    collect_tuples,
    users_by_item,
)
from tests.traffic import measure_rows_shuffled_or_written

SIMILARITIES_SCHEMA = "item bigint, item2 bigint, regularized_correlation double"


def test_recommends_lower_ranked_neighbors_when_top_neighbors_are_seen(table):
    similarities_df = table(
        SIMILARITIES_SCHEMA, [(0, n, 1 - n / 100) for n in range(1, 60)]
    )
    ratings_df = table(
        "user_id bigint, item bigint, rated_at timestamp, rating_id bigint",
        [(1, n, at(days=-n), n) for n in range(41)] + [(2, 0, at(), 99)],
    )
    recs_df = recommend.recommend_from_last_item(
        ratings_df, similarities_df, k=2
    ).select("user_id", "rank", "item")
    assert collect_tuples(recs_df) == [(1, 1, 41), (1, 2, 42), (2, 1, 1), (2, 2, 2)]


def brute_force_recommendations(ratings, peers, k):
    weighted_ratings = defaultdict(lambda: defaultdict(list))
    for target_user, peer, similarity in peers:
        seen_items = {item for user, item, _ in ratings if user == target_user}
        for user, item, rating in ratings:
            if user == peer and item not in seen_items:
                weighted_ratings[target_user][item].append(similarity * rating)
    recs = []
    for target_user, scores_by_item in weighted_ratings.items():
        top_items = sorted(
            (-round(sum(scores), 9), item, scores)
            for item, scores in scores_by_item.items()
        )[:k]
        for rank, (_, item, scores) in enumerate(top_items, start=1):
            recs.append((target_user, item, sum(scores), len(scores), rank))
    return recs


@pytest.mark.parametrize("stars", [[-1.0, 0.0, 2.5, 4.7, 5.0], [4.0, 4.0 + 1e-12]])
def test_recommendations_with_shared_heavy_peer_match_brute_force(
    table, small_tiles, stars
):
    rng = random.Random(0)
    ratings = [(0, item, rng.choice(stars)) for item in range(120)]
    peers = []
    for user in range(1, 13):
        ratings += [
            (user, item, rng.choice([-9.0, 5.0])) for item in rng.sample(range(30), 4)
        ]
        peers += [
            (user, 0, 2e-9 if user == 1 else rng.random()),
            (user, user % 12 + 1, 0.5),
        ]
    peers_df = table("item bigint, item2 bigint, similarity double", peers)
    recs_df = recommend.recommend_from_peers(
        table(NUMERIC_ID_RATINGS_SCHEMA, ratings), peers_df, k=3
    )
    assert_rows(recs_df, brute_force_recommendations(ratings, peers, k=3))


def test_shared_heavy_peer_does_not_cause_join_explosion(spark):
    """Joining all of the peer's ratings to every user would produce ten billion rows."""
    ids_df = spark.range(100_000).selectExpr("id", "id div 100000 - 1 AS critic")
    ratings_df = ids_df.selectExpr(
        "critic AS user_id", "id AS item", "id % 5D AS rating"
    )
    peers_df = ids_df.selectExpr("id AS item", "critic AS item2", "0.5D AS similarity")
    rec_counts_df = (
        recommend.recommend_from_peers(ratings_df, peers_df, k=2)
        .groupBy("rank", "item", "score")
        .count()
    )
    assert_rows(rec_counts_df, [(1, 4, 2.0, 100_000), (2, 9, 2.0, 100_000)])


def test_diversify_demotes_near_duplicate_items(table):
    rows = [(0, 1, 0.5), (0, 2, 0.4), (0, 3, 0.1), (1, 2, 0.9), (1, 3, -0.9)]
    reranked_df = (
        recommend.diversify(table(SIMILARITIES_SCHEMA, rows))
        .filter("item = 0")
        .drop("item")
    )
    assert collect_tuples(reranked_df) == [(1, 1, 0.5), (2, 3, 0.1), (3, 2, 0.4)]


def test_frequent_itemsets_with_heavy_users_match_brute_force(table, small_tiles):
    entries = [row[:2] for row in random_ratings(seed=5, items=9, heavy_users=5)]
    item_users = users_by_item(entries)
    itemsets = (
        itemset
        for size in (2, 3, 4)
        for itemset in combinations(sorted(item_users), size)
    )
    support_counts = (
        (itemset, len(set.intersection(*map(item_users.get, itemset))))
        for itemset in itemsets
    )
    expected = [
        (list(itemset), len(itemset), count)
        for itemset, count in support_counts
        if count >= 4
    ]
    assert {size for _, size, _ in expected} == {2, 3, 4}
    assert_rows(
        frequent_itemsets(table(INTERACTIONS_SCHEMA, entries), min_users=4), expected
    )


def test_peer_scores_are_aggregated_without_being_shuffled(spark, table):
    rng, users = random.Random(1), range(40)
    ratings = [
        (u, item, rng.random()) for u in users for item in rng.sample(range(3000), 50)
    ]
    peers = [
        (u, (u + offset) % 40, rng.random()) for u in users for offset in range(1, 11)
    ]
    ratings_df = table(NUMERIC_ID_RATINGS_SCHEMA, ratings)
    peers_df = table("item bigint, item2 bigint, similarity double", peers)
    _, rows_moved = measure_rows_shuffled_or_written(
        spark,
        lambda: recommend.recommend_from_peers(ratings_df, peers_df, k=3).collect(),
    )
    assert_rows(
        recommend.recommend_from_peers(ratings_df, peers_df, k=3),
        brute_force_recommendations(ratings, peers, k=3),
    )
    assert rows_moved < len(peers) * 50 / 2


def test_diversify_looks_up_each_candidate_pair_once_per_list(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pairs_df = session.range(400).selectExpr(
        "id div 20 AS item",
        "20 + id % 20 AS item2",
        "1 - id / 400 AS regularized_correlation",
    )
    reranked_rows, rows_moved = measure_rows_shuffled_or_written(
        session, lambda: collect_tuples(recommend.diversify(pairs_df))
    )
    expected = [
        (item, i + 1, i + 20 * (item < 20)) for item in range(40) for i in range(5)
    ]
    assert sorted(row[:3] for row in reranked_rows) == expected
    assert rows_moved < 40 * 300
