"""Tests for sketch estimates and approximate similarity search against exact brute-force results."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from corate.config import SimilarityConfig
from corate.operators import approximate, sketches
from corate.operators.variants import compute_sampled_similarities
from corate.plans import approximations, inputs_sql
from tests.support import (
    NUMERIC_ID_RATINGS_SCHEMA,
    assert_matches_sql,
    assert_rows,
    collect_tuples,
    users_by_item,
)


def jaccard(left, right):
    return len(left & right) / len(left | right)


@pytest.fixture(params=["with odd rows", "larger"])
def sample(request, warehouse, duck, larger_warehouse, larger_duck):
    return (
        (larger_warehouse, larger_duck)
        if request.param == "larger"
        else (warehouse, duck)
    )


def assert_finds_strong_pairs(actual_rows, exact_scores):
    scores = {(a, b): score for a, b, score in actual_rows}
    strong_pairs = [pair for pair, score in exact_scores.items() if score >= 0.4]
    assert strong_pairs and sum(pair in scores for pair in strong_pairs) >= 0.99 * len(
        strong_pairs
    )
    assert len(scores) == len(actual_rows) and min(scores.values()) >= 0.3
    assert scores == pytest.approx({pair: exact_scores[pair] for pair in scores})


@pytest.mark.parametrize("with_crawlers", [False, True])
def test_minhash_finds_high_jaccard_story_pairs(spark, sample, with_crawlers, request):
    if with_crawlers:
        request.getfixturevalue("small_tiles")
    data_dir, duck = sample
    readers = users_by_item(duck.sql(inputs_sql.STORY_READERS).fetchall())
    stories = sorted(story for story in readers if len(readers[story]) >= 5)
    exact_scores = {
        (a, b): jaccard(readers[a], readers[b]) for a, b in combinations(stories, 2)
    }
    assert_finds_strong_pairs(
        collect_tuples(approximations.approx_jaccard_pairs(spark, data_dir)),
        exact_scores,
    )


def test_sampling_finds_high_cosine_item_pairs(spark, sample):
    data_dir, duck = sample
    ratings = duck.sql(inputs_sql.counted(inputs_sql.SHOP_RATINGS, 3)).df()
    matrix = ratings.pivot(index="user_id", columns="item", values="rating").fillna(0)
    matrix = matrix.loc[:, matrix.any()]
    cosines = (matrix.T @ matrix) / np.outer(*[np.linalg.norm(matrix, axis=0)] * 2)
    exact_scores = {
        pair: score for pair, score in cosines.stack().items() if pair[0] < pair[1]
    }
    assert_finds_strong_pairs(
        collect_tuples(approximations.approx_cosine_pairs(spark, data_dir)),
        exact_scores,
    )


def test_approx_similar_users_are_close_to_exact_top_k(spark, sample):
    data_dir, duck = sample
    stories_by_user = users_by_item(
        row[::-1] for row in duck.sql(inputs_sql.STORY_READERS).fetchall()
    )
    stories_by_user = {
        user: stories for user, stories in stories_by_user.items() if len(stories) >= 5
    }
    exact_total = 0.0
    for user, stories in stories_by_user.items():
        scores = (
            jaccard(stories, stories_by_user[other])
            for other in stories_by_user
            if other != user
        )
        exact_total += sum(sorted(scores)[-5:])

    neighbors = defaultdict(list)
    for user, other, rank, score in collect_tuples(
        approximations.approx_similar_users(spark, data_dir)
    ):
        assert user != other and 0 < score == jaccard(
            stories_by_user[user], stories_by_user[other]
        )
        neighbors[user].append((-score, other, rank))
    for rows in neighbors.values():
        assert [rank for *_, rank in sorted(rows)] == [1, 2, 3, 4, 5][: len(rows)]
    assert (
        -sum(row[0] for rows in neighbors.values() for row in rows)
        >= 0.97 * exact_total
    )


def test_nearest_users_matches_users_sharing_only_hot_items(spark):
    items_expr = "explode(sequence(id % 3, id % 3 + 4)) AS item"
    neighbors = approximate.nearest_users(
        spark.range(3000).selectExpr("id AS user_id", items_expr)
    )
    stats = neighbors.selectExpr("count(*)", "avg(jaccard_similarity)").first()
    assert stats[0] == 3000 * 5 and stats[1] > 0.97


@pytest.mark.parametrize("readers", [15_000, 40_000])
def test_nearest_users_is_accurate_when_all_stories_are_popular(spark, readers):
    story_ids = np.random.default_rng(0).random((readers, 500)).argpartition(8)[:, :8]
    interactions = pa.table(
        {"user_id": np.repeat(np.arange(readers), 8), "item": story_ids.ravel()}
    )
    neighbors = approximate.nearest_users(spark.createDataFrame(interactions))
    matrix = np.zeros((readers, 500), np.float32)
    np.put_along_axis(matrix, story_ids, 1, axis=1)
    top_overlaps = np.sort(matrix[:500] @ matrix.T)[:, -6:-1]
    actual_total = (
        neighbors.filter("item < 500").select(F.sum("jaccard_similarity")).first()[0]
    )
    assert actual_total >= 0.95 * np.sum(top_overlaps / (16 - top_overlaps))


def test_single_crawler_causes_no_minhash_bucket_collisions(spark):
    readers_expr = (
        "explode(array(-1L, 4 * id, 4 * id + 1, 4 * id + 2, 4 * id + 3)) AS user_id"
    )
    interactions = spark.range(2000).selectExpr(
        "id AS item", readers_expr, "5 AS num_raters"
    )
    buckets = approximate._minhash_buckets(interactions, 10_000, bands=8)
    assert buckets.groupBy("user_id").count().filter("count > 1").isEmpty()


def test_small_weekly_audiences_are_exact(spark, warehouse, duck):
    sql = f"""
        SELECT item AS story_id, date_trunc('week', visited_at)::DATE AS week_start,
            count(DISTINCT user_id) AS readers_estimate
        FROM ({inputs_sql.STORY_VISITS}) GROUP BY ALL"""
    assert_matches_sql(
        approximations.approx_story_audiences(spark, warehouse), duck, sql
    )


def test_small_overlaps_between_top_stories_are_exact(spark, warehouse, duck):
    raw_visits = duck.sql("SELECT user_id, story_id FROM story_visits").fetchall()
    visits = [visit for visit in raw_visits if None not in visit]
    readers = users_by_item(visits)
    visit_counts = Counter(story for _, story in visits)
    top_stories = sorted(
        sorted(visit_counts, key=lambda story: (-visit_counts[story], story))[:30]
    )
    pairs = [(a, b, readers[a], readers[b]) for a, b in combinations(top_stories, 2)]
    expected = [(a, b, len(x | y), len(x & y), jaccard(x, y)) for a, b, x, y in pairs]
    assert_rows(
        approximations.approx_audience_overlap(spark, warehouse, k=30), expected
    )


def test_large_audiences_are_estimated_from_small_sketches(spark):
    visits = spark.range(900_000).selectExpr(
        "id div 450000 AS item",
        "id % 300000 + id div 450000 * 200000 AS user_id",
        "timestamp_seconds(id % 7 * 86400) AS at",
    )
    daily_sketches = sketches.build_daily_audience_sketches(visits)
    assert daily_sketches.select(F.max(length("sketch"))).first()[0] < 20_000
    weekly_sizes = sketches.estimate_audience_sizes(daily_sketches, lit("week")).select(
        "users"
    )
    assert collect_tuples(weekly_sizes) == [(pytest.approx(300_000, rel=0.03),)] * 2
    [(_, _, *overlap)] = collect_tuples(sketches.estimate_top_item_overlaps(visits))
    assert overlap == pytest.approx([500_000, 100_000, 0.2], rel=0.04)


def test_rating_count_quantiles_match_brute_force(spark, warehouse, duck):
    ratings = duck.sql(inputs_sql.BOOK_RATINGS).fetchall()
    expected = []
    for column_index, subject in enumerate(["user", "item"]):
        counts = sorted(Counter(row[column_index] for row in ratings).values())
        for percentile in (10, 25, 50, 75, 90, 95, 99):
            expected.append(
                (
                    subject,
                    percentile,
                    counts[math.ceil(percentile * len(counts) / 100) - 1],
                )
            )
    assert_rows(approximations.approx_threshold_quantiles(spark, warehouse), expected)


def test_sampling_heavy_users_keeps_unaffected_pairs_exact(spark, warehouse, duck):
    raters = users_by_item(
        duck.sql(inputs_sql.counted(inputs_sql.SHOP_RATINGS, 3)).fetchall()
    )
    rating_counts = Counter(user for users in raters.values() for user in users)
    heavy_users = {user for user, count in rating_counts.items() if count > 24}
    exact_correlations = {
        row[:2]: row[3] for row in duck.sql(inputs_sql.SHOP_PAIRS).fetchall()
    }
    capped_df = approximations.capped_user_similarities(
        spark, warehouse, items_per_user=24
    )
    actual = {row[:2]: row[2:] for row in collect_tuples(capped_df)}
    assert heavy_users and actual.keys() <= exact_correlations.keys()
    for (a, b), correlation in exact_correlations.items():
        co_raters = raters[a] & raters[b]
        if (a, b) not in actual:
            assert len(co_raters - heavy_users) < 5
            continue
        size, sampled_correlation, *rater_counts = actual[a, b]
        assert len(co_raters - heavy_users) <= size <= len(co_raters)
        assert rater_counts == [len(raters[a]), len(raters[b])]
        assert co_raters & heavy_users or sampled_correlation == pytest.approx(
            correlation, abs=1e-9
        )


def test_sample_has_requested_size_and_ignores_row_order(table):
    rows = [(1, item, 3.0) for item in range(40)]
    first, second = (
        collect_tuples(
            compute_sampled_similarities(
                table(NUMERIC_ID_RATINGS_SCHEMA, input_rows),
                SimilarityConfig(1, 9, 1),
                6,
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert first == second and len(first) == math.comb(6, 2)
