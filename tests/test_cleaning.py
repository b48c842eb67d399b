"""Tests for title normalization, duplicate profile detection and k-core filtering."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from corate.operators import cleaning, skew
from corate.plans import graphs, inputs_sql
from tests.support import NUMERIC_ID_RATINGS_SCHEMA, RATINGS_SCHEMA, assert_rows
from tests.traffic import measure_rows_shuffled_or_written


def brute_force_k_core(ratings, min_items, min_raters):
    while True:
        user_counts, item_counts = (Counter(row[i] for row in ratings) for i in (0, 1))
        filtered = [
            r
            for r in ratings
            if user_counts[r[0]] >= min_items and item_counts[r[1]] >= min_raters
        ]
        if filtered == ratings:
            return filtered
        ratings = filtered


def test_normalizes_title_variants(table):
    titles = ["Été  à X", " E\u0301TÉ À x ", "été\u00a0à x", "   "]
    normalized = cleaning.normalize_item_titles(
        table(RATINGS_SCHEMA, [("u", title, 1.0) for title in titles])
    )
    assert_rows(
        normalized.select("item"), [("été à x",), ("été à x",), ("été\u00a0à x",)]
    )


@pytest.mark.parametrize("all_hashes_collide", [False, True])
def test_only_identical_profiles_are_duplicates(table, monkeypatch, all_hashes_collide):
    if all_hashes_collide:
        monkeypatch.setattr(cleaning, "_fingerprint", lambda: F.max(lit(0)))
    profiles = {
        1: {10: 1.0, 11: 5.0},
        2: {10: 0.0, 11: 2.0},
        3: {11: 2.0, 10: -0.0},
        4: {10: 0.0, 12: 2.0},
        5: {10: 0.0, 12: 2.0},
        6: {10: 0.0, 12: 2.0, 13: 1.0},
        7: {10: 0.0},
        8: {10: 0.0},
    }
    rows = [
        (user, *rating)
        for user, profile in profiles.items()
        for rating in profile.items()
    ]
    duplicates = cleaning.find_duplicate_profiles(
        table(NUMERIC_ID_RATINGS_SCHEMA, rows), min_items=2
    )
    assert_rows(duplicates, [(2, 2, 2, 2), (3, 2, 2, 2), (4, 4, 2, 2), (5, 4, 2, 2)])


@pytest.mark.parametrize("with_core", [True, False])
def test_k_core_iteratively_prunes_chain(table, with_core):
    core = (
        [(user, item, 4.0) for user in (-1, -2) for item in (0, -1)]
        if with_core
        else []
    )
    chain = [(user, user + offset, 1.0) for user in range(6) for offset in (0, 1)]
    assert_rows(
        cleaning.filter_k_core(table(NUMERIC_ID_RATINGS_SCHEMA, core + chain), 2, 2),
        core,
    )


def test_shop_k_core_matches_brute_force(spark, warehouse, duck):
    ratings = duck.sql(
        f"SELECT user_id, item, rating FROM ({inputs_sql.SHOP_RATINGS})"
    ).fetchall()
    expected = brute_force_k_core(ratings, 10, 10)
    assert 0 < len(expected) < len(ratings)
    assert_rows(graphs.ratings_dense_core(spark, warehouse), expected)


def test_k_core_does_not_rewrite_core_on_every_iteration(spark, table):
    core = spark.range(40_000).selectExpr(
        "-1 - id div 200 user_id", "-id % 200 item", "4D rating"
    )
    chain = [(user, user + offset, 1.0) for user in range(8) for offset in (0, 1)]
    ratings = core.union(table(NUMERIC_ID_RATINGS_SCHEMA, chain))
    filtered, rows_shuffled_or_written = measure_rows_shuffled_or_written(
        spark, lambda: cleaning.filter_k_core(ratings, 2, 2)
    )
    assert_rows(filtered.selectExpr("count(*)", "min(rating)"), [(40_000, 4.0)])
    assert rows_shuffled_or_written < 2 * 40_000


def test_k_core_is_unchanged_when_removals_exceed_broadcast_limit(table, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 3)
    core = [(user, item, 4.0) for user in (-1, None) for item in (0, None)]
    chain = [(user, user + offset, 1.0) for user in range(3) for offset in (0, 1)]
    filtered = cleaning.filter_k_core(
        table(NUMERIC_ID_RATINGS_SCHEMA, core + chain), 2, 2
    )
    assert Counter(map(tuple, filtered.collect())) == Counter(core)
