"""Test that all pairing strategies produce the same sums and scale to heavy users."""

from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, spark_partition_id

from corate.operators import skew
from corate.operators.pairing import (
    Between,
    deferral,
    pair_rows,
    pair_sums,
    probe_pairs,
    rows_of_pairs,
)
from tests.support import (
    NUMERIC_ID_RATINGS_SCHEMA,
    assert_rows,
    get_executed_plan,
    random_ratings,
    count_shuffled_rows,
)

RATING_ROWS = random_ratings(seed=1)
# The term is asymmetric so that tests fail if the two sides of a pair are swapped.
TERMS = {"lopsided": lambda left, right: left["rating"] * 10 + right["rating"]}


def all_pairs(entries):
    return [
        (a, b) for a, b in product(entries, entries) if a[0] == b[0] and a[1] < b[1]
    ]


def expected_sums(entries, min_size, pair_filter=lambda item, item2: True):
    sums = defaultdict(lambda: [0, 0.0])
    for left, right in all_pairs(entries):
        totals = sums[left[1], right[1]]
        totals[0] += left[3] * right[3] if len(left) > 3 else 1
        totals[1] += left[2] * 10 + right[2]
    frequent_pairs = {
        pair: totals for pair, totals in sums.items() if totals[0] >= min_size
    }
    return [
        (*pair, *totals)
        for pair, totals in frequent_pairs.items()
        if pair_filter(*pair)
    ]


@pytest.fixture(
    params=["no heavy users", "tiles", "deferral", "crowded tiles", "crowded deferral"]
)
def strategy(request, monkeypatch):
    if request.param != "no heavy users":
        request.getfixturevalue("small_tiles")
        monkeypatch.setattr(
            deferral, "DEFER_ABOVE_SHARE", 0 if "deferral" in request.param else 1
        )
    if "crowded" in request.param:
        monkeypatch.setattr(skew, "ROWS_PER_TASK", 30)


@pytest.mark.parametrize("gather_by_item", [False, True])
def test_sums_match_brute_force(table, strategy, gather_by_item):
    sums_df = pair_sums(
        table(NUMERIC_ID_RATINGS_SCHEMA, RATING_ROWS),
        TERMS,
        3,
        gather_by_item=gather_by_item,
    )
    assert_rows(sums_df, expected_sums(RATING_ROWS, 3))


def test_weighted_sums_match_brute_force(table, strategy):
    entries = [(*entry, [1, 1, 1, 2, 3][i % 5]) for i, entry in enumerate(RATING_ROWS)]
    weighted_df = table(f"{NUMERIC_ID_RATINGS_SCHEMA}, weight bigint", entries)
    assert_rows(
        pair_sums(weighted_df, TERMS, 6, gather_by_item=True), expected_sums(entries, 6)
    )


def test_weights_do_not_count_toward_min_users(table, strategy):
    entries = [(*entry, [1, 3][i % 2]) for i, entry in enumerate(RATING_ROWS)]
    multi_user_pairs = {row[:2] for row in expected_sums(RATING_ROWS, 2)}
    weighted_df = table(f"{NUMERIC_ID_RATINGS_SCHEMA}, weight bigint", entries)
    sums_df = pair_sums(weighted_df, TERMS, 3, min_users=2, gather_by_item=True)
    expected = expected_sums(entries, 3, lambda *pair: pair in multi_user_pairs)
    assert len(expected) < len(expected_sums(entries, 3))
    assert_rows(sums_df, expected)


@pytest.mark.parametrize("gather_by_item", [False, True])
def test_pairs_between_overlapping_item_sets_are_counted_once(
    table, strategy, gather_by_item
):
    def matches_filter(item, item2):
        return (item % 2 == 0 and item2 > 5) or (item2 % 2 == 0 and item > 5)

    between = Between(col("item") % 2 == 0, col("item") > 5)
    entries_df = table(NUMERIC_ID_RATINGS_SCHEMA, RATING_ROWS)
    sums_df = pair_sums(
        entries_df, TERMS, 2, between=between, gather_by_item=gather_by_item
    )
    assert_rows(sums_df, expected_sums(RATING_ROWS, 2, matches_filter))


def test_entries_beyond_deferral_limit_are_counted(table, small_tiles, monkeypatch):
    monkeypatch.setattr(deferral, "DEFER_ABOVE_SHARE", 0)
    monkeypatch.setattr(deferral, "MAX_DEFERRED", 1)
    assert_rows(
        pair_sums(table(NUMERIC_ID_RATINGS_SCHEMA, RATING_ROWS), TERMS, 3),
        expected_sums(RATING_ROWS, 3),
    )


def test_user_with_third_of_all_rows_is_not_expanded_into_pairs(spark):
    """Generating this user's five billion pairs would take hours."""
    heavy_user_df = spark.range(100_000).selectExpr("-1L AS user_id", "id AS item")
    other_users_df = spark.range(99_999).selectExpr(
        "id AS user_id", "explode(array(id, id + 1)) AS item"
    )
    sums_df = pair_sums(
        heavy_user_df.union(other_users_df), min_size=2, gather_by_item=True
    )
    summary_df = sums_df.selectExpr(
        "count(*)", "max(item2 - item)", "min(size)", "max(size)"
    )
    assert_rows(summary_df, [(99_999, 1, 2, 2)])


def test_single_user_pairs_are_distributed_across_partitions(spark):
    pairs_df = pair_rows(
        spark.range(8000).selectExpr("id div 8000 AS user_id", "id AS item")
    )
    partition_sizes = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 * 7999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("only_some", [False, True])
def test_stripes_aggregate_without_shuffling_pairs(table, only_some):
    between = Between.involving(col("item") > 5) if only_some else None
    sums_df = pair_sums(
        table(NUMERIC_ID_RATINGS_SCHEMA, RATING_ROWS),
        between=between,
        gather_by_item=True,
    )
    exchanges = [
        line for line in get_executed_plan(sums_df).splitlines() if "Exchange" in line
    ]
    assert len(exchanges) == 2 and not any("item2" in line for line in exchanges)


def test_heavy_user_pairs_are_not_shuffled_individually(spark):
    entries_df = spark.range(3 * 1001).selectExpr(
        "id % 3 AS user_id", "id div 3 AS item"
    )
    summary_df = pair_sums(entries_df, gather_by_item=True).selectExpr(
        "count(*)", "min(size)"
    )
    assert 3003 < count_shuffled_rows(summary_df) < 30_000
    assert_rows(summary_df, [(1001 * 500, 3)])


def test_item_shared_by_many_heavy_users_is_aggregated_in_multiple_tasks(
    spark, small_tiles, monkeypatch
):
    """Every user has items 0 and 1, plus eight items unique to that user."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    item_expr = "IF(id % 10 < 2, id % 10, id) AS item"
    sums_df = pair_sums(
        session.range(1000).selectExpr("id div 10 user_id", item_expr),
        gather_by_item=True,
    )
    rows = sums_df.withColumn("task", spark_partition_id()).collect()
    assert len(rows) == 100 * 44 + 1 and min(rows)[:3] == (0, 1, 100)
    assert len({row.task for row in rows if row.item == 0}) > 4
    assert len({row.task for row in rows if row.item == 2}) == 1


@pytest.mark.parametrize("find", [probe_pairs, rows_of_pairs])
def test_lookup_returns_rows_for_requested_pairs(table, small_tiles, find):
    requested_pairs = [(0, 1), (0, 13), (5, 6), (7, 12), (3, 99)]
    result_df = find(
        table("item bigint, item2 bigint", requested_pairs),
        table(NUMERIC_ID_RATINGS_SCHEMA, RATING_ROWS),
    )
    expected = [
        (*a, *b[1:])
        for a, b in all_pairs(RATING_ROWS)
        if (a[1], b[1]) in requested_pairs
    ]
    assert_rows(
        result_df.select("user_id", "item", "rating", "item2", "rating2"), expected
    )
