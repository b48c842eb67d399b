"""Tests for audience Jaccard similarity: correctness for IDs of any width, and shuffle volume."""

from collections import Counter
from itertools import combinations

import pytest

from corate import SimilarityConfig
from corate.config import IMPLICIT
from corate.operators import similarity
from corate.operators.similarity import (
    compute_audience_similarities,
    filter_and_encode_items,
    rater_counts,
)
from corate.storage.scratch import materialize
from tests.support import (
    INTERACTIONS_SCHEMA,
    assert_rows,
    random_ratings,
    collect_tuples,
    users_by_item,
)
from tests.traffic import measure_shuffle_bytes, measure_rows_shuffled_or_written

INTERACTIONS = [row[:2] for row in random_ratings(seed=1)]
BAND_CONFIG = SimilarityConfig(4, 7, 2)


def run_with_full_width_codes(interactions, config=IMPLICIT):
    """Run the baseline job, which joins every interaction to a full-width item code."""
    return compute_audience_similarities(
        interactions,
        config,
        items=filter_and_encode_items(rater_counts(interactions), config),
    )


def brute_force_cooccurrences(interactions):
    audiences = {
        item: users
        for item, users in users_by_item(interactions).items()
        if 4 <= len(users) <= 7
    }
    pairs = (
        (a, b, audiences[a], audiences[b])
        for a, b in combinations(sorted(audiences), 2)
    )
    rows = [
        (a, b, len(x & y), len(x), len(y), len(x & y) / len(x | y))
        for a, b, x, y in pairs
    ]
    return [row for row in rows if row[2] >= 2]


@pytest.mark.parametrize("first_id", [-(2**15), 2**15 - 13, -(2**31) - 1, 2**31 - 13])
def test_ids_at_integer_boundaries_preserve_value_and_type(table, first_id):
    interactions = [(user, first_id + item) for user, item in INTERACTIONS]
    pairs = compute_audience_similarities(
        table(INTERACTIONS_SCHEMA, interactions), BAND_CONFIG
    )
    assert pairs.dtypes[:2] == [("item", "bigint"), ("item2", "bigint")]
    assert_rows(pairs, brute_force_cooccurrences(interactions))


@pytest.mark.parametrize("hot_above", [5, 99])
def test_narrow_codes_handle_heavy_users_and_hot_items(
    table, monkeypatch, small_tiles, hot_above
):
    monkeypatch.setattr(similarity, "MAX_USERS_PER_STRIPED_ITEM", hot_above)
    assert_rows(
        compute_audience_similarities(
            table(INTERACTIONS_SCHEMA, INTERACTIONS), BAND_CONFIG
        ),
        brute_force_cooccurrences(INTERACTIONS),
    )


@pytest.mark.parametrize("null_items", [1, 5])
def test_null_keys_and_duplicates_match_full_width_baseline(table, null_items):
    edge_cases = [
        (None, 1),
        (None, 2),
        *((user, None) for user in range(null_items)),
        *INTERACTIONS[:5],
    ]
    interactions = table(INTERACTIONS_SCHEMA, INTERACTIONS + edge_cases)
    assert_rows(
        compute_audience_similarities(interactions, BAND_CONFIG),
        collect_tuples(run_with_full_width_codes(interactions, BAND_CONFIG)),
    )


@pytest.mark.parametrize("large_above", [0, 7])
def test_large_catalog_matches_brute_force(table, monkeypatch, large_above):
    monkeypatch.setattr(similarity, "LARGE_CATALOG", large_above)
    assert_rows(
        compute_audience_similarities(
            table(INTERACTIONS_SCHEMA, INTERACTIONS), BAND_CONFIG
        ),
        brute_force_cooccurrences(INTERACTIONS),
    )


def test_empty_input_returns_no_pairs(table):
    assert compute_audience_similarities(table(INTERACTIONS_SCHEMA, [])).isEmpty()


def make_baskets(spark, num_users, basket_size, num_items):
    column_exprs = (
        f"id div {basket_size} AS user_id",
        f"pmod(xxhash64(id), {num_items}) AS item",
    )
    return materialize(
        spark.range(num_users * basket_size).selectExpr(*column_exprs).distinct()
    )


def test_narrow_codes_shuffle_fewer_bytes(spark):
    interactions = make_baskets(spark, 2000, 20, 5000)
    narrow_pairs, narrow_bytes = measure_shuffle_bytes(
        spark, lambda: compute_audience_similarities(interactions).collect()
    )
    wide_pairs, wide_bytes = measure_shuffle_bytes(
        spark, lambda: run_with_full_width_codes(interactions).collect()
    )
    assert narrow_pairs and Counter(narrow_pairs) == Counter(wide_pairs)
    assert narrow_bytes < 0.9 * wide_bytes


def test_avoids_shuffle_join_when_catalog_exceeds_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    interactions = make_baskets(session, 10_000, 5, 5000)
    pairs, row_count = measure_rows_shuffled_or_written(
        session, lambda: compute_audience_similarities(interactions).collect()
    )
    baseline_pairs, baseline_row_count = measure_rows_shuffled_or_written(
        session, lambda: run_with_full_width_codes(interactions).collect()
    )
    assert pairs and Counter(pairs) == Counter(baseline_pairs)
    assert row_count < baseline_row_count - interactions.count()
