"""Tests that incrementally updated stores match a full rebuild."""

import pytest

from corate.config import MOVIES, SimilarityConfig
from corate.jobs.updates import PairSumStore, RatingStore, SimilarityStore
from corate.operators.similarity import score_pairs
from corate.sources.warehouse import SCHEMAS
from tests.support import (
    NUMERIC_ID_RATINGS_SCHEMA,
    assert_rows,
    at,
    brute_force_similarities,
    random_ratings,
)


def test_merge_feed_is_incremental_and_idempotent(spark, table, tmp_path):
    def make_feed(*changes):
        rows = [
            (n, 1, item, kind, rating, at(days=day), at())
            for n, item, kind, rating, day in changes
        ]
        return table(SCHEMAS["rating_changes"], rows)

    store = RatingStore(spark, str(tmp_path))
    seed_rows = [(90 + item, 1, item, 3.0, at(), at()) for item in range(4)]
    store.seed(table(SCHEMAS["ratings"], seed_rows))
    first_df = make_feed(
        (1, 0, "delete", None, 5),
        (2, 1, "set", 4.0, 0),
        (3, 2, "set", 1.0, -1),
        (4, 3, "SET", 1.0, 9),
    )
    late_df = make_feed(
        (5, 0, "set", 2.0, 4), (6, 7, "set", 5.0, 1), (7, 8, "delete", None, 1)
    )
    for batch_df in (first_df, late_df, first_df):
        store.merge_feed(batch_df)
    assert_rows(
        store.ratings().drop("user_id"),
        [(1, 4.0, at()), (2, 3.0, at()), (3, 3.0, at()), (7, 5.0, at(days=1))],
    )
    assert_rows(
        store.quarantine.read().select("change_id", "reason"), [(4, "unknown_kind")]
    )


def test_similarity_refresh_matches_full_rebuild(spark, table, tmp_path):
    config = SimilarityConfig(2, 12, 3)
    before = random_ratings(seed=2, heavy_users=4)
    # Item 0 loses all ratings, item 1 exceeds the rater limit, item 2 is re-rated, item 99 is new.
    after = [
        (user, item, 5 - rating if item == 2 else rating)
        for user, item, rating in before
        if item != 0
    ]
    after += [(100 + n, 1, 3.0) for n in range(12)] + [
        (n, 99, float(n)) for n in range(4)
    ]
    store = SimilarityStore(spark, str(tmp_path), config)
    store.rebuild(table(NUMERIC_ID_RATINGS_SCHEMA, before))
    changed_items_df = table("item bigint", [(0,), (1,), (2,), (99,)])
    diff_df = store.refresh(table(NUMERIC_ID_RATINGS_SCHEMA, after), changed_items_df)
    assert {row.change for row in diff_df.collect()} == {"added", "removed", "updated"}
    expected = [
        row for row in brute_force_similarities(after, config) if row[3] is not None
    ]
    assert_rows(store.pairs.current(), [(*row[:2], row[6], row[3]) for row in expected])


@pytest.mark.parametrize("failing_table", ["pairs", "counts"])
def test_pair_sums_are_consistent_after_interrupt_and_batch_replay(
    spark, table, tmp_path, monkeypatch, failing_table
):
    raw_ratings = random_ratings(3, users=8, items=6) + random_ratings(
        4, users=8, items=6
    )
    ratings = [(f"u{user}", f"i{item}", rating) for user, item, rating in raw_ratings]
    lines = [
        (f"file{n % 3}", "\t".join(map(str, row))) for n, row in enumerate(ratings)
    ]

    def make_batch(*file_names):
        return table(
            "file_name string, line string",
            [row for row in lines if row[0] in file_names],
        )

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    store = PairSumStore(spark, str(tmp_path))
    store.add(make_batch("file0"))
    monkeypatch.setattr(getattr(store, failing_table), "merge", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        store.add(make_batch("file1"))

    resumed_store = PairSumStore(spark, str(tmp_path))
    assert_rows(
        score_pairs(resumed_store.statistics()),
        brute_force_similarities(ratings[::3], MOVIES),
    )
    resumed_store.add(make_batch("file0", "file1", "file2"))
    assert_rows(
        score_pairs(resumed_store.statistics()),
        brute_force_similarities(ratings, MOVIES),
    )
