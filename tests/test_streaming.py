"""Tests for exactly-once streaming across crashes and out-of-order data. Messages are synthetic."""

import pytest

from corate.config import SimilarityConfig
from corate.sources.warehouse import SCHEMAS
from corate.storage.tables import VersionedTable
from corate.streaming.ratings import ItemSimilarities, RaterCounts, RatingUpserts
from corate.streaming.visits import VisitRecommendations
from tests.support import (
    assert_rows,
    at,
    brute_force_similarities,
    random_ratings,
    collect_tuples,
)


def crash_at_second_batch(table, after_writing):
    def failing_write(df, version, *args):
        if version != 2 or after_writing:
            VersionedTable._write(table, df, version, *args)
        if version == 2:
            raise RuntimeError("power cut")

    table._write = failing_write


@pytest.fixture
def deliver(table, tmp_path):
    """Return a helper that appends rows to a job's input directory and processes them."""

    def write_and_process(job, rows):
        writer = table(job.input_schema, rows).write.format(job.input_format)
        writer.mode("append").save(f"{tmp_path}/inbox")
        return job.catch_up(f"{tmp_path}/inbox")

    return write_and_process


def test_item_is_eligible_only_within_rater_count_range(spark, tmp_path, deliver):
    job = RaterCounts(spark, f"{tmp_path}/job", SimilarityConfig(2, 2, 1))
    for count, (rating, mean) in enumerate([(4, 4.0), (0, 2.0), (5, 3.0)], start=1):
        counts_df = deliver(job, [(f"u\tA\t{rating}",), ("no rating",)])
        assert_rows(counts_df, [("A", count, mean, count == 2)])


def test_pairs_update_on_new_ratings_and_are_removed_when_item_exceeds_max_raters(
    spark, tmp_path, deliver
):
    def ingest_and_score(day, *ratings):
        rows = [
            (day * 100 + n, *rating, at(days=day), at())
            for n, rating in enumerate(ratings)
        ]
        return deliver(job, rows).select("item", "item2", "correlation")

    job = ItemSimilarities(spark, f"{tmp_path}/job", SimilarityConfig(2, 2, 2))
    correlated_ratings = [
        (user, item, float(user)) for user in (1, 2) for item in (7, 8, 9)
    ]
    assert_rows(
        ingest_and_score(5, *correlated_ratings),
        [(7, 8, 1.0), (7, 9, 1.0), (8, 9, 1.0)],
    )
    assert_rows(ingest_and_score(1, (1, 8, 5.0), (3, 9, 1.0)), [(7, 8, 1.0)])
    assert_rows(ingest_and_score(6, (1, 8, 5.0)), [(7, 8, -1.0)])


def test_backfill_rerun_ingests_only_new_rows(spark, table, tmp_path):
    job = RaterCounts(spark, str(tmp_path))
    for count in (2, 3, 3):
        counts_df = job.backfill(
            table(job.input_schema, [("u\tA\t4",)] * count), batches=1
        )
        assert_rows(counts_df.select("num_raters"), [(count,)])


def test_heavy_users_are_tracked_separately_but_still_scored(
    spark, tmp_path, deliver, small_tiles
):
    config = SimilarityConfig(2, 9, 3)
    latest_ratings = {}
    job = ItemSimilarities(spark, f"{tmp_path}/job", config)
    for day, ratings in enumerate(
        [random_ratings(1)[::3], random_ratings(1), random_ratings(2)]
    ):
        latest_ratings |= {rating[:2]: rating for rating in ratings}
        rows = [(n, *rating, at(days=day), at()) for n, rating in enumerate(ratings)]
        scores_df = deliver(job, rows)
    assert_rows(
        scores_df, brute_force_similarities(list(latest_ratings.values()), config)
    )
    assert job.scores.heavy_users.read().count() == 2


def test_small_batch_avoids_full_scan_and_updates_only_affected_pairs(
    spark, tmp_path, deliver
):
    job = ItemSimilarities(spark, f"{tmp_path}/job")
    deliver(
        job, [(n, n // 10, n % 10, float(n % 7), at(), at()) for n in range(20_000)]
    )
    read_near = job.store.events.read_near
    rows_read = []

    def read_near_spy(*args):
        rows_read.append(read_near(*args).count())
        return read_near(*args)

    job.store.events.read_near, job.store.events.read = read_near_spy, None
    scores_df = deliver(job, [(20_000, 5, 3, 1.5, at(days=1), at())])
    assert_rows(scores_df.selectExpr("count(*)", "min(size)"), [(45, 2000)])
    assert 0 < sum(rows_read) < 2000 and job.scores.tally.added_by(2).count() == 2 * 9
    assert job.scores.pairs.added_by(2).filter("NOT is_reset").count() == 9


def test_invalid_and_duplicate_rows_are_ignored_across_compactions(
    spark, tmp_path, deliver
):
    config = SimilarityConfig(2, 8, 2)
    latest_ratings = {}
    job = ItemSimilarities(spark, f"{tmp_path}/job", config)
    job.scores.tally.compact_after = job.scores.counts.compact_after = 1
    invalid_ratings = [
        (None, 1, 2.0),
        (1, None, 2.0),
        (1, 1, None),
        (1, 2, float("nan")),
    ]
    for day, ratings in enumerate([random_ratings(1), random_ratings(2)[::2], []]):
        latest_ratings |= {rating[:2]: rating for rating in ratings}
        rows = [
            (n, *rating, at(days=day), at())
            for n, rating in enumerate(ratings + invalid_ratings)
        ]
        assert_rows(
            deliver(job, rows * 2),
            brute_force_similarities(list(latest_ratings.values()), config),
        )


def checkin(checkin_id, user, venue, delay):
    return checkin_id, user, f"I'm at {venue} (1 Main St, New York)", at(), at(**delay)


def test_late_and_duplicate_visits_are_processed_once_without_state_store(
    spark, tmp_path, deliver
):
    def make_visit(day):
        return day, None, 7, at(days=day), at(days=day)

    job = VisitRecommendations(spark, f"{tmp_path}/job")
    deliver(job, [make_visit(0), make_visit(1), make_visit(1), make_visit(30)])
    recommendations_df = deliver(
        job, [make_visit(0), make_visit(2), make_visit(29), make_visit(30)]
    )
    assert_rows(recommendations_df, [(day, None, 7, []) for day in (0, 1, 2, 29, 30)])
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


def test_deleted_rating_stays_out_of_aggregates_after_late_upsert(
    spark, table, tmp_path, deliver
):
    job = RatingUpserts(spark, f"{tmp_path}/job")
    job.seed(
        table(
            SCHEMAS["ratings"],
            [(1, 1, 7, 1e300, at(), at()), (2, 2, 7, 1.1, at(), at())],
        )
    )
    invalid_row = (9, None, 7, "delete", None, at(), at())
    deliver(job, [(1, 1, 7, "delete", None, at(days=2), at()), invalid_row])
    assert collect_tuples(
        deliver(job, [(2, 1, 7, "set", 5.0, at(days=1), at()), invalid_row])
    ) == [(7, 1, 1.1)]
    assert collect_tuples(
        job.store.quarantine.read().select("change_id", "reason")
    ) == [(9, "missing_id")]
