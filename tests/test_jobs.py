"""Tests for the similarity jobs and the CLI. All messages are synthetic test data."""

import json
from dataclasses import replace

import pytest

from corate import read_similarities
from corate.config import BOOKS, MOVIES
from corate.jobs.similarity import (
    JobReport,
    JobRequest,
    run_job,
    run_jobs,
    write_similarity_files,
)
from corate.sources import tsv
from tests.support import (
    RATINGS_SCHEMA,
    TINY_RATINGS,
    assert_rows,
    at,
    brute_force_similarities,
    collect_tuples,
)

CHECKINS = [
    (user, f"I'm at {venue} (1 Main St, New York)")
    for user in (1, 2, 2)
    for venue in "AB"
]


@pytest.fixture
def rating_file(tmp_path):
    lines = [
        "user\ttitle\trating",
        "",
        *("\t".join(map(str, row)) for row in TINY_RATINGS),
    ]
    (tmp_path / "ratings.tsv").write_text("\n".join(lines))
    return f"{tmp_path}/ratings.tsv"


@pytest.fixture
def message_table(table, tmp_path):
    rows = [*CHECKINS, (3, "I'm at Lonely (1 Main St, New York)")]
    table("user_id bigint, text string", rows).write.parquet(f"{tmp_path}/messages")
    return f"{tmp_path}/messages"


def read_output_lines(output_dir):
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )


def test_file_job_writes_scores_and_counts_rejected_rows(spark, rating_file, tmp_path):
    report = run_job(
        spark, JobRequest("book_similarities", rating_file, f"{tmp_path}/out")
    )
    assert report == JobReport(
        16, rejected_rows=2, kept_items=4, pairs=6, undefined_correlations=3
    )
    assert_rows(
        read_similarities(spark, f"{tmp_path}/out"),
        brute_force_similarities(TINY_RATINGS, BOOKS),
    )


def test_run_job_triggers_bounded_number_of_spark_jobs(spark, rating_file, tmp_path):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "counted")
    run_job(spark, JobRequest("book_similarities", rating_file, f"{tmp_path}/out"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("counted")) <= 12


def test_rejects_rows_that_cannot_be_scored_or_written(table, tmp_path):
    invalid_rows = [
        (None, "A", 1.0),
        ("u1", "", 1.0),
        ("u1", "A", float("nan")),
        ("u1", "two\nlines", 1.0),
    ]
    report = write_similarity_files(
        table(RATINGS_SCHEMA, TINY_RATINGS + invalid_rows), f"{tmp_path}/out", MOVIES
    )
    assert (report.rating_rows, report.rejected_rows, report.pairs) == (16, 4, 8)


def test_interrupted_batch_resumes_without_rewriting_completed_outputs(
    spark, rating_file, message_table, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    requests = [
        JobRequest("movie_similarities", rating_file, f"{output_dir}/movies"),
        JobRequest(
            "location_similarities",
            message_table,
            f"{output_dir}/places",
            f"{output_dir}/checkins",
        ),
    ]
    original_write = tsv.write_similarities

    def interrupt_after_writing_places(similarities, path):
        original_write(similarities, path)
        if (output_dir / "checkins").exists():
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tsv, "write_similarities", interrupt_after_writing_places)
        run_jobs(spark, requests)
    assert sorted(path.name for path in output_dir.iterdir()) == ["checkins", "movies"]
    committed_files = sorted(output_dir.glob("*/part-*"))

    assert run_jobs(spark, requests) == [
        JobReport(16, 2, 7, 8, 5),
        JobReport(5, 0, 2, 1, 1),
    ]
    assert set(committed_files) < set(output_dir.glob("*/part-*"))
    visits = ["1\tA", "1\tB", "2\tA", "2\tB", "3\tLonely"]
    assert read_output_lines(output_dir / "checkins") == [
        f"{visit}\t1" for visit in visits
    ]
    places_df = read_similarities(spark, f"{output_dir}/places")
    assert_rows(places_df, [("A", "B", None, None, 1.0, 1.0, 2, 2, 2)])


def test_rerun_fails_when_config_has_changed(spark, rating_file, tmp_path):
    request = JobRequest("book_similarities", rating_file, f"{tmp_path}/out")
    run_job(spark, request)
    with pytest.raises(FileExistsError):
        run_job(spark, replace(request, config=MOVIES))


def test_rerun_fails_when_input_has_changed(spark, rating_file, tmp_path):
    request = JobRequest("book_similarities", rating_file, f"{tmp_path}/out")
    assert run_job(spark, request) == run_job(spark, request)
    with open(rating_file, "a") as input_file:
        input_file.write("\nu9\tA\t1")
    with pytest.raises(FileExistsError, match="input"):
        run_job(spark, request)


def test_rerun_writes_missing_side_output(spark, message_table, tmp_path):
    request = JobRequest(
        "location_similarities", message_table, f"{tmp_path}/a", f"{tmp_path}/b"
    )
    report = run_job(spark, request)
    assert run_job(spark, replace(request, ratings_output=f"{tmp_path}/c")) == report
    assert read_output_lines(tmp_path / "c") == read_output_lines(tmp_path / "b") != []


def test_job_succeeds_with_no_pairs(table, tmp_path):
    report = write_similarity_files(
        table(RATINGS_SCHEMA, TINY_RATINGS), f"{tmp_path}/a"
    )
    assert report == JobReport(16, 0, 3, 0, 0)
    assert write_similarity_files(
        table(RATINGS_SCHEMA, []), f"{tmp_path}/b"
    ) == JobReport(0, 0, 0, 0, 0)
