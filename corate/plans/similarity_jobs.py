"""Run the similarity jobs on warehouse tables and read their output back as DataFrames.

The output files have one line per pair: ``item`` < ``item2``, the four similarity scores, the
co-rating count as ``size``, and the rating count of each item.
"""

from __future__ import annotations

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from corate.config import SimilarityConfig
from corate.jobs.similarity import JOBS, JobRequest, run_job, run_jobs
from corate.operators.similarity import regularize
from corate.plans import inputs
from corate.sources.archive import restore_lines
from corate.sources.tsv import read_similarities
from corate.sources.warehouse import load_table, table_path

INPUT_TABLES = {
    "item_similarities": "ratings",
    "movie_similarities": "movie_rating_lines",
    "book_similarities": "book_rating_lines",
    "song_similarities": "messages",
    "location_similarities": "messages",
    "review_similarities": "messages",
}


def _build_job_request(
    spark: SparkSession,
    data_dir: str,
    job_name: str,
    output: str,
    config: SimilarityConfig | None = None,
) -> JobRequest:
    """Build a request for ``<output>/<job_name>``, next to restored exports and ``checkins``."""
    job_spec = JOBS[job_name]
    table = INPUT_TABLES[job_name]
    if job_spec.source == "files":
        input_path = restore_lines(
            load_table(spark, data_dir, table), f"{output}/{table}"
        )
    else:
        input_path = table_path(data_dir, table)
    checkins_path = f"{output}/checkins" if job_spec.needs_ratings_output else None
    return JobRequest(
        job_name, input_path, f"{output}/{job_name}", checkins_path, config
    )


def _run_and_read_similarities(
    spark: SparkSession,
    data_dir: str,
    job_name: str,
    output: str | None,
    config: SimilarityConfig | None = None,
) -> DataFrame:
    request = _build_job_request(
        spark, data_dir, job_name, inputs.resolve_output_dir(spark, output), config
    )
    run_job(spark, request)
    return read_similarities(spark, request.output)


def item_similarities(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: SimilarityConfig | None = None,
) -> DataFrame:
    """Run the generic job on all valid rows of the shop rating log, with strict default thresholds.

    Duplicate rows and re-ratings all count. An item needs 3 to 10,000 ratings and a pair needs 50
    co-ratings, so only well-supported scores remain. Item ids are compared as strings.
    """
    return _run_and_read_similarities(
        spark, data_dir, "item_similarities", output, config
    )


def movie_similarities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute similarities for all co-rated movies in the movie exports, with no thresholds.

    Malformed lines are counted in the report and dropped. A single co-rating is enough for a pair,
    so the output grows quadratically with the number of titles the most active user has rated.
    """
    return _run_and_read_similarities(spark, data_dir, "movie_similarities", output)


def book_similarities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute book similarities from the book exports, excluding rare books and bestsellers.

    The data is sparse, so two co-ratings are enough for a pair. A book needs 2 to 1,000 ratings,
    and 0 is a valid rating.
    """
    return _run_and_read_similarities(spark, data_dir, "book_similarities", output)


def song_similarities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute song similarities from the song ratings in messages.

    Songs are keyed by title and artist, and ratings are not deduplicated. A song needs 2 to 1,000
    ratings and a pair needs 5 co-ratings.
    """
    return _run_and_read_similarities(spark, data_dir, "song_similarities", output)


def location_similarities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute New York venue similarities from check-ins, and also write the check-ins.

    A user's visits to a venue are deduplicated to one implicit rating of 1. Correlation is
    therefore undefined and cosine similarity is always 1, so only Jaccard is informative. A venue
    needs 2 to 1,000 visitors and a pair needs 2 visitors in common.
    """
    return _run_and_read_similarities(spark, data_dir, "location_similarities", output)


def review_similarities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute movie similarities from the star reviews in messages.

    Identical ratings by a user are deduplicated, but conflicting ratings all count. A movie needs
    2 to 1,000 ratings and a pair needs 2 co-ratings.
    """
    return _run_and_read_similarities(spark, data_dir, "review_similarities", output)


def similarity_jobs_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the five file- and message-based jobs and report their input and output counts.

    A rerun with the same ``output`` skips completed jobs and runs the rest. Returns one row per
    ``job``, with the counts from its ``JobReport``.
    """
    output_dir = inputs.resolve_output_dir(spark, output)
    job_names = [
        job_name for job_name, job_spec in JOBS.items() if job_spec.source != "table"
    ]
    requests = [
        _build_job_request(spark, data_dir, job_name, output_dir)
        for job_name in job_names
    ]
    reports = run_jobs(spark, requests, parallel=len(requests))
    rows = [
        {"job": job_name, **asdict(report)}
        for job_name, report in zip(job_names, reports)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).drop("rejected_rows")


def similarity_files_rescore(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prior_count: float = 50.0,
    prior_correlation: float = 0.0,
) -> DataFrame:
    """Rescore the published book similarities with a stronger prior, using only the output files.

    Regularization needs only a pair's correlation and size, so trying another prior costs one scan
    of the output instead of a full rerun.
    """
    published_df = book_similarities(spark, data_dir, output)
    rescored_df = regularize(published_df, prior_count, prior_correlation)
    return rescored_df.select(
        "item", "item2", "size", "correlation", "regularized_correlation"
    )
