"""Batch jobs that compute item similarities from rating files, rating tables or messages."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from itertools import pairwise
from typing import Literal, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from corate import config as presets
from corate.config import SimilarityConfig
from corate.functions.text import has_tab_or_newline
from corate.operators.extraction import (
    CHECKIN,
    REVIEW,
    SONG,
    MessageFormat,
    message_ratings,
)
from corate.operators.moments import aggregate_repeated_ratings
from corate.operators.similarity import (
    compute_entry_similarities,
    prepare_scoring_items,
)
from corate.sources import tsv
from corate.sources.lines import read_lines
from corate.sources.messages import as_messages
from corate.sources.ratings import STATUS_OK, RATING_COLUMNS, validate_ratings
from corate.storage import files
from corate.storage.scratch import (
    get_checkpoint_dir,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

logger = logging.getLogger(__name__)

REPORT_FILE = "_REPORT.json"

Source = Literal["table", "files"] | MessageFormat


class JobRequestError(ValueError):
    """Raised for an invalid job request, before any output is written."""


@dataclass(frozen=True)
class JobReport:
    """Input and output metrics for a job, stored alongside its output.

    Attributes:
        rating_rows: Number of valid ratings, before thresholds are applied.
        rejected_rows: Number of input rows that failed validation.
        kept_items: Number of items within the rater-count bounds, including those with no pairs.
        pairs: Number of output rows.
        undefined_correlations: Number of output rows whose correlation is ``NaN``.
    """

    rating_rows: int
    rejected_rows: int
    kept_items: int
    pairs: int
    undefined_correlations: int


def _nullify_rejected_rows(ratings: DataFrame) -> DataFrame:
    """Set all columns of rejected rows to null, so they aggregate into one row with their count."""
    validated_df = validate_ratings(ratings)
    is_valid = (col("status") == STATUS_OK) & ~has_tab_or_newline(col("item"))
    return validated_df.select(
        *(when(is_valid, col(name)).alias(name) for name in RATING_COLUMNS)
    )


def _count_rows_where(condition: Column) -> Column:
    """Count input rows by summing the weights of the aggregated rows matching ``condition``."""
    return coalesce(F.sum(when(condition, col("weight"))), lit(0))


def _write_report(spark: SparkSession, folder: str, **report_data: object) -> None:
    files.write_text(
        spark, f"{folder}/{REPORT_FILE}", json.dumps(report_data, indent=2)
    )


def write_similarity_files(
    ratings: DataFrame,
    output: str,
    config: SimilarityConfig = presets.DEFAULT,
    **lineage: str,
) -> JobReport:
    """Score all item pairs and publish them to a new directory as TSV files, with a report.

    Args:
        ratings: ``user_id``, ``item`` and ``rating``. Rows with a missing key, a missing or
            non-finite rating, or a tab or line break in the item are counted and dropped.
        lineage: Metadata stored in the report to identify the inputs that produced the output.
    """
    spark = ratings.sparkSession
    with files.publishing(spark, output) as folder, scratch_scope(spark):
        is_accepted = col("item").isNotNull()
        entries_df, input_metrics = materialize_with_metrics(
            aggregate_repeated_ratings(_nullify_rejected_rows(ratings)),
            rating_rows=_count_rows_where(is_accepted),
            rejected_rows=_count_rows_where(~is_accepted),
        )
        entries_df = entries_df.filter(is_accepted)
        items = prepare_scoring_items(entries_df, config)
        output_metrics = Observation()
        similarities_df = compute_entry_similarities(
            entries_df, config, items=items
        ).observe(
            output_metrics,
            expr("count(*) AS pairs"),
            expr("count_if(correlation IS NULL) AS undefined_correlations"),
        )
        tsv.write_similarities(similarities_df, folder)
        report = JobReport(
            **input_metrics, kept_items=items.count, **output_metrics.get
        )
        _write_report(
            spark, folder, **lineage, config=asdict(config), counts=asdict(report)
        )
    logger.info("wrote %s: %s", output, report)
    return report


@dataclass(frozen=True)
class JobDefinition:
    """The ratings source and default thresholds of a built-in job."""

    source: Source
    config: SimilarityConfig
    needs_ratings_output: bool = False


JOBS = {
    "item_similarities": JobDefinition("table", presets.DEFAULT),
    "movie_similarities": JobDefinition("files", presets.MOVIES),
    "book_similarities": JobDefinition("files", presets.BOOKS),
    "song_similarities": JobDefinition(SONG, presets.SONGS),
    "location_similarities": JobDefinition(
        CHECKIN, presets.PLACES, needs_ratings_output=True
    ),
    "review_similarities": JobDefinition(REVIEW, presets.REVIEWS),
}


@dataclass(frozen=True)
class TableLayout:
    """The file format and column names of an input table of ratings or messages."""

    file_format: str = "parquet"
    user: str = "user_id"
    item: str = "item_id"
    rating: str | None = "rating"
    text: str = "text"


@dataclass(frozen=True)
class JobRequest:
    """Parameters for one run of a built-in job.

    Attributes:
        job: A key in ``JOBS``.
        input: Path to rating files or to a table of ratings or messages, depending on the job.
        output: A new directory for the similarities.
        ratings_output: A separate new directory for the ratings extracted from messages.
        config: Overrides the job's default thresholds and prior.
        layout: The file format and column names of the input table.
        message_format: Overrides the job's default message format, for example to match check-ins
            in another city.
    """

    job: str
    input: str
    output: str
    ratings_output: str | None = None
    config: SimilarityConfig | None = None
    layout: TableLayout = TableLayout()
    message_format: MessageFormat | None = None

    def __post_init__(self) -> None:
        if self.job not in JOBS:
            raise JobRequestError(
                f"unknown job {self.job!r}; choose from {', '.join(JOBS)}"
            )
        if not self.input or not self.output:
            raise JobRequestError(f"{self.job} needs an input and an output")
        definition = JOBS[self.job]
        if definition.needs_ratings_output and not self.ratings_output:
            raise JobRequestError(
                f"{self.job} needs a second output, for the ratings that it finds"
            )
        if self.ratings_output and not isinstance(definition.source, MessageFormat):
            raise JobRequestError(f"{self.job} has no second output")
        if self.message_format and not isinstance(definition.source, MessageFormat):
            raise JobRequestError(f"{self.job} reads no messages")

    @property
    def source(self) -> Source:
        """The source type or message format used to read ratings from the input."""
        return self.message_format or JOBS[self.job].source

    @property
    def settings(self) -> SimilarityConfig:
        """The effective config: the override if set, otherwise the job's default."""
        return self.config or JOBS[self.job].config

    @property
    def origin(self) -> str:
        """A human-readable description of the output's lineage."""
        return f"{self.job} of {self.input}, read as {self.source} with {self.layout}"


def _load_ratings(spark: SparkSession, request: JobRequest) -> DataFrame:
    source, layout = request.source, request.layout
    if source == "files":
        return tsv.parse_rating_lines(read_lines(spark, request.input))
    input_df = spark.read.format(layout.file_format).load(request.input)
    if source == "table":
        return validate_ratings(input_df, layout.user, layout.item, layout.rating)
    return message_ratings(as_messages(input_df, layout.user, layout.text), source)


def _read_existing_report(
    spark: SparkSession, folder: str, **expected_metadata: object
) -> dict | None:
    """Return the report from a completed output directory, or None if the directory is missing.

    Raises:
        FileExistsError: The directory exists but has no report matching ``expected_metadata``.
    """
    if not files.exists(spark, folder):
        return None
    path = f"{folder}/{REPORT_FILE}"
    report_data = (
        json.loads(files.read_text(spark, path)) if files.exists(spark, path) else {}
    )
    if mismatched_keys := [
        name
        for name, value in expected_metadata.items()
        if report_data.get(name) != value
    ]:
        raise FileExistsError(
            f"{folder} exists and was not made from this {' and '.join(mismatched_keys)}"
        )
    return report_data


class _JobProgress(NamedTuple):
    """A request's lineage metadata and the state of its outputs from previous runs."""

    made_from: dict[str, str]
    report: JobReport | None
    lacks_ratings: bool

    @property
    def is_finished(self) -> bool:
        return self.report is not None and not self.lacks_ratings


def _get_job_progress(spark: SparkSession, request: JobRequest) -> _JobProgress:
    """Check which outputs are complete. Once all are, the input may be deleted but not modified."""
    lineage = {"origin": request.origin}
    ratings_output = request.ratings_output
    if has_input := bool(files.glob_paths(spark, request.input)):
        lineage["input"] = files.fingerprint(spark, request.input)
    report_data = _read_existing_report(
        spark, request.output, **lineage, config=asdict(request.settings)
    )
    lacks_ratings = (
        bool(ratings_output)
        and _read_existing_report(spark, ratings_output, **lineage) is None
    )
    progress = _JobProgress(
        lineage, report_data and JobReport(**report_data["counts"]), lacks_ratings
    )
    if not has_input and not progress.is_finished:
        raise JobRequestError(f"{request.job}: no input at {request.input}")
    return progress


def run_job(spark: SparkSession, request: JobRequest) -> JobReport:
    """Run one job, writing only the outputs that previous runs did not complete.

    Raises:
        FileExistsError: An existing output used different settings, or its input has changed.
    """
    lineage, report, lacks_ratings = progress = _get_job_progress(spark, request)
    if progress.is_finished:
        logger.info("keeping finished output %s", request.output)
        return report
    with scratch_scope(spark):
        ratings = _load_ratings(spark, request)
        if lacks_ratings:
            ratings = materialize(ratings)
            with files.publishing(spark, request.ratings_output) as folder:
                tsv.write_ratings(ratings, folder)
                _write_report(spark, folder, **lineage)
        return report or write_similarity_files(
            ratings, request.output, request.settings, **lineage
        )


def _validate_requests(spark: SparkSession, requests: Sequence[JobRequest]) -> None:
    """Check for a checkpoint directory, missing inputs, and overlapping or conflicting outputs."""
    get_checkpoint_dir(spark)
    output_paths = [
        path
        for request in requests
        for path in (request.output, request.ratings_output)
        if path
    ]
    output_dirs = sorted(files.qualify_path(spark, path) + "/" for path in output_paths)
    if any(
        next_dir.startswith(prev_dir) for prev_dir, next_dir in pairwise(output_dirs)
    ):
        raise JobRequestError("every output needs a folder of its own")
    for request in requests:
        _get_job_progress(spark, request)


def run_jobs(
    spark: SparkSession, requests: Sequence[JobRequest], parallel: int = 1
) -> list[JobReport]:
    """Validate all requests, then run the jobs. Call again to resume after an interruption.

    Args:
        parallel: Maximum number of concurrent jobs. Running several at once keeps executors busy
            during one job's small stages.
    """
    _validate_requests(spark, requests)
    if parallel <= 1:
        return [run_job(spark, request) for request in requests]
    with ThreadPoolExecutor(parallel) as pool:
        # Each job gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_job), spark, request)
            for request in requests
        ]
        return [future.result() for future in futures]
