"""Command-line interface. Arguments are validated before Spark starts or any output is written."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, replace

from pyspark.sql import DataFrame, SparkSession

from corate.config import SimilarityConfig
from corate.jobs.crawl import SIMILARITY_SETTINGS_BY_KIND, CrawlRecommender
from corate.jobs.ingest import RatingFileStore
from corate.jobs.similarity import (
    JOBS,
    JobRequest,
    JobRequestError,
    TableLayout,
    run_jobs,
)
from corate.operators.extraction import CHECKIN, MessageFormat, checkins_in
from corate.operators.ranking import similar_to, top_neighbors, top_pairs
from corate.plans import all_queries
from corate.session import build_session
from corate.sources.tsv import SIMILARITY_FIELDS, read_similarities
from corate.storage.scratch import scratch_scope
from corate.storage.tables import publish
from corate.streaming.messages import MessageRatings, TrendingVenues, VenueNeighbors
from corate.streaming.ratings import ItemSimilarities, RaterCounts, RatingUpserts
from corate.streaming.visits import CovisitCounts, VisitRecommendations

STREAMING_JOBS = {
    "message_ratings": MessageRatings,
    "location_neighbors": VenueNeighbors,
    "trending_places": TrendingVenues,
    "rater_counts": RaterCounts,
    "item_similarities": ItemSimilarities,
    "rating_upserts": RatingUpserts,
    "visit_recommendations": VisitRecommendations,
    "covisits": CovisitCounts,
}

MEASURES = [
    name for name, data_type in SIMILARITY_FIELDS.items() if data_type == "double"
]
MAX_DISPLAY_ROWS = 100

# The callable that executes a command after its arguments have been validated.
Action = Callable[[SparkSession], None]


def _get_dataclass_options(
    arguments: argparse.Namespace, dataclass_type: type
) -> dict[str, object]:
    """Return the supplied CLI options that match the fields of a dataclass."""
    return {
        f.name: getattr(arguments, f.name)
        for f in fields(dataclass_type)
        if f.name in arguments
    }


def _publish_and_show(df: DataFrame, path: str | None) -> None:
    (df if path is None else publish(df, path)).show(MAX_DISPLAY_ROWS, truncate=False)


def _build_similarities_action(arguments: argparse.Namespace) -> Action:
    requests = []
    for job_args in arguments.job:
        if len(job_args) not in (3, 4):
            raise ValueError("--job takes NAME INPUT OUTPUT [RATINGS_OUTPUT]")
        request = JobRequest(
            *job_args,
            layout=TableLayout(**_get_dataclass_options(arguments, TableLayout)),
        )
        config = replace(
            request.settings, **_get_dataclass_options(arguments, SimilarityConfig)
        )
        if request.source == CHECKIN and "city" in arguments:
            request = replace(request, message_format=checkins_in(arguments.city))
        if "pattern" in arguments:
            custom_format = MessageFormat(
                "custom", **_get_dataclass_options(arguments, MessageFormat)
            )
            request = replace(request, message_format=custom_format)
        requests.append(replace(request, config=config))

    def run(spark: SparkSession) -> None:
        for request, report in zip(
            requests, run_jobs(spark, requests, arguments.parallel)
        ):
            print(
                json.dumps(
                    {"job": request.job, "output": request.output, **asdict(report)}
                )
            )

    return run


def _rank(arguments: argparse.Namespace) -> Action:
    def run(spark: SparkSession) -> None:
        similarities_df = read_similarities(spark, arguments.input)
        rank_args = (arguments.measure, arguments.k)
        if arguments.item is not None:
            ranked_df = similar_to(similarities_df, arguments.item, *rank_args)
        else:
            ranked_df = (top_neighbors if arguments.per_item else top_pairs)(
                similarities_df, *rank_args
            )
        result_df = ranked_df.select("item", "rank", "item2", "similarity", "size")
        _publish_and_show(result_df, arguments.output)

    return run


def _build_ingest_action(arguments: argparse.Namespace) -> Action:
    def run(spark: SparkSession) -> None:
        tables = RatingFileStore(spark, arguments.output).load(dict(arguments.source))
        print(
            json.dumps(
                {name: table.count() for name, table in tables._asdict().items()}
            )
        )

    return run


def _build_crawl_action(arguments: argparse.Namespace) -> Action:
    if (arguments.kind is None) != (arguments.item is None):
        raise ValueError("--kind and --item go together")

    def run(spark: SparkSession) -> None:
        job = CrawlRecommender(spark, arguments.input, arguments.output)
        job.refresh()
        if arguments.item is not None:
            job.similar_to(arguments.kind, arguments.item).show(truncate=False)

    return run


def _build_stream_action(arguments: argparse.Namespace) -> Action:
    job_class = STREAMING_JOBS[arguments.name]
    if arguments.seed and not hasattr(job_class, "seed"):
        raise ValueError(f"{arguments.name} starts from nothing and takes no --seed")

    def run(spark: SparkSession) -> None:
        job = job_class(spark, arguments.output)
        if arguments.seed:
            with scratch_scope(spark):
                job.seed(spark.read.parquet(arguments.seed))
        stream_df = job.watch(arguments.input, arguments.files_per_batch)
        job.start(stream_df, arguments.every).awaitTermination()

    return run


def _build_query_action(arguments: argparse.Namespace) -> Action:
    query = all_queries()[arguments.name]
    supported_options = list(inspect.signature(query).parameters)[2:]
    options = dict(arguments.options)
    if unknown_options := sorted(set(options) - set(supported_options)):
        raise ValueError(
            f"{arguments.name} takes the options {supported_options}, not {unknown_options}"
        )
    if "output" in supported_options:
        options.setdefault("output", f"{arguments.output}/stored")

    def run(spark: SparkSession) -> None:
        with scratch_scope(spark):
            _publish_and_show(
                query(spark, arguments.data, **options), f"{arguments.output}/result"
            )

    return run


def _format_query_catalog() -> str:
    summaries = (
        f"  {name}\n      {inspect.getdoc(query).splitlines()[0]}"
        for name, query in all_queries().items()
    )
    return "queries:\n" + "\n".join(summaries)


def _add_similarity_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--job",
        action="append",
        nargs="+",
        required=True,
        metavar=("NAME INPUT OUTPUT", "RATINGS_OUTPUT"),
        help=f"may be repeated; NAME is one of {', '.join(JOBS)}",
    )
    parser.add_argument(
        "--parallel", type=int, default=1, help="how many jobs may run at once"
    )
    parser.add_argument(
        "--city", help="whose venues location_similarities compares (New York)"
    )
    threshold_group = parser.add_argument_group(
        "thresholds and prior, in place of each job's own"
    )
    threshold_group.add_argument("--min-raters", type=int)
    threshold_group.add_argument("--max-raters", type=int)
    threshold_group.add_argument(
        "--no-max-raters", dest="max_raters", action="store_const", const=None
    )
    threshold_group.add_argument("--min-intersection", type=int)
    threshold_group.add_argument("--min-common-users", type=int)
    threshold_group.add_argument("--prior-count", type=float)
    threshold_group.add_argument("--prior-correlation", type=float)
    message_group = parser.add_argument_group(
        "other messages for a message job to look for"
    )
    message_group.add_argument(
        "--pattern", help="a regular expression with a group for the item"
    )
    message_group.add_argument("--item-groups", type=int, nargs="+", help="default: 1")
    message_group.add_argument(
        "--rating-group", type=int, help="without it, every message rates 1"
    )
    message_group.add_argument(
        "--keyword", help="text that every match contains, to skip others fast"
    )
    message_group.add_argument("--count-repeats", dest="distinct", action="store_false")
    layout_group = parser.add_argument_group("input tables of ratings or messages")
    layout_group.add_argument(
        "--format", dest="file_format", help="parquet (default), orc or json"
    )
    for column in ("user", "item", "rating", "text"):
        default = getattr(TableLayout, column)
        layout_group.add_argument(
            f"--{column}-column", dest=column, help=f"default: {default}"
        )
    layout_group.add_argument(
        "--implicit",
        dest="rating",
        action="store_const",
        const=None,
        help="every row rates 1",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser("corate", description="Item similarity on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    similarities_parser = subparsers.add_parser(
        "similarities",
        help="run similarity jobs; after a stop, the same command does the rest",
        argument_default=argparse.SUPPRESS,
    )
    _add_similarity_options(similarities_parser)
    similarities_parser.set_defaults(command=_build_similarities_action)

    rank_parser = subparsers.add_parser(
        "rank", help="list the best pairs or neighbors in similarity files"
    )
    rank_parser.add_argument(
        "--input", required=True, help="the output of a similarity job"
    )
    scope_group = rank_parser.add_mutually_exclusive_group()
    scope_group.add_argument("--item", help="list the neighbors of this item")
    scope_group.add_argument(
        "--per-item", action="store_true", help="list those of every item"
    )
    rank_parser.add_argument(
        "--measure", choices=MEASURES, default="regularized_correlation"
    )
    rank_parser.add_argument("-k", type=int, default=10, help="the length of a list")
    rank_parser.add_argument(
        "--output", help=f"store all rows there; only {MAX_DISPLAY_ROWS} are printed"
    )
    rank_parser.set_defaults(command=_rank)

    ingest_parser = subparsers.add_parser(
        "ingest", help="load new rating files into a typed table"
    )
    ingest_parser.add_argument(
        "--source", action="append", nargs=2, required=True, metavar=("NAME", "FOLDER")
    )
    ingest_parser.add_argument("--output", required=True)
    ingest_parser.set_defaults(command=_build_ingest_action)

    crawl_parser = subparsers.add_parser(
        "crawl", help="publish similar items from new scraped messages"
    )
    crawl_parser.add_argument(
        "--input", required=True, help="the folder of the crawl's JSON files"
    )
    crawl_parser.add_argument("--output", required=True)
    crawl_parser.add_argument(
        "--kind",
        choices=[message_format.kind for message_format in SIMILARITY_SETTINGS_BY_KIND],
    )
    crawl_parser.add_argument(
        "--item", help="then show the published list of this item"
    )
    crawl_parser.set_defaults(command=_build_crawl_action)

    stream_parser = subparsers.add_parser(
        "stream", help="keep tables current from arriving files"
    )
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--input", required=True, help="the folder in which files arrive"
    )
    stream_parser.add_argument(
        "--output", required=True, help="the folder for tables and checkpoint"
    )
    stream_parser.add_argument(
        "--every", help='such as "5 minutes"; without it, catch up and stop'
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--seed",
        help="a log to start from, for rating_upserts and visit_recommendations",
    )
    stream_parser.set_defaults(command=_build_stream_action)

    query_parser = subparsers.add_parser(
        "query",
        help="run a ready-made query on a folder of warehouse tables",
        epilog=_format_query_catalog(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("--data", required=True, help="the folder of the tables")
    query_parser.add_argument("--output", required=True)
    query_parser.add_argument(
        "--options", type=json.loads, default={}, help='JSON, such as {"k": 5}'
    )
    query_parser.set_defaults(command=_build_query_action)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    try:
        action = arguments.command(arguments)
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("corate").setLevel(logging.INFO)
    try:
        action(build_session())
    except (JobRequestError, FileExistsError) as exc:
        parser.exit(1, f"corate: {exc}\n")
