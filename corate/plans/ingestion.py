"""Ingest raw lines and messages into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from corate.jobs import ingest
from corate.jobs.crawl import CrawlRecommender
from corate.plans import inputs
from corate.sources.archive import write_ordered_batches, restore_files
from corate.sources.ratings import STATUS_OK, RATING_COLUMNS
from corate.sources.warehouse import load_table


def rating_files_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the movie and book exports and return the load status of every line.

    Valid lines are written to a typed table and invalid lines are quarantined. Returns one row per
    ``source``, ``file_name`` and ``line_number``, with its ``status`` and, if that is ``ok``, its
    rating. Rerunning with the same ``output`` loads only new files.
    """
    output_dir = inputs.resolve_output_dir(spark, output)
    source_dirs = {}
    for source in ("movie", "book"):
        archive = load_table(spark, data_dir, f"{source}_rating_lines")
        source_dirs[source] = restore_files(archive, f"{output_dir}/{source}_exports")
    accepted, rejected = ingest.RatingFileStore(spark, output_dir).load(source_dirs)
    lines = accepted.withColumn("status", lit(STATUS_OK)).unionByName(
        rejected.withColumnRenamed("reason", "status"), allowMissingColumns=True
    )
    return lines.select("source", "file_name", "line_number", "status", *RATING_COLUMNS)


def scraped_messages_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse crawled JSON lines into a message table, keeping the latest version of each message.

    The crawl contains duplicate messages, as well as truncated lines and service notices, which are
    quarantined. The table can be used as input to any job that reads messages.
    """
    lines = load_table(spark, data_dir, "scraped_message_lines")
    return ingest.ingest_scraped_messages(
        lines, inputs.resolve_output_dir(spark, output)
    ).accepted


def message_ratings_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Extract ratings from messages into a table. Pass ``month`` to reprocess a single month.

    Regex matching is the expensive step of the message jobs, and this table lets downstream jobs
    skip it. It has one row per ``message_id`` and ``kind``: ``song``, ``checkin`` or ``review``.
    """
    messages = load_table(spark, data_dir, "messages")
    months = None if month is None else [month]
    return ingest.store_message_ratings(
        messages, inputs.resolve_output_dir(spark, output), months
    )


def crawl_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Build and publish neighbor lists for songs, venues and films from crawled JSON files.

    The archived lines are replayed into ``<output>/crawl`` in ``deliveries`` batches, and the lists
    are published after each batch. Returns up to ten rows per ``kind`` and ``item``, each with a
    ``neighbor``, its ``rank`` and ``score``, and the overlap ``size``.
    """
    output_dir = inputs.resolve_output_dir(spark, output)
    job = CrawlRecommender(spark, f"{output_dir}/crawl", output_dir)
    archive = load_table(spark, data_dir, "scraped_message_lines")
    job.refresh()
    for _ in write_ordered_batches(archive, job.crawl, deliveries):
        job.refresh()
    return job.lists.read()
