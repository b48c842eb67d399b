"""Load raw exports into typed tables, quarantining invalid records.

Each job writes ``<root>/accepted`` and ``<root>/quarantine`` and is idempotent: rerunning it on the
same input adds no duplicates, whether or not the previous run finished.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when

from corate.functions.scalars import utc_month
from corate.operators.extraction import RATING_FORMATS, MessageFormat, extract_ratings
from corate.operators.skew import lookup_join
from corate.sources import tsv
from corate.sources.lines import list_files, read_lines, with_line_numbers
from corate.sources.messages import MESSAGE_COLUMNS, parse_scraped_lines
from corate.sources.ratings import STATUS_OK
from corate.storage import files
from corate.storage.scratch import materialize, scratch_scope
from corate.storage.tables import MergeTable, PartitionedTable, VersionedTable

_FILE_KEY_COLUMNS = ["source", "path"]
_MANIFEST_SCHEMA = "source string, folder string, path string, modified_at timestamp"
_LINEAGE_SCHEMA = "source string, file_name string, line_number bigint"
_RATINGS_SCHEMA = f"{_LINEAGE_SCHEMA}, user_id string, item string, rating double"
_REJECTED_LINES_SCHEMA = f"{_LINEAGE_SCHEMA}, line string, reason string"
_MESSAGE_RATINGS_SCHEMA = (
    "message_id bigint, kind string, user_id bigint, item string, rating double, "
    "created_at timestamp, month string"
)


class IngestResult(NamedTuple):
    """The accepted and quarantined records from all loads so far."""

    accepted: DataFrame
    quarantine: DataFrame


class Manifest(VersionedTable):
    """Tracks the files in each load. Files are keyed by source and path, and ingested only once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _MANIFEST_SCHEMA)

    def record_new_files(self, source_dirs: Mapping[str, str]) -> int:
        """Record the new files in each source directory as a new version and return its number."""
        listing_dfs = (
            list_files(self.spark, directory).withColumns(
                {
                    "source": lit(source),
                    "folder": lit(files.qualify_path(self.spark, directory)),
                }
            )
            for source, directory in source_dirs.items()
        )
        current_files_df = reduce(DataFrame.union, listing_dfs)
        version = self.next_version()
        self.append(
            current_files_df.join(self.read(), _FILE_KEY_COLUMNS, "left_anti"), version
        )
        return version

    def lines(
        self, version: int, add_line_numbers: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | None:
        """Return the lines of a version's files with their ``source``, or None if it has no files.

        Args:
            add_line_numbers: Applied to each directory's lines while they are still in read order.
        """
        manifest_df = self.added_by(version)
        directories_df = manifest_df.groupBy("source", "folder").agg(
            F.min(unix_micros("modified_at"))
        )
        line_dfs = []
        for source, directory, min_modified_micros in directories_df.collect():
            # Prune files older than this version's oldest file in the directory without opening them.
            is_recent = col("modified_at") >= timestamp_micros(lit(min_modified_micros))
            numbered_df = add_line_numbers(
                read_lines(self.spark, directory).filter(is_recent)
            )
            line_dfs.append(numbered_df.withColumn("source", lit(source)))
        return (
            lookup_join(
                reduce(DataFrame.union, line_dfs),
                manifest_df,
                _FILE_KEY_COLUMNS,
                "semi",
            )
            if line_dfs
            else None
        )


class RatingFileStore:
    """Loads TSV rating files into a typed table partitioned by source.

    Every row includes its ``file_name`` and ``line_number`` for lineage. Malformed lines are
    quarantined unchanged, with a ``reason``. Each load first records its files in the
    ``<root>/manifest`` table, so the next run can resume an interrupted load.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.manifest = Manifest(spark, f"{root}/manifest")
        self.accepted = VersionedTable(
            spark, f"{root}/accepted", _RATINGS_SCHEMA, ["source"]
        )
        self.quarantine = VersionedTable(
            spark, f"{root}/quarantine", _REJECTED_LINES_SCHEMA
        )

    def load(self, source_dirs: Mapping[str, str]) -> IngestResult:
        """Load new files from ``source_dirs``, a mapping of source name to directory."""
        self._complete(self.manifest.next_version() - 1)
        self._complete(self.manifest.record_new_files(source_dirs))
        return IngestResult(self.accepted.read(), self.quarantine.read())

    def _complete(self, version: int) -> None:
        """Parse and load the files of a manifest version, unless it is already committed."""
        if self.quarantine.has(version):
            return
        with scratch_scope(self.spark):
            if (lines_df := self.manifest.lines(version, with_line_numbers)) is None:
                return
            parsed_df = tsv.parse_rating_lines(lines_df)
            is_valid = col("status") == STATUS_OK
            self.accepted.append(parsed_df.filter(is_valid), version)
            rejected_df = parsed_df.filter(~is_valid).withColumnRenamed(
                "status", "reason"
            )
            self.quarantine.append(rejected_df, version)


def _get_latest_messages(messages: DataFrame) -> DataFrame:
    latest_record = F.max(struct("line_id", *MESSAGE_COLUMNS[1:])).alias("newest")
    return (
        messages.groupBy("message_id")
        .agg(latest_record)
        .select("message_id", "newest.*")
    )


def ingest_scraped_messages(lines_df: DataFrame, root: str) -> IngestResult:
    """Upsert scraped messages by ID, keeping the valid record with the highest ``line_id``.

    Args:
        lines_df: The raw JSON ``line`` and its ``line_id``, which is its position in the crawl.
    """
    spark = lines_df.sparkSession
    messages_table = MergeTable(
        spark,
        f"{root}/accepted",
        "message_id bigint, user_id bigint, text string, created_at timestamp, line_id bigint",
        _get_latest_messages,
    )
    quarantine_table = VersionedTable(
        spark, f"{root}/quarantine", "line_id bigint, line string"
    )
    with scratch_scope(spark):
        parsed_df = parse_scraped_lines(lines_df)
        parsed_df = materialize(
            parsed_df.withColumn("line", when(~col("is_valid"), col("line")))
        )
        incoming_df = _get_latest_messages(parsed_df.filter("is_valid"))
        existing_by_id = lookup_join(
            messages_table.read(), incoming_df, "message_id", "left_semi"
        ).groupBy("message_id")
        joined_df = incoming_df.join(
            existing_by_id.agg(F.max("line_id").alias("known_id")), "message_id", "left"
        )
        messages_table.merge(joined_df.filter("known_id IS NULL OR line_id > known_id"))
        rejected_df = parsed_df.filter("NOT is_valid")
        quarantine_table.append(
            rejected_df.join(quarantine_table.read(), "line_id", "left_anti")
        )
    return IngestResult(
        messages_table.current().select(*MESSAGE_COLUMNS), quarantine_table.read()
    )


def store_message_ratings(
    messages: DataFrame,
    path: str,
    months: Sequence[str] | None = None,
    formats: Sequence[MessageFormat] = RATING_FORMATS,
) -> DataFrame:
    """Extract ratings from distinct messages into a table partitioned by UTC month and kind.

    Args:
        months: The month partitions to overwrite, such as ``2024-10``. Other partitions are left
            unchanged. By default, the whole table is overwritten.

    Returns:
        The full table after the write.
    """
    table = PartitionedTable(
        messages.sparkSession, path, _MESSAGE_RATINGS_SCHEMA, ["month", "kind"]
    )
    with_month_df = messages.select(
        *MESSAGE_COLUMNS, utc_month(col("created_at")).alias("month")
    )
    ratings_df = extract_ratings(with_month_df, formats).distinct()
    if months is None:
        table.replace(ratings_df)
    else:
        table.replace_partitions(ratings_df, months)
    return table.read().drop("month")
