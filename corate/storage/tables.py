"""Versioned tables with atomic commits, so that a failed write never affects readers.

Each write goes to its own directory and becomes visible only once its commit marker exists.
Nothing is modified in place or deleted. A table supports one writer at a time. Data is stored as
plain Parquet files, and Spark does all reading, merging and writing.

* ``publish`` overwrites a whole table.
* ``VersionedTable`` supports exactly-once batch appends.
* ``MergeTable`` merges appended rows by key on read, for counters and upserts.
* ``ReplaceableTable`` replaces all rows for given keys, such as the pairs of an item.
* ``PartitionedTable`` overwrites whole partitions, such as a month.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, unix_date, xxhash64
from pyspark.sql.types import StructType

from corate.storage import files

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")
_COMMIT_MARKER = "_COMMITTED"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"(.*/version=(\d+)-(full|delta)-\w+)/{_COMMIT_MARKER}"
)

# Part of the storage layout: changing either value requires rebuilding existing tables.
HASH_BUCKETS = 32
DAY_BUCKETS = 1024


def hash_bucket(key: str) -> Column:
    """Return a bucket expression that hash-partitions a table by ``key``."""
    return pmod(xxhash64(key), lit(HASH_BUCKETS)).cast("int")


def day_bucket(day: Column) -> Column:
    """Return a bucket expression with one bucket per day, wrapping after nearly three years."""
    return coalesce(pmod(unix_date(day), lit(DAY_BUCKETS)), lit(0))


class Version(NamedTuple):
    """A committed write: either a full snapshot or a delta on top of earlier versions."""

    number: int
    is_full: bool
    folder: str


def _list_committed_versions(spark: SparkSession, path: str) -> list[Version]:
    if _GLOB_CHARACTER.search(path):
        raise ValueError(f"Spark would read this table's path as a pattern: {path}")
    versions_by_number: dict[int, Version] = {}
    for marker in files.glob_paths(spark, f"{path}/version=*/{_COMMIT_MARKER}"):
        folder, number, kind = _VERSION_FOLDER_PATTERN.fullmatch(marker).groups()
        versions_by_number.setdefault(
            int(number), Version(int(number), kind == "full", folder)
        )
    return sorted(versions_by_number.values())


def _read_folders(
    spark: SparkSession, base_path: str, folders: Sequence[str], schema: StructType
) -> DataFrame:
    if not folders:
        # The filter tells the optimizer that the relation is empty, so it eliminates joins with it.
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(0).select(*null_columns).filter("false")
    return (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*folders)
        .select(schema.names)
    )


class VersionedTable:
    """A table that is overwritten or appended to in numbered, atomic commits.

    Writes are idempotent: a write with an existing version number is skipped. A job that numbers
    its writes by batch can therefore be retried after a crash without double-counting a batch.

    Args:
        bucket: Expression that partitions each version, so that ``read_near`` can prune buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        bucket: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.bucket = bucket

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return _list_committed_versions(self.spark, self.path)

    def live_versions(self, as_of: int | None = None) -> list[Version]:
        """Return the latest snapshot and later deltas. A retention policy may remove older ones."""
        versions = [v for v in self.versions() if as_of is None or v.number <= as_of]
        return versions[
            max((i for i, v in enumerate(versions) if v.is_full), default=0) :
        ]

    def next_version(self) -> int:
        """Return the version number that follows the latest commit."""
        return max((version.number for version in self.versions()), default=-1) + 1

    def has(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        return version < self.next_version()

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or at version ``as_of``."""
        folders = [version.folder for version in self.live_versions(as_of)]
        return _read_folders(self.spark, self.path, folders, self.schema)

    def read_near(self, df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Like ``read``, but scan only the buckets that the rows of ``df`` map to."""
        buckets = [bucket for (bucket,) in df.select(self.bucket).distinct().collect()]
        folders = [version.folder for version in self.live_versions(as_of)]
        schema = StructType([*self.schema]).add("bucket", "integer")
        table_df = _read_folders(self.spark, self.path, folders, schema)
        return table_df.filter(col("bucket").isin(buckets)).drop("bucket")

    def added_by(self, version: int) -> DataFrame:
        """Return the rows written by a single version."""
        folders = [v.folder for v in self.versions() if v.number == version]
        return _read_folders(self.spark, self.path, folders, self.schema)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, version, "full")

    def append(
        self, df: DataFrame, version: int | None = None, is_arranged: bool = False
    ) -> None:
        """Append ``df`` to the table.

        Args:
            is_arranged: Skip the shuffle because each partition already spans only a few buckets.
        """
        self._write(df, version, "delta", "", is_arranged)

    def _write(
        self,
        df: DataFrame,
        version: int | None,
        kind: str,
        note: str = "",
        is_arranged: bool = False,
    ) -> None:
        version_number = self.next_version() if version is None else version
        if self.has(version_number):
            return
        folder = files.unique_child_path(
            self.path, f"version={version_number:010d}-{kind}"
        )
        df = df.select(self.schema.names)
        partition_columns = self.partition_by
        if self.bucket is not None:
            df = df.withColumn("bucket", self.bucket)
            partition_columns = [*partition_columns, "bucket"]
            if is_arranged:
                df = df.sortWithinPartitions(*partition_columns, *self.schema.names)
            else:
                df = df.hint("rebalance", "bucket")
        df.write.partitionBy(partition_columns).parquet(folder)
        files.write_text(self.spark, f"{folder}/{_COMMIT_MARKER}", note)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return the newly committed snapshot."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot written by ``publish``. Each one is a plain Parquet directory."""
    versions = _list_committed_versions(spark, path)
    if not versions or not versions[-1].is_full:
        raise FileNotFoundError(f"no table has been published at {path}")
    return spark.read.parquet(versions[-1].folder)


class MergeTable(VersionedTable):
    """A merge-on-read table whose write cost scales with the update size, not the table size.

    Updates are appended as deltas, and ``combine`` reduces them to one row per key on read, for
    example by summing or keeping the latest. Every ``compact_after`` versions the table is
    compacted into a new snapshot, provided that the deltas have reached a tenth of the base size.
    This avoids rewriting a large table for a few small batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        compact_after: int = 16,
        bucket: Column | None = None,
    ) -> None:
        super().__init__(spark, path, schema, bucket=bucket)
        self.combine = combine
        self.compact_after = compact_after

    def current(self, as_of: int | None = None) -> DataFrame:
        """Return one row per key. To merge only some keys, filter ``read()`` and ``combine`` it."""
        return self.combine(self.read(as_of)).select(self.schema.names)

    def _is_due(self) -> bool:
        versions = self.live_versions()
        if not versions or len(versions) % self.compact_after:
            return False
        sizes = [files.size(self.spark, version.folder) for version in versions]
        return len(versions) == 1 or 10 * sum(sizes[1:]) >= sizes[0]

    def merge(
        self, df: DataFrame, version: int | None = None, is_arranged: bool = False
    ) -> None:
        """Merge ``df`` into the table, compacting if due. See ``append`` for the arguments."""
        if self._is_due():
            self.replace(
                self.combine(self.read().union(df.select(self.schema.names))), version
            )
        else:
            self.append(df, version, is_arranged)


def make_sum_combiner(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``MergeTable`` combiner that groups by ``keys`` and sums all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*totals)

    return combine


class ReplaceableTable(MergeTable):
    """A table whose updates replace all rows for given keys without rewriting existing data.

    An update appends its new rows plus a tombstone (``is_reset``) for each key, which invalidates
    that key's older rows.

    Args:
        key: The key columns.
        second_key: Other columns that hold the same keys, as with the two items of a pair. A row
            is replaced when either of its keys is.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        second_key: Sequence[str] = (),
    ) -> None:
        versioned_schema = f"{schema}, written_in bigint, is_reset boolean"
        super().__init__(spark, path, versioned_schema, self._drop_replaced)
        self.key = list(key)
        self.second_key = list(second_key)
        self.columns = StructType.fromDDL(schema).names

    def _drop_replaced(self, df: DataFrame) -> DataFrame:
        tombstones_df = df.filter("is_reset").select(*self.key, "written_in")
        aliases = [f"reset_{name}" for name in tombstones_df.columns]
        live_df = df.filter("NOT is_reset")
        for key in filter(None, (self.key, self.second_key)):
            key_conditions = [
                col(left) == col(right) for left, right in zip(key, aliases)
            ]
            is_superseded = col("reset_written_in") > col("written_in")
            live_df = live_df.join(
                tombstones_df.toDF(*aliases),
                [*key_conditions, is_superseded],
                "left_anti",
            )
        return live_df

    def current(self, as_of: int | None = None) -> DataFrame:
        """Return the rows that have not been superseded by a later update."""
        return super().current(as_of).select(self.columns)

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, version: int | None = None
    ) -> None:
        """Replace the rows for ``keys_df`` with ``df``, deleting keys that have no new rows."""
        version = self.next_version() if version is None else version
        inserts_df = _add_version_columns(
            df.select(self.columns), version, is_reset=False
        )
        tombstones_df = _add_version_columns(
            keys_df.select(self.key), version, is_reset=True
        )
        self.merge(
            inserts_df.unionByName(tombstones_df, allowMissingColumns=True), version
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        version = self.next_version()
        self.replace(_add_version_columns(df, version, is_reset=False), version)


def _add_version_columns(df: DataFrame, version: int, is_reset: bool) -> DataFrame:
    version_columns = {
        "written_in": lit(version).cast("bigint"),
        "is_reset": lit(is_reset),
    }
    return df.withColumns(version_columns)


class PartitionedTable(VersionedTable):
    """A table that supports partition overwrites on its first partition column.

    Partition values become directory names, so they must be path-safe, such as ``2024-10``.
    """

    def replace_partitions(
        self, df: DataFrame, partition_values: Sequence[str]
    ) -> None:
        """Overwrite the given partitions with ``df``, clearing those that have no new rows."""
        if not all(re.fullmatch(r"[\w.-]+", value) for value in partition_values):
            raise ValueError(
                f"partition values must be plain words: {partition_values}"
            )
        filtered_df = df.filter(col(self.partition_by[0]).isin(list(partition_values)))
        self._write(filtered_df, None, "delta", note=" ".join(partition_values))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest version of each partition."""
        partition_column = self.partition_by[0]
        folders: list[str] = []
        for version in self.live_versions(as_of):
            replaced_values = files.read_text(
                self.spark, f"{version.folder}/{_COMMIT_MARKER}"
            ).split()
            folders = [
                folder
                for folder in folders
                if folder.rpartition("=")[2] not in replaced_values
            ]
            folders += files.glob_paths(
                self.spark, f"{version.folder}/{partition_column}=*"
            )
        return _read_folders(self.spark, self.path, folders, self.schema)
