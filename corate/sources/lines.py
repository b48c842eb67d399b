"""Read text files as DataFrames of lines with source file metadata.

The part files in a ``file_name=<name>`` partition directory are treated as one logical file of
that name, so that even a very large file can be written by many tasks in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from corate.operators.skew import broadcast_if_small, lookup_join
from corate.storage.scratch import materialize

_FILE_METADATA_COLUMNS = (
    "_metadata.file_path AS path",
    "_metadata.file_modification_time AS modified_at",
)
_BLOCK_KEYS = ["path", "block_start"]
# Spark's placeholder for an empty partition value in a directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``modified_at`` of every file under ``path`` without opening any."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.selectExpr(*_FILE_METADATA_COLUMNS)


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read each ``line`` of the text files under ``path``, with file metadata and block offset."""
    text_df = spark.read.text(
        path if isinstance(path, str) else list(path), recursiveFileLookup=True
    )
    return text_df.selectExpr(
        *_FILE_METADATA_COLUMNS, "_metadata.file_block_start block_start", "value line"
    )


def _logical_file_path(path: Column) -> Column:
    return regexp_replace(path, r"(/file_name=[^/]*)/[^/]*\z", "$1")


def _unescape_partition_value(value: Column) -> Column:
    return url_decode(replace(value, lit("+"), lit("%2B")))


def file_name(path: Column) -> Column:
    """Return the logical file name for the path of a file or of one of its part files."""
    basename = _unescape_partition_value(
        substring_index(_logical_file_path(path), "/", -1)
    )
    partition_value = _unescape_partition_value(
        regexp_replace(basename, f"^file_name=({_HIVE_DEFAULT_PARTITION})?", "")
    )
    return when(basename.startswith("file_name="), partition_value).otherwise(basename)


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``file_name`` and a 1-based ``line_number`` to complete files from ``read_lines``.

    Each task numbers the lines of its own blocks, so only per-block counts are shuffled.
    """
    indexed_df = materialize(lines.withColumn("place", monotonically_increasing_id()))
    blocks_df = indexed_df.groupBy(*_BLOCK_KEYS).agg(
        F.min("place").alias("first"), count("*").alias("lines")
    )
    path = col("path")
    file_window = Window.partitionBy(_logical_file_path(path)).orderBy(
        length(path), *_BLOCK_KEYS
    )
    offset = F.sum("lines").over(file_window) - col("lines") - col("first") + 1
    offsets_df = blocks_df.select(
        *_BLOCK_KEYS, file_name(path).alias("file_name"), offset.alias("shift")
    )
    joined_df = lookup_join(
        indexed_df, broadcast_if_small(materialize(offsets_df)), _BLOCK_KEYS
    )
    return joined_df.withColumn("line_number", expr("place + shift")).drop(
        "place", "shift"
    )
