"""Restore archived exports, stored as tables of lines, to the text files that the jobs read.

Restores are incremental: a rerun on the same folder writes only the newly archived data.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from corate.sources.lines import file_name, read_lines
from corate.storage import files
from corate.storage.scratch import materialize, materialize_with_count

# Added to the line id in a folder name so that names sort in id order, even for negative ids.
_LINE_ID_OFFSET = 2**63


def restore_lines(archive: DataFrame, folder: str) -> str:
    """Write every ``line``, in any order, to text files under ``folder`` and return ``folder``.

    Raises:
        FileExistsError: The folder contains lines that are not in the archive.
    """
    spark = archive.sparkSession
    missing_df = archive.select("line")
    if files.exists(spark, folder):
        restored_df = read_lines(spark, folder).select("line")
        if not restored_df.exceptAll(missing_df).isEmpty():
            raise FileExistsError(f"{folder} holds lines that are not in the archive")
        missing_df, missing_count = materialize_with_count(
            missing_df.exceptAll(restored_df)
        )
        if not missing_count:
            return folder
    with files.publishing_to_inbox(spark, folder) as staging_path:
        missing_df.write.text(staging_path)
    return folder


def _file_checksums(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("file_name").agg(count("*"), F.sum(F.hash("line")))


def restore_files(archive: DataFrame, folder: str) -> str:
    """Write the lines of each ``file_name`` unchanged and in ``line_id`` order under ``folder``.

    Raises:
        FileExistsError: A previously restored file no longer matches its lines in the archive.
    """
    spark, missing_df = archive.sparkSession, archive
    if files.exists(spark, folder):
        restored_df = read_lines(spark, folder).withColumn(
            "file_name", file_name(col("path"))
        )
        checksums_df = materialize(
            _file_checksums(restored_df).toDF("file_name", "lines", "checksum")
        )
        diff_df = _file_checksums(archive).exceptAll(checksums_df)
        if (
            changed_file := diff_df.join(checksums_df, "file_name", "left_semi").first()
        ) is not None:
            raise FileExistsError(
                f"{changed_file.file_name} has changed since it was restored"
            )
        missing_df, missing_count = materialize_with_count(
            archive.join(checksums_df, "file_name", "left_anti")
        )
        if not missing_count:
            return folder
    with files.publishing_to_inbox(spark, folder) as staging_path:
        sorted_df = missing_df.orderBy("file_name", "line_id").select(
            "file_name", "line"
        )
        sorted_df.write.partitionBy("file_name").text(staging_path)
    return folder


def write_ordered_batches(
    archive: DataFrame, folder: str, num_batches: int
) -> Iterator[str]:
    """Write the lines in batches ordered by ``line_id``, yielding each path once it is written.

    Each batch folder is named after its highest id, so the names sort in batch order. Only lines
    past the last existing batch are written.
    """
    spark = archive.sparkSession
    line_id = col("line_id")
    for last_batch_path in files.glob_paths(spark, f"{folder}/up-to-*")[-1:]:
        archive = archive.filter(
            line_id > int(last_batch_path.rpartition("-")[2]) - _LINE_ID_OFFSET
        )
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    for max_id in sorted(
        set(archive.select(percentile_approx(line_id, quantiles)).first()[0] or [])
    ):
        path = f"{folder}/up-to-{max_id + _LINE_ID_OFFSET:020d}"
        with files.publishing(spark, path) as staging_path:
            archive.filter(line_id <= max_id).orderBy(line_id).select(
                "line"
            ).write.text(staging_path)
        archive = archive.filter(line_id > max_id)
        yield path
