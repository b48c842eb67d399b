"""Utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

_EXPORT_MARKER = "_EXPORT"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a checksum of the names, sizes and modification times of the files under ``path``.

    Tasks scan only the file listing and never open a file.
    """
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    checksum = bit_xor(xxhash64("path", "length", "modificationTime"))
    observation = Observation()
    observed_df = files_df.drop("content").observe(
        observation, checksum.alias("checksum")
    )
    observed_df.write.format("noop").mode("append").save()
    return str(observation.get["checksum"])


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a report."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def unique_child_path(parent: str, label: str) -> str:
    """Return a unique path under ``parent``, prefixed with ``label``."""
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"


class TemporaryFolder:
    """A uniquely named temporary directory under ``parent``.

    The library only deletes directories that it has named and written itself.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = unique_child_path(parent, label)
        self._system, self._location = _resolve_path(spark, self.path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *error: object) -> None:
        self.remove()


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory, and rename it to ``path`` if the block succeeds.

    Readers never see partial output, and a failed run is safe to retry.

    Raises:
        FileExistsError: ``path`` already exists.
    """
    fs, target = _resolve_path(spark, qualify_path(spark, path))
    if fs.exists(target):
        raise FileExistsError(f"output {path} exists already")
    with TemporaryFolder(
        spark, target.getParent().toString(), "_unfinished"
    ) as temp_dir:
        staging_dir = f"{temp_dir}/files"
        yield staging_dir
        if fs.exists(target) or not fs.rename(
            _resolve_path(spark, staging_dir)[1], target
        ):
            raise OSError(f"could not publish {path}")


def publishing_to_inbox(
    spark: SparkSession, inbox_dir: str
) -> AbstractContextManager[str]:
    """Like ``publishing``, but publish to a new subdirectory of ``inbox_dir``."""
    return publishing(spark, unique_child_path(inbox_dir, "delivery"))


@contextmanager
def exporting(spark: SparkSession, path: str) -> Iterator[str]:
    """Like ``publishing``, but replace any previous export at ``path``.

    ``path`` contains only the current files, so readers need not be version-aware. The previous
    export is moved to a sibling ``_replaced-…`` directory for a retention policy to clean up.

    Raises:
        FileExistsError: ``path`` contains something other than an export.
    """
    fs, target = _resolve_path(spark, qualify_path(spark, path))
    parent = target.getParent().toString()
    target_exists = fs.exists(target)
    has_files = target_exists and len(fs.listStatus(target)) > 0
    if has_files and not exists(spark, f"{path}/{_EXPORT_MARKER}"):
        raise FileExistsError(f"{path} exists and is not an export")
    with TemporaryFolder(spark, parent, "_unfinished") as temp_dir:
        staging_dir = f"{temp_dir}/files"
        yield staging_dir
        write_text(spark, f"{staging_dir}/{_EXPORT_MARKER}")
        _, backup_path = _resolve_path(
            spark, unique_child_path(parent, f"_replaced-{target.getName()}")
        )
        if target_exists and not fs.rename(target, backup_path):
            raise OSError(f"could not set the earlier export at {path} aside")
        if not fs.rename(_resolve_path(spark, staging_dir)[1], target):
            if target_exists:
                fs.rename(backup_path, target)
            raise OSError(f"could not publish {path}")
