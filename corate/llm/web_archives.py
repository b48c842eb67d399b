"""Write pages as ZIP-packaged WARC files, and read records back with range reads.

Reading has two steps. ``read_index`` lists the location of every record, using only the packages'
central directories and indexes. ``read_records`` then fetches the records for the index rows that
remain after any filtering, and splits even a single large package across many tasks. Nothing is
extracted to disk. Tasks access the files through PyArrow (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    nvl,
    sha1,
    unhex,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corate.llm.packages import (
    read_index_entries,
    open_package,
    read_ranges,
    write_package,
)
from corate.llm.warc import PAGE_ID_FIELD, Capture, parse_record
from corate.llm.zip_directory import CorruptArchiveError
from corate.operators.skew import broadcast_if_small, lookup_join
from corate.storage import files
from corate.storage.scratch import materialize

MANIFEST = "manifest"
_INDEX_SCHEMA = "package string, url string, timestamp string, mime string, offset bigint, length bigint"
_RECORDS_SCHEMA = (
    "package string, offset bigint, fields map<string, string>, http_status int, "
    "payload binary, payload_digest string, error string"
)
# A package's records are distributed across tasks in byte ranges of this size.
READ_SPAN_BYTES = 4 << 20
_BATCH_ROWS, _BATCH_BYTES = 2000, 8 << 20


def _map_partition_rows(df: DataFrame, transform, schema: str) -> DataFrame:
    """Stream each partition's rows, as dictionaries, through ``transform`` in bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in transform(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffered_bytes += len(row.get("payload") or b"")
            if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the ``Capture`` fields for each page. Only digests are shuffled to find duplicates."""
    payload = nvl("html", lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": length("payload"), "sha1": unhex(sha1("payload"))}
    )
    by_digest = hashed.where(col("payload_bytes") >= min_revisit_bytes).groupBy("sha1")
    digest_stats = by_digest.agg(
        F.min("page_id").alias("first_id"), count("*").alias("pages")
    )
    canonical_ids = broadcast_if_small(
        materialize(digest_stats.where("pages > 1").drop("pages"))
    )
    deduped_payload = expr(
        "IF(first_id IS NULL OR first_id <=> page_id, payload, NULL)"
    )
    return lookup_join(hashed, canonical_ids, "sha1", "left").withColumn(
        "payload", deduped_payload
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per ``page_id``, ``url``, ``html`` row to packages in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response and the others as revisits. Rows that tie for that id are
    all responses, and null ids sort last. Null html becomes an empty payload, a null URL becomes
    ``about:blank``, whitespace in URLs is percent-encoded, and other columns are ignored.

    Each task attempt writes to unique file names. Only the packages in the returned manifest are
    part of the archive. The manifest is committed to the directory once all tasks have succeeded.

    Raises:
        FileExistsError: The directory already contains a completed archive.
    """
    spark = pages.sparkSession
    root = files.qualify_path(spark, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterable[dict]) -> Iterator[dict]:
        captures = (Capture(**row, date=date) for row in rows)
        for first in captures:
            name = f"pages-{uuid.uuid4().hex}.wacz"
            remaining = chain([first], captures)
            num_records = write_package(
                f"{root}/{name}", remaining, package_bytes, compression_level
            )
            yield {"name": name, "records": num_records}

    with files.publishing(spark, f"{root}/{MANIFEST}") as staging_path:
        captures = _build_captures(pages, min_revisit_bytes)
        _map_partition_rows(
            captures, write_partition, "name string, records bigint"
        ).write.parquet(staging_path)
    return list_packages(spark, root)


def list_packages(spark: SparkSession, directory: str) -> DataFrame:
    """List each ``package`` in the manifest, falling back to all ``.wacz`` and ``.zip`` files."""
    root = files.qualify_path(spark, directory)
    if files.exists(spark, f"{root}/{MANIFEST}"):
        manifest = spark.read.schema("name string").parquet(f"{root}/{MANIFEST}")
        return manifest.select(concat(lit(f"{root}/"), "name").alias("package"))
    package_files = spark.read.load(root, "binaryFile", pathGlobFilter="*.{wacz,zip}")
    return package_files.select(col("path").alias("package"))


def _tasks(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    Rows that reference files are small, so Spark must not size these stages by data volume.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def read_index(packages: DataFrame) -> DataFrame:
    """Read the package indexes, returning one row per record.

    The columns are ``package``, ``url``, ``timestamp``, ``mime``, ``offset`` and ``length``.
    A corrupt central directory or index fails the job with an error that names the package.
    """

    def read_entries(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            try:
                with open_package(row["package"]) as file:
                    yield from (row | entry for entry in read_index_entries(file))
            except (ValueError, KeyError, zlib.error) as error:
                raise CorruptArchiveError(f"{row['package']}: {error}") from error

    repartitioned = packages.select("package").repartition(_tasks(packages), "package")
    return _map_partition_rows(repartitioned, read_entries, _INDEX_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record for each index row, with the columns returned by ``parse_record``.

    Each row also has ``package``, ``offset``, ``record_type`` and ``url``. A corrupt record
    still produces a row, with only its location and an ``error`` populated.
    """

    def fetch_records(rows: Iterable[dict]) -> Iterator[dict]:
        for (package, _), entries in groupby(rows, itemgetter("package", "stretch")):
            byte_ranges = [(entry["offset"], entry["length"]) for entry in entries]
            with open_package(package) as file:
                for (offset, _), raw_record in zip(
                    byte_ranges, read_ranges(file, byte_ranges)
                ):
                    try:
                        parsed = parse_record(raw_record)
                    except (CorruptArchiveError, zlib.error) as error:
                        parsed = {"error": str(error)}
                    yield {"package": package, "offset": offset} | parsed

    locations = index.selectExpr(
        "package", "offset", "length", f"offset div {READ_SPAN_BYTES} stretch"
    )
    repartitioned = locations.repartition(_tasks(index), "package", "stretch")
    records = _map_partition_rows(
        repartitioned.sortWithinPartitions("package", "offset"),
        fetch_records,
        _RECORDS_SCHEMA,
    )
    fields = col("fields")
    header_cols = {"record_type": fields["warc-type"], "url": fields["warc-target-uri"]}
    return records.withColumns(header_cols)


def page_inventory(records: DataFrame) -> DataFrame:
    """Return page metadata for each record, resolving revisits to their original responses.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``, the page id of a revisit's response. Ids are strings, as in the records.
    """
    fields = col("fields")
    metadata = materialize(
        records.select(
            url_decode(fields[PAGE_ID_FIELD.lower()]).alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = metadata.where("record_type = 'response'").selectExpr(
        "response", "page_id AS refers_to", "payload_bytes"
    )
    revisits = metadata.where(is_revisit).drop("payload_bytes")
    resolved = lookup_join(revisits, responses.distinct(), "response", "left")
    return metadata.where(~is_revisit).unionByName(resolved, True).drop("response")
