"""Exact substring deduplication across documents, using a distributed suffix sort.

Texts are shuffled once into shards of a few megabytes, which all passes reuse. See ``suffixes``
for the sort and ``suffix_exchange`` for the messages exchanged between passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from corate.llm.suffix_exchange import MESSAGE_SCHEMA, SuffixSort
from corate.storage.scratch import materialize_with_metrics

WINDOW_BYTES = 50
SHARD_BYTES = 4 << 20
CROWDED_RUNS = 100_000
# Maximum number of heavily duplicated texts to salt across shards. Only affects load balancing.
_MOST_SPREAD_TEXTS = 100_000
_CUT = (
    "kept binary, removed array<struct<start: bigint, end: bigint>>, had_text boolean"
)


def _assign_shards(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a ``shard`` column to rows with ``id`` and ``text``, and also return the shard count.

    Identical texts are co-located so they can be deduplicated without further shuffling. If their
    combined size is too large, they are salted by id to avoid skew.
    """
    spark = df.sparkSession
    text_hash = xxhash64("text")
    sizes = df.groupBy(text_hash.alias("text_hash")).agg(
        F.sum(octet_length("text")).alias("bytes")
    )
    sizes, metrics = materialize_with_metrics(sizes, total=F.sum("bytes"))
    min_shards = math.ceil((metrics["total"] or 0) / SHARD_BYTES)
    num_shards = max(min_shards, spark.sparkContext.defaultParallelism)
    skewed = sizes.filter(col("bytes") > SHARD_BYTES // 8).orderBy(
        desc("bytes"), "text_hash"
    )
    hot_keys = broadcast(skewed.limit(_MOST_SPREAD_TEXTS).select("text_hash"))

    salt = when(isnotnull("text_hash"), col("id"))
    shard = pmod(xxhash64(text_hash, salt), lit(num_shards)).cast("int")
    joined = df.join(hot_keys, text_hash == col("text_hash"), "left")
    return joined.select(*df.columns, shard.alias("shard")), num_shards


def _run_dedup_passes(df: DataFrame, window: int, whole_characters: bool) -> DataFrame:
    """Run all deduplication passes over a DataFrame of ``others``, ``id`` and ``text``."""
    sharded, num_shards = _assign_shards(df)
    sort = SuffixSort(window, num_shards, CROWDED_RUNS, whole_characters)
    # A fixed partition count lets the three passes over the texts reuse the same shuffle.
    num_partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), num_shards // 64
    )
    texts = sharded.repartition(num_partitions, "shard").groupBy("shard")

    def group_by_recipient(messages: DataFrame):
        return messages.repartition(num_partitions, "to").groupBy("to")

    def with_group_key(step: Callable[[int, pa.Table], pa.Table]):
        return lambda key, table: step(key[0].as_py(), table)

    announcements = texts.applyInArrow(
        with_group_key(sort.announce_anchors), MESSAGE_SCHEMA
    )
    responses = group_by_recipient(announcements).applyInArrow(
        with_group_key(sort.answer_anchors), MESSAGE_SCHEMA
    )
    candidate_runs = texts.cogroup(group_by_recipient(responses)).applyInArrow(
        lambda key, docs, messages: sort.send_open_runs(key[0].as_py(), docs, messages),
        MESSAGE_SCHEMA,
    )
    verdicts = group_by_recipient(candidate_runs).applyInArrow(
        with_group_key(sort.judge_runs), MESSAGE_SCHEMA
    )
    schema = StructType([df.schema["others"], *StructType.fromDDL(_CUT)])
    return texts.cogroup(group_by_recipient(responses.union(verdicts))).applyInArrow(
        lambda docs, messages: sort.cut_texts(docs, messages), schema
    )


def _add_dedup_results(
    docs: DataFrame,
    doc_id: str,
    text: str,
    window: int,
    whole_characters: bool,
    result_columns: dict[str, Column],
) -> DataFrame:
    """Deduplicate ``docs`` and add ``result_columns``, replacing ``text`` and same-named columns."""
    if window < 1:
        raise ValueError("window must be at least 1")
    replaced_names = {name.lower() for name in (text, *result_columns)}
    passthrough = {
        name: f"column_{index}"
        for index, name in enumerate(docs.columns)
        if name.lower() not in replaced_names
    }
    row_struct = struct("*")
    others = struct(
        *(row_struct[name].alias(field) for name, field in passthrough.items())
    )
    input_df = docs.select(others, col(doc_id).cast("bigint"), text).toDF(
        "others", "id", "text"
    )
    columns = {
        name: col("others")[field] for name, field in passthrough.items()
    } | result_columns
    names = [
        name
        for name in dict.fromkeys([*docs.columns, *result_columns])
        if name in columns
    ]
    return _run_dedup_passes(input_df, window, whole_characters).select(
        *(columns[n].alias(n) for n in names)
    )


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find all ``window``-byte substrings that also occur in a document with a smaller integer id.

    The text column is replaced by ``kept``, the remaining UTF-8 bytes, and ``removed``, the maximal
    duplicate spans as ``start`` and ``end`` byte offsets. Matches are exact, never cross document
    boundaries, and are evaluated against the original input.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and null ids sort last. Existing columns with the output names
    are replaced. ``docs`` is scanned twice. A task holds one shard in memory, or one text if that
    is larger.
    """
    result_columns = {"kept": col("kept"), "removed": col("removed")}
    return _add_dedup_results(docs, doc_id, text, window, False, result_columns)


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the spans detected by ``find_repeats`` from each text, preserving all other columns.

    Characters only partly covered by a span are kept, so the output remains valid UTF-8. A fully
    removed text becomes an empty string, and null text stays null.
    """
    deduplicated_text = when(col("had_text"), col("kept").cast("string"))
    return _add_dedup_results(
        docs, doc_id, text, window, True, {text: deduplicated_text}
    )
