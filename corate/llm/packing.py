"""Pack tokenized documents into training sequences with little padding and few splits.

Documents are tokenized once and split into pieces only if they exceed the sequence length. The
histogram of piece lengths, which has a few hundred rows at any scale, is solved as a cutting-stock
problem. The pieces are then ranked with a range-partitioned sort, and each rank maps to a slot in
the packing plan.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from corate.llm.arrays import lengths_to_offsets, concat_ranges, lengths_to_row_indices
from corate.llm.blocks import TextBlock, iter_row_ranges, releasing_memory
from corate.llm.cutting_stock import plan_bins
from corate.llm.tokens import TOKEN_BLOCK_BYTES, ArrayTokenizer
from corate.operators.ordering import with_position
from corate.storage.scratch import materialize

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
_SLOT_COLUMNS = (
    "size",
    "first_position",
    "end_position",
    "first_sequence",
    "sequences",
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and packing efficiency settings.

    Attributes:
        end_id: End-of-document token id, appended to every document.
        length_classes: Maximum number of distinct sizes that the planner rounds lengths up to.
        max_padding: Allowed fraction of extra sequences over the theoretical minimum. If the best
            plan exceeds it, e.g. when every document fills 55% of a sequence, documents are split
            into smaller pieces.
    """

    sequence_tokens: int = 2048
    end_id: int = 1
    length_classes: int = 512
    max_padding: float = 0.02

    def __post_init__(self) -> None:
        if min(self.sequence_tokens, self.length_classes) < 1:
            raise ValueError("sequence_tokens and length_classes must be positive")

    @property
    def capacity(self) -> int:
        """The sequence capacity in planning units."""
        return min(self.sequence_tokens, self.length_classes)

    def size_of(self, length: int) -> int:
        """Convert a length in tokens to planning units, rounding up."""
        return -(-length * self.capacity // self.sequence_tokens)


def tokenize_and_split_documents(
    docs: DataFrame, tokenizer: ArrayTokenizer, end_id: int, piece_tokens: int
) -> DataFrame:
    """Tokenize (``doc_id``, ``text``) rows and split them into pieces of up to ``piece_tokens``."""

    @releasing_memory
    def tokenize_block(doc_ids: pa.Array, block: TextBlock) -> pa.RecordBatch:
        tokens, counts = tokenizer.encode(block)
        terminated_tokens = np.insert(tokens, counts.cumsum(), end_id).astype(
            TOKEN_ID_DTYPE
        )
        piece_counts = counts // piece_tokens + 1
        doc_indices = lengths_to_row_indices(piece_counts)
        start = concat_ranges(0, piece_counts) * piece_tokens
        length = np.minimum(counts[doc_indices] + 1 - start, piece_tokens)
        token_bytes = TextBlock(
            terminated_tokens.view(np.uint8),
            TOKEN_ID_DTYPE.itemsize * lengths_to_offsets(length),
        )
        columns = [
            doc_ids.take(doc_indices),
            start,
            length,
            counts[doc_indices] + 1,
            token_bytes.to_arrow().cast("binary"),
        ]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = TextBlock.of(batch["text"])
            for start_row, end_row in iter_row_ranges(texts.offsets, TOKEN_BLOCK_BYTES):
                yield tokenize_block(
                    batch["doc_id"][start_row:end_row], texts.part(start_row, end_row)
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    return docs.select("doc_id", "text").mapInArrow(tokenize_batches, schema)


def _plan_slots(
    length_counts: Counter, config: PackingConfig
) -> tuple[list[tuple[int, ...]], bool]:
    """Return ``_SLOT_COLUMNS`` rows for size-ranked pieces, and whether they meet ``max_padding``."""
    demands = Counter()
    for length, num_pieces in length_counts.items():
        demands[config.size_of(length)] += num_pieces
    sizes = np.array(sorted(demands), np.int64)
    counts = np.array([demands[size] for size in sizes], np.int64)

    runs, bins_used = [], 0
    for pattern, num_bins in plan_bins(sizes, counts, config.capacity):
        runs += [
            (int(sizes[i]), bins_used, num_bins, int(pattern[i]))
            for i in np.flatnonzero(pattern)
        ]
        bins_used += num_bins
    slots, position = [], 0
    for size, first_sequence, num_bins, pieces_per_bin in sorted(runs):
        slots.append(
            (
                size,
                position,
                position + num_bins * pieces_per_bin,
                first_sequence,
                num_bins,
            )
        )
        position += num_bins * pieces_per_bin
    return slots, bins_used <= math.ceil(
        sizes @ counts / config.capacity * (1 + config.max_padding)
    )


def _choose_max_piece_length(
    length_counts: Counter, config: PackingConfig
) -> tuple[int, list[tuple[int, ...]]]:
    """Return the largest piece length meeting ``max_padding`` and its slots, using only the histogram."""
    sequence_tokens = config.sequence_tokens
    for piece_tokens in (
        tokens
        for tokens in range(sequence_tokens, 0, -1)
        if sequence_tokens % tokens == 0
    ):
        split_counts = Counter()
        for length, num_pieces in length_counts.items():
            num_full, remainder = divmod(length - 1, piece_tokens)
            split_counts[piece_tokens] += num_full * num_pieces
            split_counts[remainder + 1] += num_pieces
        slots, within_padding_limit = _plan_slots(+split_counts, config)
        if within_padding_limit:
            break
    return piece_tokens, slots


def _assign_piece_offsets(
    pieces: DataFrame, slots: list[tuple[int, ...]], config: PackingConfig
) -> DataFrame:
    """Assign each ``piece`` a ``sequence_id`` and ``offset`` without shuffling token ids."""
    size = expr(f"(length * {config.capacity} - 1) div {config.sequence_tokens} + 1")
    piece_sizes = pieces.select("piece", "length", "tiebreak", size.alias("size"))
    ranked = with_position(piece_sizes, ["size", "tiebreak", "piece"])
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), list(_SLOT_COLUMNS))
    )
    assigned = (
        ranked.join(broadcast(plan), "size")
        .filter("position >= first_position AND position < end_position")
        .selectExpr(
            "*",
            "first_sequence + (position - first_position) % sequences AS sequence_id",
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("position"))
    offset = F.sum("length").over(sequence_window) - col("length")
    return assigned.select("piece", "sequence_id", offset.alias("offset"))


def pack_documents(
    docs: DataFrame,
    tokenizer: ArrayTokenizer,
    config: PackingConfig = PackingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    keep_of_ids: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Pack documents into sequences, assigning every token to exactly one position.

    Returns one row per piece, with its ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens``, its token ``ids`` as bytes, and its ``sequence_id`` and ``offset``,
    both contiguous from 0. A null or empty text produces only the end token. Each input row is a
    separate document, even if its id is duplicated or null. Other columns are ignored.

    Args:
        keep_of_ids: Transform applied to ``ids`` before they are stored. A checksum is enough if
            only the layout is needed.
    """
    texts = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))

    def materialize_pieces(piece_tokens: int) -> DataFrame:
        derived_columns = {
            "ids": keep_of_ids(col("ids")),
            "piece": monotonically_increasing_id(),
            "tiebreak": xxhash64("doc_id", "start", "ids"),
        }
        pieces = tokenize_and_split_documents(
            texts, tokenizer, config.end_id, piece_tokens
        )
        return materialize(pieces.withColumns(derived_columns))

    pieces = materialize_pieces(config.sequence_tokens)
    length_counts = Counter(dict(pieces.groupBy("length").count().collect()))
    piece_tokens, slots = _choose_max_piece_length(length_counts, config)
    if piece_tokens < config.sequence_tokens:
        pieces = materialize_pieces(piece_tokens)
    return pieces.join(_assign_piece_offsets(pieces, slots, config), "piece").drop(
        "piece", "tiebreak"
    )


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with its padded ``ids`` as bytes and piece ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded = rpad(
        concatenated, TOKEN_ID_DTYPE.itemsize * config.sequence_tokens, padding
    )
    sequences = pieces.groupBy("sequence_id").agg(parts)
    lengths = col("parts.length").alias("lengths")
    return sequences.select("sequence_id", padded.alias("ids"), lengths)
