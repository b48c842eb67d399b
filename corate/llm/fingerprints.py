"""Fingerprint documents using content-defined chunking.

A rolling gear hash is computed over the UTF-8 bytes, and a chunk ends where the hash falls below a
threshold. Each boundary depends only on the bytes just before it, so an edit affects only nearby
chunks. Normalized chunking (Xia et al., 2016) makes boundaries less likely before the target size
and more likely after it. A fingerprint is the sorted set of a document's chunks, each encoded as
a 48-bit digest followed by a 16-bit length.

All functions take and return columns, so they operate row by row and leave other columns intact.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    lit,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
)

from corate.llm.arrays import GOLDEN_RATIO_64, hash_spans, mix64
from corate.llm.blocks import TextBlock, map_texts

# The 16-bit hash shifts by one bit per byte, so it depends only on the last 16 bytes.
GEAR_WINDOW = 16
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint16
)
LENGTH_BITS = 16
MAX_CHUNK_BYTES = (1 << LENGTH_BITS) - 1


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash at every byte, doubling the window size on each pass."""
    hashes, window_size = GEAR_TABLE[data], 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker. Only a text's last chunk can be shorter than ``min_bytes``.

    Attributes:
        normalization: Factor by which the base boundary probability, ``1 / normal_bytes``, is
            divided before a chunk reaches ``normal_bytes`` and multiplied afterward.
    """

    min_bytes: int = 16
    normal_bytes: int = 48
    max_bytes: int = 256
    normalization: float = 2.0

    def __post_init__(self) -> None:
        sizes = [
            GEAR_WINDOW,
            self.min_bytes,
            self.normal_bytes,
            self.max_bytes,
            MAX_CHUNK_BYTES,
        ]
        if sizes != sorted(sizes):
            raise ValueError(
                f"chunk sizes must rise, from {GEAR_WINDOW} to {MAX_CHUNK_BYTES}"
            )

    def boundaries(self, block: TextBlock) -> np.ndarray:
        """Return the start offset of each chunk, followed by the end offset of the last chunk."""
        hashes = _gear_hashes(block.data)
        base_threshold = (1 << GEAR_WINDOW) / self.normal_bytes
        strict_mask = (hashes < int(base_threshold / self.normalization)).tobytes()
        relaxed_mask = (hashes < int(base_threshold * self.normalization)).tobytes()
        chunk_offsets = [0]
        for start, end in pairwise(block.offsets.tolist()):
            while start < end:
                normal_end = start + self.normal_bytes
                max_end = min(start + self.max_bytes, end)
                start = (
                    strict_mask.find(
                        1, start + self.min_bytes - 1, min(normal_end, end)
                    )
                    + 1
                    or relaxed_mask.find(1, normal_end, max_end) + 1
                    or max_end
                )
                chunk_offsets.append(start)
        return np.array(chunk_offsets)

    def chunks(self, block: TextBlock) -> pa.Array:
        """Return each text's chunks in order, with digest and length packed into one int64."""
        chunk_offsets = self.boundaries(block)
        lengths = np.diff(chunk_offsets)
        digests = hash_spans(block.data, chunk_offsets[:-1], lengths).view(np.int64)
        list_offsets = np.searchsorted(chunk_offsets, block.offsets).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, digests << LENGTH_BITS | lengths)


def fingerprint(text: Column, chunker: Chunker = Chunker()) -> Column:
    """Return a text's distinct chunks as a sorted array, which is empty for null or empty text."""
    return sort_array(array_distinct(map_texts(text, chunker.chunks, "array<bigint>")))


def fingerprint_to_hex(chunks: Column) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per chunk."""
    return array_join(transform(chunks, lambda chunk: lpad(F.hex(chunk), 16, "0")), "")


def _total_chunk_bytes(chunks: Column) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(MAX_CHUNK_BYTES)
    )


def containment(chunks: Column, other_chunks: Column) -> Column:
    """Return the fraction of ``chunks``, weighted by byte length, also in ``other_chunks``.

    An empty fingerprint scores 1 against another empty fingerprint, and 0 against any other.
    """
    overlap_ratio = try_divide(
        _total_chunk_bytes(array_intersect(chunks, other_chunks)),
        _total_chunk_bytes(chunks),
    )
    return coalesce(overlap_ratio, (size(other_chunks) == 0).cast("double"))
