"""Process text columns with NumPy as contiguous arrays of UTF-8 bytes."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode

# Per-block limits, independent of Spark's batch size. An oversized text gets its own block.
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class TextBlock:
    """Texts in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TextBlock:
        """Create a view of an Arrow string or binary array, treating nulls as empty texts."""
        binary_array = texts.cast(pa.large_binary()).fill_null(b"")
        if isinstance(binary_array, pa.ChunkedArray):
            binary_array = binary_array.combine_chunks()
        if not len(binary_array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = binary_array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def part(self, start: int, end: int) -> TextBlock:
        """Return the texts from ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        return TextBlock(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def parts(self, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
        """Split the block at text boundaries into sub-blocks of about ``block_bytes`` bytes."""
        return (
            self.part(start, end)
            for start, end in iter_row_ranges(self.offsets, block_bytes)
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def iter_row_ranges(
    offsets: np.ndarray, max_elements: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of at most ``max_elements`` elements, or one oversized row."""
    start, num_rows = 0, len(offsets) - 1
    while start < num_rows:
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + BLOCK_ROWS)
        yield start, end
        start = end


def releasing_memory(step: Callable) -> Callable:
    """Decorate an executor-side function to release freed memory to the OS after each call.

    Python workers are reused across tasks. Their allocators would otherwise retain the peak
    memory of earlier operators, which later stages need for the JVM.
    """

    @wraps(step)
    def wrapper(*args):
        result = step(*args)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)
        return result

    return wrapper


def map_texts(
    text: Column,
    func: Callable[[TextBlock], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to a text column in size-bounded blocks, producing one value per text."""

    @arrow_udf(result_type)
    @releasing_memory
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in TextBlock.of(texts).parts(block_bytes)]
        )

    return process_batch(text)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names.

    The struct goes through ``explode`` so that filter pushdown does not re-evaluate it.
    """
    temp_name = f"fields_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_name, explode(array(struct_col)))
    field_names = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {name: col(temp_name)[name] for name in field_names}
    ).drop(temp_name)
