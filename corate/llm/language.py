"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it
was observed. Each longer context first emits an escape (method C) and excludes the bytes it
could have encoded. The statistics are frozen after training, so a text's code length is a simple
sum, and the predicted language is the one that encodes the text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, shiftright, struct

from corate.llm.arrays import lengths_to_row_indices, lookup_sorted
from corate.llm.blocks import TextBlock, map_texts, expand_struct
from corate.operators.skew import lookup_join
from corate.storage.scratch import materialize, materialize_with_count, scratch_scope

UNDETERMINED = "und"
# Pads the context at the start of each text. This byte never occurs in valid UTF-8.
BEGIN = 0xFF
MAX_ORDER = 6
_SLICE_BYTES = 2 << 20


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & (1 << 8 * count) - 1


def _iter_ngram_slices(
    block: TextBlock, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield slices of n-grams, along with the number of n-grams each text has in the slice.

    Each n-gram packs a byte and its context into one integer. N-grams that end in ``BEGIN`` are
    padding between texts and should be ignored.
    """
    padded = np.insert(block.data, np.repeat(block.offsets[:-1], order), BEGIN)
    padded_offsets = block.offsets + order * np.arange(len(block) + 1)
    for start in range(order, len(padded), _SLICE_BYTES):
        end = min(start + _SLICE_BYTES, len(padded))
        ngrams = np.zeros(end - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= padded[start - lag : end - lag]
        yield ngrams, np.diff(padded_offsets.clip(start, end))


class _ContextLevel:
    """All contexts of one length, with code lengths for each observed byte and for the escape.

    The escape receives all of a context's mass that is not assigned to its n-grams, including the
    mass of pruned n-grams.
    """

    def __init__(
        self,
        depth: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        masses: np.ndarray,
        lower_level: _ContextLevel | None,
    ) -> None:
        self.grams, self.counts = ngrams, counts
        self.contexts, first_indices, context_indices, distinct_counts = np.unique(
            ngrams >> 8, return_index=True, return_inverse=True, return_counts=True
        )
        self.masses = masses[first_indices]
        self.gram_bits = np.log2(masses / counts)
        escape_masses = self.masses - np.bincount(context_indices, counts)
        # Exclusion scales all probabilities after an escape equally, so fold it into the escape cost.
        if lower_level is None:
            exclusion_factor = 256 - distinct_counts
        else:
            suffix_counts = lookup_sorted(
                lower_level.grams, lower_level.counts, _last_bytes(ngrams, depth)
            )
            suffixes = _last_bytes(self.contexts, depth - 1)
            exclusion_factor = 1 - np.bincount(
                context_indices, suffix_counts
            ) / lookup_sorted(lower_level.contexts, lower_level.masses, suffixes)
        self.escape_bits = np.log2(self.masses / escape_masses * exclusion_factor)


class ContextTree:
    """Frozen PPM statistics for one language, built from n-gram counts per context length.

    For each n-gram, ``masses`` holds the occurrence count of its context plus the number of
    distinct bytes that followed that context, both computed before pruning.
    """

    def __init__(
        self,
        depths: np.ndarray,
        ngrams: np.ndarray,
        counts: np.ndarray,
        masses: np.ndarray,
    ) -> None:
        self._levels: list[_ContextLevel] = []
        for depth in range(depths.max() + 1):
            indices = np.flatnonzero(depths == depth)
            indices = indices[np.argsort(ngrams[indices])]
            lower_level = self._levels[-1] if depth else None
            self._levels.append(
                _ContextLevel(
                    depth,
                    ngrams[indices],
                    counts[indices],
                    masses[indices],
                    lower_level,
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.flatnonzero(_last_bytes(ngrams, 1) != BEGIN)
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_bytes(ngrams[pending], depth + 1)
            level_bits = lookup_sorted(level.grams, level.gram_bits, suffixes, np.nan)
            escaped = np.isnan(level_bits)
            level_bits[escaped] = lookup_sorted(
                level.contexts, level.escape_bits, suffixes[escaped] >> 8
            )
            bits[pending] += level_bits
            pending = pending[escaped]
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, block: TextBlock) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        bits = np.zeros((len(block), len(self.trees)))
        for ngrams, ngrams_per_text in _iter_ngram_slices(block, self.order):
            codes, unique_ngrams = pd.factorize(ngrams, sort=True)
            text_indices = lengths_to_row_indices(ngrams_per_text)
            for column, tree in enumerate(self.trees.values()):
                bits[:, column] += np.bincount(
                    text_indices, tree.bits(unique_ngrams)[codes], len(block)
                )
        return bits

    def predict(self, block: TextBlock) -> pa.Array:
        """Return each text's most likely language, with its posterior and bits per byte."""
        strings = block.to_arrow().view(pa.large_string())
        has_letter = pc.match_substring_regex(strings, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        is_classifiable = has_letter & bool(self.trees)
        bits = self.code_lengths(block) if self.trees else np.zeros((len(block), 1))
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        labels = pa.array([UNDETERMINED, *self.trees])
        fields = {
            "lang_pred": labels.take(
                np.where(is_classifiable, bits.argmin(axis=1) + 1, 0)
            ),
            "score": pa.array(np.where(is_classifiable, posterior, 0.0)),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(block.lengths, 1), mask=~is_classifiable
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def _count_max_order_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count n-grams of ``order + 1`` bytes, returning ``lang``, ``gram`` and ``count``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                block = TextBlock.of(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                for ngrams, _ in _iter_ngram_slices(block, order):
                    unique_ngrams, counts = pc.value_counts(
                        ngrams[_last_bytes(ngrams, 1) != BEGIN]
                    ).flatten()
                    columns = {
                        "lang": pa.repeat(lang, len(unique_ngrams)),
                        "gram": unique_ngrams,
                        "count": counts,
                    }
                    yield pa.record_batch(columns)

    partial_counts = labelled.mapInArrow(
        count_batches, "lang string, gram bigint, count bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _prune_ngrams(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Keep all unigrams, plus the most frequent longer n-grams that fit within ``max_nodes``.

    N-grams are ranked by relative frequency within their language, and ties are kept or dropped
    together. This guarantees that the suffix of a retained n-gram is also retained, which PPM
    exclusion relies on.
    """
    is_unigram = col("depth") == 0
    unigrams = nodes.where(is_unigram)
    totals = materialize(unigrams.groupBy("lang").agg(F.sum("count").alias("total")))
    higher_order = lookup_join(nodes.where(~is_unigram), totals, "lang")
    rel_freq = col("count") / col("total")
    histogram = higher_order.groupBy(rel_freq.alias("share")).count().toArrow()
    histogram = histogram.sort_by([("share", "descending")])
    within_limit = (
        unigrams.count() + np.cumsum(histogram["count"].to_numpy()) <= max_nodes
    )
    cutoff = float(histogram["share"].to_numpy()[~within_limit].max(initial=0))
    return unigrams.unionByName(higher_order.where(rel_freq > cutoff).drop("total"))


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    order: int = 3,
    max_nodes: int = 4_000_000,
) -> LanguageModel:
    """Train a PPM model on all rows that have both a language label and non-empty text.

    Args:
        order: Maximum context length, in bytes.
        max_nodes: Limit on the total node count across all trees, since they are sent to every
            task. Above the limit, the rarest n-grams are pruned: they count as escapes from their
            contexts and are encoded in shorter ones. Unigrams are never pruned.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    labelled = docs.select(
        col(lang).cast("string").alias("lang"), col(text).alias("text")
    )
    with scratch_scope(docs.sparkSession):
        max_order_counts = _count_max_order_ngrams(labelled.dropna(), order)
        context_window = Window.partitionBy("lang", "depth", shiftright("gram", 8))
        nodes, num_nodes = materialize_with_count(
            max_order_counts.withColumn("depth", explode(sequence(lit(0), lit(order))))
            .withColumn("gram", expr("gram & (shiftleft(1L, 8 * depth + 8) - 1)"))
            .groupBy("lang", "depth", "gram")
            .agg(F.sum("count").alias("count"))
            .withColumn("mass", F.sum(col("count") + 1).over(context_window))
        )
        nodes_pdf = (
            (nodes if num_nodes <= max_nodes else _prune_ngrams(nodes, max_nodes))
            .toArrow()
            .to_pandas()
        )
    columns = "depth", "gram", "count", "mass"
    trees = {
        name: ContextTree(*(group[column].to_numpy() for column in columns))
        for name, group in nodes_pdf.groupby("lang", sort=True)
    }
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its posterior) and ``bits_per_byte``, without a shuffle.

    Each row is classified independently using its full text, and ties are broken by language
    name. Null texts and texts without letters get ``und`` with score 0, as do all texts if the
    model has no languages. Existing columns with the same names are overwritten.
    """
    result_type = "lang_pred string, score double, bits_per_byte double"
    return expand_struct(
        docs, map_texts(col(text), model.predict, result_type, _SLICE_BYTES)
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    The score only compares the model's known languages, so a text is also dropped if its best
    language needs more than ``max_bits_per_byte``. The default drops texts whose encoding is
    larger than their raw bytes, such as an unknown script or a list of keys. If the model has no
    languages, only texts without letters are dropped.
    """
    if not model.trees:
        return docs.where(col(text).rlike(r"\p{L}"))
    wrapped = docs.select(struct("*").alias("row"), col(text).alias("text"))
    is_confident = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    return identify_languages(wrapped, model).where(is_confident).select("row.*")
