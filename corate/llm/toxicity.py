"""Toxicity scoring with two class-conditional Kneser-Ney language models.

Each class has an interpolated bigram model. A bigram backs off to the continuation count of its
second word in that class, then to the number of distinct words with the same stem, and finally
to a count shared by both classes: the number of classes in which the word occurs. An expression
unseen in one class therefore keeps a small probability there, and a new form of a known insult
is still recognised.

Most words in a toxic text are non-toxic, so its likelihood is a mixture of the two models with a
small weight on the toxic one. The margin of a text is the log-likelihood ratio per bigram.
Bigrams are deduplicated within each text, in both training and scoring, so repetition cannot
amplify weak evidence. Platt scaling, fitted on out-of-fold margins, converts the margin to a
score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    least,
    lit,
    lower,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from corate.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    lengths_to_row_indices,
    lookup_sorted,
)
from corate.llm.blocks import TextBlock, map_texts, expand_struct
from corate.llm.words import WordSpans
from corate.storage.scratch import materialize, scratch_scope

ORDINARY, TOXIC = CLASSES = 0, 1
NUM_FOLDS = 4
# Count columns: one per held-out fold, plus one over all examples.
_FOLD_VIEWS = [*(f"without_{fold}" for fold in range(NUM_FOLDS)), "overall"]
# A bigram key packs three hashes into one integer. From the most significant bits down: the first
# word, the second word's stem, and the second word's full form.
WORD_BITS, FORM_BITS = 40, 17
WORD_MASK = (1 << WORD_BITS) - 1
FORM_MASK = (1 << FORM_BITS) - 1


@dataclass(frozen=True)
class ToxicityConfig:
    """Smoothing and sampling parameters for the toxicity model.

    Attributes:
        pair_discount: Discount subtracted from a bigram's document frequency. It is large because
            most abuse is context-independent, and rare bigrams only add noise.
        word_discount: Discount subtracted from the counts at all lower backoff levels.
        stem_bytes: Length in bytes of the word prefix used as the stem.
        toxic_share: Mixture weight of the toxic model in the likelihood of a toxic text.
        prior_words: Pseudo-count added to every text's length to limit the effect of one word.
        max_examples: Maximum number of labelled ids per class, sampled by hash for training.
            Calibration reweights the sample to match the class balance of all labelled ids.
    """

    pair_discount: float = 8.0
    word_discount: float = 0.75
    stem_bytes: int = 5
    toxic_share: float = 0.002
    prior_words: float = 20.0
    max_examples: int = 25_000

    def __post_init__(self) -> None:
        if self.stem_bytes < 1:
            raise ValueError("stem_bytes must be at least 1")


def extract_bigrams(block: TextBlock, stem_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct bigram keys and the number of keys per text.

    The first word of a text is paired with 0.
    """
    words = WordSpans.of(block)
    word_hashes = words.hashes()
    stem_hashes = words.hashes(stem_bytes)
    text_idx = lengths_to_row_indices(words.counts)
    prev_hashes = np.roll(word_hashes >> WORD_BITS, 1)
    prev_hashes[lengths_to_offsets(words.counts)[:-1][words.counts > 0]] = 0
    bigrams = (
        prev_hashes << WORD_BITS
        | (stem_hashes << FORM_BITS & WORD_MASK)
        | (word_hashes & FORM_MASK)
    )
    is_first = (
        ~pd.Series(bigrams + text_idx.astype(np.uint64) * GOLDEN_RATIO_64)
        .duplicated()
        .to_numpy()
    )
    return bigrams[is_first].view(np.int64), np.bincount(
        text_idx[is_first], minlength=len(block)
    )


def _apply_absolute_discounting(
    counts: np.ndarray, discount: float, backoff_probs: np.ndarray | float
) -> np.ndarray:
    """Discount the counts and redistribute the freed mass according to ``backoff_probs``."""
    discounted_probs = np.maximum(counts - discount, 0) / max(counts.sum(), 1)
    return discounted_probs + (1 - discounted_probs.sum()) * backoff_probs


def _word_shares(
    continuation_counts: np.ndarray, stem_ids: np.ndarray, discount: float
) -> np.ndarray:
    """Compute each class's unigram distribution from the words' continuation counts and stems."""
    shared_probs = _apply_absolute_discounting(
        (continuation_counts > 0).sum(axis=0), discount, 1 / len(stem_ids)
    )
    shared_stem_probs = np.bincount(stem_ids, shared_probs)
    within_stem_probs = shared_probs / shared_stem_probs[stem_ids]

    def compute_class_probs(counts: np.ndarray) -> np.ndarray:
        stem_probs = _apply_absolute_discounting(
            np.bincount(stem_ids, counts > 0), discount, shared_stem_probs
        )
        return _apply_absolute_discounting(
            counts, discount, stem_probs[stem_ids] * within_stem_probs
        )

    return np.array(
        [compute_class_probs(counts) for counts in continuation_counts], np.float32
    )


class ClassCounts(NamedTuple):
    """Sorted ``keys``, with one row of ``counts`` per class."""

    keys: np.ndarray
    counts: np.ndarray


class KneserNeyModels:
    """The language models of both classes, over a shared vocabulary.

    Known words are indexed first, followed by one out-of-vocabulary entry per known stem and a
    final entry for all words with an unknown stem.

    Args:
        words: Continuation counts: the number of distinct words that precede each word.
        pairs: Document frequencies of the bigrams whose count exceeds the discount.
        contexts: For the first word of each such bigram, the total count of all bigrams that
            start with it.
    """

    def __init__(
        self,
        words: ClassCounts,
        pairs: ClassCounts,
        contexts: ClassCounts,
        config: ToxicityConfig,
    ):
        stems, word_stem_ids = np.unique(words.keys >> FORM_BITS, return_inverse=True)
        self.vocabulary = pd.Index(words.keys)
        self.stems = pd.Index(stems)
        self._config = config
        entry_stem_ids = np.append(word_stem_ids, np.arange(len(stems) + 1))
        continuation_counts = np.pad(words.counts, ((0, 0), (0, len(stems) + 1)))
        self._word_shares = _word_shares(
            continuation_counts, entry_stem_ids, config.word_discount
        )

        self._pairs = pairs.keys
        self._contexts = contexts.keys
        context_idx = np.searchsorted(contexts.keys, pairs.keys >> WORD_BITS)
        discounted_counts = np.maximum(pairs.counts - config.pair_discount, 0)
        self._pair_shares = discounted_counts / contexts.counts[:, context_idx].clip(1)
        self._backoffs = [
            1.0 - np.bincount(context_idx, probs) for probs in self._pair_shares
        ]

    def _entries(self, word_keys: np.ndarray) -> np.ndarray:
        indices = self.vocabulary.get_indexer(word_keys)
        is_unknown = indices < 0
        stem_ids = self.stems.get_indexer(word_keys[is_unknown] >> FORM_BITS)
        indices[is_unknown] = len(self.vocabulary) + np.where(
            stem_ids < 0, len(self.stems), stem_ids
        )
        return indices

    def probabilities(self, pairs: np.ndarray) -> list[np.ndarray]:
        """Return P(second word | first word) for each bigram, as one array per class."""
        context_keys = pairs >> WORD_BITS
        word_idx = self._entries(pairs & WORD_MASK)
        return [
            lookup_sorted(self._pairs, bigram_probs, pairs)
            + lookup_sorted(self._contexts, backoff_weights, context_keys, 1.0)
            * unigram_probs[word_idx]
            for bigram_probs, backoff_weights, unigram_probs in zip(
                self._pair_shares, self._backoffs, self._word_shares
            )
        ]

    def margins(self, block: TextBlock) -> np.ndarray:
        """Return each text's toxic vs. non-toxic log-likelihood ratio per bigram, arcsinh-scaled."""
        bigrams, counts = extract_bigrams(block, self._config.stem_bytes)
        ordinary_probs, toxic_probs = self.probabilities(bigrams)
        toxic_weight = self._config.toxic_share
        log_ratios = np.bincount(
            lengths_to_row_indices(counts),
            np.log1p(toxic_weight * (toxic_probs / ordinary_probs - 1)),
            len(block),
        )
        return np.arcsinh(
            log_ratios / (counts + self._config.prior_words) / toxic_weight
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray | float = 1.0
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by Newton's method with step halving.

    ``sample_weight`` is a frequency weight: the number of examples that each one represents.
    """
    positives = (sample_weight * labels).sum()
    negatives = (sample_weight * (1 - labels)).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (sample_weight * (np.logaddexp(0, logits) - targets * logits)).sum()

    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-7:
        scores = _sigmoid(features @ weights)
        hessian = features.T * (
            sample_weight * scores * (1 - scores)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (sample_weight * (targets - scores))
        )
        while np.abs(step).max() > 1e-7 and loss(weights + step) >= loss(weights):
            step /= 2
        weights += step
    return float(weights[0]), float(weights[1])


@dataclass(frozen=True)
class ToxicityModel:
    """The language models and the Platt scaling parameters that calibrate their margin."""

    models: KneserNeyModels
    slope: float
    intercept: float

    def scores(self, block: TextBlock) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            _sigmoid(self.slope * self.models.margins(block) + self.intercept)
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` ids per class, returning ``text``, ``label`` and ``fold``.

    Duplicate texts are assigned to the same fold.
    """
    ordinary_sample, toxic_sample = (
        labels.where(col("label") == label)
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
        for label in CLASSES
    )
    sampled_docs = docs.join(broadcast(ordinary_sample.union(toxic_sample)), "id")
    return sampled_docs.select(
        "text", "label", pmod(xxhash64("text"), lit(NUM_FOLDS)).alias("fold")
    )


def _class_weights(labels: DataFrame, max_examples: int) -> np.ndarray:
    """Return each class's inverse sampling rate: labelled ids divided by sampled ids."""
    class_counts = labels.agg(
        *(count_if(col("label") == label) for label in CLASSES)
    ).first()
    return np.maximum(np.array(class_counts) / max_examples, 1)


def _count_bigrams(examples: DataFrame, stem_bytes: int) -> DataFrame:
    """Count texts per bigram ``key`` and ``label``, with each fold held out and overall."""

    def extract_bigram_lists(block: TextBlock) -> pa.Array:
        bigrams, counts = extract_bigrams(block, stem_bytes)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), bigrams
        )

    distinct_bigrams = map_texts(col("text"), extract_bigram_lists, "array<bigint>")
    exploded = examples.select(explode(distinct_bigrams).alias("key"), "label", "fold")
    fold_counts = [count_if(col("fold") == fold) for fold in range(NUM_FOLDS)]
    counts = (sum(fold_counts) - held_out for held_out in [*fold_counts, 0])
    agg_exprs = (
        count.cast("int").alias(name) for name, count in zip(_FOLD_VIEWS, counts)
    )
    return materialize(exploded.groupBy("key", "label").agg(*agg_exprs))


def _sum_counts_by_class(
    pairs: DataFrame, key: Column, weight_fn: Callable[[Column], Column]
) -> DataFrame:
    """Sum ``weight_fn(count)`` by key, with one column per fold view and class."""
    agg_exprs = (
        F.sum(when(col("label") == label, weight_fn(col(view))).otherwise(0))
        .cast("int")
        .alias(f"{view}_{label}")
        for view in _FOLD_VIEWS
        for label in CLASSES
    )
    return pairs.groupBy(key.alias("key")).agg(*agg_exprs)


def _fit_models(
    examples: DataFrame, config: ToxicityConfig
) -> Iterator[KneserNeyModels]:
    """Yield the models for each held-out fold, followed by those fitted on all examples."""
    bigram_counts = _count_bigrams(examples, config.stem_bytes)
    key = col("key")
    first_word = shiftright(key, WORD_BITS)
    continuation_counts = _sum_counts_by_class(
        bigram_counts, key.bitwiseAND(WORD_MASK), lambda n: least(n, lit(1))
    )
    frequent_bigrams = bigram_counts.where(col(_FOLD_VIEWS[-1]) > config.pair_discount)
    frequent_counts = materialize(
        _sum_counts_by_class(frequent_bigrams, key, lambda n: n)
    )
    context_keys = broadcast(
        frequent_counts.select(first_word.alias("needed")).distinct()
    )
    context_bigrams = bigram_counts.join(
        context_keys, first_word == col("needed"), "semi"
    )
    context_counts = _sum_counts_by_class(context_bigrams, first_word, lambda n: n)

    tables = [
        df.toArrow().sort_by("key")
        for df in (continuation_counts, frequent_counts, context_counts)
    ]
    for view in _FOLD_VIEWS:
        counts = (
            ClassCounts(
                np.array(table["key"]),
                np.array([table[f"{view}_{label}"] for label in CLASSES]),
            )
            for table in tables
        )
        yield KneserNeyModels(*counts, config)


def _compute_labelled_margins(examples: DataFrame, models: KneserNeyModels) -> pa.Table:
    """Collect the ``label`` and ``margin`` of the examples, dropping duplicates."""
    margin = map_texts(
        col("text"), lambda block: pa.array(models.margins(block)), "double"
    )
    return (
        examples.select("label", margin.alias("margin"), xxhash64("text"))
        .distinct()
        .toArrow()
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    config: ToxicityConfig = ToxicityConfig(),
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks as toxic (1 or true) or non-toxic (0).

    Rows with a null id or label are ignored, and an id with conflicting labels is treated as
    toxic. If only one class has examples, all scores are biased toward that class. With no
    examples, all scores are 0.5.
    """
    texts = docs.select(col(id_col).alias("id"), lower(text_col).alias("text"))
    is_toxic = (col(label_col).cast("int") != ORDINARY).cast("int")
    binary_labels = labels.select(col(id_col).alias("id"), is_toxic.alias("label"))
    with scratch_scope(docs.sparkSession):
        deduped_labels = materialize(
            binary_labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
        )
        examples = materialize(
            _sample_training_examples(texts, deduped_labels, config.max_examples)
        )
        models = _fit_models(examples, config)
        out_of_fold = pa.concat_tables(
            _compute_labelled_margins(examples.where(col("fold") == fold), next(models))
            for fold in range(NUM_FOLDS)
        )
        margins = out_of_fold["margin"].to_numpy()
        classes = out_of_fold["label"].to_numpy()
        platt_params = fit_platt_scaling(
            margins,
            classes,
            _class_weights(deduped_labels, config.max_examples)[classes],
        )
        return ToxicityModel(next(models), *platt_params)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a document-level toxicity ``score`` between 0 and 1, without a shuffle.

    The score depends only on the text. A text that is null or has no words has a margin of 0.
    Duplicate rows are preserved, and an existing ``score`` column is replaced.
    """
    score = map_texts(lower(text_col), model.scores, "double")
    return expand_struct(docs, struct(score.alias("score")))
