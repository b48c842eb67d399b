"""A positional inverted index, built and queried using only native Spark expressions.

The index is partitioned by document, as in a search engine: each task groups the postings of its
own documents by term and writes them. Building it therefore needs no shuffle, and even the most
frequent term's posting list is spread across all files.

A search starts with the posting list of each phrase's rarest term and intersects it with the
other lists, shifted by their offsets in the phrase. Posting lists of frequent terms are read
last, and only for the remaining candidate documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from corate.operators.skew import MAX_BROADCAST_ROWS, lookup_join
from corate.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Composite document key. The text hash distinguishes rows with duplicate or null ids.
DOCUMENT = ["doc_id", "text_hash"]
MAX_BROADCAST_TERM_BYTES = 16 << 20


def split_words(text: Column) -> Column:
    """Split text into words, preserving case. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), SEPARATORS), "")


def as_term(word: Column) -> Column:
    """Normalize a word to an index term by lowercasing ASCII letters only."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


def extract_terms(text: Column) -> Column:
    """Return the normalized terms of a text in order, as expected by ``PhraseIndex.search``."""
    return transform(split_words(text), as_term)


def document_key(doc_id: str, text: str) -> list[Column]:
    """Return the key columns that identify a document in the index."""
    return [col(doc_id).alias("doc_id"), xxhash64(text).alias("text_hash")]


def _materialize_terms(terms: DataFrame) -> DataFrame:
    """Materialize a DataFrame with a ``term`` column, adding a broadcast hint if it is small."""
    materialized, metrics = materialize_with_metrics(
        terms, terms=count("*"), bytes=zeroifnull(F.sum(octet_length("term")))
    )
    can_broadcast = (
        metrics["terms"] <= MAX_BROADCAST_ROWS
        and metrics["bytes"] <= MAX_BROADCAST_TERM_BYTES
    )
    return broadcast(materialized) if can_broadcast else materialized


def _filter_postings_by_terms(terms: DataFrame, postings: DataFrame) -> DataFrame:
    return lookup_join(
        postings, _materialize_terms(terms.select("term").distinct()), "term", "semi"
    )


def _positions_within_slop(position: Column, slop: int) -> Column:
    """Expand a position to all those within ``slop``. A phrase's first term must match exactly."""
    if not slop:
        return position
    tolerance = when(col("offset") > 0, slop).otherwise(0)
    return explode(sequence(position - tolerance, position + tolerance))


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep the candidate phrase starts at which all of the given ``terms`` match a posting."""
    required_count = count("*").over(Window.partitionBy("phrase")).alias("needed")
    required_terms = _materialize_terms(
        terms.select("phrase", "offset", "term", required_count)
    )
    probes = lookup_join(candidates, required_terms, "phrase").withColumn(
        "position", _positions_within_slop(col("start") + col("offset"), slop)
    )
    matches = lookup_join(
        probes,
        _filter_postings_by_terms(terms, postings),
        [*DOCUMENT, "term", "position"],
        "semi",
    )
    match_counts = matches.groupBy(*candidates.columns, "needed").agg(
        count_distinct("offset").alias("met")
    )
    return match_counts.filter("met = needed").select(*candidates.columns)


def _build_postings(texts: DataFrame) -> DataFrame:
    words = posexplode(split_words(col("text"))).alias("position", "word")
    term = as_term(col("word")).alias("term")
    return texts.select(*DOCUMENT, words).select(term, *DOCUMENT, "position")


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index for phrase search over a corpus.

    Attributes:
        postings: Materialized rows of ``term``, ``doc_id``, ``text_hash`` and 0-based ``position``.
        texts: The indexed documents, if available.
    """

    postings: DataFrame
    texts: DataFrame | None = None

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> PhraseIndex:
        """Index all words, writing to a new directory at ``path`` or to scratch space by default."""
        texts = docs.select(*document_key(doc_id, text), col(text).alias("text"))
        # Sorting by hash also groups each term's postings and is much cheaper than a string sort.
        return cls(
            materialize(
                _build_postings(texts).sortWithinPartitions(F.hash("term")), path
            ),
            texts,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load a previously built index from ``path``."""
        return cls(spark.read.parquet(path))

    def word_counts(self) -> DataFrame:
        """Return ``n_words`` for each document that has at least one word."""
        n_words = (F.max("position") + 1).cast("bigint")
        return self.postings.groupBy(*DOCUMENT).agg(n_words.alias("n_words"))

    def _postings_of(self, documents: DataFrame) -> DataFrame:
        """Return the postings of the given documents, avoiding a full index shuffle if possible.

        If there are too many documents to broadcast, it is cheaper to select their texts and
        tokenize them again, because a text is much smaller than its postings.
        """
        hashes, num_hashes = materialize_with_count(
            documents.select("text_hash").distinct()
        )
        if num_hashes <= MAX_BROADCAST_ROWS:
            return self.postings.join(broadcast(hashes), "text_hash", "semi")
        if self.texts is None:
            return lookup_join(self.postings, hashes, "text_hash", "semi")
        return _build_postings(
            materialize(lookup_join(self.texts, hashes, "text_hash", "semi"))
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return a row per ``phrase`` and ``term``, with ``offset`` and ``rarity`` (1 is rarest)."""
        terms = phrases.select(
            "phrase",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        frequencies = (
            _filter_postings_by_terms(terms, self.postings).groupBy("term").count()
        )
        rarity_window = Window.partitionBy("phrase").orderBy(
            asc_nulls_first("count"), "offset"
        )
        terms_with_counts = lookup_join(terms, frequencies, "term", "left")
        return materialize(
            terms_with_counts.withColumn("rarity", row_number().over(rarity_window))
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return distinct matches: ``doc_id``, ``text_hash``, ``phrase``, ``length``, ``start``.

        Args:
            phrases: Rows with a short, unique ``phrase`` id and an array of ``terms`` (see
                ``extract_terms``). A phrase without terms matches nothing.
            slop: Maximum distance, in words, between a term and its expected position. The first
                term is always at ``start``. Use 0 for exact phrase matching.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        terms = self._by_rarity(phrases)
        rarest_terms = _materialize_terms(terms.filter("rarity = 1"))
        candidates = lookup_join(self.postings, rarest_terms, "term").select(
            *DOCUMENT,
            "phrase",
            "length",
            _positions_within_slop(expr("position - offset"), slop).alias("start"),
        )
        second_rarest_terms = terms.filter("rarity = least(2, length)")
        candidates = materialize(
            _intersect_postings(candidates, second_rarest_terms, self.postings, slop)
        )
        remaining_terms = terms.filter("rarity >= least(3, length)")
        return _intersect_postings(
            candidates, remaining_terms, self._postings_of(candidates), slop
        )
