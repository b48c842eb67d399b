"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    unhex,
)

from corate.llm.phrase_index import DOCUMENT, PhraseIndex, document_key, extract_terms
from corate.operators.skew import broadcast_if_small, lookup_join
from corate.storage.scratch import materialize, materialize_with_cleanup

WINDOW_WORDS = 10


def extract_benchmark_ngrams(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the distinct ``window``-word n-grams in each ``item_id``'s ``text`` as ``terms``.

    An item shorter than ``window`` yields a single n-gram, and an item with no words yields none.
    Identical n-grams share the same ``phrase`` hash.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    tokenized = items.select(
        "item_id", explode(array(extract_terms(col("text")))).alias("words")
    )
    start_positions = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = (
        tokenized.filter(size("words") > 0)
        .withColumn("first", explode(start_positions))
        .select("item_id", F.slice("words", col("first"), window).alias("terms"))
    )
    return ngrams.withColumn("phrase", unhex(md5(array_join("terms", " ")))).distinct()


def find_benchmark_matches(
    index: PhraseIndex, items: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``n_hit`` (the number of matched words) and ``item_ids`` per matching document."""
    ngrams = materialize(extract_benchmark_ngrams(items, window))
    matches = materialize(index.search(ngrams.select("phrase", "terms").distinct()))
    matched_positions = matches.select(
        *DOCUMENT, expr("explode(sequence(start, start + length - 1)) word")
    )
    hit_counts = matched_positions.groupBy(*DOCUMENT).agg(
        count_distinct("word").alias("n_hit")
    )
    matched_phrases = matches.select(*DOCUMENT, "phrase").distinct()
    items_by_doc = lookup_join(
        matched_phrases, ngrams.select("phrase", "item_id"), "phrase"
    ).groupBy(*DOCUMENT)
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    return lookup_join(hit_counts, items_by_doc.agg(item_ids), DOCUMENT)


def contamination_report(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the sorted matching ``item_ids`` for each row.

    A word counts as a hit if it is part of a matched benchmark n-gram. A null text has no words.
    Rows with a duplicate or null ID are evaluated on their own text, and other columns are ignored.
    Rows of ``items`` that share an ID count as one item. An item with a null ID contributes to
    ``n_hit`` but is omitted from ``item_ids``.
    """

    def compute_doc_stats() -> DataFrame:
        index = PhraseIndex.build(docs, doc_id=doc_id, text=text)
        return lookup_join(
            index.word_counts(),
            find_benchmark_matches(index, items, window),
            DOCUMENT,
            "left",
        )

    doc_stats = materialize_with_cleanup(docs.sparkSession, compute_doc_stats)
    return lookup_join(
        docs.select(*document_key(doc_id, text)), doc_stats, DOCUMENT, "left"
    ).selectExpr(
        "doc_id",
        "nvl(n_words, 0) AS n_words",
        "nvl(n_hit, 0) AS n_hit",
        "nvl(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop rows that ``contamination_report`` would flag, returning the rest unchanged."""

    def find_contaminated_keys() -> DataFrame:
        phrases = materialize(
            extract_benchmark_ngrams(items, window).select("phrase", "terms").distinct()
        )
        index = PhraseIndex.build(docs, doc_id=doc_id, text=text)
        return index.search(phrases).select(*DOCUMENT).distinct()

    contaminated_keys = broadcast_if_small(
        materialize_with_cleanup(docs.sparkSession, find_contaminated_keys)
    )
    keyed_docs = docs.select(struct("*").alias("row"), *document_key(doc_id, text))
    return lookup_join(keyed_docs, contaminated_keys, DOCUMENT, "anti").select("row.*")
