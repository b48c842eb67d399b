"""From raw documents to packed training sequences, in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the Spark session, the previous stage's output and the data directory. Every
stage except the last preserves its input schema, including any extra columns, and returns an
empty result for empty input.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from corate.llm.decontamination import drop_contaminated
from corate.llm.language import filter_by_language_confidence, train_language_model
from corate.llm.near_duplicates import drop_near_duplicates
from corate.llm.packing import pack_documents
from corate.llm.queries import PACKING_VOCABULARY
from corate.llm.repeats import remove_repeats
from corate.llm.tables import load_table
from corate.llm.tokens import ArrayTokenizer
from corate.session import build_session
from corate.storage.scratch import materialize_with_cleanup, scratch_scope

# Minimum length of a duplicate passage. Any passage of over 50 words exceeds it, however short
# the words, while short common phrases that unrelated documents share by chance do not.
PASSAGE_BYTES = 100


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labeled rows and drop texts that match no language.

    Texts that are null or contain no letters are dropped. A null ``lang`` alone does not exclude
    a row.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, per cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and update ``n_chars``.

    A passage is at least ``PASSAGE_BYTES`` long. Documents left without text are dropped. Null
    ids sort last.
    """
    deduplicated_df = remove_repeats(docs, PASSAGE_BYTES).filter(col("text") != "")
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Rows without words are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk's token ids, checksum and position.

    A null text yields only the EOS token, and duplicate rows are packed separately.
    """
    chunks_df = pack_documents(docs, ArrayTokenizer.named(PACKING_VOCABULARY))
    return chunks_df.selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "ids"),
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate_documents),
    ("suffix_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet for the next."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the packed chunks to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
