"""Predefined queries over a directory of corpus tables, using each operator's standard settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, sort_array

from corate.llm import web_archives
from corate.llm.chat import format_conversations, extract_loss_span_texts, parse_turns
from corate.llm.decontamination import contamination_report
from corate.llm.language import identify_languages, train_language_model
from corate.llm.near_duplicates import near_duplicate_classes
from corate.llm.packing import pack_documents
from corate.llm.repeats import find_repeats
from corate.llm.tables import load_table
from corate.llm.tokens import ArrayTokenizer, count_tokens
from corate.llm.toxicity import score_toxicity, train_toxicity_model
from corate.storage.scratch import scratch_path

COUNTING_VOCABULARY = "word_bpe_49k.json"
PACKING_VOCABULARY = "byte_bpe_50k.json"


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership using the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation."""
    docs = load_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read back a page inventory."""
    pages = load_table(spark, data_dir, "pages")
    packages = web_archives.write_archives(
        pages, output or scratch_path(spark, "archives")
    )
    records = web_archives.read_records(web_archives.read_index(packages))
    id_columns = {name: col(name).cast("bigint") for name in ("page_id", "refers_to")}
    return web_archives.page_inventory(records).withColumns(id_columns)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class and flag the representative to keep."""
    classes = near_duplicate_classes(load_table(spark, data_dir, "documents"))
    return classes.withColumn("keep", col("doc_id").eqNullSafe(col("class_id")))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the context length limit."""
    tokenizer = ArrayTokenizer.named(COUNTING_VOCABULARY, tokenizer_dir)
    counts = count_tokens(load_table(spark, data_dir, "documents"), tokenizer)
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = train_toxicity_model(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and which items match."""
    docs, items = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_report(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token checksum."""
    tokenizer = ArrayTokenizer.named(PACKING_VOCABULARY, tokenizer_dir)
    docs = load_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer, keep_of_ids=crc32)
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "ids AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and hash the remaining text."""
    removed_bytes_sql = (
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeats(docs).selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes_sql} AS n_bytes",
        f"{removed_bytes_sql} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def audit_formatting(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the recovered turns and loss-span text."""
    formatted = col("formatted")
    parsed = format_conversations(turns).select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        array_join(extract_loss_span_texts(formatted, col("loss_spans")), "").alias(
            "trained"
        ),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )
    turns_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({turns_sql}, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )
