"""Validate the corpus queries on sample data against SQL, brute-force results or held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest

from corate.llm import queries, queries_sql
from corate.llm.packing import TOKEN_ID_DTYPE
from corate.llm.tables import SCHEMAS
from corate.sources.warehouse import table_path
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_packing import check_padding_ratio
from tests.llm.test_repeats import brute_force_cuts
from tests.support import assert_matches_sql, assert_rows


class Corpus:
    """A directory of corpus tables, registered as views in an in-process DuckDB database."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.duck = duckdb.connect()
        for name in SCHEMAS:
            self.duck.read_parquet(table_path(self.folder, name)).create_view(name)
        self.texts = self.duck.sql("SELECT doc_id, text FROM documents").fetchall()

    def held_out(self, df, table_name):
        """Join the held-out rows of `df` to the named table and return a pandas DataFrame."""
        return (
            df.where("held_out")
            .toPandas()
            .merge(self.duck.sql(f"FROM {table_name}").df())
        )


@pytest.fixture(scope="module")
def small(data_root):
    return Corpus(data_root / "sf0.001")


@pytest.fixture(scope="module")
def large(data_root):
    return Corpus(data_root / "sf0.1")


@pytest.mark.parametrize("name", ["archived_pages", "benchmark_contamination"])
def test_query_matches_reference_sql(spark, small, name):
    result = getattr(queries, name)(spark, small.folder)
    assert_matches_sql(result, small.duck, getattr(queries_sql, name.upper()))


def test_language_accuracy_on_held_out_documents(spark, large):
    rows = large.held_out(queries.document_languages(spark, large.folder), "documents")
    assert set(rows.doc_id) == {
        i for i, _ in large.texts if zlib.crc32(b"%d" % i) % 5 == 0
    }
    assert (rows.lang == rows.lang_pred).mean() > 0.97


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large):
    rows = large.held_out(queries.toxicity_scores(spark, large.folder), "labels")
    assert rows.predicted[rows.toxic == 1].mean() > 0.8
    assert rows.toxic[rows.predicted == 1].mean() > 0.9


def test_duplicate_classes(spark, small):
    expected = [(*row, row[0] == row[1]) for row in brute_force_clusters(small.texts)]
    assert_rows(queries.duplicate_classes(spark, small.folder), expected)


def test_token_counts(spark, small, tokenizers):
    reference_tokenizer = tokenizers(queries.COUNTING_VOCABULARY)[1]
    sizes = [
        (i, len(text.encode()), len(reference_tokenizer.encode(text).ids))
        for i, text in small.texts
    ]
    assert_rows(
        queries.token_counts(spark, small.folder), [(*s, s[2] > 2048) for s in sizes]
    )


def test_packed_pieces(spark, small, tokenizers):
    reference_tokenizer = tokenizers(queries.PACKING_VOCABULARY)[1]
    token_ids = {
        i: np.array([*reference_tokenizer.encode(text).ids, 1], TOKEN_ID_DTYPE)
        for i, text in small.texts
    }
    pieces = queries.packed_pieces(spark, small.folder).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        assert doc_tokens == len(token_ids[doc_id])
    assert check_padding_ratio(pieces, 2048) < 0.03


def test_repeated_passages(spark, small):
    sizes = {doc_id: len(text.encode()) for doc_id, text in small.texts}
    expected = [
        (
            i,
            sizes[i],
            sizes[i] - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for i, remaining, spans in brute_force_cuts(small.texts, 50)
    ]
    assert_rows(queries.repeated_passages(spark, small.folder), expected)
