import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corate.llm.blocks import TextBlock
from corate.llm.merging import MergeTable
from corate.llm.queries import COUNTING_VOCABULARY, PACKING_VOCABULARY
from corate.llm.tokens import PLAIN_LETTERS, count_tokens
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS
from tests.support import assert_rows

VOCABULARIES = [COUNTING_VOCABULARY, PACKING_VOCABULARY]
TEXT_FRAGMENTS = [
    *" \n\t\r.,;:!?'-<|>_aAzZsStT19éÉßΣİ²½日😀\x00\x1c\x85\xa0̸́ ​K",
    *(
        "  ",
        "'ll",
        "'RE",
        "aaaa",
        " the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def assert_same_ids(tokenizers, vocabulary_name, texts):
    tokenizer, reference_tokenizer = tokenizers(vocabulary_name)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    block = TextBlock.of(pa.array(texts, pa.string()))
    ids, counts = tokenizer.encode(block)
    assert ids.tolist() == [token for row in expected for token in row]
    assert (
        counts.tolist()
        == tokenizer.count(block).tolist()
        == [len(row) for row in expected]
    )


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
    )
)
def test_token_ids_match_reference_tokenizer(tokenizers, name, texts):
    assert_same_ids(tokenizers, name, texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_fast_paths_match_reference_for_all_eligible_characters(tokenizers, name):
    characters = [chr(code_point) for code_point in range(0x520)]
    plain_letters = re.findall(f"[{PLAIN_LETTERS}]", "".join(characters))
    texts = [f"{c} a{c}  {c}{c}.{c}a {c}" for c in characters]
    pairs = [
        f"{first}{second} x" for first in TEXT_FRAGMENTS for second in TEXT_FRAGMENTS
    ]
    assert_same_ids(
        tokenizers,
        name,
        [*texts, *pairs, "".join(plain_letters), "a" * 3001, "ab" * 700],
    )


def test_overlapping_pairs_merge_left_to_right():
    merge_table = MergeTable(np.array([[0, 0, 1], [1, 0, 2]]))
    ids, counts = merge_table.apply(np.zeros(8, np.int32), np.array([5, 1, 2]))
    assert (ids.tolist(), counts.tolist()) == ([1, 2, 0, 1], [2, 1, 1])


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="after those"):
        MergeTable(np.array([[1, 0, 2], [0, 0, 1]]))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_count_tokens_handles_edge_case_rows(table, tokenizers, rows):
    tokenizer, reference_tokenizer = tokenizers(COUNTING_VOCABULARY)
    counts_df = count_tokens(
        table(DOCS_SCHEMA, rows).selectExpr("*", "'old' AS n_tokens"), tokenizer
    )
    expected = [
        (i, len((t or "").encode()), len(reference_tokenizer.encode(t or "").ids))
        for i, t in rows
    ]
    assert_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
