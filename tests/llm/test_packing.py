from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corate.llm.cutting_stock import find_best_patterns, plan_bins
from corate.llm.packing import (
    TOKEN_ID_DTYPE,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from corate.llm.queries import PACKING_VOCABULARY
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, generate_text


def test_pricing_finds_highest_value_patterns():
    sizes = np.array([3, 4, 7, 9])
    prices = np.array([0.11, -0.2, 0.4, 0.47])
    feasible_patterns = [
        np.array(p) for p in product(range(8), repeat=4) if sizes @ p <= 21
    ]
    best_values = [
        max(prices @ p for p in feasible_patterns if p[size_index])
        for size_index in range(4)
    ]
    assert find_best_patterns(sizes, prices, 21) @ prices == pytest.approx(best_values)


@pytest.mark.parametrize("scale", [100, 10**9])
def test_plan_is_optimal_on_first_fit_adversarial_input(scale):
    sizes = np.array([23, 26, 27, 51])
    demands = np.array([12, 6, 6, 6]) * scale
    assert (
        sum(num_bins for _, num_bins in plan_bins(sizes, demands, 100)) <= 9 * scale + 1
    )


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**7), min_size=1))
def test_plan_meets_demand_exactly(demand_by_size):
    sizes, demands = np.array(sorted(demand_by_size.items())).T
    plan = list(plan_bins(sizes, demands, 40))
    assert all(num_bins > 0 and sizes @ pattern <= 40 for pattern, num_bins in plan)
    assert (
        sum(pattern * num_bins for pattern, num_bins in plan).tolist()
        == demands.tolist()
    )


def check_padding_ratio(pieces, max_tokens):
    """Assert that sequences are contiguous and within `max_tokens`, and return the padding ratio."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_tokens
    )
    return 1 - lengths.total() / (max_tokens * len(lengths))


def test_packs_every_token_exactly_once(table, tokenizers):
    tokenizer, reference_tokenizer = tokenizers(PACKING_VOCABULARY)
    rows = EDGE_CASE_DOCS + [(n, generate_text(n, n % 70)) for n in range(300)]
    config = PackingConfig(sequence_tokens=250, length_classes=64)
    packed_df = pack_documents(
        table(DOCS_SCHEMA, rows).selectExpr("*", "1 AS length"), tokenizer, config
    )
    pieces = packed_df.collect()

    actual = Counter()
    sequence_bytes = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(ids, piece.start)
        )
        sequence_bytes[piece.sequence_id] += piece.ids
    docs_with_eos = [
        (doc_id, [*reference_tokenizer.encode(text or "").ids, 1])
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (i, len(ids), *entry) for i, ids in docs_with_eos for entry in enumerate(ids)
    )
    assert check_padding_ratio(pieces, 250) < 0.02
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed_df, config).collect()
    }
    assert sequences == {
        sequence_id: ids.ljust(1000, b"\0")
        for sequence_id, ids in sequence_bytes.items()
    }


def test_splits_poorly_fitting_documents_to_reduce_padding(table, tokenizers):
    docs_df = table(DOCS_SCHEMA, [(n, " the" * 35) for n in range(200)])
    packed_df = pack_documents(
        docs_df, tokenizers(PACKING_VOCABULARY)[0], PackingConfig(64)
    )
    assert check_padding_ratio(packed_df.collect(), 64) < 0.02
