import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from corate.llm import language
from corate.llm.blocks import TextBlock
from corate.llm.language import (
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, SYLLABLES, generate_text
from tests.support import assert_rows, get_executed_plan, collect_tuples

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 60, lang), lang) for lang in SYLLABLES for seed in range(5)
]
# The random key in this text is synthetic test data.
RARE_TEXT = "kalo " + "".join(random.Random(0).choices(string.ascii_lowercase, k=60))


@pytest.fixture(scope="module")
def model(table):
    ignored_rows = [(None, "aa"), ("", "dd"), (generate_text(0, 50), None)]
    return train_language_model(table(LABELLED_SCHEMA, TRAINING_ROWS + ignored_rows))


def extract_contexts(text, order):
    data = b"\xff" * order + text.encode()
    return [(data[end - order : end], data[end]) for end in range(order, len(data))]


def reference_ppm_bits(training_texts, text, order):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in extract_contexts(sample, order)
    ):
        for backoff in range(order + 1):
            context_counts[context[backoff:]][byte] += 1
    bits = 0.0
    for context, byte in extract_contexts(text, order):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[backoff:]] for backoff in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(model, monkeypatch):
    monkeypatch.setattr(language, "_SLICE_BYTES", 37)
    texts = [
        generate_text(99, 30, "bb"),
        "",
        "k",
        "kalo?! 😀 unseen",
        generate_text(98, 20, "cc"),
    ]
    expected = [
        [
            reference_ppm_bits(
                [t for t, label in TRAINING_ROWS if label == lang], text, 3
            )
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    np.testing.assert_allclose(
        model.code_lengths(TextBlock.of(pa.array(texts))), expected
    )


def test_pruned_tree_probabilities_sum_to_one(table):
    tree = train_language_model(
        table(LABELLED_SCHEMA, TRAINING_ROWS), max_nodes=1200
    ).trees["aa"]
    for context in (b" ka", b"ten", b"zzz"):
        ngrams = int.from_bytes(context) << 8 | np.arange(255)
        probabilities = np.exp2(-tree.bits(ngrams))
        assert probabilities.sum() + probabilities[254] == pytest.approx(1)


def make_repeated_training_df(table, times):
    """Build a training set with each text repeated `times` times and the rare text included once."""
    rows = [(" ".join([text] * times), lang) for text, lang in TRAINING_ROWS]
    return table(LABELLED_SCHEMA, [*rows, (RARE_TEXT, "aa")])


def count_nodes(model):
    return sum(
        len(level.grams) for tree in model.trees.values() for level in tree._levels
    )


def test_prunes_ngrams_only_above_max_nodes(table):
    nodes = {
        (lang, context[backoff:], byte)
        for text, lang in TRAINING_ROWS
        for context, byte in extract_contexts(text, 3)
        for backoff in range(4)
    }
    docs_df = table(LABELLED_SCHEMA, TRAINING_ROWS)
    num_nodes = len(nodes)
    assert count_nodes(train_language_model(docs_df, max_nodes=num_nodes)) == num_nodes
    assert (
        0.8 * num_nodes
        < count_nodes(train_language_model(docs_df, max_nodes=num_nodes - 1))
        < num_nodes
    )


def test_pruned_ngrams_count_as_escapes(table):
    rows = [("ab", "aa")] * 10 + [("ac", "aa")] * 2 + [("ad", "aa")] * 2
    tree = train_language_model(
        table(LABELLED_SCHEMA, rows), order=1, max_nodes=6
    ).trees["aa"]
    probabilities = np.exp2(
        -tree.bits(np.array([int.from_bytes(b"ab"), int.from_bytes(b"ac")]))
    )
    # Context "a" has 14 observations of 3 distinct bytes. Excluding "b", the order-0 total is 18 + 4.
    assert probabilities == pytest.approx([10 / 17, 7 / 17 * 2 / 22])


@pytest.mark.parametrize("times", [1, 2000])
def test_repeating_corpus_does_not_filter_out_more_rows(table, times):
    rows = [*TRAINING_ROWS, (RARE_TEXT, "aa")]
    trained_model = train_language_model(make_repeated_training_df(table, times))
    assert_rows(
        filter_by_language_confidence(table(LABELLED_SCHEMA, rows), trained_model), rows
    )


def test_pruned_code_lengths_are_stable_when_corpus_is_repeated(table):
    rows = [*TRAINING_ROWS, (RARE_TEXT, "aa")]
    block = TextBlock.of(pa.array([text for text, _ in rows]))
    small_corpus_bits, large_corpus_bits = (
        train_language_model(
            table(LABELLED_SCHEMA, rows * times), max_nodes=600
        ).code_lengths(block)
        for times in (20, 320)
    )
    np.testing.assert_allclose(
        large_corpus_bits.min(axis=1), small_corpus_bits.min(axis=1), rtol=0.02
    )


def test_identifies_language_of_unseen_texts_without_shuffle(table, model):
    rows = [
        (generate_text(seed, 8, lang), lang)
        for lang in SYLLABLES
        for seed in range(50, 70)
    ]
    predictions_df = identify_languages(table(LABELLED_SCHEMA, rows), model)
    assert all(
        row.lang == row.lang_pred and 0.9 < row.score <= 1
        for row in predictions_df.collect()
    )
    plan = get_executed_plan(predictions_df.filter("score > 0.5"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_edge_case_rows_and_column_name_collisions(table, model):
    docs_df = table(DOCS_SCHEMA, EDGE_CASE_DOCS).selectExpr(
        "*", "'old' AS score", "1 AS row"
    )
    result = identify_languages(docs_df, model)
    assert result.count() == len(EDGE_CASE_DOCS)
    undetermined_df = result.filter("lang_pred = 'und'").select("doc_id", "score")
    assert_rows(undetermined_df, [(901, 0.0), (902, 0.0), (903, 0.0), (None, 0.0)])
    rows_with_letters = [
        (*row, "old", 1)
        for row in EDGE_CASE_DOCS
        if any(map(str.isalpha, row[1] or ""))
    ]
    assert_rows(
        filter_by_language_confidence(
            docs_df, model, min_score=0, max_bits_per_byte=99
        ),
        rows_with_letters,
    )


def test_filters_out_text_in_unknown_script(table, model):
    rows = [(1, generate_text(77, 20)), (2, "日本語の文章です。" * 5)]
    assert_rows(
        filter_by_language_confidence(table(DOCS_SCHEMA, rows), model), rows[:1]
    )


def test_empty_training_set_predicts_undetermined(table):
    empty_model = train_language_model(table(LABELLED_SCHEMA, []))
    docs_df = table(DOCS_SCHEMA, [(1, "kalo"), (2, "12")])
    assert (
        collect_tuples(identify_languages(docs_df, empty_model).select("lang_pred"))
        == [("und",)] * 2
    )
    assert collect_tuples(filter_by_language_confidence(docs_df, empty_model)) == [
        (1, "kalo")
    ]
