import random

import numpy as np
import pyarrow as pa
import pytest

from corate.llm.blocks import TextBlock
from corate.llm.toxicity import (
    FORM_BITS,
    WORD_BITS,
    WORD_MASK,
    ToxicityConfig,
    fit_platt_scaling,
    score_toxicity,
    train_toxicity_model,
    extract_bigrams,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Placeholder words that stand in for real insults.
INSULTS = ["grawlix", "jarn", "nittle", "quimp"]


def make_document(doc_id):
    """Generate a (doc_id, text) row, inserting three insults into every fifth document."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 80).split()
    for _ in range(3 * (doc_id % 5 == 0)):
        words.insert(rng.randrange(80), rng.choice(INSULTS))
    return doc_id, " ".join(words)


DOCUMENTS = [make_document(doc_id) for doc_id in range(400)]


@pytest.fixture(scope="module")
def model(table):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (5, 0),
        (10, 1),
        (901, 0),
        (905, 0),
        (777, 1),
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)
    ] + edge_case_labels
    docs_df = table(DOCS_SCHEMA, DOCUMENTS + EDGE_CASE_DOCS).selectExpr(
        "*", "1 AS label", "2 AS toxic", "3 AS id"
    )
    config = ToxicityConfig(max_examples=200)
    return train_toxicity_model(docs_df, table(LABELS_SCHEMA, labels), config=config)


def test_classifies_held_out_documents(table, model):
    uppercase_docs = [(doc_id, text.upper()) for doc_id, text in DOCUMENTS[300:310]]
    scored_rows = score_toxicity(
        table(DOCS_SCHEMA, DOCUMENTS[300:] + uppercase_docs), model
    ).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 5 == 0) for row in scored_rows)


def test_conditional_probabilities_sum_to_one_for_both_models(model):
    texts = [text for _, text in DOCUMENTS + EDGE_CASE_DOCS[:6]] + ["ka"]
    bigrams, _ = extract_bigrams(
        TextBlock.of(pa.array(texts)), ToxicityConfig.stem_bytes
    )
    contexts, counts = np.unique(bigrams >> WORD_BITS, return_counts=True)
    unknown_forms = model.models.stems.to_numpy() << FORM_BITS
    vocabulary = np.concatenate([model.models.vocabulary, unknown_forms, [1]])
    for context in (0, 1, *contexts[np.argsort(counts)[[0, -3, -2, -1]]]):
        for probabilities in model.models.probabilities(
            np.int64(context) << WORD_BITS | vocabulary
        ):
            assert probabilities.min() > 0 and probabilities.sum() == pytest.approx(1)


def test_detects_unseen_inflections_of_known_insults(table):
    def inflect_insults(doc_id, text):
        words = enumerate(text.split())
        return " ".join(
            f"grawlix{doc_id}x{position}" if word in INSULTS else word
            for position, word in words
        )

    docs_df = table(
        DOCS_SCHEMA,
        [(doc_id, inflect_insults(doc_id, text)) for doc_id, text in DOCUMENTS],
    )
    labels_df = table(
        LABELS_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )
    scored_df = score_toxicity(
        docs_df.filter("doc_id >= 300"), train_toxicity_model(docs_df, labels_df)
    )
    assert all(
        (row.score >= 0.7) == (row.doc_id % 5 == 0) for row in scored_df.collect()
    )


def test_large_vocabulary_is_not_truncated(table):
    texts = [
        " ".join(f"{position}x{doc_id}" for position in range(10_000))
        for doc_id in range(42)
    ]
    labels_df = table(LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(42)])
    trained_model = train_toxicity_model(
        table(DOCS_SCHEMA, list(enumerate(texts))), labels_df
    )
    bigrams, _ = extract_bigrams(
        TextBlock.of(pa.array(texts)), ToxicityConfig.stem_bytes
    )
    words = np.unique(bigrams & WORD_MASK)
    assert len(words) > 410_000
    np.testing.assert_array_equal(trained_model.models.vocabulary, words)


def test_repeated_bigrams_do_not_change_score(model):
    texts = [generate_text("stutter", 300) + " jarn" * times for times in (2, 200, 2)]
    assert len(set(model.scores(TextBlock.of(pa.array(texts))).to_pylist())) == 1


def test_scores_edge_case_rows(table, model):
    docs_df = table(DOCS_SCHEMA, EDGE_CASE_DOCS).selectExpr("*", "'old' AS score")
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_DOCS) and all(
        0 <= row.score < 0.7 for row in scored_rows
    )
    assert score_toxicity(table(DOCS_SCHEMA, []), model).count() == 0


def test_scores_default_to_one_half_without_labels(table):
    docs_df = table(DOCS_SCHEMA, EDGE_CASE_DOCS)
    untrained_model = train_toxicity_model(docs_df, table(LABELS_SCHEMA, []))
    assert {
        row.score for row in score_toxicity(docs_df, untrained_model).collect()
    } == {0.5}


def test_platt_scaling_recovers_logistic_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * margins))
    assert fit_platt_scaling(margins, labels) == pytest.approx((2, -1), abs=0.1)


def test_sample_weights_are_equivalent_to_repeated_examples():
    rng = np.random.default_rng(0)
    labels = (rng.random(200) < 0.5).astype(int)
    margins = rng.normal(labels)
    weights = np.where(labels, 2, 9)
    expected = fit_platt_scaling(margins.repeat(weights), labels.repeat(weights))
    assert fit_platt_scaling(margins, labels, weights) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("max_examples", [40, 100])
def test_downsampling_preserves_class_prior(table, max_examples):
    # Texts without words have no features, so their score is the fraction of toxic labels.
    docs_df = table(DOCS_SCHEMA, [(doc_id, "." * doc_id) for doc_id in range(500)])
    labels_df = table(
        LABELS_SCHEMA, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(500)]
    )
    trained_model = train_toxicity_model(
        docs_df, labels_df, config=ToxicityConfig(max_examples=max_examples)
    )
    assert trained_model.scores(TextBlock.of(pa.array(["?"])))[
        0
    ].as_py() == pytest.approx(0.1, abs=0.005)
