"""Tests that the masked model uses bidirectional context and scores held-out text above shuffled text."""

import random
import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from smeltery.llm.pseudo_likelihood import (
    score_texts,
    train_and_score,
    train_masked_model,
)
from smeltery.llm.queries import likelihood_scores
from smeltery.llm.tokens import Tokens, build_byte_class_table
from smeltery.llm.window_network import NO_TARGET, WindowNetwork
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    supplied,
)
from tests.support import get_data_folder

NETWORK = WindowNetwork(n_symbols=6, group_size=3, embedding_size=3, hidden_size=4)
GRAMMAR = [
    "the a",
    "red old shy tall",
    "fox hen cook king",
    "sees likes fears",
    "me us them",
    ". !",
]
LARGE_VOCABULARY_DOCS = [
    (seed, generate_text(seed, 2000, vocabulary=3000)) for seed in range(100)
]


def generate_sentences(seed, count=20):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(choices.split()) for _ in range(count) for choices in GRAMMAR
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        documents(spark, [(seed, generate_sentences(seed, 200)) for seed in range(600)])
    )


@given(st.lists(st.text("aAbé1., \n", max_size=60), min_size=1, max_size=4))
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    tokens = Tokens.of(
        [text.encode() for text in texts],
        build_byte_class_table(rb"[a-z0-9\x80-\xff]", rb"\S"),
    )
    expected = [re.findall(r"\w+|[.,]+", text.lower()) for text in texts]
    words = tokens.spell(slice(None))
    hashes = tokens.hashes().tolist()
    assert [word.decode() for word in words] == sum(expected, [])
    assert list(np.diff(tokens.bounds)) == list(map(len, expected))
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = NETWORK.initial_weights(np.arange(9)).astype(np.float64) * 5
    batch = rng.integers(0, 6, (3, 11)), rng.integers(NO_TARGET, 9, (3, 7))

    def loss(perturbed_weights):
        return -NETWORK.log_probabilities(perturbed_weights, *batch).sum()

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert NETWORK.gradient(weights, *batch) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_prediction_uses_bidirectional_context_and_masks_target_token():
    weights = NETWORK.initial_weights(np.arange(9))
    windows = np.vstack([np.zeros(5, int), np.eye(5, dtype=int)])
    baseline, *perturbed = NETWORK.log_probabilities(
        weights, windows, np.ones((6, 1), int)
    )[:, 0]
    assert [abs(log_prob - baseline) > 1e-6 for log_prob in perturbed] == [
        True,
        True,
        False,
        True,
        True,
    ]


def test_held_out_text_matches_true_perplexity_and_outscores_shuffled_text(model):
    text = generate_sentences(9999, 100)
    shuffled = " ".join(random.Random(0).sample(text.split(), 600))
    (n_tokens, held_out_score), (_, shuffled_score), (_, oov_score) = model.scores(
        [text.encode(), shuffled.encode(), b"zq " * 600]
    )
    true_perplexity = np.prod([len(choices.split()) for choices in GRAMMAR]) ** (
        1 / len(GRAMMAR)
    )
    assert np.exp(-held_out_score / n_tokens) == pytest.approx(true_perplexity, rel=0.2)
    assert 2 * held_out_score > shuffled_score > oov_score


def test_vocabulary_counts_every_corpus_token(model):
    assert model.vocabulary.counts.sum() == 600 * 200 * len(GRAMMAR)


def test_truncated_broadcast_vocabulary_scores_match_full_vocabulary(spark, any_size):
    train_df = documents(spark, LARGE_VOCABULARY_DOCS)
    rows = LARGE_VOCABULARY_DOCS[:3] * 2 + make_edge_case_documents()
    full_model = train_masked_model(train_df)
    truncated_model = train_masked_model(train_df, vocabulary_size=1100)
    assert (
        len(truncated_model.vocabulary.keys) == 1100
        and truncated_model.vocabulary.class_counts.sum() == 100 * 2000
    )
    scored_df = score_texts(documents(spark, rows), truncated_model)
    assert scored_df.columns == score_texts(documents(spark, rows), full_model).columns
    actual = scored_df.collect()
    texts = [(row.text or "").encode() for row in actual]
    expected = replace(full_model, weights=truncated_model.weights).scores(texts)
    assert len(actual) == len(rows) and np.allclose(
        [(row.n_tokens, row.log_likelihood) for row in actual], expected
    )
    assert np.allclose(truncated_model.scores(texts), expected)


def test_tokens_outside_broadcast_vocabulary_are_learned_by_class(spark):
    scored_rows = train_and_score(
        documents(spark, LARGE_VOCABULARY_DOCS), vocabulary_size=100
    ).collect()
    assert [row.pseudo_perplexity for row in scored_rows] == pytest.approx(
        [3000] * len(LARGE_VOCABULARY_DOCS), rel=0.05
    )


def test_batch_scores_match_individual_scores(model):
    texts = [
        generate_sentences(1).encode(),
        b"",
        b"fox",
        generate_sentences(2).encode(),
    ]
    assert np.allclose(
        model.scores(texts), [model.scores([text])[0] for text in texts], rtol=1e-5
    )


@pytest.mark.parametrize("training_rows", [[], make_edge_case_documents()])
def test_edge_case_rows_are_scored_without_truncation(spark, training_rows):
    model = train_masked_model(documents(spark, training_rows), vocabulary_size=100)
    scored_rows = score_texts(
        documents(spark, make_edge_case_documents()), model
    ).collect()
    assert (
        len(scored_rows) == len(make_edge_case_documents())
        and max(row.n_tokens for row in scored_rows) == 200_000
    )
    assert {
        (row.log_likelihood, row.pseudo_perplexity)
        for row in scored_rows
        if not row.n_tokens
    } == {(0, None)}
    assert all(
        row.log_likelihood < 0 and row.pseudo_perplexity > 1
        for row in scored_rows
        if row.n_tokens
    )


def test_every_supplied_document_is_scored(spark):
    scored_rows = likelihood_scores(spark, get_data_folder("sf0.001")).collect()
    docs = supplied("sf0.001", "documents", "doc_id", "text")
    expected_token_counts = {
        doc_id: len(re.findall(r"\w+|[^\w\s]+", text)) for doc_id, text in docs
    }
    assert {row.doc_id: row.n_tokens for row in scored_rows} == expected_token_counts
