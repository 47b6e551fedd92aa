"""Toxicity by compression distance. The insults are made up for the tests."""

import random
import zlib

import numpy as np
import pytest

from smeltery.llm.queries import toxicity_scores
from smeltery.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
    window_savings,
)
from smeltery.runtime import create_literal_df
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    supplied,
    write_tables,
)
from tests.support import to_multiset, get_data_folder

INSULTS = ["grumblewort", "snarf", "oik"]


def generate_text_with_words(seed, words):
    tokens = generate_text(seed, 120).split()
    rng = random.Random(seed)
    for position in rng.sample(range(120), 4):
        tokens[position] = rng.choice(words)
    return " ".join(tokens)


TEXTS = [
    (
        doc_id,
        generate_text_with_words(
            doc_id, INSULTS if doc_id < 60 else ["snarfish", "fine"]
        ),
    )
    for doc_id in range(64)
]
TEXTS += [(doc_id, generate_text(doc_id, 120)) for doc_id in range(64, 400)]
LABELS = [(doc_id, int(doc_id < 60)) for doc_id, _ in TEXTS]


def train_model(spark, docs, labels, **kwargs):
    return train_toxicity(
        documents(spark, docs),
        create_literal_df(spark, labels, "doc_id long, toxic int"),
        **kwargs,
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (901, 0),
        (904, 0),
        (906, None),
        (907, 0),
        (907, 0),
        (None, 1),
        (999, 1),
        (0, 0),
    ]
    return train_model(
        spark, TEXTS + make_edge_case_documents(), LABELS + edge_case_labels
    )


def test_achieves_high_f1_on_held_out_supplied_documents(spark):
    labels = dict(supplied("sf0.1", "labels", "doc_id", "toxic"))
    scored_rows = toxicity_scores(spark, get_data_folder("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    eval_rows = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in eval_rows]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in LABELS
    ]
    folders = [
        write_tables(tmp_path_factory.mktemp("in"), documents=TEXTS, labels=labels)
        for labels in (LABELS, flipped_labels)
    ]
    assert to_multiset(toxicity_scores(spark, folders[0])) == to_multiset(
        toxicity_scores(spark, folders[1])
    )


@pytest.mark.parametrize(
    "filler, misses",
    [(generate_text(1, 40), 0), ("q" * 100, 1)],
    ids=["words", "one letter"],
)
def test_insult_is_flagged_regardless_of_window_boundaries(model, filler, misses):
    """Allow one miss with single-letter filler: a match can add as many bytes to the following run as it saves."""
    texts = [
        f"{filler[:prefix_length]} snarf {filler[:70]}".encode()
        for prefix_length in range(1, 100)
    ]
    savings = window_savings(texts, model.toxic_dictionary, model.ordinary_dictionary)
    assert (
        sum(
            text_savings.max() < max(model.rule.threshold, 3)
            for text_savings in savings
        )
        <= misses
    )


def test_flags_unseen_toxic_text_case_insensitively_but_not_similar_words(model):
    toxic_text = generate_text_with_words(1000, INSULTS)
    clean_texts = [
        generate_text(1001, 120),
        generate_text_with_words(1002, ["snarfish"]),
    ]
    assert model.scores([toxic_text.encode(), toxic_text.upper().encode()]).min() > 0.9
    assert model.scores([text.encode() for text in clean_texts]).max() < 0.1


def test_detects_toxicity_at_end_of_long_text(model):
    toxic_suffix = " ".join(
        generate_text_with_words(seed, INSULTS) for seed in range(2000, 2010)
    )
    clean_score, toxic_score = model.scores(
        [
            generate_text(7, 50_000).encode(),
            f"{generate_text(7, 50_000)} {toxic_suffix}".encode(),
        ]
    )
    assert clean_score < 0.5 < toxic_score


def test_repeated_lines_all_contribute_to_score(model):
    lines = [generate_text(7, 2000), *["what a snarf you are"] * 50]
    single_insult = "\n".join(lines[:2]).encode()
    repeated = "\n".join(lines).encode()
    repeated_inline = " ".join(lines).encode()
    savings = window_savings(
        [repeated, repeated_inline], model.toxic_dictionary, model.ordinary_dictionary
    )
    assert np.array_equal(*savings)
    single_score, repeated_score = model.scores([single_insult, repeated])
    assert repeated_score > max(single_score, 0.9)


def test_sparse_flagged_windows_do_not_make_long_clean_text_toxic():
    def generate_clean_text(seed):
        return (
            f"{generate_text(seed, 120)} {INSULTS[seed % 3] * (seed % 8 == 0)}".encode()
        )

    texts = [
        generate_text_with_words(seed, INSULTS).encode() for seed in range(100)
    ] + list(map(generate_clean_text, range(100, 500)))
    model = ToxicityModel.fit(texts, np.repeat([1, 0], [100, 400]), np.ones(500))
    long_text = b"\n".join(map(generate_clean_text, range(1000, 4000)))
    toxic_suffix = b"\n".join(texts[:10])
    assert (
        max(
            window_savings(
                [long_text], model.toxic_dictionary, model.ordinary_dictionary
            )[0]
        )
        >= model.rule.threshold
    )
    clean_score, toxic_score = model.scores(
        [long_text, long_text + b"\n" + toxic_suffix]
    )
    assert clean_score < 0.1 and toxic_score > 0.9


def test_toxic_near_duplicates_do_not_add_benign_words_to_toxic_dictionary(spark):
    near_duplicates = [
        (1000 + i, f"{generate_text_with_words(5, INSULTS)} a lighthouse keeper {i}")
        for i in range(200)
    ]
    model = train_model(
        spark,
        TEXTS + near_duplicates,
        LABELS + [(doc_id, 1) for doc_id, _ in near_duplicates],
    )
    assert b"snarf" in model.toxic_dictionary and b"light" not in model.toxic_dictionary


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = documents(spark, make_edge_case_documents())
    assert [
        0 < row.score < 0.5 for row in score_toxicity(docs_df, model).collect()
    ] == [True] * len(make_edge_case_documents())
    assert to_multiset(
        drop_toxic(documents(spark, make_edge_case_documents() + TEXTS[1:5]), model)
    ) == to_multiset(docs_df)


@pytest.mark.parametrize("labels", [[], LABELS[100:]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, labels):
    assert (
        train_model(spark, TEXTS, labels, sample_rows=10)
        .scores([b"", TEXTS[0][1].encode()])
        .max()
        < 0.5
    )
