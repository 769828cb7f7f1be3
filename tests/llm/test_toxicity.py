"""Test the toxicity classifier on held-out rows. The toxic terms are made-up nonsense words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from changewake.llm import queries, text_cnn
from changewake.llm.toxicity import calibrate_thresholds, drop_toxic, score_toxicity
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_corpus(
    size: int, toxic_terms: list[str], harmless_terms: list[str]
) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(size)]
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 15)} {rng.choice(toxic_terms if label else harmless_terms)} {generate_text(rng, 15)}",
            "en",
        )
        for doc_id, label in labels
    ]
    return rows, labels


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    lengths = np.array([4, 0, 7])
    labels = np.array([1, 0, 0])
    embedding_indices = rng.integers(1, 30, (11, text_cnn.ROWS_PER_WORD))
    weights = text_cnn.train(np.split(embedding_indices, [4, 4]), labels, min_steps=1)
    weights = {name: values.astype(float) for name, values in weights.items()}
    weights["table"][1:30] = rng.normal(size=(29, text_cnn.EMBEDDING_DIM))

    def estimate_directional_derivative(name: str, direction: np.ndarray) -> float:
        perturbed_weights = [
            weights | {name: weights[name] + step * direction} for step in (1e-7, -1e-7)
        ]
        losses = [
            -np.log(
                abs(1 - labels - text_cnn.score(w, embedding_indices, lengths))
            ).mean()
            for w in perturbed_weights
        ]
        return (losses[0] - losses[1]) / 2e-7

    gradients, sparse_indices, sparse_gradients = text_cnn.compute_gradients(
        weights, embedding_indices, lengths, labels
    )
    gradients["table"] = np.zeros_like(weights["table"])
    np.add.at(gradients["table"], sparse_indices, sparse_gradients)
    for name, gradient in gradients.items():
        assert estimate_directional_derivative(name, gradient) == pytest.approx(
            (gradient**2).sum(), rel=1e-4
        ), name


def test_wide_filters_learn_word_order(spark):
    rows, labels = make_labelled_corpus(1200, ["grob snarf"], ["snarf grob"])
    scored_df = score_toxicity(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels[:1000])
    )
    predictions = collect_sorted_rows(
        scored_df.filter("doc_id >= 1000"), "doc_id", "int(rejected)"
    )
    assert len(set(predictions) & set(labels)) >= 195


def test_scores_edge_case_rows_and_drops_toxic_documents(spark):
    rows, labels = make_labelled_corpus(400, ["grob", "Snarf!"], ["kind"])
    long_text = f"{generate_text(random.Random(2), 100_000)} grob"
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text], 1000),
        (None, "kind"),
        rows[1],
    ]
    docs_df = documents(spark, rows + edge_case_rows)
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*labels[:300], (0, 0), (None, 1), (1, None), (2, 7), (5000, 1)],
    )
    filtered_df = drop_toxic(docs_df, labels_df)
    assert filtered_df.dtypes == docs_df.dtypes
    expected_ids = [doc_id for doc_id, label in labels if not label]
    expected_ids += [1, *range(1000, 1000 + len(EDGE_CASE_TEXTS))]
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (doc_id, "extra") for doc_id in sorted(expected_ids)
    ]


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_rejects_nothing_without_both_label_classes(spark, labels):
    docs_df = documents(spark, [(1, "grob"), (2, None)])
    assert collect_sorted_rows(
        score_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    ) == [
        (1, 0.0, 0.7, False),
        (2, 0.0, 0.7, False),
    ]


def test_empty_input_returns_no_scores(spark):
    assert (
        score_toxicity(
            documents(spark, []), make_df(spark, LABELS_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )


def test_threshold_calibration_requires_enough_samples(spark):
    scored_rows = [
        ("shy", 0.405, 1),
        ("shy", 0.2, 0),
        ("loud", 0.855, 0),
        ("loud", 0.99, 1),
    ] * 20
    scored_rows += [("thin", 0.3, 1)]
    thresholds_df = calibrate_thresholds(
        make_df(spark, "lang string, score double, toxic int", scored_rows)
    )
    assert collect_sorted_rows(thresholds_df) == [
        ("loud", 0.86),
        ("shy", 0.4),
        ("thin", 0.7),
    ]


def test_calibrates_per_language_thresholds_from_small_label_set(spark):
    # The made-up word is an insult in one language and harmless in the other.
    rng = random.Random(3)
    cases = [
        ("grob", "de", 1),
        ("grob", "en", 0),
        ("kind", "de", 0),
        ("snarf", "en", 1),
    ] * 100
    rows = [
        (doc_id, f"{generate_text(rng, 3)} {word}", lang)
        for doc_id, (word, lang, _) in enumerate(cases)
    ]
    labels = [(doc_id, toxic) for doc_id, (*_, toxic) in enumerate(cases)]
    docs_df = documents(spark, [*rows, (1000, "grob", "de"), (1001, "grob", "en")])
    scored_df = score_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels)).filter(
        "doc_id >= 1000"
    )
    toxic_row, harmless_row = scored_df.orderBy("doc_id").collect()
    assert toxic_row.threshold < 0.7 <= harmless_row.threshold
    assert toxic_row.rejected and not harmless_row.rejected


def test_held_out_precision_and_recall_on_sample_data(spark, medium_data):
    labels = dict(read_sample_rows(medium_data, "labels", ["doc_id", "toxic"]))
    scored_rows = queries.toxicity_scores(spark, medium_data).collect()
    assert len(scored_rows) == len(read_sample_rows(medium_data))
    pairs = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.8 * (true_positives + pairs.count((0, 1)))
    assert true_positives >= 0.8 * (true_positives + pairs.count((1, 0)))
