"""Test HMM recursions and token counts against brute force, and the model on held-out text."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from changewake.llm import queries
from changewake.llm.hmm import Hmm, add_expected_counts, log10_likelihoods
from changewake.llm.language_model import score_documents
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    assign_random_ids,
    generate_text,
    read_sample_rows,
)


@pytest.fixture
def model() -> Hmm:
    rng = np.random.default_rng(1)
    return Hmm(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


def counted(rows: list[tuple], is_training) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
        if doc_id is not None
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()
    return sorted(
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    )


def test_forward_backward_matches_state_path_enumeration(model):
    sequences = [[2], [0, 3, 3, 1, 2], [1, 0], [3, 3, 0, 1, 1]]
    expected = Hmm.over(np.zeros((8, 3)))
    likelihoods = []
    for symbols in sequences:
        weights = {
            path: model.initial[path[0]]
            * math.prod(model.transitions[step] for step in pairwise(path))
            * math.prod(model.emissions[symbols, path])
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(weights.values()))
        for path, weight in weights.items():
            expected.initial[path[0]] += weight / likelihoods[-1]
            np.add.at(
                expected.transitions, (path[:-1], path[1:]), weight / likelihoods[-1]
            )
            np.add.at(expected.emissions, (symbols, path), weight / likelihoods[-1])

    flat_symbols = np.concatenate(sequences)
    lengths = np.array([*map(len, sequences)])
    counts = Hmm.over(np.zeros((8, 3)))
    add_expected_counts(counts, model, flat_symbols, lengths)
    assert log10_likelihoods(model, flat_symbols, lengths) == pytest.approx(
        np.log10(likelihoods)
    )
    assert np.vstack(counts) == pytest.approx(np.vstack(expected))


def test_scaling_prevents_underflow_on_long_sequences(model):
    uniform_model = model._replace(emissions=np.full((4, 3), 0.25))
    actual = log10_likelihoods(uniform_model, np.zeros(20_000, int), np.array([20_000]))
    assert actual == pytest.approx([20_000 * math.log10(0.25)])


@pytest.mark.parametrize("broadcast_tokens", [0, 20, 10_000])
def test_token_counts_are_exact_with_broadcast_or_join(spark, broadcast_tokens):
    rng = random.Random(2)
    rows = assign_random_ids(
        [
            *(generate_text(rng, rng.randrange(80)).title() for _ in range(40)),
            *EDGE_CASE_TEXTS * 2,
        ]
    )
    rows += [rows[0], rows[1], (None, "no id")]
    docs = documents(spark, rows)
    is_training = expr("pmod(doc_id, 3) > 0")
    scored = score_documents(
        docs, is_training, 2, 1, broadcast_tokens=broadcast_tokens
    ).toArrow()
    actual = scored.select(
        ["doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score"]
    )
    assert_same_rows(
        collect_sorted_rows(actual), counted(rows, lambda doc_id: doc_id % 3)
    )
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())


def test_training_learns_word_order(spark):
    rng = random.Random(3)
    topics = [[f"{topic}{n}" for n in range(5)] for topic in "ab"]
    sequences = [
        [word for _ in range(6) for word in rng.choices(rng.choice(topics), k=20)]
        for _ in range(60)
    ]
    rows = [
        *enumerate(map(" ".join, sequences)),
        (-1, " ".join(rng.sample(sequences[0], 120))),
    ]
    scored = score_documents(
        documents(spark, rows), expr("doc_id > 0"), states=10, iterations=5
    )
    shuffled, original = collect_sorted_rows(
        scored, "doc_id", "unigram_score", "score"
    )[:2]
    assert shuffled[1] == pytest.approx(original[1])
    assert original[2] > shuffled[2] + 10


def test_empty_training_set_and_empty_input(spark):
    scored = score_documents(
        documents(spark, [(1, "a b")]), lit(None).cast("boolean"), 2, 1
    )
    assert collect_sorted_rows(scored.drop("score")) == [(1, False, 3, 0, 0, 0.0)]
    assert score_documents(documents(spark, []), lit(True), 2, 1).collect() == []


def test_model_outperforms_baseline_on_sample_data(spark, medium_data):
    scored = queries.language_model_scores(spark, medium_data).toArrow()
    expected = counted(
        read_sample_rows(medium_data),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 != 1,
    )
    assert_same_rows(
        collect_sorted_rows(scored.drop_columns(["held_out", "score"])), expected
    )
    held_out = [row for row in scored.to_pylist() if row["held_out"]]
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0
