"""Test SpotSigs signatures against a Python reference and clusters against all-pairs comparison."""

from __future__ import annotations

import random

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changewake.llm import queries, spotsigs
from changewake.llm.spotsigs import (
    ANCHORS,
    compare_texts,
    fingerprint_documents,
    jaccard,
    spot_signatures,
    spotsig_groups,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    compute_component_ids,
    assign_random_ids,
    generate_text,
    read_sample_rows,
)


def signatures(text: str | None, chain_length: int = 4) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    sigs, following = [], ()
    for word in reversed(words):
        if word in ANCHORS:
            sigs.append((word, *following))
        else:
            following = (word, *following[: chain_length - 1])
    for i in range(len(words))[: max(len(words) - chain_length, 1)]:
        if not any(word in ANCHORS for word in words[max(i - 9, 0) : i + 11]):
            sigs.append(tuple(words[i : i + 1 + chain_length]))
    return set(sigs) or {(text or "",)}


def shingles(text: str) -> set[tuple]:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def likeness(one: set, other: set) -> float:
    intersection_size = len(one & other)
    return intersection_size / (len(one) + len(other) - intersection_size)


def brute_force_clusters(rows: list[tuple], similarity: float) -> list[tuple]:
    ids, signature_sets = zip(
        *((doc_id, signatures(text, 2)) for doc_id, text in rows if doc_id is not None)
    )
    component_ids = compute_component_ids(
        ids,
        lambda one, other: likeness(signature_sets[one], signature_sets[other])
        >= similarity,
    )
    return sorted((ids[i], component_ids[i]) for i in component_ids)


def test_signature_counts_and_jaccard_match_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "the of",
        "Home | News | Shop | Help | Jobs | Login",
        generate_text(rng, 30_000),
    ]
    texts += [generate_text(rng, size) for size in range(5, 80, 5)]
    pairs = [
        (text, other)
        for text in texts
        for other in (text, f"{text} to end", "", "the of it")
    ]
    left = spot_signatures(col("one"))
    right = spot_signatures(col("other"))
    pairs_df = make_df(spark, "one string, other string", pairs)
    result_df = pairs_df.select(F.size(left), jaccard(left, right))
    assert [tuple(row) for row in result_df.collect()] == [
        (len(signatures(one)), likeness(signatures(one), signatures(other)))
        for one, other in pairs
    ]


def test_compare_texts_scores_similarity_to_revisions(spark):
    article = generate_text(random.Random(4), 100)
    pairs = [
        (article, replace_random_words(random.Random(5), article, 5)),
        (None, ""),
        (None, ""),
        ("a b", None),
    ]
    pairs_df = make_df(spark, "text string, revised string, near_revised string", pairs)
    result_df = compare_texts(pairs_df, ["revised"])
    assert [row.near_revised for row in result_df.collect()] == [
        likeness(signatures(text), signatures(revised)) for text, revised in pairs
    ]
    assert compare_texts(pairs_df.limit(0), ["revised"]).collect() == []


def test_near_duplicates_stay_similar_around_five_percent_anchor_density(spark):
    def make_terms(start: int, stop: int) -> str:
        return " ".join(f"term{i}" for i in range(start, stop))

    evenly_spaced = " ".join(f"the {make_terms(i, i + 19)}" for i in range(0, 380, 19))
    front_loaded = (
        " ".join(f"the {make_terms(i, i + 4)}" for i in range(0, 80, 4))
        + f" {make_terms(80, 380)}"
    )
    pairs = [
        (text, revised)
        for text in (evenly_spaced, front_loaded)
        for revised in (f"{text} more", text.replace("term200", "term200 more"))
    ]
    result_df = compare_texts(
        make_df(spark, "text string, revised string", pairs), ["revised"]
    )
    assert min(row.near_revised for row in result_df.collect()) > 0.9


def test_fingerprint_ignores_boilerplate(spark):
    article = generate_text(random.Random(2), 200)
    fingerprints_df = fingerprint_documents(
        documents(spark, [(1, article), (2, f"Home | Shop\n{article.upper()}")])
    )
    assert fingerprints_df.select("signatures").distinct().count() == 1


@pytest.mark.parametrize("similarity", [0.5, 0.8])
def test_clusters_match_brute_force_for_duplicates_chains_and_edge_cases(
    spark, small_keys_get_hot, similarity
):
    rng = random.Random(3)
    base_text = generate_text(rng, 150)
    footer = generate_text(rng, 40)
    chain = [generate_text(rng, 120)]
    for _ in range(40):
        chain.append(
            replace_random_words(rng, chain[-1], rng.randrange(1, 4))
            + " "
            + generate_text(rng, 3)
        )
    texts = [
        *chain,
        *[base_text] * 10,
        *(
            replace_random_words(rng, base_text, rng.randrange(1, 12))
            for _ in range(80)
        ),
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(25))} {footer}" for _ in range(50)
    ] + EDGE_CASE_TEXTS * 2
    rows = assign_random_ids(texts)
    rows += [rows[0], (None, base_text)]
    clusters_df = spotsig_groups(documents(spark, rows), similarity)
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(rows, similarity)


def test_signature_chains_spanning_many_anchors_do_not_split_near_duplicates(spark):
    article = " ".join(f"the term{i}" for i in range(200))
    near_duplicate = " ".join(
        f"the new{i}" if i % 25 == 12 else f"the term{i}" for i in range(200)
    )
    assert likeness(shingles(article), shingles(near_duplicate)) >= 0.8
    assert collect_sorted_rows(
        spotsig_groups(documents(spark, [(1, article), (2, near_duplicate)]))
    ) == [(1, 1), (2, 1)]


@pytest.mark.xfail(
    strict=True, reason="Signatures still part a few pairs just above 0.8"
)
def test_near_duplicates_by_five_word_shingles_share_a_cluster(spark):
    rng = random.Random(6)
    articles = [generate_text(rng, 1000) for _ in range(40)]
    near_duplicates = [replace_random_words(rng, article, 21) for article in articles]
    assert (
        min(map(likeness, map(shingles, articles), map(shingles, near_duplicates)))
        >= 0.8
    )
    clusters_df = spotsig_groups(
        documents(spark, enumerate(articles + near_duplicates))
    )
    assert collect_sorted_rows(clusters_df) == [
        (doc_id, doc_id % 40) for doc_id in range(80)
    ]


def test_prefilter_keeps_sets_differing_only_in_lowest_signatures(spark):
    signature_sets, expected_nodes = [], []
    for size in range(5, 130):
        full_set = list(range(1000 * size, 1000 * size + size))
        expected_nodes += [len(signature_sets), len(signature_sets) + 1]
        signature_sets += [
            full_set,
            full_set[size // 5 :],
            [signature + 500 for signature in full_set],
        ]
    rows = [
        (node, node, node, signature_set)
        for node, signature_set in enumerate(signature_sets)
    ]
    fingerprints_df = spark.createDataFrame(
        rows, "doc_id int, node int, digest int, signatures array<long>"
    )
    candidates_df = spotsigs._prefilter_sets(
        spotsigs._deduplicate_sets(fingerprints_df, 0.8), 0.8
    )
    assert collect_sorted_rows(candidates_df, "node") == [
        (node,) for node in expected_nodes
    ]


def test_empty_input_returns_no_clusters(spark):
    assert spotsig_groups(documents(spark, [])).collect() == []


def test_clusters_match_brute_force_on_sample_data(spark, small_data):
    expected = brute_force_clusters(read_sample_rows(small_data), 0.8)
    assert (
        collect_sorted_rows(queries.spotsig_components(spark, small_data)) == expected
    )
