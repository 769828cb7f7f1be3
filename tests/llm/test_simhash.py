"""Test SimHash clustering against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from changewake.llm import queries
from changewake.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    simhash_groups,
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


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    ids, fingerprints = zip(
        *((doc_id, fingerprint(text)) for doc_id, text in rows if doc_id is not None)
    )
    component_ids = compute_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )
    return sorted((ids[i], fingerprints[i], component_ids[i]) for i in component_ids)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_exactly_once(spark, distance):
    rng = random.Random(distance)
    fingerprints = {1 << bit for bit in range(64)} | {0, 2**64 - 1, 2**63 - 1}
    for _ in range(25):
        current_fp = rng.getrandbits(64)
        for _ in range(8):
            current_fp ^= 1 << rng.choice(
                [63, 62, 0, rng.randrange(64), rng.randrange(64)]
            )
            fingerprints.add(current_fp)
    signed_df = make_df(
        spark, "fingerprint bigint", [(fp - (fp >> 63 << 64),) for fp in fingerprints]
    )
    actual = [
        sorted(fp % 2**64 for fp in pair)
        for pair in find_near_duplicate_pairs(signed_df, distance).collect()
    ]
    assert sorted(actual) == [
        [left, right]
        for left, right in combinations(sorted(fingerprints), 2)
        if (left ^ right).bit_count() <= distance
    ]


def test_clusters_match_brute_force_on_duplicates_chains_and_edge_cases(
    spark, small_keys_get_hot
):
    rng = random.Random(1)
    edit_chain = [generate_text(rng, 2000)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    rows = assign_random_ids(
        [*edit_chain, *[edit_chain[0].upper()] * 30, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )
    rows += [rows[0], (None, edit_chain[0])]
    actual = simhash_groups(documents(spark, rows)).collect()
    unsigned_rows = [
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ]
    assert sorted(unsigned_rows) == brute_force_clusters(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a = generate_text(random.Random(1), 50)
    text_b = generate_text(random.Random(2), 50)
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (4, text_b),
        (7, None),
        (8, ""),
        (None, "no id"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "row") == [
        (3, text_a, "extra"),
        (4, text_b, "extra"),
        (7, None, "extra"),
    ]


def test_no_documents(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_on_sample_data(spark, medium_data):
    assert collect_sorted_rows(queries.simhash_components(spark, medium_data)) == [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force_clusters(
            read_sample_rows(medium_data)
        )
    ]
