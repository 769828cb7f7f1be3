"""Test substring deduplication against a sliding-window reference under different partitionings."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changewake.llm import queries
from changewake.llm.repeats import remove_repeats
from changewake.llm.run_index import PATTERN_END, TEXT_END, RunIndex, suffix_array
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    assign_random_ids,
    generate_text,
    read_sample_rows,
)

STRINGS = st.lists(
    st.text("ab\0é", max_size=40).map(str.encode), min_size=1, max_size=5
)


def concat_with_terminator(strings: list[bytes], terminator: int) -> np.ndarray:
    return np.frombuffer(
        b"".join(string + bytes([terminator]) for string in strings), np.uint8
    )


def brute_force_remove_repeats(rows: list[tuple], size: int) -> list[tuple]:
    rows = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_doc_by_window, result = {}, []
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + size], doc_id)
                < doc_id
            ):
                removal_mask[start : start + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result.append((doc_id, len(data), spans, retained_bytes))
    return sorted(result)


def run_repeat_removal(spark, rows: list[tuple], size: int, **options) -> list[tuple]:
    result_rows = remove_repeats(documents(spark, rows), size, **options).collect()
    return sorted(
        (row.doc_id, row.n_bytes, [*map(tuple, row.spans)], bytes(row.kept))
        for row in result_rows
    )


@settings(deadline=None)
@given(STRINGS)
def test_suffixes_are_sorted(texts):
    text = concat_with_terminator(texts, TEXT_END)
    assert list(suffix_array(text)) == sorted(
        range(len(text)), key=lambda start: bytes(text[start:])
    )


@settings(deadline=None, max_examples=300)
@given(STRINGS, STRINGS)
def test_matching_statistics_equal_longest_match_lengths(texts, patterns):
    def get_longest_match_length(suffix: bytes) -> int:
        return max(
            n
            for n in range(len(suffix) + 1)
            if any(suffix[:n] in text for text in texts)
        )

    index = RunIndex(concat_with_terminator(texts, TEXT_END))
    query = concat_with_terminator(patterns, PATTERN_END)
    actual = index.matching_statistics(query)
    assert list(actual) == [
        get_longest_match_length(pattern[i:])
        for pattern in patterns
        for i in range(len(pattern) + 1)
    ]
    assert list(index.matching_statistics(query, at_least=4) >= 4) == list(actual >= 4)


def test_duplicate_texts_add_at_most_two_index_runs():
    text = generate_text(random.Random(1), 200).encode()
    single_index, duplicated_index = (
        RunIndex(concat_with_terminator([text] * copies, TEXT_END))
        for copies in (1, 50)
    )
    assert len(duplicated_index.run_symbols) <= len(single_index.run_symbols) + 2


@pytest.mark.parametrize("sizing", [{}, {"block_bytes": 4000, "group_copies": 3}])
def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(
    spark, sizing
):
    rng = random.Random(2)
    original = generate_text(rng, 300)
    passage = generate_text(rng, 30)
    texts = (
        [original] * 5
        + [replace_random_words(rng, original, 6) for _ in range(20)]
        + EDGE_CASE_TEXTS * 2
    )
    texts += [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in range(60)
    ]
    texts += [
        generate_text(rng, 20) * 3,
        "y" * 49,
        "y" * 49,
        "z" * 50,
        "z" * 50,
        "z" * 51,
    ]
    rows = assign_random_ids(texts)
    rows += [rows[0], (rows[1][0], passage), (None, original)]
    assert run_repeat_removal(spark, rows, 50, **sizing) == brute_force_remove_repeats(
        rows, 50
    )


@pytest.mark.parametrize("size", [2, 13])
def test_matches_brute_force_on_binary_alphabet(spark, size):
    rng = random.Random(size)
    rows = assign_random_ids(
        "".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(150)
    )
    assert run_repeat_removal(
        spark, rows, size, block_bytes=900, group_copies=8
    ) == brute_force_remove_repeats(rows, size)


def test_boilerplate_line_is_retained_only_in_first_document(spark):
    line = generate_text(random.Random(5), 12) + "\n"
    rows = assign_random_ids(f"{n} " + line * (20 + n % 7) for n in range(60))
    assert run_repeat_removal(
        spark, rows, 50, block_bytes=8000, group_copies=16
    ) == brute_force_remove_repeats(rows, 50)


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(random.Random(3), 40).replace("é", "e")[:80]
    rows = [(1, text[:40]), (2, text[40:]), (3, text)]
    assert [spans for _, _, spans, _ in run_repeat_removal(spark, rows, 50)] == [
        [],
        [],
        [],
    ]


def test_deduplicates_texts_exceeding_index_size(spark):
    text = random.Random(4).randbytes(1_200_000).hex()
    actual = run_repeat_removal(spark, [(1, text), (2, f"<{text}>")], 50)
    spans_and_retained_lengths = [
        (spans, len(retained_bytes)) for *_, spans, retained_bytes in actual
    ]
    assert spans_and_retained_lengths == [([], len(text)), ([(1, len(text) + 1)], 2)]


def test_no_documents(spark):
    assert run_repeat_removal(spark, [], 50) == []
    assert run_repeat_removal(spark, [(1, None)], 50) == [(1, 0, [], b"")]


def test_on_sample_data(spark, medium_data):
    assert collect_sorted_rows(queries.repeated_passages(spark, medium_data)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_remove_repeats(
            read_sample_rows(medium_data), 50
        )
    ]
