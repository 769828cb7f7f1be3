"""Test that sequence packing preserves all tokens and matches a sequential reference algorithm."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changewake.llm import queries
from changewake.llm.packing import assemble_sequences, pack_pieces, plan_packing
from changewake.llm.tokens import ID_TYPE, tokenize_and_chunk, get_tokenizer_path
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    assign_random_ids,
    generate_text,
    read_sample_rows,
)


def reference_packing_fills(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted sequence lengths after greedy pairing followed by best-fit packing."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fills = []
    while large_lengths:
        fills.append(large_lengths.pop())
        if candidates := [
            other for other in large_lengths if other + fills[-1] <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            fills[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [fill for fill in fills if fill + length <= capacity]:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def get_contiguous_fills(placements: list[tuple[int, int, int]]) -> list[int]:
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


def expected_pieces(
    rows: list[tuple], tokenizer_name: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return sorted(piece for piece in pieces if piece[0] is not None)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    plan = plan_packing(Counter(lengths), 30)
    ranks = [
        (entry.length, entry.first_rank + n)
        for entry in plan
        for n in range(entry.pieces)
    ]
    assert sorted(ranks) == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )
    placements = [
        (first_sequence + n // per_sequence, offset + n % per_sequence * length, length)
        for length, _, num_pieces, first_sequence, per_sequence, offset in plan
        for n in range(num_pieces)
    ]
    assert get_contiguous_fills(placements) == reference_packing_fills(lengths, 30)


def test_plan_size_is_bounded_for_large_piece_counts():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)}
    assert len(plan_packing(histogram, 2048)) < 20_000


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_round_trip_preserves_tokens_of_edge_case_texts(spark, name):
    rng = random.Random(2)
    fragments = [*"aZÉÿßµİΣJ̌́'’.,!<|>7 \t\n\x1c\x85 　中😀", "'s", "<|endoftext|>"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)
    ]
    rows = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *fuzz_texts,
            generate_text(rng, 5000).title(),
            "a " * 63,
            "a " * 64,
        ]
    )
    rows += [rows[-1], (None, "no id")]
    pieces = tokenize_and_chunk(documents(spark, rows), get_tokenizer_path(name), 64)
    packed_df = pack_pieces(
        pieces.selectExpr("*", "'old' AS offset", "'kept' AS lane"), 64
    ).cache()

    expected = expected_pieces(rows, name, 64)
    assert collect_sorted_rows(packed_df, *pieces.columns) == expected
    assert set(collect_sorted_rows(packed_df, "lane")) == {("kept",)}
    fills = get_contiguous_fills(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    )
    assert fills == reference_packing_fills([piece[3] for piece in expected], 64)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][offset * ID_TYPE.itemsize :].startswith(ids)


def test_no_documents(spark):
    pieces = tokenize_and_chunk(
        documents(spark, []), get_tokenizer_path(queries.TOKENIZER)
    )
    assert pack_pieces(pieces).collect() == []


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            make_df(spark, "doc_id bigint, piece int, length bigint", [(1, 0, length)]),
            8,
        )


def test_on_sample_data(spark, small_data):
    packed_df = queries.packed_sequences(spark, small_data)
    expected = expected_pieces(read_sample_rows(small_data), queries.TOKENIZER, 2048)
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [(*piece, zlib.crc32(ids)) for *piece, ids in expected]
    fills = get_contiguous_fills(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    )
    assert max(fills) <= 2048
    assert len(fills) <= 1.01 * sum(fills) / 2048 + 1
