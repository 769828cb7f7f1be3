"""Hash the words in a batch of texts to 64-bit values, ignoring case and punctuation."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changewake.llm.arrays import (
    cut,
    sliding_uint64,
    flatten_strings,
    keep_leading_bytes,
    mix64,
    find_true_runs,
)

STEM_BYTES = 6

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class HashedWords(NamedTuple):
    """Word hashes and stems for a batch, where text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    stems: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.Array | pa.ChunkedArray) -> HashedWords:
    """Hash each lowercased alphanumeric run, using its first `STEM_BYTES` bytes as the stem."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    data, offsets = flatten_strings(normalized)
    starts, ends = find_true_runs(_IS_WORD_BYTE.take(data), offsets)
    word_indices, chunk_offsets, sizes = cut(ends - starts, 8)
    chunks = sliding_uint64(data)[starts[word_indices] + chunk_offsets]
    first_indices = np.flatnonzero(chunk_offsets == 0)
    chunk_hashes = mix64(keep_leading_bytes(chunks, sizes)) * (
        chunk_offsets + 1
    ).astype(np.uint64)
    return HashedWords(
        hashes=np.add.reduceat(chunk_hashes, first_indices),
        stems=keep_leading_bytes(
            chunks[first_indices], np.minimum(sizes[first_indices], STEM_BYTES)
        ),
        offsets=np.searchsorted(starts, offsets),
    )
