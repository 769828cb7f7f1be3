"""A run-length Burrows-Wheeler (BWT) index, built within a task over its assigned passages.

It stores one symbol per BWT run and samples the suffix array only at run boundaries
(Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded space", 2018). Matching
statistics are streamed as in Boucher et al., "PHONI", 2021, vectorized across many patterns.
"""

from __future__ import annotations

import numpy as np

from changewake.llm.arrays import sliding_uint64, lengths_to_offsets, run_start_mask

# Neither byte occurs in UTF-8, so no match extends past the end of a text or pattern.
TEXT_END = 0xFF
PATTERN_END = 0xFE

_INITIAL_DEPTH = 5
_COMPARED_BYTES = 64


class RunIndex:
    """A run-length BWT index over concatenated UTF-8 texts, each terminated by `TEXT_END`."""

    def __init__(self, text: np.ndarray):
        preceding_pos = suffix_array(text) - 1
        preceding_pos[preceding_pos < 0] = len(text) - 1
        bwt = text[preceding_pos]
        is_run_start = run_start_mask(bwt)

        self.run_starts = np.append(np.flatnonzero(is_run_start), len(text))
        self.run_symbols = bwt[self.run_starts[:-1]]
        self._first_samples = preceding_pos[self.run_starts[:-1]]
        self._last_samples = preceding_pos[self.run_starts[1:] - 1]
        self._text = _lookahead(text)

        self._by_symbol = np.argsort(self.run_symbols, kind="stable")
        self._run_keys = self._key(self.run_symbols[self._by_symbol], self._by_symbol)
        # LF mapping (one byte back in the text) shifts all rows of a run by the same offset.
        run_lengths = np.diff(self.run_starts)
        self._step_back = -self.run_starts[:-1]
        self._step_back[self._by_symbol] += lengths_to_offsets(
            run_lengths[self._by_symbol]
        )[:-1]

        padded = np.pad(is_run_start, (0, -len(is_run_start) % 64))
        self._head_bits = np.packbits(padded, bitorder="little").view("<u8")
        self._heads_before = lengths_to_offsets(np.bitwise_count(self._head_bits))

    def matching_statistics(
        self, patterns: np.ndarray, at_least: int = 0
    ) -> np.ndarray:
        """Return the length of the longest match in the texts starting at each pattern position.

        ``patterns`` are concatenated, each terminated by `PATTERN_END`, and scanned backwards. Once
        a pattern can no longer yield a match of ``at_least`` bytes, its remaining positions stay 0.
        """
        pos = np.flatnonzero(patterns == PATTERN_END)
        start = np.append(0, pos[:-1] + 1)
        row, length = np.zeros((2, len(pos)), np.int64)
        lookahead = _lookahead(patterns)
        statistics = np.zeros(len(patterns), np.int32)
        while len(
            active := np.flatnonzero(pos - start >= np.maximum(at_least - length, 1))
        ):
            if len(active) < len(pos):
                pos, start, row, length = (
                    array.take(active) for array in (pos, start, row, length)
                )
            pos, length = pos - 1, length + 1
            run = self._run_of(row)
            symbol = patterns.take(pos)
            mismatched = np.flatnonzero(self.run_symbols.take(run) != symbol)
            if len(mismatched):
                run[mismatched], row[mismatched], length[mismatched] = (
                    self._best_run_end(
                        run[mismatched], symbol[mismatched], lookahead, pos[mismatched]
                    )
                )
            statistics[pos] = length
            row += self._step_back.take(run)
        return statistics

    def _key(self, symbol: np.ndarray, run: np.ndarray) -> np.ndarray:
        return symbol.astype(np.int64) * len(self.run_symbols) + run

    def _run_of(self, row: np.ndarray) -> np.ndarray:
        word_idx = row >> 6
        prefix_bits = self._head_bits[word_idx] << (~row & 63).view(np.uint64)
        return self._heads_before[word_idx] + np.bitwise_count(prefix_bits) - 1

    def _best_run_end(
        self,
        run: np.ndarray,
        symbol: np.ndarray,
        lookahead: np.ndarray,
        pos: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """On a mismatch, pick the previous or next run of ``symbol``, whichever matches longer."""
        insert_idx = np.searchsorted(self._run_keys, self._key(symbol, run))
        prev_run, next_run = (
            self._by_symbol.take(idx, mode="clip")
            for idx in (insert_idx - 1, insert_idx)
        )
        prev_lcp = _common_prefix_lengths(
            self._text, self._last_samples.take(prev_run), lookahead, pos
        )
        next_lcp = _common_prefix_lengths(
            self._text, self._first_samples.take(next_run), lookahead, pos
        )
        use_prev = prev_lcp > next_lcp
        row = np.where(
            use_prev, self.run_starts[prev_run + 1] - 1, self.run_starts[next_run]
        )
        return (
            np.where(use_prev, prev_run, next_run),
            row,
            np.maximum(prev_lcp, next_lcp),
        )


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a terminated text by prefix doubling, re-sorting only ties."""
    size = len(text)
    suffixes = rows = np.arange(size)
    keys = (sliding_uint64(text).byteswap() >> np.uint64(64 - 8 * _INITIAL_DEPTH)).view(
        np.int64
    )
    rank = np.zeros(size + 1, np.int32)
    depth = _INITIAL_DEPTH
    while len(suffixes):
        keys, suffixes = _sort_pairs(keys, suffixes, size.bit_length())
        is_run_start = run_start_mask(keys)
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start) + 1
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        suffixes, rows = suffixes[tied], rows[tied]
        keys = np.cumsum(is_run_start[tied]) * (size + 1) + rank.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    order = np.empty(size, np.int32)
    order[rank[:size] - 1] = np.arange(size)
    return order


def _sort_pairs(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs by key, packed into one int64 when they fit, which is much faster than argsort."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)


def _lookahead(data: np.ndarray) -> np.ndarray:
    """Return a view of the `_COMPARED_BYTES` bytes at each position, fetched as a single item."""
    padded = np.concatenate([data, np.zeros(_COMPARED_BYTES, np.uint8)])
    return np.ndarray(len(data), f"V{_COMPARED_BYTES}", padded, strides=(1,))


def _common_prefix_lengths(
    left: np.ndarray, left_pos: np.ndarray, right: np.ndarray, right_pos: np.ndarray
) -> np.ndarray:
    is_mismatch = left[left_pos].view(np.uint8) != right[right_pos].view(np.uint8)
    bits = np.packbits(is_mismatch, bitorder="little").view("<u8")
    lengths = np.bitwise_count(~bits & (bits - np.uint64(1))).astype(np.int64)
    if len(matched := np.flatnonzero(bits == 0)):
        left_pos = left_pos[matched] + _COMPARED_BYTES
        right_pos = right_pos[matched] + _COMPARED_BYTES
        lengths[matched] += _common_prefix_lengths(left, left_pos, right, right_pos)
    return lengths
