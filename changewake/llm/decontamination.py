"""Detect benchmark items in training documents, including edited or reworded copies.

Each item's rare word bigrams serve as seeds. A passage with enough seeds of an item is aligned with
it by Smith-Waterman, scoring +1 per matching word and -1 per substitution, insertion or deletion.

Seed filtering is lossless. An alignment that scores ``s`` leaves at least ``s - 1`` of the item's
bigrams intact. Its ``(s - 1) // 2`` bigrams with the highest corpus frequency can therefore be
excluded from the seeds, and the passage must still contain the remaining intact bigrams.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from changewake.llm.arrays import (
    split_batches,
    mix64,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from changewake.llm.corpus import select_texts, sanitize_text, exclude_documents
from changewake.llm.words import HashedWords, hash_words

_FILTER_BITS = 22
_MAX_HITS_PER_CHUNK = 2_000_000

_OVERLAPS_ARROW_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "item_id", "score", "start_word", "end_word")
    ]
    + [("similarity", pa.float64())]
)
_OVERLAPS_DDL = (
    "doc_id bigint, item_id bigint, score bigint, start_word bigint, end_word bigint, "
    "similarity double"
)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.4,
    min_score: int = 8,
    sufficient_score: int = 13,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark (item_id, text)``.

    A document matches an item if their best local alignment score reaches ``min_similarity`` times
    the item's word count, clamped to ``[min_score, sufficient_score]``. Returns ``doc_id``,
    ``item_id``, that ``score``, the aligned document span (``start_word`` zero-based, ``end_word``
    exclusive; ties go to the first alignment) and ``similarity``, the score per item word. Case and
    punctuation are ignored.

    Null and empty texts, and items of fewer than ``min_score`` words, never match. Documents with a
    null id are dropped; items with a null id are still matched. Items are deduplicated, but
    duplicate documents produce duplicate rows. The benchmark is broadcast in blocks of about
    ``block_bytes`` to avoid shuffling the documents.
    """
    if not 2 <= min_score <= sufficient_score:
        raise ValueError("The scores need 2 <= min_score <= sure_score")
    docs = select_texts(docs)
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + lit(16))).first()[0] or 0
    num_blocks = total_bytes // block_bytes + 1

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
        ).toArrow()
        words = hash_words(block["text"])
        thresholds = np.ceil(np.round(min_similarity * np.diff(words.offsets), 9))
        return _search_overlaps(
            docs,
            block["item_id"],
            words,
            thresholds.clip(min_score, sufficient_score).astype(int),
        )

    return reduce(lambda acc, df: acc.union(df), map(search_block, range(num_blocks)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that have a null id or are flagged by `find_benchmark_overlaps`."""
    return exclude_documents(docs, find_benchmark_overlaps(docs, benchmark))


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return ``(score, item_end, passage_end)`` of the best local alignment, the first on ties."""
    columns = np.arange(len(passage) + 1)
    row, best = np.zeros_like(columns), (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(row[:-1] + 2 * (passage == word), row[1:]).clip(1) - 1
        row = np.maximum.accumulate(row + columns) - columns
        passage_end = int(row.argmax())
        best = max(best, (int(row[passage_end]), -passage_end, -item_end))
    return best[0], -best[2], -best[1]


def _search_overlaps(
    docs: DataFrame,
    item_ids: pa.ChunkedArray,
    items: HashedWords,
    thresholds: np.ndarray,
) -> DataFrame:
    item_idx, _, bigrams = _hash_bigrams(items)
    frequency_order = np.lexsort((-_count_corpus_bigrams(docs, bigrams), item_idx))
    num_excluded = (thresholds - 1) // 2
    seed_idx = frequency_order[
        concat_ranges(0, np.bincount(item_idx)) >= num_excluded[item_idx]
    ]
    seed_idx = seed_idx[np.lexsort((item_idx[seed_idx], bigrams[seed_idx]))]
    seed_idx = seed_idx[run_start_mask(bigrams[seed_idx], item_idx[seed_idx])]
    broadcast_block = docs.sparkSession.sparkContext.broadcast(
        {
            "seeds": bigrams[seed_idx],
            "seed_items": item_idx[seed_idx],
            "needed_seeds": thresholds - 1 - num_excluded,
            "needed_score": thresholds,
            "words": items.hashes,
            "offsets": items.offsets,
            "ids": item_ids.to_pylist(),
        }
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = _SortedHashIndex(broadcast_block.value["seeds"])
        for batch in split_batches(batches):
            yield pa.RecordBatch.from_pylist(
                _align_batch(batch, seeds, broadcast_block.value),
                _OVERLAPS_ARROW_SCHEMA,
            )

    return docs.mapInArrow(search_partition, _OVERLAPS_DDL)


def _count_corpus_bigrams(docs: DataFrame, bigrams: np.ndarray) -> np.ndarray:
    """Count the occurrences of each of ``bigrams`` across all documents."""
    unique_bigrams, inverse = np.unique(bigrams, return_inverse=True)
    broadcast_bigrams = docs.sparkSession.sparkContext.broadcast(unique_bigrams)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _SortedHashIndex(broadcast_bigrams.value)
        counts = np.zeros(len(broadcast_bigrams.value), np.int64)
        for batch in split_batches(batches):
            _, slots, _ = index.find(_hash_bigrams(hash_words(batch["text"]))[2])
            np.add.at(counts, slots, 1)
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "pair bigint, count bigint"
    )
    merged_counts = (
        partial_counts.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(len(unique_bigrams), np.int64)
    totals[merged_counts["pair"].to_numpy()] = merged_counts["count"].to_numpy()
    return totals[inverse]


def _hash_bigrams(words: HashedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, position and hash of every word bigram."""
    text_idx = segment_ids(np.diff(words.offsets))
    positions = np.flatnonzero(text_idx[1:] == text_idx[:-1])
    return (
        text_idx[positions],
        positions,
        mix64(words.hashes[positions]) + words.hashes[positions + 1],
    )


class _SortedHashIndex:
    """Sorted hashes with a bitmap prefilter that skips the binary search for most misses."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._present = np.zeros(1 << _FILTER_BITS, bool)
        self._present[hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of matching ``values`` and each one's first slot and match count."""
        candidates = np.flatnonzero(
            self._present[values >> np.uint64(64 - _FILTER_BITS)]
        )
        first_slots = np.searchsorted(self._hashes, values[candidates])
        counts = (
            np.searchsorted(self._hashes, values[candidates], "right") - first_slots
        )
        return candidates[counts > 0], first_slots[counts > 0], counts[counts > 0]


def _align_batch(
    batch: pa.RecordBatch, seeds: _SortedHashIndex, block: dict
) -> list[dict]:
    """Join a batch of documents to the items on their seeds and keep each pair's best alignment."""
    words = hash_words(batch["text"])
    text_idx, positions, bigrams = _hash_bigrams(words)
    matches, first_slots, counts = seeds.find(bigrams)
    if counts.sum() > _MAX_HITS_PER_CHUNK and (mid := len(batch) // 2):
        return _align_batch(batch[:mid], seeds, block) + _align_batch(
            batch[mid:], seeds, block
        )
    hits = np.repeat(matches, counts)
    hit_items = block["seed_items"][concat_ranges(first_slots, counts)]
    order = np.argsort(hit_items, kind="stable")

    best_matches: dict[tuple[int, int], dict] = {}
    passages = _find_candidate_passages(
        hit_items[order],
        text_idx[hits[order]],
        positions[hits[order]],
        words.offsets,
        block,
    )
    for item, row, start, stop in passages:
        item_words = block["words"][block["offsets"][item] : block["offsets"][item + 1]]
        passage = words.hashes[start:stop]
        score, item_end, end = smith_waterman(item_words, passage)
        best_score = (
            best_matches[row, item]["score"] if (row, item) in best_matches else 0
        )
        if score >= block["needed_score"][item] and score > best_score:
            span_length = smith_waterman(
                item_words[:item_end][::-1], passage[:end][::-1]
            )[2]
            end += start - words.offsets[row]
            best_matches[row, item] = {
                "doc_id": batch["doc_id"][row].as_py(),
                "item_id": block["ids"][item],
                "score": score,
                "start_word": end - span_length,
                "end_word": end,
                "similarity": score / len(item_words),
            }
    return list(best_matches.values())


def _find_candidate_passages(
    item_idx: np.ndarray,
    text_idx: np.ndarray,
    positions: np.ndarray,
    offsets: np.ndarray,
    block: dict,
) -> Iterator[tuple[int, int, int, int]]:
    """Return ``(item_idx, text_idx, start, stop)`` windows around clusters of enough seed hits.

    An alignment with a positive score spans fewer than twice as many words as the item.
    """
    max_span = 2 * np.diff(block["offsets"])[item_idx]
    last_hits = np.arange(len(positions)) + block["needed_seeds"][item_idx] - 1
    anchors = np.flatnonzero(last_hits < len(positions))
    last_hits = last_hits[anchors]
    same_item_and_text = (item_idx[last_hits] == item_idx[anchors]) & (
        text_idx[last_hits] == text_idx[anchors]
    )
    anchors = anchors[
        same_item_and_text
        & (positions[last_hits] - positions[anchors] <= max_span[anchors])
    ]

    item_idx = item_idx[anchors]
    text_idx = text_idx[anchors]
    start = np.maximum(positions[anchors] - max_span[anchors], offsets[text_idx])
    stop = np.minimum(positions[anchors] + max_span[anchors], offsets[text_idx + 1])
    run_starts = np.flatnonzero(
        run_start_mask(item_idx, text_idx) | (start > np.roll(stop, 1))
    )
    return zip(
        item_idx[run_starts],
        text_idx[run_starts],
        start[run_starts],
        np.maximum.reduceat(stop, run_starts),
    )
