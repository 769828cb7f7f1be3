"""Exact substring deduplication across documents, using a run-length BWT index.

A *window* is a substring of ``min_bytes`` bytes. No task can index the whole corpus, so windows are
first partitioned into small groups such that identical windows always share a group:

1. Documents are hash-partitioned into blocks. Each block emits its distinct window minimizers.
2. A minimizer shared by several documents is assigned the group of the first text segment that
   contains it. The windows of a copied passage thus share a group and are shuffled as one passage.
3. Each task builds a `RunIndex` over the earlier passages of its groups, queries it with the later
   ones, and marks windows whose matching statistic reaches ``min_bytes`` as duplicates.
4. Hot minimizers are salted across many *lanes* to limit skew. The few windows the lanes leave
   unmarked are compared in a second pass of step 3, grouped by their full content.

Hashes only determine partitioning. Every match is found by the index on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from changewake.llm.arrays import (
    to_binary_array,
    split_batches,
    cut,
    sliding_uint64,
    flatten_strings,
    keep_leading_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)
from changewake.llm.corpus import select_texts
from changewake.llm.run_index import PATTERN_END, TEXT_END, RunIndex

_SEGMENT_BYTES = 2048
_INDEX_BYTES = 2 << 20
_PATTERN_WINDOWS = 192
_SLICE_SIZE = 1 << 15

_MINIMIZER_STATS_SCHEMA = (
    "bucket int, block int, tags array<int>, stretches array<smallint>, counts array<int>, "
    "shared array<boolean>"
)
_ROUTES_SCHEMA = (
    "block int, bucket int, tags array<int>, groups array<bigint>, lanes array<int>"
)
# A passage is a run of windows from offset ``start`` in its block. Once marked as a duplicate, it
# needs no ``content``. Its ``lane`` is 0 unless its minimizers are salted. A mark with a ``twin``
# applies only if the identical window at that offset is also marked.
_PASSAGES_SCHEMA = (
    "group bigint, lane int, marked boolean, doc_id bigint, block int, start bigint, "
    "windows bigint, content binary, twin bigint"
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    group_copies: int = 256,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur under a smaller ``doc_id``.

    Returns each row's ``doc_id``, its UTF-8 length ``n_bytes``, the maximal removed ``spans`` (byte
    offsets, end exclusive) and the ``kept`` bytes, which may start or end mid-character. Matches
    are computed on the original input and never cross document boundaries. Repeats within a text,
    or among rows with the same id, are retained. Null and empty texts produce no spans; rows with a
    null id are dropped.

    ``block_bytes`` and ``group_copies`` control task size and never affect the result.
    """
    if min_bytes < 2:
        raise ValueError("A repeat has at least two bytes")
    docs = select_texts(docs)
    total_bytes = docs.agg(F.sum(octet_length("text") + lit(16))).first()[0] or 0
    num_blocks = total_bytes // block_bytes + 1
    num_buckets = num_blocks // 2 + 1

    # All three calls reuse a single shuffle of the texts.
    def group_by_block():
        return docs.select(
            pmod(xxhash64("doc_id", "text"), lit(num_blocks))
            .cast("int")
            .alias("block"),
            "doc_id",
            col("text").cast("binary"),
        ).groupBy("block")

    minimizer_stats = group_by_block().applyInArrow(
        lambda block: _summarize_minimizers(block, min_bytes, num_buckets),
        _MINIMIZER_STATS_SCHEMA,
    )
    routes = minimizer_stats.groupBy("bucket").applyInArrow(
        lambda bucket: _route_minimizers(bucket, group_copies), _ROUTES_SCHEMA
    )
    passages = (
        group_by_block()
        .cogroup(routes.groupBy("block"))
        .applyInArrow(
            lambda block, block_routes: _build_passages(
                block, block_routes, min_bytes, num_buckets
            ),
            _PASSAGES_SCHEMA,
        )
    )
    for _ in ("within lanes", "across lanes"):
        passages = (
            passages.repartition("group", "lane")
            .sortWithinPartitions("group", "lane")
            .mapInArrow(
                partial(_mark_duplicate_windows, min_bytes=min_bytes), _PASSAGES_SCHEMA
            )
        )
    return (
        group_by_block()
        .cogroup(passages.select("block", "start", "windows", "twin").groupBy("block"))
        .applyInArrow(
            lambda block, marks: _remove_marked_spans(block, marks, min_bytes),
            _RESULT_SCHEMA,
        )
    )


def _flatten_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's ids, bytes and offsets, ordered consistently across passes and retries."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block["doc_id"].to_numpy(), *flatten_strings(block["text"])


def _hash_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` bytes."""
    num_windows = len(data) - size + 1
    width = min(size, 8)
    word_hashes = mix64(keep_leading_bytes(sliding_uint64(data), width))
    hashes = np.zeros(num_windows, np.uint64)
    for offset in (*range(0, size - width, 8), size - width):
        hashes += word_hashes[offset : offset + num_windows]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _minimizers(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, sizes and keys of runs of windows that share a minimizer.

    A window's minimizer is its smallest k-gram hash, where k is two thirds of the window size.
    Each key holds a bucket number in its upper 32 bits and a tag in its lower 32 bits.
    """
    gram_size = 2 * min_bytes // 3
    grams_per_window = min_bytes - gram_size + 1
    min_hashes = np.zeros(len(data), np.uint64)
    for start in range(0, len(data) - min_bytes + 1, _SLICE_SIZE):
        hashes = _hash_windows(
            data[start : start + _SLICE_SIZE + min_bytes - 1], gram_size
        )
        covered = 1
        while step := min(covered, grams_per_window - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        min_hashes[start : start + len(hashes)] = hashes | np.uint64(1)
    tail_sizes = np.minimum(np.diff(offsets), min_bytes - 1)
    min_hashes[concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = 0

    starts = np.flatnonzero(run_start_mask(min_hashes))
    sizes = np.diff(starts, append=len(data))
    is_valid = min_hashes[starts] != 0
    hashes = mix64(min_hashes[starts[is_valid]]).view(np.int64)
    return starts[is_valid], sizes[is_valid], _key((hashes >> 32) % num_buckets, hashes)


def _key(bucket: np.ndarray, tag: np.ndarray) -> np.ndarray:
    return bucket.astype(np.int64) << 32 | tag.astype(np.uint32)


def _pack_rows(
    key_column: str, key: np.ndarray, constants: dict[str, int], **columns: np.ndarray
) -> pa.Table:
    """Pack each run of ``key`` into one row of lists, which is much cheaper to shuffle."""
    offsets = np.append(np.flatnonzero(run_start_mask(key)), len(key))
    return pa.table(
        {key_column: key[offsets[:-1]].astype(np.int32)}
        | {
            name: np.full(len(offsets) - 1, value, np.int32)
            for name, value in constants.items()
        }
        | {name: to_list_array(values, offsets) for name, values in columns.items()}
    )


def _unpack_rows(rows: pa.Table, scalar_column: str, *columns: str) -> list[np.ndarray]:
    sizes = pc.list_value_length(rows[columns[0]]).to_numpy()
    flattened = [pc.list_flatten(rows[name]).to_numpy() for name in columns]
    return [np.repeat(rows[scalar_column].to_numpy(), sizes), *flattened]


def _summarize_minimizers(
    block: pa.Table, min_bytes: int, num_buckets: int
) -> pa.Table:
    """Return each distinct minimizer's first segment, count, and whether several texts share it."""
    _, data, offsets = _flatten_block(block)
    starts, sizes, keys = _minimizers(data, offsets, min_bytes, num_buckets)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    segment = np.cumsum(
        run_start_mask(text_idx, (starts - offsets[text_idx]) // _SEGMENT_BYTES)
    )
    order = np.argsort(keys)
    keys, text_idx = keys[order], text_idx[order]
    key_starts = np.flatnonzero(run_start_mask(keys))
    return _pack_rows(
        "bucket",
        keys[key_starts] >> 32,
        {"block": block["block"][0].as_py()},
        tags=keys[key_starts].astype(np.int32),
        stretches=np.minimum.reduceat(segment[order], key_starts).astype(np.int16),
        counts=np.add.reduceat(sizes[order] // min_bytes + 1, key_starts).astype(
            np.int32
        ),
        shared=np.minimum.reduceat(text_idx, key_starts)
        != np.maximum.reduceat(text_idx, key_starts),
    )


def _route_minimizers(bucket: pa.Table, group_copies: int) -> pa.Table:
    """Assign a group and lane, per block, to each minimizer that occurs in more than one text."""
    block, tag, segment, count, is_shared = _unpack_rows(
        bucket.sort_by("block"), "block", "tags", "stretches", "counts", "shared"
    )
    order = np.sort(_key(tag, np.arange(len(tag)))).astype(np.uint32)
    is_tag_start = run_start_mask(tag[order])
    needs_route = is_shared[order] | ~(is_tag_start & np.append(is_tag_start[1:], True))
    order = order[needs_route]
    is_tag_start = is_tag_start[needs_route]

    tag_starts = np.flatnonzero(is_tag_start)
    minimizer_idx = np.cumsum(is_tag_start) - 1
    num_copies = np.add.reduceat(count[order].astype(np.int64), tag_starts)
    # Round up to a power of two so adjacent minimizers in a passage tend to get the same lane.
    num_lanes = (2 ** np.ceil(np.log2(-(-num_copies // group_copies)))).astype(
        np.int64
    )[minimizer_idx]
    first_idx = order[tag_starts][minimizer_idx]
    lane = np.where(num_lanes > 1, num_lanes + block[order] % num_lanes, 0).astype(
        np.int32
    )
    block_order = np.argsort(order)
    return _pack_rows(
        "block",
        block[order[block_order]],
        {"bucket": bucket["bucket"][0].as_py()},
        tags=tag[order[block_order]],
        groups=_key(block[first_idx], segment[first_idx])[block_order],
        lanes=lane[block_order],
    )


def _build_passages(
    block: pa.Table, routes: pa.Table, min_bytes: int, num_buckets: int
) -> pa.Table:
    """Merge adjacent windows routed to the same group and lane into passages."""
    doc_ids, data, offsets = _flatten_block(block)
    starts, sizes, keys = _minimizers(data, offsets, min_bytes, num_buckets)
    bucket, tag, group, lane = _unpack_rows(routes, "bucket", "tags", "groups", "lanes")
    route_idx = pc.index_in(keys, pa.array(_key(bucket, tag))).fill_null(-1).to_numpy()
    routed = np.flatnonzero(route_idx >= 0)
    starts = starts[routed]
    sizes = sizes[routed]
    route_idx = route_idx[routed]

    skipped_bytes = starts - lengths_to_offsets(sizes)[:-1]
    first_runs = np.flatnonzero(
        run_start_mask(group[route_idx], lane[route_idx], skipped_bytes)
    )
    starts = starts[first_runs]
    windows = np.add.reduceat(sizes, first_runs)
    route_idx = route_idx[first_runs]
    return pa.table(
        {
            "group": group[route_idx],
            "lane": lane[route_idx],
            "marked": np.zeros(len(starts), bool),
            "doc_id": doc_ids[np.searchsorted(offsets, starts, "right") - 1],
            "block": pa.repeat(block["block"][0], len(starts)),
            "start": starts,
            "windows": windows,
            "content": _gather_slices(data, starts, windows + min_bytes - 1),
            "twin": pa.nulls(len(starts), pa.int64()),
        }
    )


def _gather_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return to_binary_array(
        data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    )


def _rebatch_by_lane(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch passages without splitting a lane. The input must be sorted by group and lane."""
    buffered = []
    buffered_bytes = 0
    previous_key = None
    for batch in split_batches(batches, "content", _INDEX_BYTES // 8):
        group = batch["group"].to_numpy()
        lane = batch["lane"].to_numpy()
        last_lane_start = np.flatnonzero(run_start_mask(group, lane))[-1]
        buffered_bytes += batch["content"].nbytes
        if buffered_bytes >= _INDEX_BYTES and (
            last_lane_start or (buffered and previous_key != (group[0], lane[0]))
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_lane_start)])
            batch = batch.slice(last_lane_start)
            buffered = []
            buffered_bytes = batch["content"].nbytes
        buffered.append(batch)
        previous_key = group[-1], lane[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def _mark_duplicate_windows(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows, plus one row per unresolved window in a salted lane."""
    for batch in _rebatch_by_lane(batches):
        # Lanes of a group contain identical windows, so within one index they must be ranked together.
        passages = batch.sort_by([("group", "ascending"), ("doc_id", "ascending")])
        yield passages.filter(passages["marked"])
        data, offsets = flatten_strings(passages["content"])
        windows = np.maximum(np.diff(offsets) - min_bytes + 1, 0)
        is_window = np.zeros(len(data), bool)
        is_window[concat_ranges(offsets[:-1], windows)] = True
        is_duplicate = _find_earlier_duplicates(
            passages, data, offsets, is_window, min_bytes
        )

        starts, ends = find_true_runs(is_duplicate, offsets)
        empty_content = pa.repeat(b"", len(starts))
        null_twins = pa.nulls(len(starts), pa.int64())
        yield _build_subpassages(
            passages,
            offsets,
            starts,
            ends - starts,
            mix64(starts),
            empty_content,
            null_twins,
        )

        is_salted = np.repeat(passages["lane"].to_numpy() > 0, np.diff(offsets))
        if len(unresolved := np.flatnonzero(is_window & is_salted & ~is_duplicate)):
            yield from _explode_windows(passages, data, offsets, unresolved, min_bytes)


def _explode_windows(
    passages: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    min_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per window, grouped by content hash.

    Among identical windows in a text, one representative carries the content and the rest
    reference it through ``twin``.
    """
    hashes = _hash_windows(data, min_bytes)[starts]
    order = np.argsort(hashes, kind="stable")
    starts, hashes = starts[order], hashes[order]
    passage_idx = np.searchsorted(offsets, starts, "right") - 1
    text_keys = (passages[name].to_numpy()[passage_idx] for name in ("doc_id", "block"))
    first_idx = np.maximum.accumulate(
        run_start_mask(hashes, *text_keys) * np.arange(len(starts))
    )
    block_offsets = (
        passages["start"].to_numpy()[passage_idx] + starts - offsets[passage_idx]
    )
    windows = np.lib.stride_tricks.sliding_window_view(data, min_bytes)
    for chunk in np.array_split(np.arange(len(starts)), len(starts) // _SLICE_SIZE + 1):
        content = windows[starts[chunk]]
        is_representative = (first_idx[chunk] == chunk) | (
            content != windows[starts[first_idx[chunk]]]
        ).any(axis=1)
        yield _build_subpassages(
            passages,
            offsets,
            starts[chunk],
            windows=np.ones_like(chunk),
            group=np.where(is_representative, hashes[chunk], mix64(chunk)),
            content=to_binary_array(
                content[is_representative].ravel(),
                lengths_to_offsets(is_representative * min_bytes),
            ),
            twin=pa.array(block_offsets[first_idx[chunk]], mask=is_representative),
        )


def _build_subpassages(
    passages: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    windows: np.ndarray,
    group: np.ndarray,
    content: pa.Array,
    twin: pa.Array,
) -> pa.RecordBatch:
    """Build new passages in the given groups from runs of windows within ``passages``."""
    passage_idx = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "group": group.view(np.int64),
            "lane": np.zeros(len(starts), np.int32),
            "marked": pc.equal(pc.binary_length(content), 0),
            "doc_id": passages["doc_id"].take(passage_idx),
            "block": passages["block"].take(passage_idx),
            "start": passages["start"].to_numpy()[passage_idx]
            + starts
            - offsets[passage_idx],
            "windows": windows,
            "content": content,
            "twin": twin,
        }
    )


def _find_earlier_duplicates(
    passages: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    is_window: np.ndarray,
    min_bytes: int,
) -> np.ndarray:
    """Return a mask of the windows that also occur under a smaller ``doc_id`` in their group.

    Each group is split into earlier and later documents: initially after the first document, which
    resolves most duplicates, and then at the midpoint. The later parts are matched against a single
    index of all earlier parts. Identical windows that remain unresolved must be in the same part,
    so the parts become the next iteration's groups, until each has a single document.
    """
    group = passages["group"].to_numpy().copy()
    doc_id = passages["doc_id"].to_numpy()
    is_unresolved = is_window.copy()
    is_duplicate = np.zeros(len(data), bool)
    split_in_half = False
    while is_unresolved.any():
        starts, ends = find_true_runs(is_unresolved, offsets)
        sizes = ends - starts
        passage_idx = np.searchsorted(offsets, starts, "right") - 1
        is_group_start = run_start_mask(group[passage_idx])
        group_starts = np.flatnonzero(is_group_start)
        group_idx = np.cumsum(is_group_start) - 1
        rank = np.cumsum(run_start_mask(group_idx, doc_id[passage_idx]))
        rank -= rank[group_starts][group_idx]
        num_docs = np.maximum.reduceat(rank, group_starts)[group_idx] + 1
        is_singleton = num_docs == 1
        if is_singleton.all():
            break
        is_later = ~is_singleton & (rank >= (num_docs // 2 if split_in_half else 1))
        is_earlier = ~is_singleton & ~is_later

        text, _ = _terminate_slices(
            data, starts[is_earlier], sizes[is_earlier] + min_bytes - 1, TEXT_END
        )
        run_idx, chunk_offsets, chunk_sizes = cut(sizes[is_later], _PATTERN_WINDOWS)
        patterns, source_pos = _terminate_slices(
            data,
            starts[is_later][run_idx] + chunk_offsets,
            chunk_sizes + min_bytes - 1,
            PATTERN_END,
        )
        match_pos = source_pos[
            RunIndex(text).matching_statistics(patterns, min_bytes) >= min_bytes
        ]

        is_duplicate[match_pos], is_unresolved[match_pos] = True, False
        is_unresolved[concat_ranges(starts[is_singleton], sizes[is_singleton])] = False
        group[passage_idx], split_in_half = 2 * group_idx + is_later, True
    return is_duplicate


def _terminate_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return slices of ``data``, each followed by a terminator, and each byte's source position."""
    source_pos = concat_ranges(starts, sizes + 1)
    terminated = data.take(source_pos, mode="clip")
    terminated[np.cumsum(sizes + 1) - 1] = terminator
    return terminated, source_pos


def _remove_marked_spans(block: pa.Table, marks: pa.Table, min_bytes: int) -> pa.Table:
    doc_ids, data, offsets = _flatten_block(block)
    confirmed = marks.filter(pc.is_null(marks["twin"]))
    conditional = marks.drop_null()
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[
        concat_ranges(confirmed["start"].to_numpy(), confirmed["windows"].to_numpy())
    ] = True
    is_duplicate[conditional["start"].to_numpy()] = is_duplicate[
        conditional["twin"].to_numpy()
    ]
    prefix_sums = np.pad(np.cumsum(is_duplicate, dtype=np.int32), (min_bytes, 0))
    is_removed = prefix_sums[min_bytes:] > prefix_sums[:-min_bytes]
    starts, ends = find_true_runs(is_removed, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(spans, span_offsets),
            "kept": to_binary_array(
                data[~is_removed],
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
