"""Bin packing of document pieces into as few training sequences as possible.

At most two *large* pieces (over a third of the capacity) fit in one sequence. These are paired by
greedy matching, and smaller pieces are then placed by best-fit decreasing. Equal-length pieces are
interchangeable, so the plan is built from the length histogram, which has at most ``capacity``
entries regardless of corpus size. Each piece is placed by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from changewake.llm.corpus import get_shuffle_partitions
from changewake.session import materialize


class Placement(NamedTuple):
    """Maps a rank range of equal-length pieces to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``(doc_id, piece, length, ...)`` row.

    Sequences are numbered from 0 and filled contiguously from offset 0. Existing ``sequence_id``
    and ``offset`` columns are replaced; all others are preserved. Equal-length pieces are placed in
    a deterministic pseudo-random order, and duplicate rows are placed separately. Empty input
    yields no sequences. Raises ``ValueError`` if a length is null or outside ``[1, capacity]``.
    """
    spark = pieces.sparkSession
    salt = pmod(xxhash64("doc_id", "piece"), lit(4 * get_shuffle_partitions(pieces)))
    pieces = pieces.drop("sequence_id", "offset")
    salted = materialize(
        pieces.select("length", salt.alias("lane"), struct("*").alias("row"))
    )
    bucket_counts = salted.groupBy("length", "lane").count()
    histogram = dict(salted.groupBy("length").count().collect())

    # Rank within salt buckets (``lane``) so the many full-length pieces don't skew a single task.
    offset_window = Window.partitionBy("length").orderBy("lane")
    bucket_offset = F.sum("count").over(offset_window) - col("count")
    rank_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = salted.withColumn("in_lane", row_number().over(rank_window) - 1).join(
        bucket_counts.select("length", "lane", bucket_offset.alias("before")),
        ["length", "lane"],
    )

    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in plan_packing(histogram, capacity)], schema
    )
    return (
        ranked.join(broadcast(spark.createDataFrame(plan)), "length")
        .withColumn("place", expr("before + in_lane - first_rank"))
        .filter("place >= 0 AND place < pieces")
        .selectExpr(
            "row.*",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_and_chunk` rows into each sequence's ``ids`` and source docs."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan placements for a ``{length: count}`` histogram; runtime does not scale with counts."""
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length between 1 and {capacity}")
    plan = _PackingPlan(histogram, capacity)
    plan.match_large([length for length in sorted(histogram) if 3 * length > capacity])
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan.placements


class _PackingPlan:
    """Bin packing state. Identically filled sequences share one ``(gap, first_id, count)``."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._total = histogram
        self._left = dict(histogram)
        self._gaps: list[tuple[int, int, int]] = []
        self._sequences = 0

    def match_large(self, pending: list[int]) -> None:
        """Greedily pair the longest pending piece with the longest other piece that still fits."""
        while pending := [length for length in pending if self._left[length]]:
            length = pending[-1]
            candidates = pending if self._left[length] > 1 else pending[:-1]
            feasible = candidates[: bisect_right(candidates, self._capacity - length)]
            members = [length, *feasible[-1:]]
            count = min(
                self._left[member] // members.count(member) for member in members
            )
            gap, first_id = self._capacity, self._open(count)
            for member in members:
                gap = self._put(member, 1, gap, first_id, count)
            insort(self._gaps, (gap, first_id, count))

    def best_fit(self, length: int) -> None:
        """Place pieces in the smallest gap that fits, which stays the best fit until too small."""
        while remaining := self._left[length]:
            best_index = bisect_left(self._gaps, (length,))
            if best_index == len(self._gaps):
                count = max(remaining // (self._capacity // length), 1)
                self._gaps.append((self._capacity, self._open(count), count))
            gap, first_id, count = self._gaps.pop(best_index)
            per_sequence = min(gap // length, remaining)
            num_used = min(count, remaining // per_sequence)
            insort(
                self._gaps,
                (
                    self._put(length, per_sequence, gap, first_id, num_used),
                    first_id,
                    num_used,
                ),
            )
            if num_used < count:
                insort(self._gaps, (gap, first_id + num_used, count - num_used))

    def _open(self, count: int) -> int:
        self._sequences += count
        return self._sequences - count

    def _put(
        self, length: int, per_sequence: int, gap: int, first_id: int, count: int
    ) -> int:
        rank = self._total[length] - self._left[length]
        self.placements.append(
            Placement(
                length,
                rank,
                per_sequence * count,
                first_id,
                per_sequence,
                self._capacity - gap,
            )
        )
        self._left[length] -= per_sequence * count
        return gap - per_sequence * length
