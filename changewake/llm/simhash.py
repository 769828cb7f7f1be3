"""SimHash near-duplicate detection, using the anchor points of a covering code as join keys.

The anchors are the codewords of the Hamming code on the low 63 bits, whose covering radius is 1:
every fingerprint has exactly one *home* anchor at most one bit away. A fingerprint within ``d``
bits of another is therefore within ``1 + d`` bits of the other's home, and is replicated to it
(Afrati et al., "Fuzzy joins using MapReduce", 2012). At most 128 distinct fingerprints share a home
anchor, so even very large duplicate groups cannot turn an anchor into a hot key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, min_by, struct
from xxhash import xxh64_intdigest

from changewake.llm.arrays import split_batches, segment_ids
from changewake.llm.corpus import (
    get_shuffle_partitions,
    select_texts,
    sanitize_text,
    exclude_documents,
)
from changewake.llm.linking import assign_component_ids
from changewake.operators.skew import salted_join
from changewake.session import materialize

COVERING_RADIUS = 1
# A fingerprint fans out to 652 anchors at distance 2 and 9,960 at distance 3; 4 is impractical.
MAX_DISTANCE = 3

_SEED = 42
_CHECK_BITS = 6
_CODE_BITS = 2**_CHECK_BITS - 1
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts have fingerprint 0 and are linked
    like any other. Rows with a null id are dropped, and duplicate rows are preserved.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    nodes = distinct_fingerprints.withColumn("node", col("fingerprint"))
    components = assign_component_ids(
        nodes, find_near_duplicate_pairs(distinct_fingerprints, max_distance)
    )
    return salted_join(fingerprints, components, ["fingerprint"], ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each `simhash_groups` group, with all its columns.

    An id is kept if it is the smallest in any group. If several rows share that id, only one row,
    with the lexicographically smallest text, is kept. Rows with a null id are dropped.
    """
    id_flags = materialize(
        simhash_groups(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(
            expr("bool_or(doc_id = component_id) AS leads"),
            expr("count(*) > 1 AS repeated"),
        )
    )
    unique_docs = exclude_documents(docs, id_flags.filter("repeated OR NOT leads"))
    duplicate_ids = id_flags.filter("repeated AND leads")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_rows = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_semi"
    )
    sort_key = struct(sanitize_text(), struct("*").cast("string"))
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        min_by(struct("*"), sort_key).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each text's 64-bit ``fingerprint``: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are hashed with XXH64. A
    text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    return select_texts(docs).mapInArrow(
        fingerprint_fn, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicate_pairs(
    distinct_fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return ``(source, target)`` pairs of distinct fingerprints within ``max_distance`` bits.

    A pair would match at both home anchors, so the larger anchor is skipped to emit it only once.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE} bits")
    spark = distinct_fingerprints.sparkSession
    # Each small row explodes into hundreds, so repartition regardless of the input size.
    anchored = (
        distinct_fingerprints.repartition(
            get_shuffle_partitions(distinct_fingerprints), "fingerprint"
        )
        .selectExpr(
            "fingerprint",
            f"fingerprint & {2**_CODE_BITS - 1} AS word",
            f"{_syndrome()} AS syndrome",
        )
        .selectExpr(
            "*", "word ^ if(syndrome = 0, 0, shiftleft(1L, syndrome - 1)) AS home"
        )
    )
    build_side = anchored.selectExpr("home AS anchor", "fingerprint AS source")
    probe_side = (
        anchored.join(
            broadcast(_build_flip_table(spark, COVERING_RADIUS + max_distance)),
            "syndrome",
        )
        .selectExpr("fingerprint AS target", "word", "home", "explode(flips) AS flip")
        .filter("word ^ flip <= home")
        .selectExpr("word ^ flip AS anchor", "target")
    )
    is_non_home_anchor = (
        f"bit_count((target & {2**_CODE_BITS - 1}) ^ anchor) > {COVERING_RADIUS}"
    )
    return (
        probe_side.join(build_side.hint("shuffle_hash"), "anchor")
        .filter(
            f"bit_count(source ^ target) <= {max_distance} AND ({is_non_home_anchor} OR source < target)"
        )
        .select("source", "target")
    )


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        encoded = batch["text"].cast(pa.binary()).to_pylist()
        hashes = [_shingle_hashes(text, shingle_words) for text in encoded]
        counts = np.array([len(doc_hashes) for doc_hashes in hashes])
        bin_offsets = segment_ids(counts) * 256
        votes = [
            np.bincount(bin_offsets + byte, minlength=256 * len(batch)).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
        ]
        bits = np.packbits(
            2 * np.hstack(votes) > counts[:, None], axis=1, bitorder="little"
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": bits.view("<i8").ravel()}
        )


def _syndrome() -> str:
    """Return SQL for the syndrome: the XOR of the 1-based set bit positions, 0 for a codeword."""
    masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if bit + 1 >> check & 1)
        for check in range(_CHECK_BITS)
    ]
    return " + ".join(
        f"(bit_count(fingerprint & {mask}L) & 1) * {1 << check}"
        for check, mask in enumerate(masks)
    )


def _build_flip_table(spark: SparkSession, max_flips: int) -> DataFrame:
    """Map the 64 syndromes to all XOR masks of at most ``max_flips`` bits that yield a codeword."""
    flips: list[list[int]] = [[] for _ in range(2**_CHECK_BITS)]
    for num_flips in range(max_flips + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), num_flips):
            flips[reduce(xor, positions, 0)].append(
                sum(1 << pos - 1 for pos in positions)
            )
    table = pa.table(
        {"syndrome": pa.array(range(len(flips)), pa.int32()), "flips": flips}
    )
    return spark.createDataFrame(table)
