"""Helpers for building small test corpora. All words, addresses and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from changewake.llm.corpus import TABLES
from tests.building import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two Words",
    "É é İ ǅ ß K ſ é 😀 a b a b a\x1cb \x00 \x7f",
    "x" * 5000,
    "a " * 3000,
]

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = """score threshold rejected toxic fingerprint component_id node row lane block hashes
    words spans length piece start ids offset sequence_id labels count trained leads repeated
    signatures digest range item_id kind size""".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text from a few frequent stop words and a large vocabulary."""

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "is"])
        return "".join(
            rng.choices(["ka", "lo", "mi", "ren", "tu", "sé", "va", "zor"], k=3)
        )

    return " ".join(random_word() for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def assign_random_ids(
    texts: Iterable[str | None], seed: int = 0
) -> list[tuple[int, str | None]]:
    """Pair each text with a unique random ID. IDs are unordered and may be negative."""
    texts = list(texts)
    return list(
        zip(random.Random(seed).sample(range(-50, 20 * len(texts)), len(texts)), texts)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text, ...)`` rows.

    If ``clashing`` is true, add columns whose names conflict with the operators' own columns.
    """
    docs = make_df(spark, TABLES["documents"], rows).repartition(3)
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
        if clashing
        else docs
    )


def read_sample_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of a sample data table as a list of tuples."""
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def compute_component_ids(ids: list[int], has_edge) -> dict[int, int]:
    """Map each index to the minimum ID in its connected component, given ``has_edge(i, j)``."""
    component_ids = {}
    for start in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [] if start in component_ids else [start]
        component_ids.setdefault(start, ids[start])
        while stack:
            node = stack.pop()
            neighbors = [
                other
                for other in range(len(ids))
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids |= dict.fromkeys(neighbors, ids[start])
            stack += neighbors
    return component_ids
