"""Test seeded alignment against brute-force alignment of every document and benchmark item."""

from __future__ import annotations

import math
import random
import re

import pytest

from changewake.llm import queries
from changewake.llm.corpus import TABLES
from changewake.llm.decontamination import find_benchmark_overlaps, drop_contaminated
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    assign_random_ids,
    generate_text,
    read_sample_rows,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def alignment_score(item_tokens: list[str], doc_tokens: list[str]) -> int:
    prev_row = [0] * (len(doc_tokens) + 1)
    best_score = 0
    for item_token in item_tokens:
        row = [0]
        for i, doc_token in enumerate(doc_tokens):
            row.append(
                max(
                    0,
                    prev_row[i] + (1 if item_token == doc_token else -1),
                    prev_row[i + 1] - 1,
                    row[-1] - 1,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def perturb_text(rng: random.Random, text: str, edit_rate: float) -> str:
    choices = [
        [[], ["other"], [word, "added"]] if rng.random() < edit_rate else [[word]]
        for word in text.split()
    ]
    return " ".join(word for options in choices for word in rng.choice(options))


def brute_force_overlaps(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    return sort_rows(
        (doc_id, item_id, score)
        for item_id, item_tokens in {
            (item_id, tuple(tokenize(text))) for item_id, text in items
        }
        for doc_id, text in rows
        for score in [alignment_score(item_tokens, tokenize(text))]
        if doc_id is not None
        and score >= min(max(math.ceil(2 * len(item_tokens) / 5), 8), 13)
    )


def run_benchmark_overlaps(spark, rows: list[tuple], items: list[tuple], **options):
    return find_benchmark_overlaps(
        documents(spark, rows), make_df(spark, TABLES["benchmark"], items), **options
    )


@pytest.mark.parametrize("options", [{}, {"block_bytes": 600}])
def test_matches_brute_force_on_near_duplicates_and_edge_cases(spark, options):
    rng = random.Random(1)
    items = [
        (n, generate_text(rng, size))
        for n, size in enumerate([7, 8, 14, 20, 30, 45, 60])
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(30))} {perturb_text(rng, text, edit_rate)} "
        + generate_text(rng, rng.randrange(30))
        for _, text in items
        for edit_rate in (0, 0.1, 0.2, 0.3, 0.3, 0.4, 0.4, 0.5, 0.7)
    ]
    items += [items[3], (None, items[4][1]), (90, None), (91, ""), (92, "a " * 12)]
    rows = assign_random_ids(
        [*texts, *EDGE_CASE_TEXTS, *(generate_text(rng, 100) for _ in range(10))]
    )
    rows += [rows[18], (None, texts[18])]
    expected = brute_force_overlaps(rows, items)
    assert 30 < len(expected) < len(texts)
    overlaps_df = run_benchmark_overlaps(spark, rows, items, **options)
    assert collect_sorted_rows(overlaps_df, "doc_id", "item_id", "score") == expected


def test_matches_brute_force_when_all_seeds_are_frequent(spark):
    rng = random.Random(2)
    items = [
        (n, " ".join(rng.choices("abcd", k=rng.randrange(8, 30)))) for n in range(12)
    ]
    rows = assign_random_ids(" ".join(rng.choices("abcd", k=200)) for _ in range(30))
    expected = brute_force_overlaps(rows, items)
    assert expected
    assert (
        collect_sorted_rows(
            run_benchmark_overlaps(spark, rows, items), "doc_id", "item_id", "score"
        )
        == expected
    )


def test_locates_overlap_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    rng = random.Random(3)
    item = generate_text(rng, 20)
    text = f"{generate_text(rng, 200_000)} “{item.upper().replace(' ', ' – ')}”."
    assert collect_sorted_rows(
        run_benchmark_overlaps(spark, [(1, text)], [(7, item)])
    ) == [(1, 7, 20, 200_000, 200_020, 1.0)]


def test_detects_contamination_present_in_most_documents(spark):
    rng = random.Random(4)
    item = generate_text(rng, 40)
    docs = documents(
        spark,
        [
            *enumerate(replace_random_words(rng, item, 4) for _ in range(200)),
            (500, "clean"),
            (501, None),
        ],
    )
    clean_df = drop_contaminated(docs, make_df(spark, TABLES["benchmark"], [(1, item)]))
    assert clean_df.dtypes == docs.dtypes
    expected = [(500, "clean", "extra"), (501, None, "extra")]
    assert collect_sorted_rows(clean_df, "doc_id", "text", "score") == expected


def test_empty_tables(spark):
    text = generate_text(random.Random(5), 30)
    assert run_benchmark_overlaps(spark, [], [(1, text)]).collect() == []
    assert run_benchmark_overlaps(spark, [(1, text)], []).collect() == []
    assert run_benchmark_overlaps(spark, [(1, None)], [(1, text)]).collect() == []


def test_on_sample_data(spark, medium_data):
    def get_ngrams(text: str, size: int) -> set[tuple]:
        words = tokenize(text)
        return set(zip(*(words[offset:] for offset in range(size))))

    def find_docs_with_shared_ngrams(size: int) -> set[int]:
        items = read_sample_rows(medium_data, "benchmark", ["text"])
        benchmark_ngrams = set().union(*(get_ngrams(text, size) for (text,) in items))
        return {
            doc_id
            for doc_id, text in read_sample_rows(medium_data)
            if get_ngrams(text, size) & benchmark_ngrams
        }

    contaminated_ids = {
        row.doc_id
        for row in queries.contaminated_documents(spark, medium_data).collect()
    }
    assert (
        set()
        < find_docs_with_shared_ngrams(13)
        <= contaminated_ids
        <= find_docs_with_shared_ngrams(4)
    )
