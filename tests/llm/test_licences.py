"""Test licence notice detection against brute force, and expressions against known results."""

from __future__ import annotations

import random
import re

import pytest

from changewake.llm import queries
from changewake.llm.licence_terms import to_postfix
from changewake.llm.licences import NOTICES, scan_licences
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    assign_random_ids,
    read_sample_rows,
)

SPDX_TAG = "SPDX-License-Identifier:"
LICENCE_CASES = {
    f"/* {SPDX_TAG} MIT */": ("mit", "permissive", 1.0),
    f"({SPDX_TAG} CC0-1.0) Then prose.": ("cc0", "public-domain", 1.0),
    f"{SPDX_TAG} MIT OR GPL-3.0-only AND CC-BY-NC-4.0": (
        "mit OR gpl-3 AND cc-by-nc",
        "permissive",
        1.0,
    ),
    f"{SPDX_TAG} (MIT or GPL-3.0+) and MPL-2.0.": (
        "(mit OR gpl-3) AND mpl-2",
        "weak-copyleft",
        1.0,
    ),
    f"{SPDX_TAG} GPL-2.0 WITH Classpath-exception-2.0": (
        "gpl-2 WITH classpath-exception-2",
        "weak-copyleft",
        1.0,
    ),
    f"{SPDX_TAG} MIT OR ISC\n{SPDX_TAG} LGPL-2.1": (
        "(mit OR isc) AND lgpl-2.1",
        "weak-copyleft",
        1.0,
    ),
    f"{SPDX_TAG} LicenseRef-Own": ("licenseref-own", "unknown", 1.0),
    f"{SPDX_TAG} (MIT OR": ("unknown", "unknown", 0.5),
    SPDX_TAG: ("unknown", "unknown", 0.5),
    "Under the MIT License or the GNU General Public License, version 3.": (
        "mit OR gpl-3",
        "permissive",
        0.9,
    ),
    "All rights reserved. Released under the MIT License.": ("mit", "permissive", 0.9),
    "Code: Apache License, Version 2.0. Text: CC BY-NC-SA.": (
        "apache-2 AND cc-by-nc-sa",
        "restricted",
        0.9,
    ),
    "Tous droits réservés.": ("all-rights-reserved", "proprietary", 0.9),
    "Submit licenses here.": (None, None, 0.0),
    None: (None, None, 0.0),
}


def brute_force_phrase_search(text: str | None, phrases) -> tuple[int, list[tuple]]:
    lowercased = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, phrase, NOTICES[phrase])
        for phrase in phrases
        for phrase_words in [phrase.split()]
        for start, word in enumerate(words)
        if word == phrase_words[0]
        and words[start : start + len(phrase_words)] == phrase_words
    ]
    return len(words), sorted(matches)


@pytest.mark.parametrize(
    ("infix", "postfix"),
    [
        ("a OR b AND c WITH d", "a b c d WITH AND OR"),
        ("( ( a OR b ) ) AND c", "a b OR c AND"),
        ("a AND b AND c OR d", "a b AND c AND d OR"),
    ],
)
def test_operator_precedence_and_parentheses(infix, postfix):
    assert to_postfix(infix.split()) == postfix.split()


@pytest.mark.parametrize(
    "infix", ["", "a b", "a OR", "OR a", "( a", "a )", "( )", "a ) OR ( b"]
)
def test_rejects_malformed_expressions(infix):
    with pytest.raises(ValueError):
        to_postfix(infix.split())


def test_classifies_licence_statements(spark):
    licences_df = scan_licences(documents(spark, enumerate(LICENCE_CASES)))
    assert collect_sorted_rows(
        licences_df, "doc_id", "expression", "category", "score"
    ) == [(doc_id, *expected) for doc_id, expected in enumerate(LICENCE_CASES.values())]


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(1)
    fragments = [
        "CC-BY",
        "cc by nc",
        "NC",
        "sa",
        "under the",
        "MIT_license",
        "é",
        " ",
        "2",
        "version",
    ]
    fragments += ["Apache\nLicense", SPDX_TAG]
    fuzz_texts = [
        "".join(
            fragment + rng.choice([" ", " ", ", ", ""])
            for fragment in rng.choices(fragments, k=40)
        )
        for _ in range(200)
    ]
    rows = assign_random_ids(
        [*fuzz_texts, *EDGE_CASE_TEXTS, "word " * 50_000 + "cc by nc"]
    )
    rows += [rows[0]]
    actual = scan_licences(documents(spark, [*rows, (None, "cc by nc")])).collect()
    assert sorted(
        (row.doc_id, row.n_words, [*map(tuple, row.notices)]) for row in actual
    ) == sorted(
        (doc_id, *brute_force_phrase_search(text, NOTICES)) for doc_id, text in rows
    )


def test_no_documents(spark):
    assert scan_licences(documents(spark, [])).collect() == []


def test_on_sample_data(spark, medium_data):
    def build_expected_row(text: str) -> tuple:
        n_words, matches = brute_force_phrase_search(text, queries.BASE_NOTICES)
        starts = [match[0] for match in matches] or [None]
        return (
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(sorted({match[2] for match in matches})),
        )

    actual = collect_sorted_rows(queries.licence_report(spark, medium_data))
    assert [row[:6] for row in actual] == sorted(
        (doc_id, *build_expected_row(text))
        for doc_id, text in read_sample_rows(medium_data)
    )
    assert any("gpl-3" in row[6].split(",") for row in actual)
