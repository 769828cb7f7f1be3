"""Licence detection that matches notice phrases and SPDX tags in a single Aho-Corasick pass."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from changewake.llm.arrays import split_batches
from changewake.llm.corpus import select_texts
from changewake.llm.licence_terms import (
    evaluate_category,
    is_operator,
    spdx_to_label,
    to_postfix,
)

SPDX_TAG = "spdx license identifier"
ALL_RIGHTS_RESERVED = "all-rights-reserved"

# Maps common licence notice phrases, as lowercase words, to their labels.
NOTICES = {
    "under the mit license": "mit",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache license 2": "apache-2",
    "apache license version 2": "apache-2",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl-1",
    "mozilla public license": "mpl",
    "mozilla public license v 2": "mpl-2",
    "mozilla public license version 2": "mpl-2",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gplv2": "gpl-2",
    "gplv3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "open database license": "odbl",
    "cc0 1 0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "all rights reserved": ALL_RIGHTS_RESERVED,
    "alle rechte vorbehalten": ALL_RIGHTS_RESERVED,
    "tous droits réservés": ALL_RIGHTS_RESERVED,
    "todos los derechos reservados": ALL_RIGHTS_RESERVED,
}

# Confidence that a document declares its licence, by match type.
TAG_SCORE = 1.0
NOTICE_SCORE = 0.9
UNREADABLE_TAG_SCORE = 0.5

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_TAG_TOKEN_PATTERN = re.compile(
    rb"""[ \t:="']*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?)"""
)

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, "
    "notices array<struct<word: bigint, phrase: string, label: string>>, "
    "labels array<string>, expression string, category string, score double"
)


class _Notice(NamedTuple):
    word: int
    phrase: str
    label: str


def scan_licences(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Detect the licence terms declared in each document.

    Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters. Returns:

    - ``doc_id`` and ``n_words``;
    - ``notices``: every phrase match, including overlapping ones, with the zero-based index of its
      first ``word``, sorted by word and phrase;
    - ``labels``: the sorted, distinct labels of the notices and ``SPDX-License-Identifier`` tags;
    - ``expression`` and its ``category``: declarations are combined with ``AND``, unless "or" joins
      two notices. "All rights reserved" applies only if no licence is granted. A malformed tag is
      ``unknown``;
    - ``score``: the confidence, from 0 to 1, that the document declares its licence.

    Text with no matches, including null or empty text, gets a null expression and category and a
    score of 0. Rows with a null id are dropped; duplicate rows are each reported.
    """
    phrases = {
        " ".join(_tokenize(phrase.encode())): label for phrase, label in notices.items()
    }
    schema = DataType.fromDDL(_RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for phrase, label in (phrases | {SPDX_TAG: None}).items():
            key = f" {phrase} ".encode().decode("latin-1")
            automaton.add_word(key, (phrase.count(" ") + 1, phrase, label))
        automaton.make_automaton()
        for batch in split_batches(batches):
            rows = zip(
                batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
            )
            results = [
                {"doc_id": doc_id} | _scan_text(text, automaton)
                for doc_id, text in rows
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return select_texts(docs).mapInArrow(scan_partition, schema)


def _tokenize(text: bytes) -> list[str]:
    return [word.decode() for word in text.translate(_NORMALIZATION_TABLE).split()]


def _scan_text(text: bytes, automaton: ahocorasick.Automaton) -> dict:
    words = text.translate(_NORMALIZATION_TABLE).split()
    normalized = b" ".join([b"", *words, b""]).decode("latin-1")
    matches, prev_end, word_count = [], 0, 0
    for end, (phrase_words, phrase, label) in automaton.iter(normalized):
        word_count = word_count + normalized.count(" ", prev_end, end)
        prev_end = end
        matches.append(_Notice(word_count - phrase_words, phrase, label))
    notices = sorted(notice for notice in matches if notice.phrase != SPDX_TAG)
    tags, tag_word_indices = _parse_spdx_tags(
        text, [notice.word for notice in matches if notice.phrase == SPDX_TAG]
    )

    notice_clauses = _group_alternative_notices(
        [notice for notice in notices if notice.word not in tag_word_indices], words
    )
    clauses = list(
        dict.fromkeys(clause or ("unknown",) for clause in [*tags, *notice_clauses])
    )
    clauses = [
        clause for clause in clauses if clause != (ALL_RIGHTS_RESERVED,)
    ] or clauses
    tokens = []
    for clause in clauses:
        needs_parens = "OR" in clause and len(clauses) > 1
        tokens += ["AND", "(", *clause, ")"] if needs_parens else ["AND", *clause]

    tag_labels = {
        token
        for tag in tags
        if tag
        for token in to_postfix(tag)
        if not is_operator(token)
    }
    scores = [TAG_SCORE if tag else UNREADABLE_TAG_SCORE for tag in tags]
    return {
        "n_words": len(words),
        "notices": notices,
        "labels": sorted(tag_labels | {notice.label for notice in notices}),
        "expression": " ".join(tokens[1:]).replace("( ", "(").replace(" )", ")")
        or None,
        "category": evaluate_category(to_postfix(tokens[1:])) if tokens else None,
        "score": max([*scores, NOTICE_SCORE if notices else 0.0]),
    }


def _parse_spdx_tags(
    text: bytes, positions: list[int]
) -> tuple[list[tuple[str, ...]], set[int]]:
    """Return the expression after each tag (empty if malformed) and the word indices consumed."""
    if not positions:
        return [], set()
    word_ends = [
        word.end()
        for word in re.finditer(rb"[^ ]+", text.translate(_NORMALIZATION_TABLE))
    ]
    tags, tag_word_indices = [], set()
    for position in positions:
        first_word = position + len(SPDX_TAG.split())
        tokens, start = [], word_ends[first_word - 1]
        end = start
        while match := _TAG_TOKEN_PATTERN.match(text, end):
            token = match[1].decode().upper()
            is_complete = (
                bool(tokens) and not is_operator(tokens[-1]) and tokens[-1] != "("
            )
            closes_paren = token == ")" and tokens.count("(") > tokens.count(")")
            if is_complete and not is_operator(token) and not closes_paren:
                break
            tokens.append(token if is_operator(token) else spdx_to_label(token))
            end = match.end()
        try:
            to_postfix(tokens)
        except ValueError:
            tokens = []
        tags.append(tuple(tokens))
        tag_word_indices.update(
            range(first_word, first_word + len(_tokenize(text[start:end])))
        )
    return tags, tag_word_indices


def _group_alternative_notices(
    notices: list[_Notice], words: list[bytes]
) -> list[tuple[str, ...]]:
    """Keep the leftmost-longest notices and group nearby ones joined by "or" into OR clauses."""
    clauses: list[list[str]] = []
    end = 0
    for notice in sorted(
        notices, key=lambda notice: (notice.word, -len(notice.phrase))
    ):
        if notice.word < end:
            continue
        if clauses and notice.word - end <= 4 and b"or" in words[end : notice.word]:
            clauses[-1] += ["OR", notice.label]
        else:
            clauses.append([notice.label])
        end = notice.word + notice.phrase.count(" ") + 1
    return [tuple(clause) for clause in clauses]
