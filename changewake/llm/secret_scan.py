"""Detect credentials in text using fixed patterns and formats inferred from labelled examples.

Each kind of labelled credential is modelled as a probabilistic automaton. Any run of letters or
digits long enough for a format is a candidate, and is flagged as a secret if it is far more likely
under that automaton than under a baseline model. This detects keys that have no preceding keyword.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, expr, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from changewake.llm.automata import Automaton, cost_in_bits, infer_automaton
from changewake.llm.corpus import select_texts, sanitize_text
from changewake.session import cached

REDACTED = "[REDACTED]"
# A candidate must be at least 256 times as likely under a format as under the baseline.
MIN_EVIDENCE_BITS = 8.0

# Maps each kind to (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*PATTERNS, "format")

# Token formats published by their issuers, as (prefix, alphabet, length after the prefix).
_BASE62 = string.ascii_letters + string.digits
PUBLISHED_FORMATS = {
    "aws_secret": ("", _BASE62 + "+/", 40),
    "aws_session": ("ASIA", string.ascii_uppercase + "234567", 16),
    "github": ("ghp_", _BASE62, 36),
    "gitlab": ("glpat-", _BASE62 + "-_", 20),
    "google": ("AIza", _BASE62 + "-_", 35),
    "npm": ("npm_", _BASE62, 36),
    "stripe": ("sk_live_", _BASE62, 24),
}

# A run of this length may be a partial key, so formats with only longer examples also score it.
_PARTIAL_KEY_LENGTH = 20
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "+/_.=-",
)
_CHAR_TO_CLASS = {
    character: char_class for char_class in _CHAR_CLASSES for character in char_class
}
_TYPICAL_LENGTH = 32
_TYPICAL_WORD_LENGTH = 6
# Approximate frequency of each letter, a to z, per 1,000 letters of English prose.
_LETTER_COUNTS = (
    "82 15 28 43 127 22 20 61 70 2 8 40 24 67 75 19 1 60 63 91 28 10 24 2 20 1"
)
_LETTER_BITS = {
    letter: math.log2(1000 / int(count))
    for letter, count in zip(string.ascii_lowercase, _LETTER_COUNTS.split())
}
_EXAMPLES_PER_PUBLISHED_FORMAT = 200

_SPANS_SCHEMA = """array<struct<
    kind: string, start: bigint, end: bigint, match_start: bigint, format: string, evidence: double
>>"""


class SecretFormat(NamedTuple):
    """The automaton for one kind of secret and the minimum candidate length it scores."""

    automaton: Automaton
    least_length: int


class Span(NamedTuple):
    """A secret's code point offsets, its best-fitting inferred format, and the evidence in bits.

    ``match_start`` is the start of the full match, which for an assignment is the keyword.
    """

    kind: str
    start: int
    end: int
    match_start: int
    format: str | None = None
    evidence: float | None = None


def labelled_credentials(docs: DataFrame) -> DataFrame:
    """Return ``(kind, secret)`` rows from `PATTERNS` matches and synthetic `PUBLISHED_FORMATS`."""

    def extract_matches(text: str) -> list[tuple[str, str]]:
        return [
            (span.kind, text[span.start : span.end])
            for span in _find_pattern_spans(text)
        ]

    matches = _apply_with_prefilter(
        extract_matches, "array<struct<kind: string, secret: string>>", {}
    )
    sample_chars = random.Random(0).choices
    synthetic_rows = [
        {"kind": kind, "secret": prefix + "".join(sample_chars(alphabet, k=length))}
        for kind, (prefix, alphabet, length) in PUBLISHED_FORMATS.items()
        for _ in range(_EXAMPLES_PER_PUBLISHED_FORMAT)
    ]
    examples = docs.sparkSession.createDataFrame(pa.Table.from_pylist(synthetic_rows))
    return select_texts(docs).select(inline(matches)).union(examples)


def infer_formats(
    credentials: DataFrame, max_examples: int = 1000, max_length: int = 256
) -> dict[str, SecretFormat]:
    """Infer a `SecretFormat` for each ``kind`` in the ``(kind, secret)`` rows, on the executors.

    Each is fitted on a deterministic pseudo-random sample of at most ``max_examples`` distinct
    secrets of up to ``max_length`` characters. State merging loses length information, so the
    minimum length is computed from the secrets before sampling. Rows containing a null are ignored,
    and empty input produces no formats.
    """

    def fit_automaton(examples: pa.Table) -> pa.Table:
        automaton = infer_automaton(examples["secret"].to_pylist())
        kind_fields = {name: examples[name][0].as_py() for name in ("kind", "shortest")}
        return pa.Table.from_pylist(
            [
                {
                    **kind_fields,
                    "state": state,
                    "character": character,
                    "bits": bits,
                    "to": next_state,
                }
                for state, transitions in enumerate(automaton)
                for character, (bits, next_state) in transitions.items()
            ]
        )

    sample_rank_expr = "row_number() OVER (PARTITION BY kind ORDER BY xxhash64(secret), secret) AS draw"
    valid_credentials = credentials.where(
        f"kind IS NOT NULL AND length(secret) BETWEEN 1 AND {max_length}"
    )
    schema = "kind string, shortest bigint, state bigint, character string, bits double, to bigint"
    with cached(valid_credentials.select("kind", "secret").distinct()) as secrets:
        min_lengths = secrets.groupBy("kind").agg(
            expr("min(length(secret)) AS shortest")
        )
        transitions = (
            secrets.selectExpr("*", sample_rank_expr)
            .where(f"draw <= {max_examples}")
            .join(min_lengths, "kind")
            .groupBy("kind")
            .applyInArrow(fit_automaton, schema)
            .collect()
        )
    formats: dict[str, SecretFormat] = {}
    for kind, min_length, state, character, bits, next_state in sorted(transitions):
        automaton, _ = formats.setdefault(
            kind, SecretFormat([], min(min_length, _PARTIAL_KEY_LENGTH))
        )
        if state == len(automaton):
            automaton.append({})
        automaton[state][character] = bits, next_state
    return formats


def find_secrets(
    docs: DataFrame,
    formats: Mapping[str, SecretFormat],
    min_evidence: float = MIN_EVIDENCE_BITS,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, with the fields of `Span` (end exclusive).

    The leftmost matches of each of `PATTERNS` are always reported, and may overlap across kinds. A
    candidate not fully covered by them is added with the kind ``format`` if it scores at least
    ``min_evidence`` bits. Spans are ordered by start, then by kind in `KINDS` order. Null and empty
    texts have no spans. Rows with a null id are dropped, and duplicate rows are each reported.
    """
    spans = _apply_with_prefilter(
        lambda text: _find_secret_spans(text, formats, min_evidence),
        _SPANS_SCHEMA,
        formats,
    )
    return select_texts(docs).select("doc_id", coalesce(spans, array()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    formats: Mapping[str, SecretFormat],
    min_evidence: float = MIN_EVIDENCE_BITS,
) -> DataFrame:
    """Replace each contiguous text range covered by `find_secrets` with `REDACTED`.

    ``n_chars``, if present, is recomputed for redacted texts. Other rows and columns are unchanged,
    including null texts. Rows with a null id are dropped.
    """

    def redact(text: str) -> str | None:
        parts, cursor = [], 0
        for span in _find_secret_spans(text, formats, min_evidence):
            if span.start > cursor or not parts:
                parts += [text[cursor : span.start], REDACTED]
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:] if parts else None

    redacted = _apply_with_prefilter(redact, "string", formats)
    column_updates = {"text": coalesce(redacted, "text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = coalesce(F.length(redacted), "n_chars")
    return docs.where("doc_id IS NOT NULL").withColumns(column_updates)


def _candidate_pattern(formats: Mapping[str, SecretFormat]) -> str:
    min_length = min(
        (fmt.least_length for fmt in formats.values()), default=_PARTIAL_KEY_LENGTH
    )
    return f"[A-Za-z0-9+/_-]{{{min_length},}}"


def _apply_with_prefilter(
    scan_fn: Callable[[str], object],
    result_ddl: str,
    formats: Mapping[str, SecretFormat],
) -> Column:
    """Apply ``scan_fn`` to texts that pass a linear-time regex prefilter; return null otherwise."""
    prefilter = "|".join(
        [_candidate_pattern(formats), *(pattern for pattern, _ in PATTERNS.values())]
    )
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def scan_batch(batch):
        results = [None] * len(batch)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(batch, prefilter)
        ).to_pylist():
            results[row] = scan_fn(batch[row].as_py())
        return pa.array(results, arrow_type)

    return arrow_udf(scan_batch, result_type)(sanitize_text())


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.lastindex]) >= min_length:
                yield Span(kind, *match.span(match.lastindex), match.start())


def _find_secret_spans(
    text: str, formats: Mapping[str, SecretFormat], min_evidence: float
) -> list[Span]:
    spans = [_score_span(span, text, formats) for span in _find_pattern_spans(text)]
    covered = bytearray(len(text))
    for span in spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    for match in re.finditer(_candidate_pattern(formats), text):
        if covered.find(0, *match.span()) >= 0:
            length = len(match[0])
            eligible_formats = {
                kind: fmt for kind, fmt in formats.items() if fmt.least_length <= length
            }
            span = _score_span(
                Span("format", *match.span(), match.start()), text, eligible_formats
            )
            if span.format is not None and span.evidence >= min_evidence:
                spans.append(span)
    return sorted(spans, key=lambda span: span.start)


def _score_span(span: Span, text: str, formats: Mapping[str, SecretFormat]) -> Span:
    candidate = text[span.start : span.end]
    costs = [
        (cost_in_bits(fmt.automaton, candidate), kind) for kind, fmt in formats.items()
    ]
    cost, kind = min(costs, default=(math.inf, None))
    if math.isinf(cost):
        return span
    baseline = min(_baseline_cost(candidate), _word_cost(candidate))
    return span._replace(format=kind, evidence=baseline - cost)


def _word_cost(candidate: str) -> float:
    """Return the cost in bits as an English word, so weak-password formats do not flag prose."""
    if not re.fullmatch("[A-Za-z][a-z]*", candidate):
        return math.inf
    continuation_bits = -math.log2(1 - 1 / _TYPICAL_WORD_LENGTH)
    letter_bits = sum(
        _LETTER_BITS[letter] + continuation_bits for letter in candidate.lower()
    )
    return math.log2(_TYPICAL_WORD_LENGTH) + letter_bits


def _baseline_cost(candidate: str) -> float:
    """Return the cost in bits under an adaptive Markov model of character class transitions.

    Words, numbers and identifiers have long runs of one class, so their cost is low.
    """
    counts: Counter = Counter()
    prev_class, bits = "", math.log2(_TYPICAL_LENGTH)
    for char_class in map(_CHAR_TO_CLASS.get, candidate):
        probability = (counts[prev_class, char_class] + 0.5) / (
            counts[prev_class] + 0.5 * len(_CHAR_CLASSES)
        )
        bits -= math.log2(probability / len(char_class) * (1 - 1 / _TYPICAL_LENGTH))
        counts[prev_class, char_class] += 1
        counts[prev_class] += 1
        prev_class = char_class
    return bits
