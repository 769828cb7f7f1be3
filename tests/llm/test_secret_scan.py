"""Test secret detection and redaction. All credentials in this file are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from itertools import product

import pytest

from changewake.llm import queries
from changewake.llm.automata import cost_in_bits, infer_automaton
from changewake.llm.secret_scan import (
    PUBLISHED_FORMATS,
    find_secrets,
    infer_formats,
    labelled_credentials,
    redact_secrets,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    assign_random_ids,
    read_sample_rows,
)

HEX = "0123456789abcdef"
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def key(rng: random.Random, prefix: str, alphabet: str, length: int) -> str:
    return prefix + "".join(rng.choices(alphabet, k=length))


def reference_secret_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def formats(spark):
    rng = random.Random(1)
    training_texts = [
        f"token = '{key(rng, 'shop-', string.ascii_uppercase + '2345', 22)}'"
        for _ in range(150)
    ]
    training_texts += [key(rng, "", HEX, 40) for _ in range(150)]
    return infer_formats(
        labelled_credentials(documents(spark, assign_random_ids(training_texts)))
    )


def test_state_merging_infers_prefix_and_loop():
    rng = random.Random(2)
    examples = [key(rng, "k-", "01", int(rng.expovariate(0.7))) for _ in range(2000)]
    automaton = infer_automaton(examples)
    assert [sorted(state) for state in automaton] == [["k"], ["-"], ["", "0", "1"]]
    assert cost_in_bits(automaton, "x-01") == cost_in_bits(automaton, "k") == math.inf
    suffixes = (
        "".join(chars) for size in range(13) for chars in product("01", repeat=size)
    )
    likelihoods = [2 ** -cost_in_bits(automaton, f"k-{suffix}") for suffix in suffixes]
    assert sum(likelihoods) == pytest.approx(1, 1e-3)


def test_inferred_formats_detect_unseen_keys_without_keyword(spark, formats):
    rng = random.Random(3)
    key_specs = [
        *PUBLISHED_FORMATS.values(),
        ("shop-", string.ascii_uppercase + "2345", 22),
        ("", HEX, 23),
    ]
    keys = [key(rng, *spec) for spec in key_specs for _ in range(40)]
    secrets_df = find_secrets(
        documents(spark, enumerate(f"é {secret} here" for secret in keys)), formats
    )
    matches = collect_sorted_rows(
        secrets_df.selectExpr("doc_id", "inline(spans)"),
        "doc_id",
        "kind",
        "start",
        "end",
    )
    assert set(matches) <= {
        (doc_id, "format", 2, 2 + len(secret)) for doc_id, secret in enumerate(keys)
    }
    assert len(matches) >= 0.9 * len(keys)


def test_redacts_all_keys_without_digits(spark, formats):
    rng = random.Random(6)
    key_specs = map(PUBLISHED_FORMATS.get, ["aws_session", "gitlab", "stripe"] * 40)
    # Synthetic keys: each published prefix followed by random letters.
    keys = [
        key(rng, prefix, re.sub("[0-9]", "", alphabet), length)
        for prefix, alphabet, length in key_specs
    ]
    docs = documents(spark, enumerate(f"use {secret} here" for secret in keys))
    assert collect_sorted_rows(redact_secrets(docs, formats), "text") == [
        ("use [REDACTED] here",)
    ] * len(keys)


@pytest.mark.parametrize("length", [6, 12, 19])
def test_redacts_short_inferred_formats_but_not_ordinary_words(spark, length):
    rng = random.Random(7)
    # Synthetic training data: short keys, weak passwords and digests.
    keys = [key(rng, "zq-", string.ascii_uppercase, length - 3) for _ in range(340)]
    labelled = [("short", secret) for secret in keys[40:]]
    labelled += [
        ("weak", password)
        for password in "letmein dragon sunshine secret changeme".split()
    ]
    labelled += [("hex", key(rng, "", HEX, 40)) for _ in range(50)]
    inferred_formats = infer_formats(
        make_df(spark, "kind string, secret string", labelled)
    )
    benign_text = "seventeen engineers entered, then defaced the facade for a decade"
    docs = documents(
        spark, enumerate([*(f"use {secret}" for secret in keys[:40]), benign_text])
    )
    assert (
        collect_sorted_rows(redact_secrets(docs, inferred_formats), "text")
        == [(benign_text,)] + [("use [REDACTED]",)] * 40
    )


def test_no_false_positives_on_long_benign_tokens(spark, formats):
    benign_tokens = """Donaudampfschifffahrtsgesellschaft 12345678901234567890123
        AbstractBean2FactoryProxy /usr/local/lib/python3/site-packages
        release-notes-2024-05-17-final max_retry_count_for_http2
        123e4567-e89b-12d3-a456-426614174000 ASIAN_GAMES_2018_RESULTS""".split()
    secrets_df = find_secrets(documents(spark, enumerate(benign_tokens)), formats)
    assert secrets_df.filter("size(spans) > 0").isEmpty()


def test_pattern_spans_match_reference_regexes(spark, formats):
    rng = random.Random(4)
    fragments = [
        "Password",
        "toKen",
        "toKen",
        "API_key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        " ",
        "'",
        '"',
    ]
    fragments += ["AKIA", "ABCDEFGH", "0123456789ab", "x.y", "😀", "\n"]
    fuzz_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(500)]
    rows = assign_random_ids(
        [*fuzz_texts, *EDGE_CASE_TEXTS, "word " * 200_000 + "secret=" + "0f" * 20]
    )
    rows += [rows[-1]]
    actual = find_secrets(
        documents(spark, [*rows, (None, fuzz_texts[0])]), formats
    ).collect()
    assert sorted(
        (doc_id, [span[:3] for span in spans if span.kind != "format"])
        for doc_id, spans in actual
    ) == sorted((doc_id, reference_secret_spans(text)) for doc_id, text in rows)


def test_redaction_changes_only_secrets_and_is_idempotent(spark, formats):
    rng = random.Random(5)
    text_with_secrets = f'{key(rng, *PUBLISHED_FORMATS["github"])} 😀 token = "{key(rng, "", HEX, 40)}".'
    docs = documents(
        spark,
        [
            (1, text_with_secrets, "en", "web", 0),
            (2, "clean", None, None, 99),
            (3, None),
            (None, text_with_secrets),
        ],
    )
    redacted_df = redact_secrets(docs, formats)
    expected_text = '[REDACTED] 😀 token = "[REDACTED]".'
    assert redacted_df.dtypes == docs.dtypes
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars", "spans") == [
        (1, expected_text, len(expected_text), "extra"),
        (2, "clean", 99, "extra"),
        (3, None, None, "extra"),
    ]
    assert collect_sorted_rows(
        redact_secrets(redacted_df, formats)
    ) == collect_sorted_rows(redacted_df)


def test_empty_tables(spark):
    invalid_df = make_df(
        spark, "kind string, secret string", [(None, "a"), ("a", None)]
    )
    assert infer_formats(invalid_df) == {}
    published_df = labelled_credentials(documents(spark, []))
    assert infer_formats(published_df).keys() == PUBLISHED_FORMATS.keys()
    assert find_secrets(documents(spark, []), {}).collect() == []


def test_report_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    # Synthetic values: none of these is a real credential.
    cases = [
        ("😀 API_key: 'qqqqqq'", 1, 0, 0, "assign:2:18"),
        ("token=AKIA" + "Q" * 16, 1, 1, 0, "assign:0:26,access:6:26"),
        ("0" * 23 + "apikey=" + "f" * 24, 1, 0, 2, "hex:0:24,assign:23:54,hex:30:54"),
        ("AKIA" + "Q" * 11 + "TOKEN=qqqqqq", 1, 1, 0, "access:0:20,assign:15:27"),
        ("token=qqqqq", 0, 0, 0, ""),
        (None, 0, 0, 0, ""),
    ]
    docs = documents(spark, enumerate(text for text, *_ in cases), clashing=False)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(queries.secret_report(spark, str(tmp_path)).collect())
    for row, (_, *counts, serialized_spans) in zip(actual, cases, strict=True):
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert (
            ",".join(re.findall("(?:assign|access|hex)[^,]+", row.spans))
            == serialized_spans
        )


def test_on_sample_data(spark, medium_data):
    def build_expected_row(text: str) -> tuple:
        spans = reference_secret_spans(text, whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        )
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    report_df = queries.secret_report(spark, medium_data).drop("best_evidence")
    assert collect_sorted_rows(report_df) == sorted(
        (doc_id, *build_expected_row(text))
        for doc_id, text in read_sample_rows(medium_data)
    )
