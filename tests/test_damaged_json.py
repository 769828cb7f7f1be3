"""Fuzz tests checking that corrupted synthetic JSON parses as in Python's strict parser."""

from __future__ import annotations

import json
import random

from changewake.capture.envelopes import unwrap_documents
from changewake.capture.messages import decode_changes
from changewake.schemas import EVENTS
from tests.building import make_input_df, message
from tests.comparing import collect_sorted_rows
from tests.plain_python import canonicalize, flatten_document, parse_json_object

VALID_PAYLOADS = [
    '{"user_id":12,"event_id":"a\\"b\\u00e9","metadata_total":-1.5,"metadata_items":2147483647}',
    '{"_id":{"$oid":"k"},"user_id":null,"x":[1,{"y":2.0}],"metadata":{"page":"1.0","z":{}}}',
    ' {"event_id" : 1.5e3, "user_id":1,"user_id":2,"__deleted":true}\n',
]
JSON_FRAGMENTS = [
    *'{}[]":,\\. \t-+01e',
    "null",
    '"user_id":',
    '""',
    "/*",
    "'",
    "\x00",
    "é",
]
INTEGER_LIMITS = {"int": 2**31, "bigint": 2**63}


def generate_corrupted_json(count: int) -> list[str]:
    rng = random.Random(13)
    payloads = set()
    while len(payloads) < count:
        payload = rng.choice(VALID_PAYLOADS)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(["", *JSON_FRAGMENTS])
                + payload[pos + rng.randrange(3) :]
            )
        payloads.add(payload)
    return sorted(payloads)


def fits_type(value: object, data_type: str) -> bool:
    if data_type == "double":
        return value is None or type(value) in (int, float)
    return value is None or (
        type(value) is int
        and -INTEGER_LIMITS[data_type] <= value < INTEGER_LIMITS[data_type]
    )


def expected_decode_result(payload: str) -> tuple:
    parsed = parse_json_object(payload)
    if parsed is None:
        return "not_an_object", None, None
    if not all(
        fits_type(parsed.get(name), data_type)
        for name, data_type in EVENTS.numeric_fields.items()
    ):
        return "mistyped", None, None
    return "decoded", parsed.get("user_id"), parsed.get("metadata_total")


def expected_published_payload(document: dict) -> str:
    return canonicalize(flatten_document(document) | {"__deleted": False})


def test_decode_changes_matches_strict_parser(spark):
    payloads = generate_corrupted_json(20_000)
    messages_df = make_input_df(spark, "event_messages", map(message, payloads))
    columns = ("msg_value", "verdict", "user_id", "metadata_total")
    decoded_rows = collect_sorted_rows(
        decode_changes(messages_df, EVENTS.fields), *columns
    )
    assert len(decoded_rows) == len(payloads)
    assert [
        row for row in decoded_rows if row[1:] != expected_decode_result(row[0])
    ] == []


def test_unwrap_documents_matches_strict_parser(spark):
    rows = [
        {"record_key": '{"id":"k"}', "after_image": payload}
        for payload in generate_corrupted_json(20_000)
    ]
    unwrapped_df = unwrap_documents(make_input_df(spark, "change_envelopes", rows))
    for after_image, value in collect_sorted_rows(
        unwrapped_df, "after_image", "msg_value"
    ):
        parsed = parse_json_object(after_image)
        expected = None if parsed is None else expected_published_payload(parsed)
        assert (after_image, value and canonicalize(json.loads(value))) == (
            after_image,
            expected,
        )
