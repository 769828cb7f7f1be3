"""Tests for decoding topic messages. All malformed JSON payloads are synthetic."""

from __future__ import annotations

import pytest

from changewake.capture.messages import (
    decode_changes,
    encode_changes,
    split_dead_letters,
)
from changewake.layers.silver import stored_event_facts
from changewake.plans.dead_letters import quarantine, replay
from changewake.quality import feeds
from changewake.schemas import EVENTS
from changewake.warehouse.tables import DEAD_LETTERS, SILVER_EVENTS
from tests.building import make_df, make_input_df, message
from tests.comparing import collect_sorted_rows
from tests.stopping import INJECTED_FAILURE_MESSAGE, stopping_at

PAYLOADS_BY_OUTCOME = {
    "tombstone": [None, ""],
    "not_an_object": [
        " ",
        "null",
        '""',
        "[]",
        '[{"user_id":1}]',
        '{"user_id":1',
        '{"user_id":1} x',
        '{"user_id":1}}',
        '{"user_id":1}}}',
        '{"user_id":1}{"user_id":2}',
        '{"user_id":1},"value":{}',
        '{"user_id":1},"end of framed text":null}} junk',
        '{"user_id":1,}',
        "{'user_id':1}",
        '{"user_id":01}',
        '{"event_id":01.5}',
        '{"event_id":1.}',
        '{"event_id":1.5.5}',
        '{"metadata_total":NaN}',
        '{"event_id":"raw\ttab"}',
        '{"event_id":"raw\t,"user_id":1}',
        '{"unknown":{"cut":}}',
        '{"user_id":"7","cut',
    ],
    "mistyped": [
        '{"user_id":"7"}',
        '{"user_id":""}',
        '{"user_id":7.0}',
        '{"user_id":7e0}',
        '{"user_id":true}',
        '{"user_id":[7]}',
        '{"user_id":9223372036854775808}',
        '{"metadata_items":2147483648}',
        '{"metadata_total":"1.5"}',
        '{"metadata_total":"NaN"}',
        '{"user_id":1,"user_id":"x"}',
    ],
    "decoded": [
        "{}",
        ' \n{ "user_id" : null }\r\n',
        '{"user_id":-9223372036854775808,"metadata_items":-2147483648}',
        '{"metadata_total":12345678901234567890123}',
        '{"metadata_total":1e-3}',
        '{"user_id":"x","user_id":1}',
        '{"User_ID":"x","damage":"x","verdict":1,"deep":{"user_id":"x"}}',
        '{"event_id":{"any":["value"]}}',
    ],
}


def make_messages_df(spark, payloads):
    return make_input_df(spark, "event_messages", map(message, payloads))


def test_each_message_gets_exactly_one_decode_outcome(spark):
    expected = {
        payload: outcome
        for outcome, payloads in PAYLOADS_BY_OUTCOME.items()
        for payload in payloads
    }
    decoded_df = decode_changes(make_messages_df(spark, expected), EVENTS.fields)
    assert dict(collect_sorted_rows(decoded_df, "msg_value", "verdict")) == expected


def test_decoding_preserves_field_values(spark):
    payload = (
        '{"user_id":"x","\\u0075ser_id":9007199254740993,"__deleted":true,"event_id":12,'
        '"metadata_total":7,"metadata_page":"a","metadata_page":null,"_id":"\\ud83d\\ude00\\/"}'
    )
    decoded_df = decode_changes(make_messages_df(spark, [payload]), EVENTS.fields)
    columns = (
        "user_id",
        "__deleted",
        "event_id",
        "metadata_total",
        "metadata_page",
        "_id",
    )
    assert collect_sorted_rows(decoded_df, *columns) == [
        (9007199254740993, "true", "12", 7.0, None, "😀/")
    ]


@pytest.mark.parametrize("key", ["event_id", r"event\u005Fid", r"\u0065vent\u005fid"])
def test_numeric_literal_in_string_field_is_preserved_verbatim(spark, key):
    literals = ["-0", "-1E+2", "1.50", "12345678.25"]
    payloads = [
        f'{{"metadata_total":1.50, "{key}" : {literal}}}' for literal in literals
    ]
    decoded_df = decode_changes(make_messages_df(spark, payloads), EVENTS.fields)
    assert collect_sorted_rows(decoded_df, "event_id", "metadata_total") == [
        (literal, 1.5) for literal in literals
    ]


def test_tombstones_are_excluded_from_changes_and_dead_letters(spark):
    decoded_df = decode_changes(
        make_messages_df(spark, [None, "{}", "{bad"]), EVENTS.fields
    )
    changes_df, dead_letters_df = split_dead_letters(decoded_df, EVENTS)
    assert collect_sorted_rows(changes_df, "log_offset") == [(1,)]
    assert collect_sorted_rows(dead_letters_df, "log_offset", "msg_value") == [
        (2, "{bad")
    ]


def test_quarantine_does_not_duplicate_dead_letters(spark, warehouse):
    quarantine(warehouse, make_messages_df(spark, ["{bad", "{}"]), EVENTS)
    quarantine(warehouse, make_messages_df(spark, ["{bad", "{}", "{bad"]), EVENTS)
    assert collect_sorted_rows(
        warehouse[DEAD_LETTERS["events"]].read(), "log_offset"
    ) == [(0,), (2,)]


def test_replay_loads_only_safely_repairable_messages_exactly_once(spark, warehouse):
    payloads = [
        '{"user_id":"7","event_timestamp":"2024-04-02T13:37:08Z","metadata_total":12000000.5}',
        '{"user_id":8.0,"metadata_page":"/p"}',
        '{"user_id":"guest"}',
        '{"user_id":1,"metadata_quantity":5.5}',
        '{"user_id":1,"metadata_total":"NaN"}',
        '{"user_id":"9"',
    ]
    quarantine(warehouse, make_messages_df(spark, payloads), EVENTS)
    with stopping_at(SILVER_EVENTS), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        replay(warehouse, EVENTS)
    quarantine(
        warehouse, make_messages_df(spark, [*payloads, '{"user_id":"10"}']), EVENTS
    )
    assert [replay(warehouse, EVENTS).count() for _ in range(3)] == [2, 1, 0]
    stored_df = stored_event_facts(warehouse[SILVER_EVENTS].read())
    assert collect_sorted_rows(
        stored_df, "log_offset", "user_id", "year(event_date)", "total", "page"
    ) == [
        (0, 7, 2024, 12000000.5, ""),
        (1, 8, 1970, None, "/p"),
        (6, 10, 1970, None, ""),
    ]


def test_encoding_emits_tombstone_after_each_delete(spark):
    changes_df = make_df(
        spark,
        "capture_seq bigint, id int, __op string",
        [(0, 5, "d"), (1, 5, "c"), (2, 6, None)],
    )
    encoded_df = encode_changes(changes_df, "topic", key="id", value="'body'")
    assert collect_sorted_rows(encoded_df, "sequence", "msg_key", "msg_value") == [
        (0, "5", "body"),
        (1, "5", None),
        (2, "5", "body"),
        (4, "6", "body"),
    ]


def test_offset_block_exceeds_error_budget_above_100_malformed_messages(spark):
    offsets = [*range(65_436, 65_536), *range(65_536, 65_637)]
    malformed_df = make_input_df(
        spark, "event_messages", [message("{", log_offset=offset) for offset in offsets]
    )
    report_df = feeds.check_error_budget(malformed_df, EVENTS)
    assert collect_sorted_rows(
        report_df, "block_number", "broken_count", "over_budget"
    ) == [
        (0, 100, False),
        (1, 101, True),
    ]


def test_schema_drift_counts_only_last_value_of_duplicate_key(spark):
    payloads = [
        '{"a":1,"a":"x","A":{"b":1,"b":2},"":null,"user_id":1e999}',
        "[1]",
        '"text"',
    ]
    report_df = feeds.detect_schema_drift(make_messages_df(spark, payloads), EVENTS)
    assert collect_sorted_rows(
        report_df, "field_name", "json_type", "message_count", "is_known"
    ) == [
        ("", "null", 1, False),
        ("A", "object", 1, False),
        ("a", "string", 1, False),
        ("user_id", "number", 1, True),
    ]
