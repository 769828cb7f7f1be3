"""Generators for synthetic inputs with frequent ties, nulls, duplicates and boundary values.

The malformed JSON in this module is intentional.
"""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

from tests.building import (
    DAY_MS,
    MINUTE_MS,
    activity,
    assign_offsets,
    make_event,
    message,
    millis,
    user,
    parse_utc,
)

USER_IDS = [0, 1, 2, 3, 7, 7, 7, 7, -5, 2**40]
TEXTS = [None, "", " ", "a", "A", "a ", 'q"\\/\t\n', "é", "é", "😀", "～"]
EMAILS = [
    None,
    "",
    "a@x.example",
    "A@x.example",
    " a@x.example",
    "b@x.example",
    "c" * 256,
]
NAMES = [None, "", " Pat ", "😀" * 255, "n" * 256]
TIMESTAMP_STRINGS = [
    None,
    "",
    "soon",
    "2024",
    "2024-02-30",
    "1970-01-01",
    "2024-01-07 23:59:59",
    "2024-01-08T01:30:00.123956+02:00",
    "2023-12-31T22:00:00.5-05:00",
]
EVENT_TYPES = [
    None,
    "",
    "Click",
    "click",
    "search",
    "signup",
    "login",
    "remove_from_cart",
]
EVENT_TYPES += 3 * ["page_view", "add_to_cart", "purchase"]
DAYS = [
    "2023-12-30",
    "2024-01-15",
    "2024-01-16",
    "2024-02-01",
    "2024-02-29",
    "2024-03-24",
]
AMOUNTS = [
    None,
    0.0,
    1.005,
    2.675,
    -0.005,
    19.990000000000002,
    100.0,
    1.2e7,
    4e-7,
    1e25,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    "[]",
    "null",
    "7",
    "{cut",
    '{"user_id":1} x',
    "{'user_id':1}",
]
MISTYPED_VALUES = ["7", 7.0, True, [7], {"id": 7}, 2**63, ""]


def generate_edge_case_inputs(random: Random) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input dataset in a landing folder."""
    choice = random.choice
    return {
        "event_changes": _with_duplicates(
            random, [odd_event(random) for _ in range(700)]
        ),
        "user_changes": _with_duplicates(
            random, [odd_user(random) for _ in range(150)]
        ),
        "event_messages": _assign_random_offsets(
            random, [_generate_edge_case_message(random, odd_event) for _ in range(200)]
        ),
        "user_messages": _assign_random_offsets(
            random, [_generate_edge_case_message(random, odd_user) for _ in range(80)]
        ),
        "event_documents": [
            {"doc_id": f"d{i}", "doc_json": generate_edge_case_document(random)}
            for i in range(150)
        ],
        "change_envelopes": [
            generate_edge_case_envelope(random, i) for i in range(150)
        ],
        "source_users": [
            {
                "user_id": user_id,
                "full_name": choice(NAMES[1:4]),
                "email": choice([f"u{user_id}@x.example", f"u{user_id}@burner.test"]),
                "updated_at": choice(
                    [
                        None,
                        parse_utc("2024-04-01"),
                        parse_utc("2024-03-31T23:59:59.999999"),
                    ]
                ),
            }
            for user_id in range(40)
        ],
        "user_edits": [
            {
                "edit_id": i,
                "edit_kind": choice(
                    [None, "DELETE", "delete", "upsert", "update", "update"]
                ),
                "user_id": choice([None, *range(50)]),
                "email": choice([choice(EMAILS), f"u{random.randrange(90)}@x.example"]),
                "full_name": choice(NAMES),
            }
            for i in range(120)
        ],
        "stored_activity": [
            activity(choice(DAYS[1:]), choice(USER_IDS), 10 - version, version)
            for version in random.choices([1, 2, 3], k=60)
        ],
    }


def generate_edge_case_timestamp(random: Random) -> int:
    """Return epoch milliseconds near midnight, with frequent ties and exact 30-minute gaps."""
    choice = random.choice
    return (
        millis(choice(DAYS))
        + choice([-60, -30, 0, 0, 30, 60]) * MINUTE_MS
        + choice([-1, 0, 0, 0, 1])
    )


def odd_event(random: Random) -> dict:
    choice = random.choice
    return make_event(
        choice([None, 99, *USER_IDS]),
        choice(EVENT_TYPES),
        (
            generate_edge_case_timestamp(random)
            if random.random() < 0.9
            else choice([None, -1, 1, 22_000 * DAY_MS])
        ),
        _id=choice([None, *(f"d{i}" for i in range(200))]),
        event_id=choice([None, "", f"e{random.randrange(150)}"]),
        device=choice(TEXTS),
        page=choice([*TEXTS, "/a", "/b", "/c"]),
        query=choice([*TEXTS, " Red\t\r\nSHOES ", "red shoes"]),
        results_count=choice([None, 0, 3]),
        product_id=choice([None, "", "p1", "p2", "P1"]),
        quantity=choice([None, -1, 0, 2, 2**31 - 1]),
        price=choice(AMOUNTS),
        order_id=choice([None, "", *(f"o{i}" for i in range(20))]),
        total=choice(AMOUNTS),
        items=choice([None, 1, 2**31 - 1]),
        payment_method=choice([None, "card", "Card"]),
        referrer=choice([None, "", "friend"]),
        campaign=choice([None, "spring"]),
        __op=choice([None, "D", "d", "r", "u", "u", "c", "c", "c", "c"]),
        __ts_ms=choice([None, generate_edge_case_timestamp(random)]),
        __deleted=choice([None, "TRUE", "true", "1", "0", *10 * ["false"]]),
    )


def odd_user(random: Random) -> dict:
    choice = random.choice
    return user(
        choice([None, random.randrange(45), choice(USER_IDS)]),
        choice(
            [
                None,
                millis("2024-04-11") + choice([0, 1]),
                *(generate_edge_case_timestamp(random) for _ in range(9)),
            ]
        ),
        choice([None, "U", "d", "r", "c", "u", "u"]),
        full_name=choice(NAMES),
        email=choice([choice(EMAILS), f"u{random.randrange(45)}@x.example"]),
        created_at=choice(TIMESTAMP_STRINGS),
        updated_at=choice(TIMESTAMP_STRINGS),
        __ts_ms=choice([None, generate_edge_case_timestamp(random)]),
        __deleted=choice([None, "1", "true", "false", "false", "false"]),
    )


def generate_edge_case_document(random: Random) -> str:
    choice = random.choice
    if random.random() < 0.1:
        return choice(MALFORMED_PAYLOADS[1:])
    nested = {
        "page": choice(TEXTS),
        "quantity": choice([None, 2, 2, 2.0]),
        "screen": {"w": 3, "h": {}},
    }
    fields = {
        "_id": {"$oid": "abc"},
        "event_id": choice([None, "", "e1", 12, True]),
        "user_id": choice([None, choice(MISTYPED_VALUES), *USER_IDS]),
        "event_type": choice([*EVENT_TYPES, 9]),
        "event_timestamp": choice(
            [None, 5, "noon", {"$date": "noon"}, *5 * [{"$date": 1234}]]
        ),
        "metadata": choice(
            [None, {}, [1], '{"page":"inside text"}', nested, nested, nested]
        ),
        "metadata_page": choice([None, "flat"]),
        "metadata_quantity": choice([None, 5, 5, "5", 2**31]),
        "labels": choice([None, [], [{"$oid": "kept"}, None, 1.5]]),
    }
    return json.dumps(
        {name: value for name, value in fields.items() if random.random() < 0.85}
    )


def generate_edge_case_envelope(random: Random, capture_seq: int) -> dict:
    choice = random.choice
    if random.random() < 0.5:
        source_info = {
            "db": choice(["commerce", "commerce", "archive"]),
            "db_collection": "events",
        }
        key = {"id": choice(["k1", "k2", 'k"3', "", 4, None])}
        images = None, choice(
            [None, *(generate_edge_case_document(random) for _ in range(5))]
        )
    else:
        source_info = {
            "db_schema": choice(["public", "public", "audit", None]),
            "db_table": "users",
        }
        key = {"user_id": choice([choice(MISTYPED_VALUES), *USER_IDS])}
        images = [
            _generate_edge_case_message(random, odd_user)["msg_value"] for _ in range(2)
        ]
    return {
        "capture_seq": capture_seq,
        "record_key": (
            json.dumps(key) if random.random() < 0.9 else choice(MALFORMED_PAYLOADS)
        ),
        "before_image": images[0],
        "after_image": images[1],
        "op": choice([None, "c", "u", "d", "r"]),
        "ts_ms": choice([None, 77]),
        "source_info": (
            source_info | {"ts_ms": choice([None, 70])}
            if random.random() < 0.95
            else None
        ),
        "txn": choice([None, {"id": None}, {"id": "t1"}, {"id": f"t{capture_seq}"}]),
    }


def _generate_edge_case_message(random: Random, make_record) -> dict:
    record = {
        name: value
        for name, value in make_record(random).items()
        if random.random() < 0.9
    }
    if random.random() < 0.15:
        return message(random.choice(MALFORMED_PAYLOADS))
    if random.random() < 0.15:
        record[random.choice(["user_id", "__ts_ms", "metadata_total"])] = random.choice(
            MISTYPED_VALUES
        )
    if random.random() < 0.3:
        record |= {
            "__deleted": random.choice([True, False, 1, 0]),
            "User_ID": {"nested": [1]},
        }
    return message(record)


def _assign_random_offsets(random: Random, rows: list[dict]) -> list[dict]:
    """Assign unique (partition, offset) pairs. Offsets have gaps and repeat across partitions."""
    positions = random.sample(range(2 * len(rows)), len(rows))
    arrival_times = [parse_utc(day) + timedelta(hours=26) for day in DAYS] + [
        parse_utc("2024-03-28T02:00")
    ]
    return assign_offsets(
        row
        | {
            "partition_id": position % 3,
            "log_offset": 65_500 + position // 3,
            "appended_at": random.choice(arrival_times)
            - timedelta(microseconds=random.randrange(2)),
        }
        for row, position in zip(rows, positions)
    )


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows_with_offsets = _assign_random_offsets(random, rows)
    return rows_with_offsets + random.choices(rows_with_offsets, k=len(rows) // 8)
