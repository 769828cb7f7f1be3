"""Test publishing CDC envelopes and snapshots to topics against Python reference implementations."""

from __future__ import annotations

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changewake.capture import envelopes, queries, snapshots
from changewake.layers.silver import get_latest_users
from changewake.plans import replication
from changewake.plans.queries import envelopes_to_gold
from changewake.schemas import ENVELOPE_SCHEMA, USER_FIELDS, USER_IMAGE_SCHEMA
from changewake.sources.files import Folder
from changewake.sources.inputs import read_input, stream_files
from changewake.sources.topics import FolderTopic
from changewake.streaming.ingest import stream_users
from changewake.streaming.publish import publish_user_changes
from changewake.streaming.runner import await_all
from changewake.warehouse.tables import (
    EVENT_SNAPSHOT,
    SILVER_USERS,
    UNREADABLE_DOCUMENTS,
    UNREADABLE_ENVELOPES,
)
from tests.building import (
    add_input_file,
    make_input_df,
    create_landing_folder,
    parse_utc,
)
from tests.comparing import collect_sorted_rows
from tests.odd_rows import generate_edge_case_envelope
from tests.plain_python import canonicalize, flatten_document, parse_json_object

EDGE_CASE_ENVELOPES = [
    generate_edge_case_envelope(random.Random(i), i) for i in range(400)
]

KEYS = st.sampled_from(["a", "b", "", 'q"{', "$oid", "$date", "é"])
SCALARS = st.none() | st.booleans() | st.integers()
SCALARS |= st.sampled_from([7.0, -1.5, 2.5e-9, "", "{}", "7", '"1.0\\'])
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(KEYS, children, max_size=3),
)


def collect_published_messages(messages_df) -> list[tuple]:
    rows = collect_sorted_rows(
        messages_df, "capture_seq", "is_tombstone", "msg_key", "msg_value"
    )
    return [(*row[:3], row[3] and canonicalize(json.loads(row[3]))) for row in rows]


def with_tombstone(envelope: dict, key: str, fields: dict) -> list[tuple]:
    cdc_metadata = {"__op": envelope["op"], "__ts_ms": envelope["ts_ms"]}
    rows = [(envelope["capture_seq"], False, key, canonicalize(fields | cdc_metadata))]
    return rows + [(envelope["capture_seq"], True, key, None)] * (envelope["op"] == "d")


def make_user_envelope(
    capture_seq: int, op: str, user_id: int, name: str, table: str = "users"
) -> dict:
    image = json.dumps({"user_id": user_id, "full_name": name})
    return {
        "capture_seq": capture_seq,
        "record_key": json.dumps({"user_id": user_id}),
        "before_image" if op == "d" else "after_image": image,
        "op": op,
        "source_info": {"db_schema": "public", "db_table": table, "ts_ms": 1000},
    }


def test_row_changes_are_published_with_row_image(spark, tmp_path):
    expected = []
    for envelope in EDGE_CASE_ENVELOPES:
        source_info = envelope["source_info"] or {}
        is_delete = envelope["op"] == "d"
        key = parse_json_object(envelope["record_key"]) or {}
        image = (
            parse_json_object(envelope["before_image" if is_delete else "after_image"])
            or {}
        )
        ids = (key.get("user_id"), image.get("user_id"))
        if source_info.get("db_schema") == "public" and all(
            type(n) is int and n < 2**63 for n in ids
        ):
            fields = {name: image.get(name) for name in USER_IMAGE_SCHEMA}
            fields |= {
                "__source_ts_ms": source_info["ts_ms"],
                "__deleted": json.dumps(is_delete),
            }
            expected += with_tombstone(envelope, str(ids[0]), fields)
    data_dir = create_landing_folder(tmp_path, change_envelopes=EDGE_CASE_ENVELOPES)
    assert len(expected) > 20
    assert (
        collect_published_messages(queries.user_capture_publish(spark, data_dir))
        == expected
    )


def test_document_changes_are_flattened_and_published(spark, tmp_path):
    expected = []
    for envelope in EDGE_CASE_ENVELOPES:
        key = (parse_json_object(envelope["record_key"]) or {}).get("id")
        is_delete = envelope["op"] == "d"
        document = (
            {"_id": key} if is_delete else parse_json_object(envelope["after_image"])
        )
        is_captured = (envelope["source_info"] or {}).get("db") == "commerce"
        if is_captured and isinstance(key, str) and document is not None:
            expected += with_tombstone(
                envelope, key, flatten_document(document) | {"__deleted": is_delete}
            )
    data_dir = create_landing_folder(tmp_path, change_envelopes=EDGE_CASE_ENVELOPES)
    result_df = queries.event_capture_publish(spark, data_dir)
    assert len(expected) > 20
    assert collect_published_messages(result_df) == expected
    for payload, field_names in collect_sorted_rows(
        result_df, "msg_value", "field_names"
    ):
        assert field_names == (payload and ",".join(sorted(json.loads(payload))))
        assert None not in json.loads(payload or "{}").values()


def flatten_on_spark(spark, images: list[str]) -> list[str]:
    rows = [
        {"capture_seq": i, "record_key": '{"id":"k"}', "after_image": image}
        for i, image in enumerate(images)
    ]
    unwrapped_df = envelopes.unwrap_documents(
        make_input_df(spark, "change_envelopes", rows)
    )
    payloads = (
        payload
        for _, payload in collect_sorted_rows(unwrapped_df, "capture_seq", "msg_value")
    )
    return [
        canonicalize(json.loads(payload) | {"__deleted": None}) for payload in payloads
    ]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.dictionaries(KEYS, VALUES), min_size=20, max_size=20))
def test_flattening_matches_reference(spark, documents):
    expected = [canonicalize(flatten_document(document)) for document in documents]
    assert (
        flatten_on_spark(spark, [json.dumps(document) for document in documents])
        == expected
    )


def test_flattening_handles_large_documents_deep_nesting_and_key_collisions(spark):
    deeply_nested = '{"n":' * 60 + "1" + "}" * 60
    colliding_keys = '{"a_b":"flat","a":{"b":"deep","c":null},"a_c":"flat"}'
    duplicate_keys = '{"a":{"old":1},"a":{"new":2},"b":1,"b":null,"__op":"forged"}'
    large_document = {"text": '1.0 "\\' * 200_000, "list": ["x"] * 50_000, "last": 2.0}
    assert flatten_on_spark(
        spark,
        [json.dumps(large_document), deeply_nested, colliding_keys, duplicate_keys],
    ) == [
        canonicalize(large_document),
        canonicalize({"_".join("n" * 60): 1}),
        canonicalize({"a_b": "deep", "a_c": "flat"}),
        canonicalize({"a_new": 2}),
    ]


def test_snapshot_messages_decode_to_the_source_rows(spark, small_data):
    result_df = queries.user_snapshot_publish(spark, small_data)
    source_columns = (
        "user_id",
        "full_name",
        "email",
        "timestamp(created_at)",
        "timestamp(updated_at)",
    )
    assert collect_sorted_rows(result_df, *source_columns) == collect_sorted_rows(
        read_input(spark, small_data, "source_users")
    )
    for row in result_df.collect():
        assert canonicalize(json.loads(row.msg_value)) == canonicalize(
            {n: row[n] for n in USER_FIELDS}
        )
        assert (row.msg_key, row["__op"], row["__deleted"]) == (
            str(row.user_id),
            "r",
            "false",
        )


def test_consumer_receives_snapshot_once_then_incremental_changes(
    spark, warehouse, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    capture_dir = tmp_path / "captured"
    existing_users = [{"user_id": user_id, "full_name": "old"} for user_id in (1, 2)]
    source_df = make_input_df(spark, "source_users", existing_users)

    def restart_publisher() -> bool:
        snapshot_time = parse_utc("1970-01-01T00:00:01")
        state_dir = str(tmp_path / "snapshot")
        is_new = replication.publish_user_snapshot(
            source_df, snapshot_time, topic, state_dir
        )
        stream_df = stream_files(spark, str(capture_dir), ENVELOPE_SCHEMA)
        await_all(
            publish_user_changes(
                stream_df, topic, warehouse, ["public.users", "public.staff"]
            )
        )
        return is_new

    malformed_envelope = make_user_envelope(1, "u", 1, "lost") | {
        "after_image": '{"user_id":1,"fu'
    }
    add_input_file(
        capture_dir,
        "change_envelopes",
        [make_user_envelope(0, "u", 1, "new"), malformed_envelope],
    )
    assert restart_publisher()
    later_changes = [
        ("d", 2, "old"),
        ("c", 3, "hired", "staff"),
        ("c", 4, "ignored", "addresses"),
    ]
    add_input_file(
        capture_dir,
        "change_envelopes",
        [make_user_envelope(n, *c) for n, c in enumerate(later_changes, 2)],
    )
    assert not restart_publisher()

    second_user_messages = (
        topic.read(spark).filter("msg_key = '2'").orderBy("log_offset").collect()
    )
    assert [
        m.msg_value and json.loads(m.msg_value)["__op"] for m in second_user_messages
    ] == [
        "r",
        "d",
        None,
    ]
    assert len({m.partition_id for m in second_user_messages}) == 1
    quarantined_df = warehouse[UNREADABLE_ENVELOPES].read()
    assert collect_sorted_rows(quarantined_df, "capture_seq", "reason") == [
        (1, "unreadable_image")
    ]

    await_all(stream_users(topic, warehouse))
    latest_users_df = get_latest_users(
        warehouse[SILVER_USERS].read(), ["full_name", "is_deleted"]
    )
    assert collect_sorted_rows(latest_users_df) == [
        (1, "new", 0),
        (2, "old", 1),
        (3, "hired", 0),
    ]


def test_envelopes_propagate_to_gold_layer(spark, tmp_path):
    def make_event_envelope(capture_seq: int, op: str, user_id: object) -> dict:
        body = {
            "user_id": user_id,
            "event_type": "click",
            "event_timestamp": {"$date": 86_400_000},
        }
        return {
            "capture_seq": capture_seq,
            "record_key": '{"id":"k"}',
            "after_image": json.dumps(body),
            "op": op,
            "source_info": {"db": "commerce", "db_collection": "events"},
        }

    change_envelopes = [
        make_user_envelope(0, "c", 1, "Pat"),
        make_user_envelope(1, "d", 1, "Pat"),
    ]
    change_envelopes += [
        make_event_envelope(2, "c", 1),
        make_event_envelope(3, "u", 1),
        make_event_envelope(4, "d", 1),
    ]
    change_envelopes += [make_event_envelope(5, "c", 1.0)]
    gold_df = envelopes_to_gold(
        spark, create_landing_folder(tmp_path, change_envelopes=change_envelopes)
    )
    columns = (
        "string(activity_date)",
        "click_count",
        "user_full_name",
        "user_is_active",
    )
    assert collect_sorted_rows(gold_df, *columns) == [("1970-01-02", 2, "Pat", 0)]


def test_uncommitted_segment_is_never_consumed(spark, warehouse, tmp_path, monkeypatch):
    topic = FolderTopic(str(tmp_path / "topic"))
    source_df = make_input_df(spark, "source_users", [{"user_id": 1}])
    messages_df = snapshots.snapshot_messages(source_df, parse_utc("2024-01-01"))
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "publish", lambda *args: False)
        topic.publish(messages_df, "first")
    await_all(stream_users(topic, warehouse))
    for _ in range(2):
        topic.publish(messages_df, "first")
    await_all(stream_users(topic, warehouse))
    assert topic.read(spark).count() == warehouse[SILVER_USERS].read().count() == 1


def test_type_validation_applies_only_to_resolved_field_values(spark, warehouse):
    payloads = {
        "nested": '{"metadata":{"quantity":2},"metadata_quantity":"x","event_id":{"$date":5}}',
        "flat": '{"metadata":{"quantity":null},"metadata_quantity":3,"event_id":7.0}',
        "wrong": '{"metadata":{"quantity":"2"},"metadata_quantity":3}',
        "array": "[]",
    }
    docs_df = make_input_df(
        spark,
        "event_documents",
        [{"doc_id": key, "doc_json": payload} for key, payload in payloads.items()],
    )
    for _ in range(2):
        replication.load_event_snapshot(warehouse, docs_df, parse_utc("2024-01-01"))
    assert collect_sorted_rows(
        warehouse[EVENT_SNAPSHOT].read(), "_id", "metadata_quantity", "event_id"
    ) == [
        ("flat", 3, "7.0"),
        ("nested", 2, "5"),
    ]
    assert collect_sorted_rows(
        warehouse[UNREADABLE_DOCUMENTS].read(), "doc_id", "reason"
    ) == [
        ("array", "not_an_object"),
        ("wrong", "mistyped"),
    ]


def test_snapshot_applies_row_filter(spark):
    source_df = make_input_df(spark, "source_users", [{"user_id": 1}, {"user_id": 2}])
    changes_df = snapshots.snapshot_to_changes(
        source_df, parse_utc("1970-01-02"), where="user_id > 1"
    )
    assert collect_sorted_rows(changes_df, "user_id", "__source_ts_ms") == [
        (2, 86_400_000)
    ]


def test_published_messages_preserve_numeric_precision(spark):
    image = (
        '{"a":{"b":12345678901234567.89},"c":1e999,"d":[0.10,-0,{"e":1E400}],"f":"1.0"}'
    )
    rows = [{"record_key": '{"id":"k"}', "after_image": image}]
    unwrapped_df = envelopes.unwrap_documents(
        make_input_df(spark, "change_envelopes", rows)
    )
    assert unwrapped_df.first().msg_value == (
        '{"a_b":12345678901234567.89,"c":1e999,"d":[0.10,-0,{"e":1E400}],"f":"1.0",'
        '"__deleted":false}'
    )


def test_object_in_string_field_preserves_numeric_literals(spark):
    payload = '{"event_id":{"event_type":2.50},"metadata":{"element":{"page":1.5},"page":1.50}}'
    docs_df = make_input_df(
        spark, "event_documents", [{"doc_id": "d", "doc_json": payload}]
    )
    changes_df = snapshots.documents_to_changes(docs_df, parse_utc("2024-01-01"))
    assert collect_sorted_rows(
        changes_df, "event_id", "metadata_element", "metadata_page"
    ) == [('{"event_type":2.50}', '{"page":1.5}', "1.50")]
