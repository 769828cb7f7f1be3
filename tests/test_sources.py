"""Tests for exports, Kafka record conversion, JDBC key ranges and temporary paths."""

from __future__ import annotations

import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException

from changewake import session
from changewake.plans import loads
from changewake.schemas import MESSAGE_SCHEMA
from changewake.sources import jdbc, topics
from changewake.sources.export import describe_export, export_json, read_export
from tests.building import make_df, user, parse_utc, make_user_versions_df
from tests.comparing import collect_sorted_rows


def test_export_is_sorted_across_files(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    user_ids = [(n * 37) % 101 - 50 for n in range(101)]
    versions_df = make_user_versions_df(
        spark, [user(user_id, 1) for user_id in user_ids]
    )
    files = sorted(Path(loads.export_users(versions_df, str(tmp_path))).glob("*.json"))
    exported_rows = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(files) > 1
    assert [row["user_id"] for row in exported_rows] == sorted(user_ids)


def test_export_overwrites_on_rerun_and_round_trips_values(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path), loads.USER_EXPORT_SCHEMA)
    name = ' "Ré"\n\t\\😀 '
    created_at = "0987-06-05T04:03:02.001"
    for row in (user(1, 1), user(2**63 - 1, 1, full_name=name, created_at=created_at)):
        loads.export_users(make_user_versions_df(spark, [row]), str(tmp_path))
    exported_df = read_export(spark, str(tmp_path), loads.USER_EXPORT_SCHEMA)
    assert collect_sorted_rows(exported_df, "user_id", "full_name", "created_at") == [
        (2**63 - 1, name, parse_utc(created_at))
    ]


def test_export_stores_metadata_and_is_preserved_after_failed_rerun(spark, tmp_path):
    source_df = spark.sql(
        """VALUES (TIMESTAMP '2024-01-02 03:04:05.000006', 1 / 3, '', array(DATE '0001-01-01')),
            (NULL, NULL, NULL, NULL) AS answer(at, share, text, days)"""
    )
    export_json(source_df, str(tmp_path))
    with pytest.raises(SparkRuntimeException, match="broken"):
        export_json(
            spark.range(1).selectExpr("string(raise_error('broken'))"), str(tmp_path)
        )
    exported_df = read_export(spark, str(tmp_path))
    assert (exported_df.dtypes, collect_sorted_rows(exported_df)) == (
        source_df.dtypes,
        collect_sorted_rows(source_df),
    )
    assert describe_export(spark, str(tmp_path))["row_count"] == 2

    export_json(source_df.limit(0), str(tmp_path))
    assert read_export(spark, str(tmp_path)).collect() == []
    columns = describe_export(spark, str(tmp_path))["columns"]
    assert columns[0] == {"name": "at", "type": "timestamp"}


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long"
    schema += ", timestamp timestamp"
    records_df = make_df(
        spark, schema, [("é".encode(), None, "users", 2, 9, parse_utc("2024-04-01"))]
    )
    messages_df = topics.from_kafka_records(records_df)
    assert messages_df.dtypes == list(MESSAGE_SCHEMA.items())
    assert collect_sorted_rows(messages_df) == [
        (2, 9, parse_utc("2024-04-01"), "users", "é", None)
    ]


def test_kafka_records_are_ordered_by_sequence_per_key(spark):
    messages_df = spark.range(60).selectExpr(
        "string(id % 3) AS msg_key",
        "string(59 - id) AS msg_value",
        "59 - id AS sequence",
    )
    records = topics.to_kafka_records(messages_df).collect()
    assert [int(value) for key, value in records if key == "2"] == list(range(0, 60, 3))


def test_kafka_source_starts_from_earliest_or_after_given_offsets():
    topic = topics.open_topic("kafka://broker.example:9092/users")
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "users",
        "startingOffsets": "earliest",
    }
    resume_options = topic.source_options(after={3: 41}, partitions=[0, 3])
    assert json.loads(resume_options["assign"]) == {"users": [0, 3]}
    assert json.loads(resume_options["startingOffsets"]) == {
        "users": {"0": -2, "3": 42}
    }


@pytest.mark.parametrize(
    ("lowest", "highest", "count"), [(0, 0, 4), (-3, 10, 4), (5, 7, 16)]
)
def test_key_range_predicates_match_every_key_exactly_once(
    spark, lowest, highest, count
):
    predicates = jdbc.build_key_range_predicates("id", lowest, highest, count)
    match_count_expr = " + ".join(f"int({predicate})" for predicate in predicates)
    assert len(predicates) <= count
    assert set(collect_sorted_rows(spark.range(-20, 20), match_count_expr)) == {(1,)}


def test_temp_path_is_under_configured_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert session.new_temp_path(mock_spark, "trial").startswith(
        "hdfs:///shared/trial-"
    )

    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_temp_path(mock_spark, "trial")
