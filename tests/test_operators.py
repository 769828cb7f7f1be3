"""Compare the generic DataFrame operators with brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from changewake.functions.times import HOUR_MILLIS
from changewake.operators import edits
from changewake.operators.days import day_range, filter_days, filter_date_range
from changewake.operators.graph import connected_components, page_rank
from changewake.operators.keyed import latest_by_key
from changewake.operators.ordered import (
    as_of_join,
    with_previous_value,
    with_row_number,
)
from changewake.operators.ranking import list_rows
from changewake.operators.shaping import flatten_structs
from changewake.operators.skew import find_hot_keys, salted_join
from tests.building import make_df, parse_utc
from tests.comparing import sort_rows, collect_sorted_rows
from tests.plain_python import reference_pagerank


@pytest.fixture(autouse=True)
def shuffled_joins(settings, small_keys_get_hot):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def skewed_facts(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 1000 = 1 THEN NULL ELSE id END AS key"
    )
    return spark.range(0, 6000, numPartitions=50).selectExpr("id", key_expr)


def test_latest_by_key_returns_entire_row_regardless_of_input_order(spark):
    rows = [
        (1, 5, 0, "old", "x"),
        (1, 5, 1, None, "y"),
        (1, 4, 9, "late", "z"),
        (0, 0, 0, "", ""),
    ]
    schema = "key int, version int, place int, name string, email string"
    for input_rows in (rows, rows[::-1], rows * 2):
        latest_df = latest_by_key(
            make_df(spark, schema, input_rows), ["key"], ["version", "place"]
        )
        assert collect_sorted_rows(latest_df) == [
            (0, 0, 0, "", ""),
            (1, 5, 1, None, "y"),
        ]


def test_find_hot_keys_returns_only_skewed_keys(spark, skewed_facts):
    assert find_hot_keys(skewed_facts, "key") == [
        spark.sql("SELECT xxhash64(7L)").first()[0]
    ]
    assert find_hot_keys(skewed_facts.filter("false"), "key") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_facts, how):
    lookup_df = make_df(
        spark, "key bigint, label string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    salted_df = salted_join(skewed_facts, lookup_df, ["key"], ["id"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_facts.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "spread_by", ["id", "key"], ids=["distinct rows", "identical rows"]
)
def test_salted_join_distributes_hot_key_across_partitions(
    spark, settings, skewed_facts, spread_by
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    joined_df = salted_join(
        skewed_facts, spark.range(6000).toDF("key"), ["key"], [spread_by]
    )
    hot_key_df = joined_df.selectExpr("key", "spark_partition_id() AS task").filter(
        "key = 7"
    )
    assert (
        max(
            count
            for _, count in collect_sorted_rows(hot_key_df.groupBy("task").count())
        )
        < 2000 / 3
    )


def test_previous_value_crosses_buckets_and_skips_nulls(spark):
    rng = random.Random(1)
    rows = [
        (key, position, rng.choice([None, None, position]))
        for key in range(3)
        for position in sorted(rng.sample(range(-60, 60), 40))
    ]
    expected, last_value_by_key = [], {}
    for key, position, value in rows:
        expected.append((key, position, value, last_value_by_key.get(key)))
        last_value_by_key |= {} if value is None else {key: value}
    input_df = make_df(spark, "key int, place int, value int", rows)
    result_df = with_previous_value(
        input_df, ["key"], ["place"], "place div 5", "value", "before"
    )
    assert collect_sorted_rows(result_df) == expected


def test_row_numbers_are_consecutive_across_buckets(spark):
    df = spark.range(40).selectExpr("id % 2 AS key", "id")
    numbered_df = with_row_number(df, ["key"], ["id"], "id div 7", "place")
    assert collect_sorted_rows(numbered_df, "id", "place") == [
        (n, n // 2 + 1) for n in range(40)
    ]


def test_as_of_join_selects_latest_version_at_or_before_each_fact(spark):
    rng = random.Random(2)

    def random_timestamp_ms() -> int:
        return rng.randrange(-4, 5) * HOUR_MILLIS + rng.randrange(-1, 2)

    versions = [
        (rng.randrange(3), random_timestamp_ms(), position) for position in range(25)
    ]
    facts = [
        (rng.choice([None, 0, 1, 2, 3]), random_timestamp_ms()) for _ in range(200)
    ]
    expected = [
        (
            key,
            ts,
            max([v for v in versions if v[0] == key and v[1] <= ts], default=[None])[
                -1
            ],
        )
        for key, ts in facts
    ]
    joined_df = as_of_join(
        make_df(spark, "key int, happened bigint", facts),
        make_df(spark, "key int, version bigint, place int", versions),
        key="key",
        fact_time="happened",
        order=["version", "place"],
        attributes=["place"],
    )
    assert collect_sorted_rows(joined_df) == sort_rows(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(3).sample(range(1000), 300)
    edges = [*zip(chain, chain[1:]), *((-1, -n) for n in range(2, 200))]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    nodes_by_component = defaultdict(set)
    components_df = connected_components(
        make_df(spark, "source bigint, target bigint", edges)
    )
    for node, component in collect_sorted_rows(components_df):
        nodes_by_component[component].add(node)
    expected = [set(range(-199, 0)), set(chain), {2000, 2001, 2002}, {3000}]
    assert sorted(nodes_by_component.values(), key=min) == expected


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_pagerank_redistributes_dangling_node_scores(spark, iterations):
    nodes = "abcde"
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("d", "c", 2)]
    ranks_df = page_rank(
        make_df(spark, "node string", [(node,) for node in nodes]),
        make_df(spark, "source string, target string, weight bigint", edges),
        iterations,
    )
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(
        reference_pagerank(nodes, edges, iterations), rel=1e-12
    )


def test_flatten_structs_prefers_non_null_nested_fields_on_name_collision(spark):
    schema = "m_page string, m struct<page: string, `a.b`: struct<w: int>>"
    rows = [
        ("flat", {"page": "nested", "a.b": {"w": 1}}),
        ("flat", {"page": None}),
        (None, None),
    ]
    flattened_df = flatten_structs(make_df(spark, schema, rows))
    assert flattened_df.columns == ["m_page", "m_a.b_w"]
    assert collect_sorted_rows(flattened_df) == [
        (None, None),
        ("flat", None),
        ("nested", 1),
    ]


def test_upsert_updates_only_listed_columns_of_existing_rows(spark):
    schema = "key int, name string, seen int"
    target_df = make_df(spark, schema, [(1, "kept", 0), (2, "idle", 0)])
    source_df = make_df(spark, schema, [(1, "ignored", None), (3, "new", 5)])
    assert collect_sorted_rows(
        edits.upsert(target_df, source_df, ["key"], ["seen"])
    ) == [
        (1, "kept", None, "touched"),
        (2, "idle", 0, "unchanged"),
        (3, "new", 5, "inserted"),
    ]
    with pytest.raises(PySparkException, match="occurs twice"):
        edits.upsert(target_df, source_df.union(source_df), ["key"], ["seen"]).collect()


def test_update_and_delete_skip_rows_where_condition_is_null(spark):
    df = make_df(
        spark, "a int, b int, updated_at timestamp", [(1, 2, None), (None, 3, None)]
    )
    now = parse_utc("2024-05-01")
    swapped_df = edits.update_where(
        df, expr("a = 1"), {"a": col("b"), "b": col("a")}, now
    )
    assert collect_sorted_rows(swapped_df) == [(None, 3, None), (2, 1, now)]
    assert collect_sorted_rows(edits.delete_where(df, expr("a = 1"))) == [
        (None, 3, None)
    ]


def test_date_filters_use_inclusive_bounds(spark):
    days = day_range(date(2024, 2, 27), date(2024, 3, 2))
    df = make_df(spark, "day date", [(day,) for day in days])
    assert collect_sorted_rows(filter_date_range(df, "day", days[1], days[3])) == [
        (day,) for day in days[1:4]
    ]
    assert filter_days(df, "day", []).isEmpty()
    assert [row.day for row in list_rows(df, ["day"], ["day"], k=2).collect()] == days[
        :2
    ]
    with pytest.raises(ValueError, match="before it starts"):
        day_range(days[1], days[0])
