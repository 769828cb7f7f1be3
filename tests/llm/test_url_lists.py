"""Test URL filtering against a replay of the lists as of each fetch time. All URLs are fictional."""

from __future__ import annotations

import random
from datetime import timedelta

from changewake.llm.url_lists import (
    ACTIONS,
    evaluate_captures,
    build_validity_intervals,
)
from tests.building import make_df, parse_utc
from tests.comparing import sort_rows, collect_sorted_rows

ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"


def timestamp_at_hour(hour: int):
    return parse_utc("2024-01-01") + timedelta(hours=hour)


def replayed(url: str, fetched_at, entries: list[tuple]) -> tuple:
    host, *path = url.split("/")
    latest_entries = {}
    for entry in sorted(
        entries,
        key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or timestamp_at_hour(10**4)),
    ):
        if entry[3] <= fetched_at:
            latest_entries[entry[:2]] = entry
    active_matches = [
        (
            pattern_host.count("."),
            len(pattern_path),
            action == "block",
            list_name,
            listed_at,
        )
        for list_name, pattern, action, listed_at, expires_at in latest_entries.values()
        for pattern_host, *pattern_path in [pattern.split("/")]
        if action != "remove" and (expires_at is None or fetched_at < expires_at)
        if f".{host}".endswith(f".{pattern_host}")
        and path[: len(pattern_path)] == pattern_path
    ]
    return (
        len(active_matches),
        *max(active_matches, default=(0, 0, False, None, None))[2:],
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "a.example", "block", timestamp_at_hour(0), None),
        ("spam", "A.example.", "block", timestamp_at_hour(0), None),
        ("spam", "a.example", "remove", timestamp_at_hour(5), None),
        ("spam", "a.example", "remove", timestamp_at_hour(50), None),
        (
            "spam",
            "*.a.example/",
            " Block",
            timestamp_at_hour(50),
            timestamp_at_hour(60),
        ),
        ("spam", "a.example", "allow", timestamp_at_hour(70), None),
        (None, "https://b.example/x/?q", "block", None, None),
        ("spam", "c.example", "block", timestamp_at_hour(9), timestamp_at_hour(9)),
        ("spam", None, "block", timestamp_at_hour(0), None),
        ("spam", "", "block", timestamp_at_hour(0), None),
        ("spam", "a.example", None, timestamp_at_hour(1), None),
        ("spam", "a.example", "shrug", timestamp_at_hour(2), None),
    ]
    assert collect_sorted_rows(
        build_validity_intervals(make_df(spark, ENTRIES_SCHEMA, entries))
    ) == [
        ("a.example/", "spam", "allow", timestamp_at_hour(70), None),
        ("a.example/", "spam", "block", timestamp_at_hour(0), timestamp_at_hour(5)),
        ("a.example/", "spam", "block", timestamp_at_hour(50), timestamp_at_hour(60)),
        ("b.example/x", "", "block", parse_utc("1900-01-01"), None),
    ]


def test_random_histories_with_host_skew_match_reference(spark, small_keys_get_hot):
    rng = random.Random(1)

    def generate_url() -> str:
        host = rng.choice(
            ["a.example"] * 3 + ["www.a.example", "m.www.a.example", "aa.example"]
        )
        return host + rng.choice(["", "/x", "/x/y", "/xy"])

    entries = [
        (
            rng.choice("PQ"),
            generate_url(),
            rng.choice(ACTIONS),
            timestamp_at_hour(hour),
            rng.choice([None, timestamp_at_hour(hour + 12)]),
        )
        for hour in rng.choices(range(24, 400, 6), k=150)
    ]
    captures = [
        (n % 500, generate_url(), timestamp_at_hour(rng.randrange(0, 500, 3)))
        for n in range(600)
    ]
    result_df = evaluate_captures(
        make_df(spark, CAPTURES_SCHEMA, captures),
        make_df(spark, ENTRIES_SCHEMA, entries),
    )
    columns = [
        "page_id",
        "url",
        "fetched_at",
        "n_active",
        "blocked",
        "list_name",
        "valid_from",
    ]
    assert collect_sorted_rows(result_df, *columns) == sort_rows(
        (*capture, *replayed(*capture[1:], entries)) for capture in captures
    )


def test_handles_edge_case_captures_and_column_name_collisions(spark):
    blocked_urls = [
        "HTTPS://user@WWW.A.example.:8080?q=1#top",
        " //a.example",
        "a.example" + "/x" * 20_000,
    ]
    allowed_urls = [
        None,
        "",
        "http://",
        "http://a.example@b.example/a.example",
        "http://a.example.org",
    ]
    captures = [
        (None, url, timestamp_at_hour(1))
        for url in [*blocked_urls, blocked_urls[0], *allowed_urls]
    ]
    captures += [(1, "a.example", None)]
    colliding_columns_df = make_df(spark, CAPTURES_SCHEMA, captures).selectExpr(
        "*", "1 AS row", "2 AS pattern", "3 AS blocked"
    )
    result_df = evaluate_captures(
        colliding_columns_df,
        make_df(
            spark,
            ENTRIES_SCHEMA,
            [("spam", "a.example", "block", timestamp_at_hour(0))],
        ),
    )
    assert collect_sorted_rows(result_df, "url", "blocked") == sort_rows(
        (url, url in blocked_urls) for _, url, _ in captures
    )


def test_empty_tables(spark):
    captures_df = make_df(
        spark, CAPTURES_SCHEMA, [(1, "a.example", timestamp_at_hour(0))]
    )
    empty_entries_df = make_df(spark, ENTRIES_SCHEMA, [])
    assert collect_sorted_rows(
        evaluate_captures(captures_df, empty_entries_df), "blocked", "n_active"
    ) == [(False, 0)]
    assert evaluate_captures(captures_df.limit(0), empty_entries_df).collect() == []
