"""Compare page transitions and PageRank scores with pure Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest

from changewake.analytics import queries, traffic
from changewake.landing import read_events
from tests.building import MINUTE_MS, make_events_df
from tests.comparing import collect_sorted_rows
from tests.odd_rows import generate_edge_case_inputs
from tests.plain_python import reference_pagerank


def build_page_graph(events_df) -> tuple[set, list]:
    views = collect_sorted_rows(
        events_df.filter("event_type = 'page_view' AND page != ''"),
        *(
            "user_id",
            "unix_millis(event_timestamp)",
            "log_offset",
            "partition_id",
            "page",
        ),
    )
    transition_counts = Counter(
        (prev[4], curr[4])
        for prev, curr in pairwise(views)
        if prev[0] == curr[0]
        and prev[4] != curr[4]
        and curr[1] - prev[1] <= 30 * MINUTE_MS
    )
    return {view[4] for view in views}, sorted(
        (*pair, count) for pair, count in transition_counts.items()
    )


def test_page_transitions_handle_ties_duplicates_and_null_timestamps(
    spark, small_keys_get_hot
):
    events_df = make_events_df(
        spark, generate_edge_case_inputs(random.Random(5))["event_changes"]
    )
    _, edges = build_page_graph(events_df)
    assert len(edges) > 10
    assert collect_sorted_rows(traffic.page_transitions(events_df)) == edges


def test_pagerank_matches_reference_after_20_iterations(spark, small_data):
    pages, edges = build_page_graph(read_events(spark, small_data))
    scores = dict(collect_sorted_rows(queries.page_navigation_rank(spark, small_data)))
    assert scores == pytest.approx(reference_pagerank(pages, edges, 20), rel=1e-10)
    assert sum(scores.values()) == pytest.approx(1)
