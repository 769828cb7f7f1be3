"""Brute-force Python reference implementations of the library's Spark computations."""

from __future__ import annotations

import json
from collections import defaultdict


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def flatten_document(document: dict) -> dict:
    def iter_leaves(value, path):
        if not isinstance(value, dict):
            yield path, value
        elif path and list(value) in (["$oid"], ["$date"]):
            yield from iter_leaves(*value.values(), path)
        else:
            for key, child in value.items():
                yield from iter_leaves(child, (*path, key))

    leaves_by_depth = sorted(iter_leaves(document, ()), key=lambda leaf: len(leaf[0]))
    return {
        "_".join(path): value for path, value in leaves_by_depth if value is not None
    }


def canonicalize(fields: dict) -> str:
    """Serialize non-null fields to key-sorted JSON, keeping ``7``, ``7.0`` and ``"7"`` distinct."""
    return json.dumps(
        {k: v for k, v in fields.items() if v is not None}, sort_keys=True
    )


def reference_pagerank(nodes, edges, iterations: int) -> dict:
    out_weights = defaultdict(int)
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores
