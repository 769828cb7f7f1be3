"""Iterative graph operators. State is checkpointed to shared storage, not kept on the executors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from changewake.operators import skew
from changewake.operators.skew import find_hot_keys, is_hot_key_expr, salted_join
from changewake.session import run_concurrently, materialize

_STEPS_PER_CHECKPOINT = 5
_POOL_NODE_ID = "X''"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(source, target)`` with its ``component``.

    Uses randomised contraction: in each iteration, every node picks a leader among itself and its
    neighbours by hash order and is merged into it. The graph shrinks by a constant factor whatever its
    shape, so even a long chain needs a logarithmic number of iterations (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). The label is an arbitrary node of the component.
    """
    contractions: list[tuple[DataFrame, list[int]]] = []
    edges = materialize(edges.select("source", "target"))
    while (edge_count := edges.count()) or not contractions:
        neighbours = edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, neighbour)"
        )
        hot_nodes = (
            find_hot_keys(neighbours, "node") if edge_count >= skew.MIN_HOT_ROWS else []
        )
        leaders = materialize(
            _choose_leaders(neighbours, hot_nodes, seed=len(contractions))
        )
        edges = materialize(_contract_edges(edges, leaders, hot_nodes))
        contractions.append((leaders, hot_nodes))

    labels, _ = contractions.pop()
    for leaders, hot_nodes in reversed(contractions):
        final_leaders = labels.selectExpr("node AS leader", "leader AS final_leader")
        labels = salted_join(
            leaders, final_leaders, ["leader"], ["node"], "left", hot_nodes
        ).selectExpr("node", "coalesce(final_leader, leader) AS leader")
    return labels.withColumnRenamed("leader", "component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each distinct string ``node`` from ``(source, target, weight)`` edges.

    The teleport mass and the score of dangling nodes are shared equally by all nodes. Both go to a
    virtual pool node whose transitions are the average of all nodes' transitions. Each iteration is
    then one join and one sum, with no global total to compute, and the pool is redistributed at the end.
    """
    spark = nodes.sparkSession
    nodes = nodes.selectExpr("node", f"{_node_hash_expr('node')} AS source")
    nodes, edges = run_concurrently(
        spark, partial(materialize, nodes), partial(materialize, edges)
    )
    node_count = max(nodes.count(), 1)
    transitions = materialize(_build_transitions(nodes, edges, node_count, damping))
    hot_nodes = find_hot_keys(transitions, "source")

    ranks = spark.sql(f"SELECT {_POOL_NODE_ID} AS source, 1D AS held")
    for step in range(1, iterations + 1):
        ranks = (
            salted_join(transitions, ranks, ["source"], ["target"], hot=hot_nodes)
            .groupBy(expr("target AS source"))
            .agg(expr("sum(share * held) AS held"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)

    pool_rank = ranks.filter(f"source = {_POOL_NODE_ID}").select("held").scalar()
    score = coalesce("held", lit(0)) + pool_rank / node_count
    return nodes.join(ranks, "source", "left").select("node", score.alias("score"))


def _node_hash_expr(node_col: str) -> str:
    """Hash node names to 128-bit digests for the iterations, as names can be kilobytes long."""
    return f"unhex(md5({node_col}))"


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the transition probability (``share``) from each node, and the pool, to each ``target``."""
    edges = edges.selectExpr(
        f"{_node_hash_expr('source')} AS source",
        f"{_node_hash_expr('target')} AS target",
        "weight",
    )
    out_weights = edges.groupBy("source").agg(expr("sum(weight) AS total"))
    edge_transitions = salted_join(
        edges, out_weights, ["source"], ["target"]
    ).selectExpr("source", "target", f"{damping}D * weight / total AS share")
    teleport_transitions = nodes.join(out_weights, "source", "left").selectExpr(
        "source",
        f"{_POOL_NODE_ID} AS target",
        f"if(total IS NULL, 1, 1 - {damping}D) AS share",
    )
    node_transitions = edge_transitions.unionByName(teleport_transitions)
    pool_transitions = node_transitions.groupBy("target").agg(
        expr(f"{_POOL_NODE_ID} AS source"), expr(f"sum(share) / {node_count} AS share")
    )
    return node_transitions.unionByName(pool_transitions)


def _choose_leaders(
    neighbours: DataFrame, hot_nodes: list[int], seed: int
) -> DataFrame:
    def sort_key_expr(node_col: str) -> str:
        """Order hot nodes first, so that a large star contracts in one iteration."""
        return f"if({is_hot_key_expr(node_col, hot_nodes)}, -1, 1) * shiftrightunsigned(xxhash64({node_col}, {seed}), 1)"

    min_neighbours = neighbours.groupBy("node").agg(
        expr(f"min_by(neighbour, {sort_key_expr('neighbour')}) AS neighbour")
    )
    return min_neighbours.selectExpr(
        "node",
        f"if({sort_key_expr('neighbour')} < {sort_key_expr('node')}, neighbour, node) AS leader",
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_nodes: list[int]
) -> DataFrame:
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        lookup = leaders.withColumnRenamed("node", endpoint)
        edges = salted_join(
            edges, lookup, [endpoint], [other_endpoint], hot=hot_nodes
        ).selectExpr(f"leader AS {endpoint}", other_endpoint)
    return (
        edges.filter("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )
