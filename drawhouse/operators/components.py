"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame

from drawhouse.operators.frames import project, aggregate_by
from drawhouse.operators.skew import salted_join
from drawhouse.sources.scratch import materialize, materialize_with_metrics

# Near-duplicate clusters have a small diameter and contract fastest towards the minimum node id.
_STEPS_BY_ID = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges `a` - `b` with its `component`, the smallest reachable node.

    Each step merges every node into a leader from its neighbourhood, until no edges remain. The
    first steps choose the smallest id. Later ones choose the smallest hash (randomised contraction;
    Boegeholz, Brand and Todor, 2020), which shrinks a graph by a constant factor regardless of its
    shape, so even a long chain needs only a logarithmic number of steps.
    """
    steps = []
    edges = materialize(edges.select("a", "b"))
    edge_count = None
    while edge_count != 0:
        leaders = materialize(_choose_leaders(edges, len(steps)))
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, leaders), edge_qtty="count(*)"
        )
        edge_count = metrics["edge_qtty"]
        steps.append(leaders.select("node", "leader"))

    labels = steps[-1]
    for leaders in reversed(steps[:-1]):
        labels = materialize(_update_leaders(leaders, labels))
    if len(steps) > _STEPS_BY_ID:
        labels = materialize(
            _update_leaders(
                labels, aggregate_by(labels, "leader", smallest="min(node)")
            )
        )
    return labels.toDF("node", "component")


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    # Reuse each ordering for two consecutive steps, the number needed to contract any star graph.
    sort_key = "{}" if step < _STEPS_BY_ID else f"xxhash64({step // 2}, {{}})"
    min_endpoint = f"if({sort_key.format('a')} < {sort_key.format('b')}, a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS offer"
    )
    leader_expr = f"min_by(offer, {sort_key.format('offer')})"
    return aggregate_by(candidates, "node", leader=leader_expr, row_qtty="count(*)")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        lookup = leaders.toDF(endpoint, f"leader_{endpoint}", "row_qtty")
        edges = salted_join(
            edges, lookup.drop("row_qtty"), [endpoint], spread_by="a, b", counts=lookup
        )
    contracted = project(
        edges, a="least(leader_a, leader_b)", b="greatest(leader_a, leader_b)"
    )
    return contracted.where("a != b").distinct()


def _update_leaders(leaders: DataFrame, successors: DataFrame) -> DataFrame:
    """Replace each leader with its successor, if it has one."""
    successors = successors.toDF("leader", "successor")
    resolved = salted_join(leaders, successors, ["leader"], "left", spread_by="node")
    return project(resolved, "node", leader="coalesce(successor, leader)")
