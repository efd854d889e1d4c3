"""Connected components by iterative graph contraction, materialized in scratch tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.skew import skew_join
from aislewise.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component_id``, the smallest reachable node id.

    ``links`` is an edge list with two columns of non-null ids; self-loops are ignored. Each
    iteration maps every node to a leader, the minimum of itself and its neighbours. Iterations
    alternate between ordering by id, which collapses stars in one step, and ordering by hash,
    which shortens chains by a constant factor regardless of their ids
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = _materialize_edges(links.toDF("node", "other"))
    leader_maps = []
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, len(leader_maps)), "leaders")
        leader_maps.append(leaders)
        for _ in range(2):
            edges = skew_join(edges, leaders, "node").select("other", "leader")
            edges = edges.toDF("node", "other")
        edges = _materialize_edges(edges)
    if not leader_maps:
        return edges.toDF("node", "component_id")

    labels = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        joined = skew_join(leader_map, labels.toDF("leader", "last"), "leader", "left")
        labels = joined.select("node", F.coalesce("last", "leader").alias("leader"))
    labels = materialize(labels, "labels") if leader_maps else labels
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component_id"))
    return skew_join(labels, materialize(component_ids, "components"), "leader").drop(
        "leader"
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return materialize(
        edges.where("node != other").select(*endpoints).distinct(), "edges"
    )


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        order = (
            F.xxhash64(F.lit(iteration), endpoint) if iteration % 2 else F.col(endpoint)
        )
        return F.struct(order.alias("order"), F.col(endpoint).alias("id"))

    min_endpoint = F.least(sort_key("node"), sort_key("other")).alias("first")
    endpoints = edges.select(
        F.explode(F.array("node", "other")).alias("node"), min_endpoint
    )
    return endpoints.groupBy("node").agg(
        F.min_by("first.id", "first.order").alias("leader")
    )
