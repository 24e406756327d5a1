"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame

from airshed.plans.checkpoints import written
from airshed.plans.frames import with_columns, project, aggregate_by


def with_connected_components(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column labelling each `node` with its connected component in `edges` (`a`, `b`).

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours. This removes
    a constant fraction of the nodes, so the iteration count is logarithmic even for a long path graph.
    """
    mappings = []
    edges = written(edges.where("a != b"))
    while not edges.isEmpty():
        mapping = written(_find_min_neighbours(edges, salt=len(mappings)))
        edges = written(_contract_edges(edges, mapping))
        mappings.append(mapping)

    if not mappings:
        return with_columns(rows, component="node")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        leader_labels = project(labels, leader="node", last_leader="leader")
        labels = project(
            mapping.join(leader_labels, "leader", "left"),
            "node",
            leader="coalesce(last_leader, leader)",
        )
    return with_columns(
        rows.join(labels, "node", "left"), component="coalesce(leader, node)"
    ).drop("leader")


def _find_min_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    min_endpoint = f"least(struct(xxhash64(a, {salt}) AS rank, a AS id), struct(xxhash64(b, {salt}) AS rank, b AS id))"
    candidates = project(edges, node="explode(array(a, b))", offer=min_endpoint)
    return aggregate_by(candidates, ["node"], leader="min(offer).id")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_edges = edges.join(mapping.toDF("a", "a_leader"), "a").join(
        mapping.toDF("b", "b_leader"), "b"
    )
    canonical_edges = project(
        mapped_edges, a="least(a_leader, b_leader)", b="greatest(a_leader, b_leader)"
    )
    return canonical_edges.where("a != b").distinct()
