"""Label each linked document with the smallest document ID in its connected component."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.joins import with_group_aggregates
from airshed.plans.checkpoints import CheckpointFn
from airshed.plans.components import with_connected_components
from airshed.plans.frames import project

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, materialize: CheckpointFn, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the `doc_id` and component `label` of every node in the materialized `edges` (`a`, `b`).

    Edges are partitioned evenly regardless of node degree, and each task contracts its partition to star graphs.
    Stars from multiple partitions are then merged by distributed contraction.
    """
    num_partitions = edges.count() // edges_per_task + 1
    star_edges = materialize(
        edges.repartition(num_partitions).mapInArrow(
            _contract_to_stars, "a bigint, b bigint"
        )
    )
    if num_partitions == 1:
        return star_edges.toDF("doc_id", "label")
    members = materialize(
        with_connected_components(project(star_edges, node="a").distinct(), star_edges)
    )
    return materialize(
        project(
            with_group_aggregates(members, ["component"], "node", label="min(node)"),
            "label",
            doc_id="node",
        )
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node `a` to the smallest node `b` in its partition-local connected component, using union-find."""
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *(np.stack([batch["a"], batch["b"]]) for batch in batches),
        ]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    parents = np.arange(len(nodes))
    while ((roots := parents[endpoints.reshape(2, -1)])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    yield pa.record_batch({"a": nodes, "b": nodes[parents]})
