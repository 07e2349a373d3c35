"""Connected components of a graph stored as a DataFrame of edges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from wardlab.llm.blocks import Batches
from wardlab.llm.storage import stage_with_metric

TASK_EDGES = 1 << 20


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and, for each, the smallest node in its component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    return nodes, nodes[roots]


def _contract_edges(batches: Batches) -> Batches:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, roots = find_component_roots(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def connected_components(edges: DataFrame, n_edges: int) -> DataFrame:
    """Map each node in the (`node`, `root`) edges to the smallest node in its component. Roots have no row.

    Each iteration contracts the edges within each partition into stars, then redirects each edge to its root's root
    (pointer jumping). The number of edges never grows, and path lengths shrink geometrically.
    """
    while True:
        partitioned_df = edges.select("node", "root").repartition(
            n_edges // TASK_EDGES + 1, "node"
        )
        stars, n_edges = stage_with_metric(
            partitioned_df.mapInArrow(_contract_edges, "node long, root long"),
            "stars",
            count("*"),
        )
        min_roots = stars.groupBy("node").agg(F.min("root").alias("root"))
        roots, n_nodes = stage_with_metric(min_roots, "star-roots", count("*"))
        jumps = stars.join(roots.toDF("root", "higher"), "root", "left")
        jumps, n_jumps = stage_with_metric(jumps, "star-skips", count("higher"))
        if n_nodes == n_edges and not n_jumps:
            return roots
        edges = jumps.select("node", coalesce("higher", "root").alias("root"))
