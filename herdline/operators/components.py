"""Connected components by iterative graph contraction."""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from herdline.runtime.tasks import runs_in_tasks
from herdline.runtime.workspace import materialize_as_parquet

# Up to this many edges fit in one Arrow batch, so they can be resolved in a single iteration.
_EDGES_PER_BATCH = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, the ID of one member node.

    Each Arrow batch of edges is contracted independently, to one root per local component. When a node gets
    different roots in different batches, those roots are connected by new edges, and the process repeats on
    the much smaller graph of roots until no edges remain. Sorting co-locates nodes with similar IDs, which
    tend to be neighbours, in the same batch. Re-randomizing the choice of roots at each level keeps the number
    of levels logarithmic even when IDs have no locality. No task holds more than one batch in memory.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    labels_by_level, fits_in_batch = [], False
    for level in itertools.count():
        priorities = {
            f"lot_{endpoint}": xxhash64(endpoint, lit(level)) for endpoint in "ab"
        }
        edges = edges.select("a", "b")
        partitioned = (
            edges.repartition(1)
            if fits_in_batch
            else edges.repartitionByRange("a", "b")
        )
        prioritized = partitioned.sortWithinPartitions("a").withColumns(priorities)
        roots = materialize_as_parquet(
            prioritized.mapInPandas(
                _find_batch_roots, f"node {node_type}, root {node_type}"
            )
        )
        labels = roots.groupBy("node").agg(F.min("root").alias("component"))
        labels_by_level.append(labels)
        edges = (
            roots.join(labels, "node")
            .where(col("root") != col("component"))
            .select(col("component").alias("a"), col("root").alias("b"))
            .distinct()
        )
        num_edges = edges.count()
        if not num_edges:
            break
        fits_in_batch = num_edges <= _EDGES_PER_BATCH

    components = labels_by_level.pop()
    for labels in reversed(labels_by_level):
        merged = labels.join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = materialize_as_parquet(
            merged.select("node", coalesce("merged", "component").alias("component"))
        )
    return components


@runs_in_tasks
def _find_batch_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to its root: the node with the lowest priority hash in its component within the batch."""
    for edges in batches:
        priority_order = np.argsort(np.concatenate([edges.lot_a, edges.lot_b]))
        nodes = pd.Index(np.concatenate([edges.a, edges.b])[priority_order]).unique()
        edge_index = np.stack([nodes.get_indexer(edges.a), nodes.get_indexer(edges.b)])
        yield pd.DataFrame(
            {"node": nodes, "root": nodes[find_component_roots(len(nodes), edge_index)]}
        )


def find_component_roots(num_nodes: int, edge_index: np.ndarray) -> np.ndarray:
    """Return the lowest 0-based node index in each node's component. Each column of ``edge_index`` is an edge."""
    root = np.arange(num_nodes)
    while (root[edge_index[0]] != root[edge_index[1]]).any():
        np.minimum.at(root, root[edge_index].max(axis=0), root[edge_index].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return root
