"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

A graph is an edge list of (node, root) long ids, with node > root.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from rampline.operators.skew import lookup
from rampline.scratch import materialize_to_table

EDGE_SCHEMA = "node long, root long"


def contract_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract each connected component of the edges into a star rooted at its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while not np.array_equal(*(roots := parent[endpoints])):
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parent[is_child]]})


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield contract_edges(batch["node"].to_numpy(), batch["root"].to_numpy())


def _deduplicate_and_contract(edges: DataFrame) -> DataFrame:
    return materialize_to_table(
        edges.distinct().mapInArrow(_contract_batches, EDGE_SCHEMA)
    )


def _get_min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(key_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup(
        edges, _get_min_neighbours(edges, "root"), ["root"], spread_by="node"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup(
        edges, _get_min_neighbours(edges, "node"), ["node"], spread_by="root"
    )
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined_df.select(child.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.unpivot([], ["node", "root"], "side", "end")
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("degree"), bool_or(col("side") == "node").alias("hangs")
    )
    return degrees_df.where(col("hangs") & (col("degree") > 1)).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node."""
    edges = _deduplicate_and_contract(edges)
    step, next_step = _large_star, _small_star
    while not _is_star_forest(edges):
        edges = _deduplicate_and_contract(step(edges))
        step, next_step = next_step, step
    return edges
