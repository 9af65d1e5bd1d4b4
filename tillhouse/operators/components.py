"""Connected components, in a number of passes logarithmic in the component size.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The small-star step
is extended to a whole partition, so most components converge in the first pass.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import scratch
from tillhouse.operators.joins import join_dimension


def connected_components(edges: DataFrame, *, held_links: int = 1 << 21) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` is a two-column undirected edge list. Roots have no row of their own in the result.
    Each task buffers about `held_links` edges in memory.
    """
    links = edges.toDF("node", "root")
    contract = partial(_link_to_smallest, limit=held_links)
    while True:
        # Contract before the shuffle, so even a high-degree node has only one edge per task.
        shuffled = links.mapInArrow(contract, links.schema).repartition("node")
        shuffled = shuffled.sortWithinPartitions("node", "root")
        links = scratch.stage(shuffled.mapInArrow(contract, links.schema))
        if _is_star_forest(links):
            return links
        links = _large_star(links)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root points to another node."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return node_stats.filter("has_root = 1 AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its smaller endpoint to that endpoint's minimum neighbor."""
    min_neighbors = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smaller")
    )
    joined = join_dimension(edges, min_neighbors, ["root"], "left")
    return joined.select("node", F.coalesce("smaller", "root").alias("root"))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components joined by the (`left`, `right`) edges and return the updated roots.

    `roots` maps each index to the smallest index in its component.
    """
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _link_to_smallest(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Contract chunks of about `limit` edges, linking each node to its smallest reachable node.

    The edge of a chunk's largest node carries over to the next chunk. With input sorted by node,
    a node whose edges span a chunk boundary therefore still ends up with a single root.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, buffer)) >= limit:
            contracted = _contract_edges(buffer)
            yield contracted[:-1]
            buffer = [contracted[-1:]]
        buffer.append(batch)
    if buffer:
        yield _contract_edges(buffer)


def _contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes = (
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks).unique().sort()
    )
    left, right = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
    )
    roots = merge_roots(np.arange(len(nodes)), left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(non_roots), nodes.take(roots[non_roots])], names=["node", "root"]
    )
