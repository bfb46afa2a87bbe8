"""Connected components and shortest path lengths over a table of ``(src, dst)`` edges.

In both algorithms each task does as much as it can on its local edges before the next shuffle, so
a long path does not cost one Spark job per edge. Every iteration is staged to shared storage, which
truncates the lineage and lets the job survive executor loss.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate, first_per_key
from groupmix.sources.staging import stage

# Maximum number of edges that a task holds in memory at once.
BLOCK_EDGES = 1 << 19


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return ``(node, component)`` for every node on an edge; the component ID is its minimum node.

    Each iteration contracts every block of edges to one root per local component, then continues
    with the edges between roots that share a node. Roots are chosen by a reseeded hash each time,
    which shrinks any graph by a constant factor per iteration in expectation
    (Bögeholz, Brand and Todor, *In-database connected component analysis*, 2020).
    """
    node_type = edges.schema["src"].dataType.simpleString()
    parent_maps: list[DataFrame] = []
    while not parent_maps or not edges.isEmpty():
        seed = len(parent_maps)
        symmetric_edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        # Rebalancing co-locates a node's edges but splits those of a high-degree node. Sorting makes
        # a retried task produce the same blocks, which output already consumed from it relies on.
        sorted_edges = symmetric_edges.hint("rebalance", "src").sortWithinPartitions(
            "src", "dst"
        )
        ranked_edges = sorted_edges.selectExpr(
            "*",
            f"xxhash64({seed}, src) AS src_rank",
            f"xxhash64({seed}, dst) AS dst_rank",
        )
        roots = ranked_edges.mapInArrow(
            lambda batches: map(_find_local_roots, _rebatch(batches, block_edges)),
            f"node {node_type}, root {node_type}",
        )
        # A node has at most one row per block.
        with_parent = stage(
            roots.selectExpr("*", "min(root) OVER (PARTITION BY node) AS parent")
        )
        parent_maps.append(
            with_parent.filter("root = parent").select("node", "parent").distinct()
        )
        edges = (
            with_parent.filter("root != parent")
            .selectExpr("root AS src", "parent AS dst")
            .distinct()
        )

    labels = parent_maps.pop()
    for parents in reversed(parent_maps):
        ancestors = labels.selectExpr("node AS parent", "parent AS ancestor")
        resolved = skew_join(parents, ancestors, ["parent"], "left")
        labels = stage(
            resolved.selectExpr("node", "coalesce(ancestor, parent) AS parent")
        )
    component_ids = aggregate(labels, ["parent"], "min(node) AS component")
    return skew_join(labels, component_ids, ["parent"]).drop("parent")


def shortest_path_lengths(
    edges: DataFrame, start_nodes: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return ``(node, depth)``: the minimum directed hop count from any ``node`` in ``start_nodes``.

    There is no depth limit. Edges are range-partitioned into blocks by source, so that nodes with
    similar names, such as the pages of one site, are co-located. Each iteration searches only the
    blocks containing a node whose depth another block has improved.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    sorted_edges = edges.repartitionByRange("src", "dst").sortWithinPartitions(
        "src", "dst"
    )
    block_id_sql = f"monotonically_increasing_id() DIV {block_edges} AS block"
    blocks = stage(sorted_edges.selectExpr("*", block_id_sql))
    node_blocks = blocks.selectExpr("src AS node", "block AS home").distinct()

    depths = start_nodes.distinct().selectExpr("node", "0 AS depth")
    seeds = node_blocks.join(depths, "node")
    while True:
        active_blocks = blocks.join(
            seeds.selectExpr("home AS block").distinct(), "block", "left_semi"
        )
        local_depths = (
            active_blocks.groupBy("block")
            .cogroup(seeds.groupBy("home"))
            .applyInArrow(
                _compute_local_depths, f"node {node_type}, depth int, found_in bigint"
            )
        )
        # On a tie the existing depth is kept, because its null found_in sorts first.
        combined = depths.select("node", "depth").unionByName(
            local_depths, allowMissingColumns=True
        )
        depths = stage(first_per_key(combined, ["node"], ["depth", "found_in"]))
        seeds = node_blocks.join(depths, "node").filter("home != found_in")
        if seeds.isEmpty():
            return depths.drop("found_in")


def _rebatch(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)


def _find_local_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node of a block to the lowest-ranked node it is connected to within the block."""
    endpoints = pa.concat_arrays([edges["src"], edges["dst"]]).dictionary_encode()
    node_ids = endpoints.indices.to_numpy()
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[node_ids] = np.concatenate([edges["src_rank"], edges["dst_rank"]])
    rank_order = np.argsort(rank)
    src, dst = np.split(np.argsort(rank_order)[node_ids], 2)

    root = np.arange(len(rank))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})


def _compute_local_depths(edges: pa.Table, seeds: pa.Table) -> pa.Table:
    """Compute the minimum depth of each node reachable from ``seeds`` within one block."""
    successors = defaultdict(list)
    for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
        successors[src].append(dst)
    depths = dict(zip(seeds["node"].to_pylist(), seeds["depth"].to_pylist()))
    queue = sorted((depth, node) for node, depth in depths.items())
    while queue:
        depth, node = heapq.heappop(queue)
        for successor in successors.pop(node, ()):
            if successor not in depths or depth + 1 < depths[successor]:
                depths[successor] = depth + 1
                heapq.heappush(queue, (depth + 1, successor))
    return pa.table(
        {
            "node": pa.array(depths.keys(), seeds["node"].type),
            "depth": pa.array(depths.values(), pa.int32()),
            "found_in": pa.repeat(edges["block"][0], len(depths)),
        }
    )
