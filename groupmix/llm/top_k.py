"""Exact top-k inner product search, using cover trees over both the queries and the data.

Both trees share a top level, held in Spark: vectors are assigned to their nearest pivot and split
into blocks of bounded size, each of which becomes a subtree. A query block first searches a data
block in its own cell, which gives every query a lower bound (floor) on its kth score. It is then
paired only with data blocks whose covering radius allows a score that reaches its lowest floor, and
the same pruning test is applied within the remaining pairs. Subtrees are stored as files in the
shared folder, so pairing blocks does not shuffle their vectors.

Pruning is effective on clustered data and weak on data spread uniformly over many dimensions. The
result is exact in either case.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from groupmix.functions.sql import pushdown_barrier
from groupmix.llm.arrays import run_indices, concat_ranges
from groupmix.llm.corpus import deduplicate_by_id
from groupmix.llm.cover_tree import (
    BOUND_TOLERANCE,
    MAX_SAFE_INTEGER,
    SCORE_SENTINELS,
    CoverTree,
    DualTreeSearch,
    build_tree,
    farthest_first_traversal,
)
from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.operators.partitions import get_shuffle_partitions
from groupmix.sources.files import resolve_executor_filesystem, whole_file
from groupmix.sources.folders import make_folder, create_scratch_folder
from groupmix.sources.staging import stage, stage_all

# Approximate maximum number of vector components per block (4 MB).
BLOCK_VALUES = 1 << 19

# Maximum number of components in the pivot sample. Pivots affect performance, never the result.
_SAMPLE_VALUES = 1 << 21
_SAMPLE_PER_PIVOT = 16
_MAX_PIVOTS = 512


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_self: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` largest inner products per query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller
    ``vec_id``, and ``skip_self`` excludes a query's own id. Scores are doubles, or exact integers
    if both inputs hold integers of up to 53 bits; integer scores are guarded against overflow.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    keep the lexicographically greatest vector. Short or empty vectors are zero-padded. If either
    input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, data)
    )
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, data = _filter_valid_vectors(queries), _filter_valid_vectors(data)
    n_vectors, n_dims = data.selectExpr(
        "count(*)", "greatest(max(size(embedding)), 1)"
    ).first()
    block_rows = max(block_values // n_dims, 1)
    pivots = _select_pivots(data, n_dims, min(-(-n_vectors // block_rows), _MAX_PIVOTS))
    folder = make_folder(data.sparkSession, create_scratch_folder(data.sparkSession))
    query_rows = max(min(block_rows // 4, block_values // k), 1)
    query_blocks, data_blocks = stage_all(
        _write_block_trees(queries, pivots, query_rows, folder, "query"),
        _write_block_trees(data, pivots, block_rows, folder, "data"),
    )

    def search(pairs: DataFrame) -> DataFrame:
        return _search_block_pairs(pairs, folder, k, skip_self, score_type)

    initial_blocks = aggregate(data_blocks, ["cell"], "min(data_block) AS home")
    query_roots = skew_join(query_blocks, initial_blocks, ["cell"], "left").drop("cell")
    null_floors = f"CAST(NULL AS array<{score_type}>) AS floors"
    first_pass = stage(
        search(query_roots.selectExpr("query_block", "home AS data_block", null_floors))
    )

    floors = first_pass.select("query_block", "floors")
    min_floors = floors.selectExpr("query_block", "array_min(floors) AS worst")
    pairs = _find_candidate_block_pairs(
        query_roots.join(min_floors, "query_block", "left"), data_blocks, len(pivots)
    )
    second_pass = search(skew_join(pairs, floors, ["query_block"], "left"))

    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    candidates = first_pass.union(second_pass).selectExpr("inline(found)")
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = pushdown_barrier(F.col("embedding").cast("array<double>")).alias(
        "embedding"
    )
    typed = vectors.select(F.col("vec_id").cast("bigint"), vector)
    # ``array_contains`` returns null rather than false for a missing value if the array holds a
    # null, so these checks also drop vectors with null components.
    finite_checks = (
        f"NOT array_contains(embedding, double('{x}'))" for x in ("nan", "inf", "-inf")
    )
    finite = typed.filter(" AND ".join(finite_checks))
    return deduplicate_by_id(stage(finite), "vec_id", "embedding")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each row to ``n_dims`` values.

    Truncation is safe because extra query components would only multiply the data's zero padding.
    """
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), max(n_dims, sizes.max(initial=0))))
    matrix[run_indices(sizes), concat_ranges(0, sizes)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :n_dims]


def _select_pivots(data: DataFrame, n_dims: int, n_pivots: int) -> np.ndarray:
    n_rows = min(_SAMPLE_PER_PIVOT * n_pivots, _SAMPLE_VALUES // n_dims)
    if not n_rows:
        return np.zeros((1, n_dims))
    sample_ids = data.select("vec_id").orderBy(F.xxhash64("vec_id")).limit(n_rows)
    rows = data.join(F.broadcast(sample_ids), "vec_id").toArrow().sort_by("vec_id")
    sample = _to_matrix(rows["embedding"], n_dims)
    return sample[farthest_first_traversal(sample, 0, 0, n_pivots)[0]]


def _write_block_trees(
    vectors: DataFrame, pivots: np.ndarray, block_rows: int, folder: str, side: str
) -> DataFrame:
    """Write a cover tree per block; return its pivot ``cell``, ``<side>_block`` id and root node."""
    n_dims = pivots.shape[1]
    half_squared_norms = (pivots**2).sum(axis=1) / 2

    def find_nearest_pivot(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            (_to_matrix(embeddings, n_dims) @ pivots.T - half_squared_norms).argmax(
                axis=1
            )
        )

    def write_tree(block: pa.Table) -> pa.Table:
        tree = build_tree(
            block["vec_id"].to_numpy(), _to_matrix(block["embedding"], n_dims)
        )
        with whole_file(
            *resolve_executor_filesystem(folder), f"{side}-{block['block'][0]}"
        ) as file:
            file.write(tree.to_bytes())
        root = {"centre": [tree.centres[0]], "norm": [np.linalg.norm(tree.centres[0])]}
        block_keys = {name: block[name][:1] for name in ("cell", "block")}
        return pa.table(block_keys | root | {"radius": tree.radii[:1]})

    assigned = stage(
        vectors.withColumn(
            "cell", F.arrow_udf(find_nearest_pivot, "bigint")("embedding")
        )
    )
    # One row per pivot, so it is small enough to broadcast.
    block_counts = aggregate(
        assigned, ["cell"], f"ceil(count(*) / {block_rows}) AS n_blocks"
    )
    block_id = F.expr(f"pmod(xxhash64(vec_id), n_blocks) * {len(pivots)} + cell")
    blocks = (
        assigned.join(F.broadcast(block_counts), "cell")
        .withColumn("block", block_id)
        .groupBy("block")
    )
    root_schema = "centre array<double>, norm double, radius double"
    trees = blocks.applyInArrow(write_tree, f"cell bigint, block bigint, {root_schema}")
    return trees.toDF("cell", *(f"{side}_{name}" for name in trees.columns[1:]))


def _find_candidate_block_pairs(
    query_roots: DataFrame, data_blocks: DataFrame, n_cells: int
) -> DataFrame:
    """Return unsearched block pairs whose score upper bound reaches the lowest floor (``worst``)."""
    upper_bound = f"""
        aggregate(zip_with(query_centre, data_centre, (a, b) -> a * b), 0D, (a, b) -> a + b)
        - query_norm * data_norm
        + (query_norm + query_radius) * (data_norm + data_radius) * (1 + {BOUND_TOLERANCE})"""
    exploded = query_roots.withColumn(
        "cell", F.expr(f"explode(sequence(0L, {n_cells - 1}))")
    )
    pairs = skew_join(exploded, data_blocks, ["cell"])
    pairs = pairs.filter("NOT data_block <=> home")
    is_candidate = (
        f"worst IS NULL OR greatest({upper_bound}, {-MAX_SAFE_INTEGER}D) >= worst"
    )
    return pairs.filter(is_candidate).select("query_block", "data_block")


def _search_block_pairs(
    pairs: DataFrame, folder: str, k: int, skip_self: bool, score_type: str
) -> DataFrame:
    """Search each tree pair; return the updated ``floors`` and matches ``found`` at or above them."""

    def load_tree(name: str) -> CoverTree:
        file_system, root = resolve_executor_filesystem(folder)
        with file_system.open_input_file(f"{root}/{name}") as file:
            return CoverTree.from_bytes(file.read())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_cached = lru_cache(maxsize=4)(load_tree)
        for pair in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            query_tree = load_cached(f"query-{pair['query_block'][0]}")
            data_tree = load_cached(f"data-{pair['data_block'][0]}")
            prior_floors = pair["floors"].flatten().to_numpy()
            floors = (
                prior_floors
                if len(prior_floors)
                else np.full(len(query_tree.ids), SCORE_SENTINELS[score_type])
            )
            result = DualTreeSearch(query_tree, data_tree, k, floors, skip_self).run()
            match_idx = np.nonzero(result.scores > result.no_score)
            columns = [
                query_tree.ids[match_idx[0]],
                result.ids[match_idx],
                result.scores[match_idx],
            ]
            matches = pa.StructArray.from_arrays(
                columns, ["query_id", "vec_id", "score"]
            )
            match_list = pa.ListArray.from_arrays([0, len(matches)], matches)
            yield pa.record_batch(
                {
                    "query_block": pair["query_block"],
                    "floors": [result.floors],
                    "found": match_list,
                }
            )

    # Pair rows are small but expensive to process, so set the partition count explicitly rather
    # than letting Spark coalesce by size.
    partitioned = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "data_block"
    )
    return partitioned.sortWithinPartitions("data_block").mapInArrow(
        search_partition,
        f"query_block bigint, floors array<{score_type}>, "
        f"found array<struct<query_id: bigint, vec_id: bigint, score: {score_type}>>",
    )
