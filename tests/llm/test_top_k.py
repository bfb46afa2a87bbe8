"""Tests for top-k search, checked against brute-force scoring of every query-vector pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from groupmix.llm.cover_tree import MAX_SAFE_INTEGER, DualTreeSearch, build_tree
from groupmix.llm.queries import nearest_embeddings
from groupmix.llm.top_k import top_k
from tests.llm.support import get_sample_dir, read_sample_rows
from tests.support.tables import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = matrix @ vectors[query_id]
        top_indices = [
            idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id
        ][:k]
        rows += [
            (query_id, rank, int(ids[idx]), scores[idx].item())
            for rank, idx in enumerate(top_indices, 1)
        ]
    return rows


def make_clustered_vectors(n: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.integers(-60, 60, (12, 4))
    return (centres[rng.integers(0, 12, n)] + rng.integers(-2, 3, (n, 4))).astype(float)


@pytest.mark.parametrize("n, k", [(1500, 7), (4, 20)])
def test_search_is_exact_across_blocks_with_ties_and_malformed_rows(spark, n, k):
    points = make_clustered_vectors(n, 10)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf"), 1.0]]
    rows = [
        *vectors.items(),
        (None, [9.0] * 4),
        *enumerate(invalid_vectors, 5000),
        (0, vectors[0]),
    ]
    rows += [(-10, []), (-20, [3.0, -1.0]), (-20, [2.0, 50.0])]
    vectors |= {-10: [0.0] * 4, -20: [3.0, -1.0, 0.0, 0.0]}

    conflicting_columns = dict.fromkeys(
        ["score", "rank", "query_id", "cell"], F.lit("extra")
    )
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, block_values=1000
    )
    assert_same_rows(
        result_df, brute_force_top_k(vectors, [v for v in vectors if v % 10 == 0], k)
    )


def test_tree_nodes_cover_their_points_and_search_prunes_clustered_data():
    points = make_clustered_vectors(20_000, 11)
    data_tree = build_tree(np.arange(len(points)), points)
    for centre, radius, start, count in zip(*data_tree[2:6]):
        assert (
            np.linalg.norm(
                data_tree.points[start : start + count] - centre, axis=1
            ).max()
            <= radius
        )

    query_tree = build_tree(np.arange(1000), points[:1000])
    search = DualTreeSearch(
        query_tree, data_tree, 5, np.full(1000, -np.inf), skip_self=False
    ).run()
    assert (search.scores == -np.sort(-query_tree.points @ points.T)[:, :5]).all()
    assert search.n_scored < 0.25 * 1000 * len(points)


def test_sample_embeddings_match_brute_force(spark):
    rows = read_sample_rows("embeddings", "vec_id", "embedding")
    vectors = {
        vec_id: np.floor(64 * np.array(values)).astype(int) for vec_id, values in rows
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert_same_rows(nearest_embeddings(spark, get_sample_dir()), expected)


def test_quantization_does_not_mask_non_finite_values(spark, tmp_path):
    rows = [
        (0, [1.0]),
        (1, [float("nan")]),
        (2, [float("inf")]),
        (3, [None]),
        (4, [-0.001]),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_same_rows(nearest_embeddings(spark, str(tmp_path)), [(0, 1, 4, -64)])


def test_integer_scores_are_exact_beyond_double_precision(spark, tmp_path):
    rows = [(0, [2.0**23, 1 / 64]), (1, [2.0**23, 1 / 64]), (2, [2.0**23, 2 / 64])]
    rows += [(3, [-1e30, 0.0])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = [
        (0, 1, 2, 2**58 + 2),
        (0, 2, 1, 2**58 + 1),
        (0, 3, 3, -MAX_SAFE_INTEGER),
    ]
    assert_same_rows(nearest_embeddings(spark, str(tmp_path)), expected)
