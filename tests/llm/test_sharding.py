"""Tests for rendezvous sharding: balance, stability and contiguous slot numbers."""

import re
import zlib
from collections import Counter

import pytest

from groupmix.llm.queries import document_shards
from groupmix.llm.sharding import assign_shards, rendezvous_shard
from tests.llm.support import frame, edge_case_rows, get_sample_dir, read_sample_rows
from tests.support.plans import get_final_plan, settings
from tests.support.tables import assert_same_rows, to_tuples


def assert_contiguous_positions(positions: list[tuple[int, int]]) -> None:
    shard_sizes = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, n) for shard in sorted(shard_sizes) for n in range(shard_sizes[shard])
    ]


def test_shards_match_weights_and_resharding_moves_minimal_keys(spark):
    weight_configs = [[1, 2, 5], [1, 2, 5, 2], [1, 0, 5]]
    rows = to_tuples(
        spark.range(40_000).select(*(rendezvous_shard("id", w) for w in weight_configs))
    )
    for weights, shards in zip(weight_configs, zip(*rows)):
        fractions = [shards.count(shard) / len(rows) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    assert all(
        after_add in (shard, 3) and shard in (after_remove, 1)
        for shard, after_add, after_remove in rows
    )
    for weights in ([], [0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError):
            rendezvous_shard("id", weights)


def test_assigns_slot_to_every_row_under_key_skew(spark):
    docs_df = frame(
        spark, [(n if n % 3 else 5, "text") for n in range(3000)] + edge_case_rows()
    )
    sharded_df = assign_shards(docs_df, "doc_id", [1, 1, 2], slice_rows=100)
    assert sharded_df.columns == docs_df.columns
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))
    assert_contiguous_positions(to_tuples(sharded_df.select("shard", "slot")))


def test_sample_corpus_sharding_is_deterministic_and_avoids_python_udfs(spark):
    sharded_df = document_shards(spark, get_sample_dir())
    assert not re.search("Python|Pandas|Arrow", get_final_plan(sharded_df))
    rows = to_tuples(sharded_df)
    texts = read_sample_rows("documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_contiguous_positions([row[4:6] for row in rows])
    assert {row[4] for row in rows} == set(range(16))
    assert all(after_add in (shard, 16) for *_, shard, _, after_add in rows)
    with settings(spark, {"shuffle.partitions": 37}):
        assert_same_rows(document_shards(spark, get_sample_dir()), rows)
