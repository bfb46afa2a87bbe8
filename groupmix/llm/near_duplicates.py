"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes independent minhashes for each of its L hash tables. Here each document
gets two collections of about sqrt(L) half keys, and a table's key combines one from each (Andoni
and Indyk, 2006; Christiani, *Fast locality-sensitive hashing frameworks*, 2019). Only half keys
shared with another document are combined.

All-pairs comparison within a bucket is avoided, so the cost of a large duplicate cluster is linear
in its size:

1. Documents with identical shingle sets are deduplicated.
2. Each half key's leader is the most representative document with that key. Each document is
   compared with the one leader it collides with in the most tables. This resolves every bucket
   whose members all link to the same leader.
3. Members of the remaining buckets are paired by prefix filtering: they are joined on their rarest
   shared shingles, as long as the rest of both sets can still reach the threshold (Xiao, Wang, Lin
   and Yu, 2008). This step is exact, so no link found by banding is lost.

Every link is verified against the two full shingle sets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupmix.llm.arrays import hash_ngrams, offsets, mix64, hash_words
from groupmix.llm.corpus import map_slices, deduplicate_by_id, select_texts
from groupmix.operators.graph import connected_components
from groupmix.operators.joins import skew_join, bloom_prefilter
from groupmix.operators.keyed import aggregate
from groupmix.sources.staging import stage

_HASHES_PER_HALF_KEY = 4

# A half key or leader with more documents than this is treated as a hot key.
_HOT_KEY_THRESHOLD = 16


@dataclass(frozen=True)
class Similarity:
    """Similarity settings: documents are linked at a shingle Jaccard similarity >= ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is
    treated as a single shingle. Banding misses a pair at the threshold with probability at most
    ``miss_rate``, and more similar pairs far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def half_keys(self) -> int:
        """Number of half keys per collection. A pair is missed unless it collides in both."""
        mismatch_prob = 1 - (self.percent / 100) ** _HASHES_PER_HALF_KEY
        return (
            math.ceil(math.log(self.miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        hashes, counts = hash_ngrams(*hash_words(texts), self.shingle_words)
        sorted_hashes = map(np.sort, np.split(hashes, offsets(counts)[1:-1]))
        return [
            np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]])
            for row in sorted_hashes
        ]


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` per document.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and only that document
    is marked ``kept``. Texts that are null or have no words are never linked. Rows with a null
    ``doc_id`` are dropped, and duplicate IDs resolve to the greatest text. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = select_texts(deduplicate_by_id(docs))
    signatures = stage(_compute_signatures(texts, similarity))
    non_empty = signatures.filter("n_shingles > 0")
    duplicates = stage(_find_exact_duplicates(non_empty))
    half_keys = stage(
        _find_shared_half_keys(
            non_empty.join(duplicates, "doc_id", "left_anti"), similarity
        )
    )
    candidates = stage(bloom_prefilter(texts, half_keys, ["doc_id"]))

    leader_pairs = stage(
        _compare(_pair_with_leaders(half_keys), candidates, similarity)
    )
    pairs = _generate_candidate_pairs(
        stage(_find_unresolved_members(half_keys, leader_pairs)), candidates, similarity
    )
    edges = leader_pairs.union(_compare(pairs, candidates, similarity)).filter(
        "is_linked"
    )
    components = connected_components(
        stage(edges.selectExpr("doc_id AS src", "other_id AS dst"))
    )

    nodes = signatures.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(first_id, doc_id) AS node"
    )
    return skew_join(nodes, components, ["node"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, node) AS component_id",
        "doc_id = coalesce(component, node) AS kept",
    )


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each document's shingle count, 128-bit set digest and both half-key collections."""
    n_keys = 2 * similarity.half_keys
    seeds = mix64(np.arange(1, n_keys * _HASHES_PER_HALF_KEY + 1, dtype=np.uint64))
    multipliers = seeds.astype(np.uint32) | np.uint32(1)

    def compute_batch_signatures(batch: pa.RecordBatch) -> dict:
        sets = similarity.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        values = np.concatenate(sets).astype(np.uint32)
        starts = offsets(sizes[sizes > 0])[:-1]
        minhashes = np.zeros((len(multipliers), len(sets)), np.uint64)
        minhashes[:, sizes > 0] = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        keys = seeds[:n_keys, None]
        for row in np.split(minhashes, _HASHES_PER_HALF_KEY):
            keys = mix64(keys ^ row)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "half_keys": list(keys.view(np.int64).T.copy()),
        }

    schema = "doc_id bigint, n_shingles bigint, digest binary, half_keys array<bigint>"
    return map_slices(texts, compute_batch_signatures, schema)


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return ``(doc_id, first_id)`` for documents with the same shingle set as an earlier one."""
    first_ids = aggregate(
        signatures, ["digest"], "min(doc_id) AS first_id", "count(*) AS n"
    )
    duplicates = skew_join(
        signatures.select("doc_id", "digest"), first_ids.filter("n > 1"), ["digest"]
    )
    return duplicates.filter("doc_id != first_id").select("doc_id", "first_id")


def _filter_shared_keys(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in multiple documents, adding the document count as ``size``.

    Within a ``group_cols`` group, keys that occur in exactly the same documents are redundant. Only
    one is kept, with ``weight`` set to the number of keys it represents.
    """
    agg_exprs = [
        "count(*) AS size",
        "min(doc_id) AS least",
        "bit_xor(xxhash64(doc_id)) AS holders",
    ]
    shared_keys = aggregate(rows, [*group_cols, "key"], *agg_exprs).filter("size > 1")
    dedup_cols = [*group_cols, "size", "least", "holders"]
    merged = aggregate(shared_keys, dedup_cols, "min(key) AS key", "count(*) AS weight")
    weighted_keys = stage(merged.select("key", "size", "weight"))
    return skew_join(
        bloom_prefilter(rows, weighted_keys, ["key"]), weighted_keys, ["key"]
    )


def _find_shared_half_keys(signatures: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the shared half keys of documents that have at least one in each collection.

    ``standing`` is the sort key for leader selection: the more widely a document's half keys are
    shared, the earlier it sorts.
    """
    half_keys = signatures.selectExpr(
        "doc_id", "posexplode(half_keys) AS (place, key)"
    ).selectExpr("doc_id", "key", f"place < {similarity.half_keys} AS is_left")
    doc_window = "OVER (PARTITION BY doc_id)"
    leader_rank = (
        f"struct(-sum(size * weight) {doc_window} AS rarity, doc_id) AS standing"
    )
    has_both = f"min(is_left) {doc_window} != max(is_left) {doc_window} AS has_both"
    return (
        _filter_shared_keys(half_keys, "is_left")
        .selectExpr("*", leader_rank, has_both)
        .filter("has_both")
    )


def _pair_with_leaders(half_keys: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the leader (``other_id``) it shares the most tables with, if any."""
    leaders = aggregate(half_keys, ["key"], "min(standing).doc_id AS other_id")
    collisions = aggregate(
        skew_join(half_keys, leaders, ["key"])
        .filter("other_id != doc_id")
        .repartition("doc_id"),
        ["doc_id", "other_id"],
        "sum(IF(is_left, weight, 0)) * sum(IF(is_left, 0, weight)) AS n_tables",
    )
    best_leader = "max_by(other_id, struct(n_tables, other_id)) AS other_id"
    return aggregate(collisions.filter("n_tables > 0"), ["doc_id"], best_leader)


def _find_unresolved_members(
    half_keys: DataFrame, leader_pairs: DataFrame
) -> DataFrame:
    """Return ``(doc_id, label)`` for members of buckets that may contain an undetected link.

    Documents with the same label are known to be connected. Buckets formed from two hot half keys
    are numerous and large, so they are assumed unresolved without being materialized.
    """
    labels = leader_pairs.selectExpr(
        "doc_id", "other_id", "IF(is_linked, other_id, doc_id) AS label"
    )
    parent_labels = leader_pairs.filter("is_linked").selectExpr(
        "doc_id AS label", "other_id AS onward"
    )
    keys_by_doc = aggregate(
        half_keys.selectExpr("*", f"size > {_HOT_KEY_THRESHOLD} AS is_crowded"),
        ["doc_id"],
        "collect_list(struct(key, is_crowded)) FILTER (WHERE is_left) AS lefts",
        "collect_list(key) FILTER (WHERE NOT is_left) AS rights",
        "collect_list(key) FILTER (WHERE NOT is_left AND NOT is_crowded) AS quiet_rights",
        "bool_or(is_crowded AND is_left) AND bool_or(is_crowded AND NOT is_left) AS in_crowd",
    ).join(skew_join(labels, parent_labels, ["label"], "left"), "doc_id", "left")
    members = stage(
        keys_by_doc.withColumn("label", F.coalesce("onward", "label", "doc_id"))
    )

    buckets = (
        members.selectExpr("*", "inline(lefts)")
        .selectExpr("*", "explode(IF(is_crowded, quiet_rights, rights)) AS right_key")
        .selectExpr(
            "doc_id", "other_id", "label", "xxhash64(key, right_key) AS table_key"
        )
    )
    is_resolved = """
        min(label) = max(label) OR count(*) = 2 AND arrays_overlap(
            array(min(other_id), max(other_id)), array(min(doc_id), max(doc_id))
        ) AS is_settled"""
    unresolved_buckets = aggregate(buckets, ["table_key"], is_resolved).filter(
        "is_settled IS NOT TRUE"
    )
    unresolved_members = skew_join(buckets, unresolved_buckets, ["table_key"]).select(
        "doc_id", "label"
    )
    return unresolved_members.union(
        members.filter("in_crowd").select("doc_id", "label")
    ).distinct()


def _generate_candidate_pairs(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return all ``(doc_id, other_id)`` pairs with different labels that may meet the threshold."""

    def compute_shingles(batch: pa.RecordBatch) -> dict:
        sets = [
            shingles.view(np.int64)
            for shingles in similarity.shingle_sets(batch["text"])
        ]
        return {"doc_id": batch["doc_id"], "keys": pa.array(sets, pa.list_(pa.int64()))}

    member_texts = bloom_prefilter(texts, members, ["doc_id"]).join(
        members, "doc_id", "left_semi"
    )
    sets = stage(
        map_slices(member_texts, compute_shingles, "doc_id bigint, keys array<bigint>")
    )
    shared = _filter_shared_keys(
        sets.selectExpr("doc_id", "bigint(size(keys)) AS n", "explode(keys) AS key")
    )

    # The overlap of two sets is at most the smaller `reach` of their rarest common shingle.
    overlap_bound = (
        "sum(weight) OVER (PARTITION BY doc_id ORDER BY size DESC, key) AS reach"
    )
    prefixes = shared.selectExpr("*", overlap_bound).filter(
        f"100 * reach >= {similarity.percent} * n"
    )
    hot_label = (
        f"struct(IF(count(*) > {_HOT_KEY_THRESHOLD}, label, NULL) AS label) AS crowd"
    )
    tagged_members = skew_join(
        members, aggregate(members, ["label"], hot_label), ["label"]
    )
    prefixes = stage(prefixes.join(tagged_members, "doc_id"))
    overlap_condition = (
        f"{100 + similarity.percent} * least(reach, other_reach)"
        f" >= {similarity.percent} * (n + other_n)"
    )

    # Join to each key's (set size, hot label) groups first, then expand only the qualifying groups
    # to documents. A hot label is never self-joined, and documents without one probe the hot labels.
    build_side = prefixes.selectExpr(
        "key",
        "doc_id AS other_id",
        *(f"{name} AS other_{name}" for name in ("n", "crowd", "reach", "label")),
    )
    group_cols = ["key", "other_n", "other_crowd"]
    groups = aggregate(build_side, group_cols, "max(other_reach) AS other_reach")
    probe_side = skew_join(prefixes, groups, ["key"]).filter(
        f"(crowd.label IS NULL OR other_crowd.label < crowd.label) AND {overlap_condition}"
    )
    return (
        skew_join(probe_side.drop("other_reach"), build_side, group_cols)
        .filter(
            f"(other_crowd.label IS NOT NULL OR other_label < label) AND {overlap_condition}"
        )
        .selectExpr(
            "greatest(doc_id, other_id) AS doc_id",
            "least(doc_id, other_id) AS other_id",
        )
        .distinct()
    )


def _compare(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Add ``is_linked``: whether a pair's exact Jaccard similarity meets the threshold."""

    def compare_batch(batch: pa.RecordBatch) -> dict:
        encoded_texts = pa.concat_arrays(
            [batch["text"], batch["other_text"]]
        ).dictionary_encode()
        sets = similarity.shingle_sets(encoded_texts.dictionary)
        is_linked = []
        for left, right in encoded_texts.indices.to_numpy().reshape(2, -1).T:
            intersection = len(
                np.intersect1d(sets[left], sets[right], assume_unique=True)
            )
            union = len(sets[left]) + len(sets[right]) - intersection
            is_linked.append(100 * intersection >= similarity.percent * union)
        return {
            "doc_id": batch["doc_id"],
            "other_id": batch["other_id"],
            "is_linked": is_linked,
        }

    with_texts = skew_join(pairs, texts, ["doc_id"])
    with_texts = skew_join(
        with_texts, texts.toDF("other_id", "other_text"), ["other_id"]
    )
    return map_slices(
        with_texts, compare_batch, "doc_id bigint, other_id bigint, is_linked boolean"
    )
