"""Tests for near-duplicate grouping, checked against brute-force pairwise Jaccard similarity."""

import re
from itertools import combinations

import pytest

from groupmix.llm import near_duplicates as module
from groupmix.llm.near_duplicates import Similarity, find_near_duplicates
from groupmix.llm.queries import duplicate_groups
from tests.llm.support import (
    TextGenerator,
    deduplicate_documents,
    frame,
    edge_case_rows,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.tables import assert_same_rows


def brute_force_near_duplicates(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in deduplicate_documents(rows).items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        min_size, max_size = sorted([len(shingles_a), len(shingles_b)])
        if min_size and 100 * min_size >= threshold_pct * max_size:
            n_shared = len(shingles_a & shingles_b)
            if 100 * n_shared >= threshold_pct * (min_size + max_size - n_shared):
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
    return [
        (d, len(shingles[d]), min(components[d]), d == min(components[d]))
        for d in shingles
    ]


def test_groups_match_brute_force_near_threshold(spark):
    generator, texts = TextGenerator(1), []
    for n_words in (4, 20, 60, 150):
        base, vocabulary = generator.words(n_words), generator.words(3)
        texts += [
            generator.edited(base, generator.randrange(7), vocabulary)
            for _ in range(60)
        ]
    # Each sliding window is similar only to its neighbours, so the group is connected transitively.
    source_words = generator.words(260)
    texts += [source_words[start : start + 100] for start in range(0, 160, 7)]
    generator.shuffle(texts)
    rows = [*enumerate(map(" ".join, texts)), (800, "Two WORDS"), (801, "two\n words")]
    rows += [(802, "two"), (803, "ÉCOLE"), (804, "école"), *edge_case_rows()]
    actual = find_near_duplicates(frame(spark, rows), Similarity(3, 85))
    assert_same_rows(actual, brute_force_near_duplicates(rows, 3, 85))


def test_similarity_threshold_is_inclusive(spark):
    words = TextGenerator(2).words(14)
    rows = [(n, " ".join(words[:n])) for n in (14, 12, 10)]
    expected = [(14, 10, 12, False), (12, 8, 12, True), (10, 6, 10, True)]
    assert_same_rows(find_near_duplicates(frame(spark, rows)), expected)


def test_large_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    original_compare = module._compare
    pair_counts = []

    def spy_compare(pairs, *args):
        pair_counts.append(pairs.count())
        return original_compare(pairs, *args)

    monkeypatch.setattr(module, "_compare", spy_compare)
    generator = TextGenerator(3)
    base = generator.words(200)
    shared_prefix = generator.words(80)
    texts = [
        generator.edited(base, generator.randrange(9), generator.words(9))
        for _ in range(500)
    ]
    texts += [generator.edited(base[:120], 1, generator.words(9)) for _ in range(200)]
    texts += [shared_prefix + generator.words(30) for _ in range(500)]
    rows = list(enumerate(map(" ".join, texts)))
    assert_same_rows(
        find_near_duplicates(frame(spark, rows)),
        brute_force_near_duplicates(rows, 5, 80),
    )
    assert sum(pair_counts) < 3 * len(rows)


def test_sample_corpus_groups_match_brute_force(spark):
    expected = brute_force_near_duplicates(
        read_sample_rows("documents", "doc_id", "text"), 3, 85
    )
    assert_same_rows(duplicate_groups(spark, get_sample_dir()), expected)


def test_minhash_count_scales_with_square_root_of_lsh_table_count():
    half_keys = Similarity(3, 85).half_keys
    assert 1 - (1 - (1 - 0.85**4) ** half_keys) ** 2 <= 1e-5
    assert (half_keys**2, 2 * 4 * half_keys) == (289, 136)
    with pytest.raises(ValueError):
        Similarity(percent=0)
