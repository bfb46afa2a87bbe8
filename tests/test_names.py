"""Tests for spelling variants and fuzzy name matching against brute-force references."""

import random
import unicodedata
from collections import defaultdict
from functools import cache

from groupmix.operators.fuzzy import MAX_DIRECT_COMPARISONS, find_similar_names
from groupmix.plans.quality.records import match_uncoded_records, supplier_name_variants
from tests.support.tables import assert_same_rows, to_tuples


@cache
def edit_distance(a: str, b: str, most: int = 2) -> int:
    """Return the Levenshtein distance, or ``most + 1`` if it exceeds ``most``."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or not most:
        return min(len(a) + len(b), most + 1)
    suffix_pairs = ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    return 1 + min(edit_distance(*pair, most - 1) for pair in suffix_pairs)


def test_signature_join_finds_all_matches_in_large_block(spark):
    # The names and their typos are synthetic.
    rng = random.Random(1)

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            replacement = rng.choice(["", "a", "é", "\U0001f3e5"])
            name = name[:pos] + replacement + name[pos + rng.randrange(2) :]
        return name

    lengths = [*range(20), 40, 300] * 15
    reference_names = {
        "".join(rng.choices("abcé\U0001f3e5", k=length)) for length in lengths
    }
    query_names = {
        add_typos(name) for name in sorted(reference_names) for _ in range(3)
    }
    assert len(reference_names) > MAX_DIRECT_COMPARISONS

    dfs = [
        spark.createDataFrame([("big", name) for name in names], ["block", "name"])
        for names in (query_names, reference_names)
    ]
    pairs = [
        ("big", a, b, edit_distance(a, b)) for a in query_names for b in reference_names
    ]
    assert_same_rows(
        find_similar_names(*dfs), [pair for pair in pairs if pair[-1] <= 2]
    )


def test_uncoded_records_match_closest_practice_name(spark, tables):
    practices_by_pcn = defaultdict(set)
    for row in tables.rows("memberships"):
        if None not in (row["pcn_code"], row["practice_code"], row["practice_name"]):
            name = row["practice_name"].strip(" ").lower()
            practices_by_pcn[row["pcn_code"]].add((name, row["practice_code"]))

    expected = []
    query = "SELECT DISTINCT src_order, pcn_code, practice_name FROM supplier_records"
    for src_order, pcn_code, name in to_tuples(
        tables.sql(f"{query} WHERE practice_code IS NULL")
    ):
        candidates = [] if name is None else practices_by_pcn[pcn_code]
        scored = [
            (edit_distance(name.strip(" ").lower(), other), code)
            for other, code in candidates
        ]
        matches = [(distance, code) for distance, code in scored if distance <= 2]
        distance, best_code = min(matches, default=(None, None))
        expected.append(
            (src_order, best_code, distance, len({code for _, code in matches}))
        )
    assert_same_rows(match_uncoded_records(spark, tables.dir), expected)


def test_variants_map_to_most_frequent_spelling(spark, tables):
    def normalize(name):
        decomposed = unicodedata.normalize("NFKD", name).lower()
        return "".join(
            c for c in decomposed if unicodedata.category(c).startswith(("L", "Nd"))
        )

    query = """SELECT supplier_name, count(DISTINCT src_order) AS n, count(DISTINCT practice_code)
        FROM supplier_records WHERE supplier_name IS NOT NULL GROUP BY ALL ORDER BY n, 1 DESC"""
    name_counts = to_tuples(tables.sql(query))
    canonical_names = {normalize(name): name for name, *_ in name_counts}
    expected = [
        (*row, normalize(row[0]), canonical_names[normalize(row[0])])
        for row in name_counts
    ]
    assert_same_rows(supplier_name_variants(spark, tables.dir), expected)
