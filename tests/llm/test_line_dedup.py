"""Tests for line deduplication, checked against brute-force pairwise edit distances."""

import numpy as np
import pyarrow as pa
import pytest
from duckdb import connect
from hypothesis import given, settings
from hypothesis import strategies as st

from groupmix.llm import long_lines
from groupmix.llm.line_dedup import banded_distance, dedup_lines, find_similar_lines
from groupmix.llm.long_lines import Texts, bit_parallel_edit_distances, edit_distances
from groupmix.llm.segment_index import EditBudget
from tests.llm.support import (
    TextGenerator,
    deduplicate_documents,
    edit_distance,
    frame,
    edge_case_rows,
)
from tests.support.plans import count_shuffled_rows, get_shuffle_file_sizes, work_done
from tests.support.plans import settings as sql_settings
from tests.support.tables import to_tuples


def brute_force_line_dedup(
    rows: list[tuple], budget: EditBudget
) -> dict[int, tuple[str, list[tuple]]]:
    first_seen = {}
    for doc_id, text in deduplicate_documents(rows).items():
        for line_no, line in enumerate(text.split("\n")):
            first_seen.setdefault(line, (doc_id, line_no))
    # DuckDB computes edit distance over bytes, so map each character to a distinct single byte.
    char_map = {char: chr(n + 1) for n, char in enumerate({*"".join(first_seen)})}
    encoded_lines = ["".join(map(char_map.get, line)) for line in first_seen]
    max_edits = budget.max_edits or max(map(len, encoded_lines))
    pairs = connect().execute(
        f"""WITH lines AS (SELECT unnest($1) AS line, unnest(range(len($1))) AS n)
        SELECT a.n, b.n, levenshtein(a.line, b.line) AS edits FROM lines a, lines b
        WHERE b.n < a.n AND edits <= least(
            {max_edits}, least(len(a.line), len(b.line)) // {budget.chars_per_edit})""",
        [encoded_lines],
    )
    positions, links = list(first_seen.values()), {}
    for later, earlier, edits in pairs.fetchall():
        links.setdefault(positions[later], []).append((*positions[earlier], edits))

    result = {}
    for doc_id, text in deduplicate_documents(rows).items():
        kept, removed = [], []
        for line_no, line in enumerate(text.split("\n")):
            if line.strip() and first_seen[line] != (doc_id, line_no):
                removed.append((line_no, *first_seen[line], 0, 0))
            elif line_links := links.get((doc_id, line_no)):
                removed.append((line_no, *min(line_links), len(line_links)))
            else:
                kept.append(line)
        result[doc_id] = "\n".join(kept), removed
    return result


@settings(max_examples=1500, deadline=None)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14), st.integers(0, 6))
def test_banded_distance_matches_edit_distance_up_to_limit(a, b, limit):
    code_points = (np.array(list(map(ord, text)), np.uint32) for text in (a, b))
    assert banded_distance(*code_points, limit) == min(edit_distance(a, b), limit + 1)


@pytest.mark.parametrize(
    "budget, group_lines", [(EditBudget(3, 5), 1024), (EditBudget(), 60)]
)
def test_removed_lines_match_brute_force(spark, budget, group_lines):
    generator, lines = TextGenerator(4), ["", "", " "]
    for length in (3, 6, 11, 15, 16, 17, 31, 32, 33, 60):
        base = generator.choices("abé東", k=length)
        lines += [
            "".join(generator.edited(base, generator.randrange(5), "ab🙂"))
            for _ in range(25)
        ]
    # These lines share a segment and exceed the smaller group_lines limit, so they are split again.
    lines += [
        f"Visitors to this page so far: {generator.randrange(10**6)}"
        for _ in range(150)
    ]
    generator.shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]

    cleaned = dedup_lines(frame(spark, rows), budget, group_lines=group_lines)
    actual = {
        doc_id: (text, [tuple(entry.values()) for entry in removed])
        for doc_id, text, removed in to_tuples(
            cleaned.select("doc_id", "text", "removed")
        )
    }
    assert actual == brute_force_line_dedup(rows, budget)


def test_edit_budget_scales_with_line_length(spark, monkeypatch):
    monkeypatch.setattr("groupmix.llm.long_lines.BLOCK_CHARS", 2000)
    generator, lines = TextGenerator(3), []
    for length in (46, 47, 48, 49, 64, 160, 290, 700):
        for base in (
            generator.text(length)[:length],
            "".join(generator.choices("aé", k=length)),
        ):
            max_edits = length // 16
            lines += [
                base,
                "x" * max_edits + base,
                base + "x" * (max_edits + 1),
                base[max_edits:],
            ]
            edit_counts = [generator.randrange(2 * max_edits) for _ in range(8)]
            lines += ["".join(generator.edited(base, n, "ab🙂")) for n in edit_counts]
    generator.shuffle(lines)
    rows = [(n, "\n".join(lines[n::30])) for n in range(30)]

    cleaned = dedup_lines(frame(spark, rows))
    actual = {
        doc_id: (text, [tuple(entry.values()) for entry in removed])
        for doc_id, text, removed in to_tuples(
            cleaned.select("doc_id", "text", "removed")
        )
    }
    assert (
        max(entry[3] for _, removed in actual.values() for entry in removed)
        >= 700 // 16
    )
    assert actual == brute_force_line_dedup(rows, EditBudget())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.text("ab東", min_size=1)] * 2, st.integers(0, 9)), min_size=1
    )
)
def test_diagonal_algorithm_matches_edit_distance_up_to_limit(cases):
    def make_texts(side: int) -> Texts:
        lengths = np.array([len(case[side]) for case in cases])
        code_points = np.array(
            [ord(char) for case in cases for char in case[side]], np.uint32
        )
        return Texts(code_points, np.cumsum(lengths) - lengths, lengths)

    limits = [min(limit, len(a), len(b)) for a, b, limit in cases]
    expected = [
        min(edit_distance(a, b), limit + 1) for (a, b, _), limit in zip(cases, limits)
    ]
    assert (
        edit_distances(make_texts(0), make_texts(1), np.array(limits)).tolist()
        == expected
    )


@pytest.mark.parametrize("most", [1, 9, 40, 63])
def test_bit_parallel_algorithm_matches_edit_distance_up_to_limit(most):
    def make_texts(side: int) -> Texts:
        lengths = np.array([len(pair[side]) for pair in pairs])
        code_points = np.array(
            [ord(char) for pair in pairs for char in pair[side]], np.uint32
        )
        return Texts(code_points, np.cumsum(lengths) - lengths, lengths)

    generator, pairs = TextGenerator(most), []
    for n in range(200):
        base, n_edits = generator.choices(
            "abcdefé東", k=generator.randrange(130, 300)
        ), n % (most + 1)
        shifted = base[n_edits // 2 :] + ["x"] * (n % 2 * n_edits // 2)
        for variant in (
            generator.edited(base, n_edits, "ab🙂"),
            base[n_edits:],
            shifted,
        ):
            pairs += [
                sorted(pair, key=len) for pair in ((base, variant), (variant, base))
            ]
    limits = np.array(
        [min(generator.randint(len(b) - len(a), 2 * most), most) for a, b in pairs]
    )
    actual = bit_parallel_edit_distances(make_texts(0), make_texts(1), limits)
    assert (
        actual.tolist() == edit_distances(make_texts(0), make_texts(1), limits).tolist()
    )


def test_near_duplicate_cluster_is_linked_exactly_with_few_diagonal_comparisons(
    monkeypatch,
):
    def spy_edit_distances(a: Texts, b: Texts, limits: np.ndarray) -> np.ndarray:
        pair_counts.append(len(limits))
        return edit_distances(a, b, limits)

    generator, pair_counts = TextGenerator(6), []
    base = generator.text(160)[:160]
    variants = (
        "".join(generator.edited(base, generator.randrange(10), "ab🙂"))
        for _ in range(250)
    )
    lines = list(dict.fromkeys(variants))
    positions = {"doc_id": range(len(lines)), "line_no": [0] * len(lines)}
    rows = pa.record_batch(positions | {"length": list(map(len, lines)), "text": lines})
    monkeypatch.setattr(long_lines, "edit_distances", spy_edit_distances)
    (links,) = long_lines._first_link_per_line(
        long_lines._BlockIndex(rows, 16).matches([rows])
    )

    expected = brute_force_line_dedup(list(enumerate(lines)), EditBudget())
    assert links.T.tolist() == [
        [n, *entry] for n, (_, removed) in expected.items() for entry in removed
    ]
    assert sum(pair_counts) < links[-1].sum() / 10


def test_repetitive_line_is_not_compared_with_unrelated_lines():
    generator = TextGenerator(7)
    lines = ["ha " * 200, "ha " * 199 + "ho!"] + [
        generator.text(400)[:600] for _ in range(50)
    ]
    rows = {
        "doc_id": range(52),
        "line_no": [0] * 52,
        "length": [600] * 52,
        "text": lines,
    }
    rows = pa.record_batch(rows)
    assert np.hstack([*long_lines._BlockIndex(rows, 16)._close(rows)]).T.tolist() == [
        [1, 0]
    ]


def test_counts_links_without_shuffling_all_matching_pairs(spark):
    line = TextGenerator(1).text(40)
    docs = frame(spark, [(n, f"{line} {n:03d}") for n in range(500)], clashing=False)
    with work_done(spark) as metrics:
        links = to_tuples(
            dedup_lines(docs).selectExpr("doc_id", "explode(removed.n_links)")
        )
    assert sorted(links) == [(n, n) for n in range(1, 500)]
    assert metrics.shuffled_rows < 20 * 500


def test_pairs_at_long_line_threshold_are_returned_once(spark):
    rows = [(n, 0, "a" * n) for n in (47, 48, 49, 52)]
    lines = spark.createDataFrame(rows, "doc_id bigint, line_no int, text string")
    pairs = to_tuples(
        find_similar_lines(lines).select("doc_id", "source_doc_id", "edits")
    )
    assert sorted(pairs) == [(48, 47, 1), (49, 47, 2), (49, 48, 1), (52, 49, 3)]


def test_lines_are_shuffled_once_regardless_of_candidate_block_count(
    spark, monkeypatch
):
    monkeypatch.setattr("groupmix.llm.long_lines.BLOCK_CHARS", 50_000)
    generator = TextGenerator(2)
    docs = frame(
        spark, [(n, generator.text(400)[:1000]) for n in range(600)], clashing=False
    )
    with work_done(spark) as metrics:
        assert dedup_lines(docs).filter("size(removed) > 0").count() == 0
    assert metrics.shuffled_bytes < 3 * 600 * 1000


def test_shuffles_only_modified_documents_and_cleans_up_line_shuffle_files(spark):
    generator = TextGenerator(5)
    rows = [(n, generator.text(400)[:1000]) for n in range(600)]
    rows += [(600 + n, f"{n}\n{text}") for n, text in rows[:5]]
    existing_files = get_shuffle_file_sizes(spark)
    with sql_settings(spark, {"autoBroadcastJoinThreshold": -1}):
        cleaned = dedup_lines(frame(spark, rows, clashing=False))
        leftover_bytes = sum(
            size
            for name, size in get_shuffle_file_sizes(spark).items()
            if name not in existing_files
        )
        assert count_shuffled_rows(cleaned, "doc_id") == 5 + 5
    assert leftover_bytes < 600 * 1000 / 10
    expected = rows[:600] + [(600 + n, str(n)) for n in range(5)]
    assert sorted(to_tuples(cleaned.select("doc_id", "text"))) == expected


def test_handles_edge_case_rows(spark):
    docs = frame(spark, [*edge_case_rows(), (1, "again\n\nagain\nAgain\n\nagain\n")])
    cleaned = dedup_lines(docs)
    assert cleaned.columns == docs.columns
    expected = deduplicate_documents(edge_case_rows()) | {
        2**63 - 1: None,
        9003: "",
        1: "again\n\nAgain\n\n",
    }
    rows = to_tuples(cleaned.select("doc_id", "text", "line_no"))
    assert sorted(rows) == sorted((*row, "extra") for row in expected.items())
