"""Tests for benchmark leak detection, checked against brute-force window-to-document alignment."""

import re

import pytest

from groupmix.llm.decontamination import MatchRule, find_leaks
from groupmix.llm.queries import benchmark_leaks
from tests.llm.support import (
    TextGenerator,
    edit_distance,
    frame,
    edge_case_rows,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.tables import assert_same_rows, to_tuples


def plain(text: str) -> str:
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def make_items_df(spark, rows: list[tuple]):
    return frame(spark, rows).drop("item_id").withColumnRenamed("doc_id", "item_id")


def test_filter_has_no_false_negatives_within_edit_budget(spark, monkeypatch):
    monkeypatch.setattr("groupmix.llm.decontamination._HITS_AT_ONCE", 100)
    generator = TextGenerator(14)
    # A small alphabet produces many spurious candidate matches.
    items = [" ".join(generator.words(n, "abé")) for n in (7, 9, 14, 25, 30)] + [
        "ab " * 40
    ]
    texts = []
    for item in items * 12:
        excerpt = generator.edited(
            item[generator.choice([0, 0, 20]) :], generator.randrange(18), "abé"
        )
        padding = [
            "".join(generator.words(generator.randrange(3), "abé")) for _ in range(2)
        ]
        texts.append("".join(excerpt).join(padding))

    expected = []
    for item_id, item in enumerate(map(plain, items)):
        last_start = max(len(item) - 64, 0)
        windows = {
            item[start : start + 64]
            for start in range(last_start + 1)
            if len(item) >= 32
        }
        for doc_id, text in enumerate(texts):
            patterns = windows and windows | {item}
            edits = {
                w: edit_distance(w, plain(text) + " ", anywhere=True) for w in patterns
            }
            if matches := {
                window: n for window, n in edits.items() if n <= len(window) // 10
            }:
                coverage = 1.0 if item in matches else len(matches) / len(windows)
                expected.append((doc_id, item_id, coverage, min(matches.values())))
    assert 20 < len(expected) < len(texts)
    docs = frame(spark, [*enumerate(texts)])
    benchmark = make_items_df(spark, [*enumerate(items)])
    assert_same_rows(
        find_leaks(docs, benchmark, block_windows=8).drop("start", "end"), expected
    )


def test_finds_excerpts_at_any_offset_and_items_edited_in_the_middle(spark):
    generator = TextGenerator(16)
    long_item, short_item = ("".join(generator.words(n))[:n] for n in (150, 80))
    texts = [long_item[start : start + 64] for start in range(87)] + [
        f"{short_item[:36]}00000000{short_item[44:]}"
    ]
    benchmark = make_items_df(spark, [(1, long_item), (2, short_item)])
    leaks = find_leaks(frame(spark, [*enumerate(texts)]), benchmark)
    expected = [(doc_id, 1, 0) for doc_id in range(87)] + [(87, 2, 8)]
    assert_same_rows(leaks.select("doc_id", "item_id", "edits"), expected)


def test_locates_reformatted_items_without_flagging_edge_cases(spark):
    item = "Which of the seven brass keys opens the lighthouse cellar, and who keeps it in winter?"
    reformatted = " | ".join(item.upper().rstrip("?").split())
    rows = [
        (1, f"Été... {reformatted}"),
        (2, item[:40]),
        (3, item[40:]),
        (4, "Yes."),
        (None, item),
    ]
    benchmark = make_items_df(
        spark, [(7, item), (7, item), (8, "Yes."), (9, None), (None, "")]
    )
    leaks = find_leaks(frame(spark, rows + rows[:1] + edge_case_rows()), benchmark)
    assert_same_rows(
        leaks, [(1, 7, 1.0, 0, 7, 7 + len(reformatted)), (None, 7, 1.0, 0, 0, 85)]
    )
    assert find_leaks(frame(spark, rows), make_items_df(spark, [])).isEmpty()


def test_match_rule_rejects_error_rate_beyond_filter_guarantee():
    with pytest.raises(ValueError, match="error rate"):
        MatchRule(error_rate=0.2)


def test_sample_corpus_leaks_match_substring_search(spark):
    texts = [
        (doc_id, plain(text))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    items = [
        (item_id, plain(text))
        for item_id, text in read_sample_rows("benchmark", "item_id", "text")
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item_text in items
        if item_text in text
    }
    assert (
        expected
        and {row[:2] for row in to_tuples(benchmark_leaks(spark, get_sample_dir()))}
        == expected
    )
