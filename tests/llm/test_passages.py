"""Tests for repeated passage detection, checked against a brute-force scan of all 50-grams."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groupmix.llm.chaining import (
    Match,
    Passage,
    align_chain,
    align_chains,
    build_chains,
    minimal_span_cover,
)
from groupmix.llm.passages import remove_passages, find_repeated_passages
from groupmix.llm.queries import shared_passages
from groupmix.sources.staging import stage
from tests.llm.plain_extension import extend_passage_reference
from tests.llm.support import (
    TextGenerator,
    deduplicate_documents,
    edit_distance,
    frame,
    edge_case_rows,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.plans import settings as sql_settings
from tests.support.plans import work_done
from tests.support.tables import to_tuples


def assert_sound_and_complete(passages: list[tuple], rows: list[tuple]) -> None:
    words_by_doc = {
        doc_id: text.encode().lower().split()
        for doc_id, text in deduplicate_documents(rows).items()
    }
    covered = set()
    for doc_id, start, end, source_id, source_start, source_end, edits in passages:
        words = words_by_doc[doc_id][start:end]
        source_words = words_by_doc[source_id][source_start:source_end]
        assert (
            source_id < doc_id
            and len(words) == end - start >= 50
            and edits <= 0.2 * len(words)
        )
        if words != source_words and len(words) < 2000:
            assert (
                edit_distance([*map(repr, words)], [*map(repr, source_words)]) <= edits
            )
        covered |= {(doc_id, pos) for pos in range(start, end)}

    first_doc_by_ngram = {}
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(
                    b" ".join(words[start : start + 50]), doc_id
                )
                != doc_id
            ):
                assert all(
                    (doc_id, start + offset) in covered for offset in range(11, 39)
                )


def test_finds_exact_edited_and_reordered_passages(spark):
    text_gen = TextGenerator(5)
    long_passage = text_gen.words(120)
    min_passage = text_gen.words(50)
    too_short = text_gen.words(49)
    edited = [
        *long_passage[:30],
        "swapped",
        *long_passage[31:60],
        "added",
        *long_passage[60:90],
        *long_passage[91:],
    ]
    texts = {
        1: [
            *text_gen.words(10),
            *long_passage,
            *text_gen.words(70),
            *min_passage,
            *text_gen.words(70),
            *too_short,
        ],
        2: [*text_gen.words(5), *min_passage, *text_gen.words(80), *long_passage],
        3: [*text_gen.words(7), *edited, *text_gen.words(20)],
        4: [*text_gen.words(30), *too_short, *text_gen.words(30)],
        5: [*min_passage, *text_gen.words(200), *min_passage],
    }
    rows = [
        (doc_id, " ".join(words)) for doc_id, words in texts.items()
    ] + edge_case_rows()
    docs_df = frame(spark, rows)
    passages_df = stage(find_repeated_passages(docs_df))
    assert sorted(to_tuples(passages_df)) == [
        (2, 5, 55, 1, 200, 250, 0),
        (2, 135, 255, 1, 10, 130, 0),
        (3, 7, 127, 1, 10, 130, 3),
        (5, 0, 50, 1, 200, 250, 0),
        (5, 250, 300, 1, 200, 250, 0),
        (9003, 1, 29_999, 9002, 1, 29_999, 0),
    ]

    cleaned_df = remove_passages(docs_df, passages_df)
    assert cleaned_df.columns == docs_df.columns
    cleaned_texts = dict(to_tuples(cleaned_df.select("doc_id", "text")))
    assert cleaned_texts[3].split() == texts[3][:7] + texts[3][127:]
    assert (cleaned_texts[1], cleaned_texts[4], cleaned_texts[2**63 - 1]) == (
        rows[0][1],
        rows[3][1],
        None,
    )


def test_finds_passage_whose_fragments_first_occur_in_other_documents(spark):
    text_gen = TextGenerator(6)
    passage = text_gen.words(60)
    texts = [
        [*text_gen.words(40), *passage[start : start + 20], *text_gen.words(9)]
        for start in range(0, 50, 10)
    ]
    texts += [[*text_gen.words(n), *passage] for n in (3, 8)]
    texts += [["again"] * 900, ["again"] * 1000]
    rows = list(enumerate(map(" ".join, texts)))
    passages = to_tuples(find_repeated_passages(frame(spark, rows)))
    assert [row for row in passages if row[0] != 8] == [(6, 8, 68, 5, 3, 63, 0)]
    assert len(passages) < 15
    assert_sound_and_complete(passages, rows)


def test_finds_near_duplicate_body_inside_shared_template(spark):
    text_gen = TextGenerator(7)
    texts = []
    expected = []
    for base_id in range(0, 60, 3):
        header, footer, unrelated, original = (text_gen.words(25) for _ in range(4))
        edited = [*original[:12], "swapped", *original[13:]]
        texts += [[*header, *body, *footer] for body in (unrelated, original, edited)]
        expected.append((base_id + 2, 0, 75, base_id + 1, 0, 75, 1))
    rows = list(enumerate(map(" ".join, texts)))
    assert sorted(to_tuples(find_repeated_passages(frame(spark, rows)))) == expected


def test_finds_passages_with_few_or_short_exact_matches(spark):
    text_gen, texts = TextGenerator(8), []
    every_tenth_word = (100, range(9, 100, 10))
    single_seed = (53, [4, 9, 14, 19, 28, 33, 38, 43, 48])
    edits_near_ends = 50, [2, 3, 4, 45, 46, 47]
    for length, edit_positions in [every_tenth_word, single_seed, edits_near_ends] * 10:
        passage = text_gen.words(length)
        edited = [
            "swapped" if pos in edit_positions else word
            for pos, word in enumerate(passage)
        ]
        texts += [
            [*text_gen.words(20), *body, *text_gen.words(20)]
            for body in (passage, edited)
        ]
    rows = list(enumerate(map(" ".join, texts)))
    passages = to_tuples(find_repeated_passages(frame(spark, rows)))
    assert sorted((row[0], row[3]) for row in passages) == [
        (n + 1, n) for n in range(0, 60, 2)
    ]
    assert_sound_and_complete(passages, rows)


def test_unique_and_spurious_seeds_shuffle_few_rows(spark):
    text_gen = TextGenerator(9)
    phrase = text_gen.words(9)
    passage = text_gen.words(60)
    texts = [
        [*text_gen.words(400), *phrase, *text_gen.words(400)] for _ in range(200)
    ] + [passage] * 2
    docs_df = frame(spark, list(enumerate(map(" ".join, texts))), clashing=False)
    with sql_settings(spark, {"autoBroadcastJoinThreshold": -1}), work_done(
        spark
    ) as metrics:
        assert to_tuples(find_repeated_passages(docs_df)) == [
            (201, 0, 60, 200, 0, 60, 0)
        ]
    assert metrics.shuffled_rows < 20 * len(texts)


def test_passages_are_independent_of_seed_partitioning(spark, monkeypatch):
    text_gen = TextGenerator(10)
    parts = [text_gen.words(text_gen.randrange(20, 120)) for _ in range(25)]
    edited = (
        text_gen.edited(text_gen.choice(parts), text_gen.randrange(12), ["new"])
        for _ in range(240)
    )
    rows = [
        (n - 40, " ".join(sum(doc_parts, [])))
        for n, doc_parts in enumerate(zip(*[edited] * 3))
    ]
    expected = sorted(to_tuples(find_repeated_passages(frame(spark, rows).coalesce(1))))
    assert_sound_and_complete(expected, rows)
    monkeypatch.setattr("groupmix.llm.seeds.RANGE_BYTES", 9000)
    docs_df = stage(frame(spark, rows).repartition(8, "text"))
    assert sorted(to_tuples(find_repeated_passages(docs_df))) == expected


def test_sample_corpus_passages_are_sound_and_complete(spark):
    passages = to_tuples(shared_passages(spark, get_sample_dir()))
    assert_sound_and_complete(passages, read_sample_rows("documents", "doc_id", "text"))


@given(
    st.sets(
        st.builds(Match, st.integers(0, 150), st.integers(0, 150), st.integers(1, 12))
    )
)
def test_first_chain_has_optimal_score(matches):
    def gap_lengths(prev_match, next_match):
        return [
            next_match[side] - prev_match[side] - prev_match.length for side in (0, 1)
        ]

    best_scores = {}
    for match in sorted(matches):
        gaps = {
            prev_match: gap_lengths(prev_match, match) for prev_match in best_scores
        }
        candidate_scores = [
            best_scores[prev_match] - sum(gap)
            for prev_match, gap in gaps.items()
            if min(gap) >= 0
        ]
        best_scores[match] = 10 * match.length + max([0, *candidate_scores])
    chains = list(build_chains(sorted(matches), max_gap=1000))
    assert sorted(match for chain in chains for match in chain) == sorted(matches)
    for chain in chains[:1]:
        gap_penalty = sum(sum(gap_lengths(*pair)) for pair in zip(chain, chain[1:]))
        assert 10 * sum(match.length for match in chain) - gap_penalty == max(
            best_scores.values()
        )


@settings(deadline=None)
@given(*[st.lists(st.sampled_from("abc"), max_size=8)] * 2)
def test_gap_cost_equals_edit_distance(gap, source_gap):
    anchor = ["x"] * 50
    chain = [Match(0, 0, 50), Match(50 + len(gap), 50 + len(source_gap), 50)]
    (passage,) = align_chain(
        chain, anchor + gap + anchor, anchor + source_gap + anchor, 0.2
    )
    assert passage == (
        0,
        100 + len(gap),
        0,
        100 + len(source_gap),
        edit_distance(gap, source_gap),
    )


@pytest.mark.parametrize("edit_rate, min_words", [(0.2, 50), (0.45, 12), (0, 20)])
def test_batched_extension_matches_reference(monkeypatch, edit_rate, min_words):
    def make_repetitive_text() -> list[int]:
        runs = (
            [text_gen.randrange(30)] * text_gen.choice([1, 1, 1, 2, 20])
            for _ in range(20)
        )
        return sum(runs, [])[: text_gen.choice([0, 3, 20, 40, 120])]

    def mutate(text: list[int]) -> list[int]:
        if len(text) < 20 or text_gen.random() < 0.3:
            return make_repetitive_text()
        return text_gen.edited(text, text_gen.randrange(12), [30, 31])

    text_gen = TextGenerator(11)
    cases = []
    expected = []
    for _ in range(500):
        prefix = make_repetitive_text()
        suffix = make_repetitive_text()
        source_prefix = mutate(prefix)
        texts = prefix + [7] * 5 + suffix, source_prefix + [7] * 5 + mutate(suffix)
        cases.append(([Match(len(prefix), len(source_prefix), 5)], *texts))
        seed_passage = Passage(
            len(prefix), len(prefix) + 5, len(source_prefix), len(source_prefix) + 5, 0
        )
        expected.append(
            list(extend_passage_reference(seed_passage, *texts, edit_rate, min_words))
        )

    monkeypatch.setattr("groupmix.llm.chaining._fronts", None)
    monkeypatch.setattr("groupmix.llm.extension._CELLS_AT_ONCE", 50_000)
    ragged_arrays = [
        (np.array(sum(column, [])), np.array([*map(len, column)]))
        for column in zip(*cases)
    ]
    chain_indices, passages = align_chains(*ragged_arrays, edit_rate, min_words)
    assert chain_indices.tolist() == list(range(500))
    assert passages.T.tolist() == expected


def test_minimal_span_cover_drops_redundant_spans():
    assert minimal_span_cover([(0, 9), (1, 4), (3, 12), (9, 20), (30, 31)]) == [
        (0, 9),
        (9, 20),
        (30, 31),
    ]
