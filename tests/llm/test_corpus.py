"""Tests for deduplicating documents by id."""

import pytest

from groupmix.llm.corpus import deduplicate_by_id
from tests.llm.support import (
    TextGenerator,
    deduplicate_documents,
    frame,
    edge_case_rows,
)
from tests.support.plans import get_final_plan, count_shuffled_rows, settings
from tests.support.tables import to_tuples


@pytest.fixture(params=["few repeated ids", "too many to broadcast"])
def either_plan(request, monkeypatch):
    if request.param == "too many to broadcast":
        monkeypatch.setattr("groupmix.llm.corpus.BROADCAST_IDS", 0)


def test_keeps_max_text_per_id_and_preserves_columns(spark, either_plan):
    rows = [(1, "on its own"), *edge_case_rows()]
    docs = frame(spark, rows)
    docs = docs.select(*reversed(docs.columns))
    deduplicated = deduplicate_by_id(docs)
    assert deduplicated.columns == docs.columns
    actual = sorted((row.doc_id, row.text or "") for row in deduplicated.collect())
    assert actual == list(deduplicate_documents(rows).items())


def test_tie_breaking_is_independent_of_row_order(spark, either_plan):
    rows = [(1, "same", lang, {"seen": n}) for n, lang in enumerate(["de", "fr", "en"])]
    schema = "doc_id bigint, text string, lang string, tags map<string, int>"
    for ordered_rows in (rows, rows[::-1]):
        docs = spark.createDataFrame(ordered_rows, schema).coalesce(1)
        assert to_tuples(deduplicate_by_id(docs).select("lang")) == [("fr",)]


def test_duplicate_id_does_not_shuffle_other_documents(spark):
    generator = TextGenerator(3)
    docs = frame(
        spark, [(n % 200, generator.text(5)) for n in range(201)], clashing=False
    )
    with settings(spark, {"autoBroadcastJoinThreshold": -1}):
        deduplicated = deduplicate_by_id(docs)
        assert (
            "LeftAnti" in get_final_plan(deduplicated)
            and count_shuffled_rows(deduplicated, "doc_id") == 0
        )
