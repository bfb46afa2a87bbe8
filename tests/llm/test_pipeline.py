"""End-to-end tests for the pipeline stages, and empty-input tests for every query."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from groupmix.llm import queries
from groupmix.sources.staging import stage
from tests.llm.support import (
    TextGenerator,
    token_ids_to_bytes,
    deduplicate_documents,
    frame,
    edge_case_rows,
    reference_token_ids,
)
from tests.support.tables import to_tuples

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    # "grobnast" is a made-up word that stands in for a toxic term.
    text_gen = TextGenerator(15)
    texts = {
        n: text_gen.text(70 + n % 21) + " grobnast" * (n % 4 == 0) for n in range(200)
    }
    footer = text_gen.text(10)
    benchmark_text = text_gen.text(30)
    texts |= {
        301: f"{text_gen.text(50)}\n{footer}",
        302: f"{footer}!\nits own line",
        303: texts[1],
        304: f"{texts[2]} and three more",
        305: f"{text_gen.text(40)} {benchmark_text.upper().replace('SS', 'ß')} {text_gen.text(40)}",
        306: texts[3][:200] + texts[3][200:].replace(" ", "\n", 1) + " and three more",
    }
    rows = [*texts.items(), *edge_case_rows()]
    docs_df = frame(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    side_inputs = {
        "labels": [(n, int(n % 4 == 0)) for n in range(160)],
        "benchmark": [(1, benchmark_text)],
    }
    for name, table_rows in side_inputs.items():
        spark.createDataFrame(table_rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    expected, input_dtypes = deduplicate_documents(rows), docs_df.dtypes
    dropped_ids_by_stage = [set(range(0, 200, 4)), {303, 304, 9003}, {306}, {305}]
    for (_, run_stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage
    ):
        docs_df = stage(run_stage(spark, docs_df, str(tmp_path)))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        assert docs_df.dtypes == input_dtypes
        assert sorted(row[0] for row in to_tuples(docs_df.select("doc_id"))) == list(
            expected
        )
    assert to_tuples(docs_df.filter("doc_id = 302").select("text", "n_chars")) == [
        ("its own line", 12)
    ]

    reassembled = dict.fromkeys(expected, b"")
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    for doc_id, _, ids in sorted(to_tuples(packed_df.select("doc_id", "piece", "ids"))):
        reassembled[doc_id] += ids
    ids = reference_token_ids(expected | {302: "its own line"}, "byte_bpe_50k.json", 2)
    assert reassembled == {
        doc_id: token_ids_to_bytes(token_ids) for doc_id, token_ids in ids.items()
    }


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.shared_passages,
        queries.document_languages,
        queries.nearest_embeddings,
        queries.stored_token_ids,
        queries.document_shards,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
