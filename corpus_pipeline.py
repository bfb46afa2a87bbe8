"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns.

Every stage drops rows with a null ``doc_id`` and deduplicates on ``doc_id``, keeping the row with
the maximum text value. Null text is treated as empty but stays null in the output. Empty input
produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupmix.llm.corpus import deduplicate_by_id
from groupmix.llm.decontamination import find_leaks
from groupmix.llm.line_dedup import dedup_lines
from groupmix.llm.near_duplicates import find_near_duplicates
from groupmix.llm.packing import pack_pieces
from groupmix.llm.queries import SEQUENCE_TOKENS, toxicity_model, training_pieces
from groupmix.llm.toxicity import THRESHOLD
from groupmix.sources.staging import stage
from groupmix.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return deduplicate_by_id(docs).filter(
        toxicity_model(spark, sf_dir).score() < THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank by this."""
    removed_col = f"removed_{uuid.uuid4().hex}"
    deduped_df = dedup_lines(docs, report_as=removed_col)
    is_unchanged = F.size(removed_col) == 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S")).drop(
        removed_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest ``doc_id``."""
    docs = deduplicate_by_id(docs)
    return _exclude_docs(docs, find_near_duplicates(docs).filter("NOT kept"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    docs = deduplicate_by_id(docs)
    return _exclude_docs(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    excluded_ids = stage(excluded_df.select("doc_id").distinct())
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
