"""Queries that run each operator on its full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groupmix.llm.corpus import select_texts
from groupmix.llm.decontamination import find_leaks
from groupmix.llm.language import fit_language_model, identify_language
from groupmix.llm.line_dedup import dedup_lines
from groupmix.llm.near_duplicates import Similarity, find_near_duplicates
from groupmix.llm.packing import tokenize_into_pieces, pack_pieces
from groupmix.llm.passages import find_repeated_passages
from groupmix.llm.sharding import assign_shards, rendezvous_shard
from groupmix.llm.token_store import write_token_store
from groupmix.llm.tokens import Encoder
from groupmix.llm.top_k import top_k
from groupmix.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from groupmix.sources.folders import generate_folder_path
from groupmix.sources.tables import read_table, read_tables

SEQUENCE_TOKENS = 1024
N_SHARDS = 16
N_NEIGHBOURS = 20


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of 3-word shingles and keep one per cluster."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, Similarity(shingle_words=3, percent=85))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, and report which were removed from each text."""
    cleaned = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "text", F.size("removed").alias("n_removed"), "removed"
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words that exactly or approximately match an earlier document."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a model trained with a 25% holdout."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top-k inner products for every 20th vector, with components floored to 1/64 steps."""
    # Spark's floor returns an integer, which would mask NaN and infinite values.
    quantize_expr = "transform(embedding, x -> IF(abs(x) < double('inf'), floor(64 * double(x)), NULL))"
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.expr(quantize_expr)
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, N_NEIGHBOURS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained with a 20% holdout."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    scored = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select("doc_id", "held_out", "score", "predicted")


def stored_token_ids(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all token IDs to an indexed store, then read back and summarize each document."""
    docs = read_table(spark, data_dir, "documents")
    encoder = Encoder.load("word_bpe_49k.json", end_id=1)
    store = write_token_store(
        docs, encoder, folder or generate_folder_path(spark, "token-store")
    )
    stored = store.fetch(store.keys(spark))
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's sequence and offset."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 equally weighted shards, and report its shard with 17."""
    records = select_texts(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'key' AS law",
    )
    sharded = assign_shards(records, "doc_id", [1] * N_SHARDS)
    return sharded.withColumn(
        "grown_shard", rendezvous_shard("doc_id", [1] * (N_SHARDS + 1))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing part of a benchmark item, with the item and match position."""
    return find_leaks(*read_tables(spark, data_dir, "documents", "benchmark"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding the 20% holdout."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    return fit_toxicity_model(docs, labels.filter(~_in_fold(0, of=5)))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in one sequence, and add a checksum to each."""
    pieces = tokenize_into_pieces(
        docs, Encoder.load("byte_bpe_50k.json", end_id=2), SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
