"""Language identification with a string kernel and kernel ridge regression.

The kernel of two texts is the number of character n-grams, of one to four characters, that are
present in both, normalized so that a text's kernel with itself is 1 (Ionescu, Popescu and Cahill,
*Can characters reveal your native language?*, 2014). The Nyström method restricts the regression
to a few landmark texts, so tasks only have to sum small matrices.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupmix.llm.arrays import to_code_points, offsets, run_indices
from groupmix.llm.corpus import (
    map_slices,
    deduplicate_by_id,
    map_text_column,
    iter_task_slices,
    select_texts,
)
from groupmix.operators.joins import skew_join
from groupmix.operators.keyed import aggregate
from groupmix.sources.staging import stage

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 16
_MATMUL_BATCH_ROWS = 64
_N_FIT_TASKS = 32


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest classifier with one regression per language.

    Each regression is a weighted sum of kernels with the landmarks. That sum is precomputed as
    ``weights`` per n-gram and language, so a batch of texts is scored by one matrix product.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        scorable_rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(scorable_rows):
            outputs = spectrum_features(texts.take(scorable_rows)) @ self.weights
            label_ids[scorable_rows] = outputs.argmax(axis=1)
            clipped = np.maximum(outputs.astype(np.float64), 1e-9)
            scores[scorable_rows] = clipped.max(axis=1) / clipped.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full text's predicted language as ``lang_pred`` and its confidence as ``score``.

    The score is that language's share of the positive regression outputs. A text that is null or
    has no letters gets ``und`` with score 0, as does every text if the model has no languages. Ties
    go to the language that sorts first. All rows are kept, including duplicates, and existing
    columns with these names are overwritten.
    """
    prediction = map_text_column(
        model.predict, "lang_pred string, score double", max_rows=_MATMUL_BATCH_ROWS
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 8192,
    n_landmarks: int = 256,
    ridge: float = 0.1,
) -> LanguageModel:
    """Train on at most ``max_examples`` full texts that have a ``doc_id`` and a ``lang``.

    Examples are sampled by hash and balanced across languages as far as the data allows.
    """
    labelled_docs = deduplicate_by_id(
        docs.select("doc_id", "text", "lang").dropna(subset="lang")
    )
    labels = labelled_docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(lang) AS lang"
    )
    with_counts = skew_join(
        labels, aggregate(labels, ["lang"], "count(*) AS n"), ["lang"]
    )
    ranked = with_counts.selectExpr(
        "doc_id", "lang", "(xxhash64(doc_id) / pow(2, 64) + 0.5) * n AS turn"
    )
    sampled = stage(ranked.orderBy("turn", "doc_id").limit(max_examples))
    languages = tuple(
        sorted(row.lang for row in sampled.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel((), np.zeros((1 << _FEATURE_BITS, 0), np.float32))

    n_tasks = min(docs.sparkSession.sparkContext.defaultParallelism, _N_FIT_TASKS)
    examples = select_texts(labelled_docs).join(F.broadcast(sampled), "doc_id")
    examples = stage(examples.repartition(n_tasks, "doc_id"))
    landmarks = _build_landmarks(examples.orderBy("turn", "doc_id").limit(n_landmarks))
    normal_equations = _compute_normal_equations(
        examples.coalesce(n_tasks), landmarks, languages
    )
    gram, targets = np.hsplit(normal_equations, [len(landmarks)])

    basis = _l2_normalize_rows(np.unpackbits(landmarks, axis=1))
    coefficients = np.linalg.lstsq(
        gram + ridge * (basis @ basis.T), targets, rcond=1e-10
    )[0]
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))


def spectrum_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, such that their dot products give the kernel."""
    return _l2_normalize_rows(_ngram_presence(texts))


def _ngram_presence(texts: pa.Array) -> np.ndarray:
    """Return a binary matrix of the hashed n-grams present in each lowercased text."""
    codes, lengths = to_code_points(pc.utf8_lower(texts))
    row_ids = run_indices(lengths)
    remaining_chars = offsets(lengths)[1:][row_ids] - np.arange(len(codes))
    row_starts = (row_ids << _FEATURE_BITS).astype(np.uint32)
    presence = np.zeros(len(texts) << _FEATURE_BITS, np.uint8)
    hashes = np.ones(len(codes), np.uint32)
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        last_codes = codes[n - 1 :]
        hashes = hashes[: len(last_codes)]
        hashes = (hashes ^ (hashes >> 15) ^ last_codes) * np.uint32(0x9E3779B1)
        flat_indices = row_starts[: len(last_codes)] | (hashes >> (32 - _FEATURE_BITS))
        presence[flat_indices[remaining_chars[: len(last_codes)] >= n]] = 1
    return presence.reshape(len(texts), -1)


def _l2_normalize_rows(presence: np.ndarray) -> np.ndarray:
    rows = presence.astype(np.float32)
    rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    return rows


def _build_landmarks(examples: DataFrame) -> np.ndarray:
    """Collect the examples' n-gram presence vectors as a bit-packed matrix."""

    def pack_presence_bits(batch: pa.RecordBatch) -> dict:
        return {
            "bits": [
                row.tobytes()
                for row in np.packbits(_ngram_presence(batch["text"]), axis=1)
            ]
        }

    packed = map_slices(
        examples.select("text"),
        pack_presence_bits,
        "bits binary",
        max_rows=_MATMUL_BATCH_ROWS,
    )
    return np.array([np.frombuffer(row.bits, np.uint8) for row in packed.collect()])


def _compute_normal_equations(
    examples: DataFrame, landmarks: np.ndarray, languages: tuple[str, ...]
) -> np.ndarray:
    """Return ``[K'K | K'Y]`` for the example-landmark kernel matrix K and one-hot labels Y."""
    shape = len(landmarks), len(landmarks) + len(languages)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = _l2_normalize_rows(np.unpackbits(landmarks, axis=1))
        total = np.zeros(shape)
        for batch in iter_task_slices(batches, max_rows=_MATMUL_BATCH_ROWS):
            kernels = (spectrum_features(batch["text"]) @ basis.T).astype(np.float64)
            label_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            total += kernels.T @ np.hstack(
                [kernels, label_ids[:, None] == range(len(languages))]
            )
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        examples.select("text", "lang")
        .mapInArrow(sum_partition, "total binary")
        .collect()
    )
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)
