"""Toxicity scoring with boosted trees over a few dense document-level features.

The features are the densities of lexicon terms, their proximity to a second-person pronoun, and
the rates of capitals, punctuation and obfuscated spellings. The lexicon is learned from the labels,
so it covers whichever languages they do. Its terms are words and their stems.

Computing training features with a lexicon built from the same texts would leak the labels. The
examples are therefore split into folds, and each one's features use the out-of-fold lexicon.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupmix.llm.arrays import (
    hash_ngrams,
    offsets,
    run_indices,
    split_words,
    hash_words,
)
from groupmix.llm.boosting import CalibratedTrees, fit_calibrated
from groupmix.llm.corpus import (
    map_slices,
    deduplicate_by_id,
    map_text_column,
    select_texts,
)
from groupmix.operators.keyed import aggregate, first_per_key
from groupmix.sources.staging import stage

THRESHOLD = 0.5

# Second-person pronouns and possessives of English, German, French and Spanish.
_SECOND_PERSON = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine ihr euch euer
    tu toi te ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros""".split()

# Characters that are substituted for letters to evade filters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»‘’“”…"

_STEM_LENGTHS = (4, 5, 6)
_CONTEXT_WORDS = 4
_N_FOLDS = 4

# A term's weight is the toxic fraction of the texts containing it, smoothed by adding this many
# non-toxic texts.
_SMOOTHING_COUNT = 2

# A text counts towards a stem once per distinct word with that stem, up to this limit.
_MAX_FORMS_PER_TEXT = 4

# Each threshold yields one density feature, over the terms with at least that weight.
_WEIGHT_THRESHOLDS = (0.4, 0.55, 0.7, 0.8, 0.9)

FEATURES = (
    "log_words",
    "greatest_weight",
    *(f"density_{threshold * 100:.0f}" for threshold in _WEIGHT_THRESHOLDS),
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_term_rate",
)


@dataclass(frozen=True)
class Lexicon:
    """Terms and their weights, with one weight row per fold or a single row for all the data.

    Each row ends with an extra weight of 0 for out-of-vocabulary terms.
    """

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the maximum weight among each word's terms, for every weight row."""
        term_indices = (
            pc.index_in(_extract_terms(words), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
        )
        return self.weights[:, term_indices.reshape(1 + len(_STEM_LENGTHS), -1)].max(
            axis=1
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: CalibratedTrees

    def predict(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.trees.probability(extract_features(texts, self.lexicon)))

    def score(self) -> Column:
        """Return the calibrated probability that column ``text`` is toxic; null counts as empty."""
        return map_text_column(self.predict, "double")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1, and ``predicted``: 1 if at least 0.5, else 0.

    Null and empty texts are scored as texts without words. All rows are kept, including duplicates,
    and existing columns with these names are overwritten.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train a model on a hash-based sample of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and a document with
    several labels is toxic if any is positive. Without examples, every text scores 0.
    """
    examples = stage(_sample_training_examples(docs, labels, max_examples))
    terms, n_toxic, n_texts = _count_terms(examples, max_terms)
    out_of_fold_lexicon = _build_lexicon(
        terms, n_toxic.sum(axis=0) - n_toxic, n_texts.sum(axis=0) - n_texts
    )

    def featurise_batch(batch: pa.RecordBatch) -> dict:
        features = extract_features(
            batch["text"], out_of_fold_lexicon, batch["fold"].to_numpy()
        )
        passthrough = {name: batch[name] for name in ("doc_id", "toxic", "fold")}
        return passthrough | dict(zip(FEATURES, features.T))

    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    features_df = map_slices(
        examples,
        featurise_batch,
        f"doc_id bigint, toxic int, fold int, {feature_schema}",
    )
    table = features_df.toArrow().sort_by("doc_id")
    feature_matrix = np.column_stack([table[name].to_numpy() for name in FEATURES])
    trees = fit_calibrated(
        feature_matrix, table["toxic"].to_numpy(), table["fold"].to_numpy()
    )
    totals = (counts.sum(axis=0, keepdims=True) for counts in (n_toxic, n_texts))
    return ToxicityModel(_build_lexicon(terms, *totals), trees)


def extract_features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray | None = None
) -> np.ndarray:
    """Compute the ``FEATURES`` of each text. ``folds`` selects each text's lexicon weight row."""
    raw_words, word_ids, word_counts = split_words(texts)
    text_ids = run_indices(word_counts)
    normalised, is_obfuscated = _normalise_words(raw_words)

    def find_positions(word_mask: pa.Array) -> np.ndarray:
        return np.flatnonzero(np.array(word_mask)[word_ids])

    def rate(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[positions], minlength=len(texts)) / np.maximum(
            word_counts, 1
        )

    weights = lexicon.weigh(normalised)[
        0 if folds is None else folds[text_ids], word_ids
    ]
    hits = np.flatnonzero(weights >= _WEIGHT_THRESHOLDS[0])
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, text_ids[hits], weights[hits])

    pronoun_positions = find_positions(pc.is_in(normalised, pa.array(_SECOND_PERSON)))
    text_offsets = offsets(word_counts)
    window_start = np.maximum(hits - _CONTEXT_WORDS, text_offsets[text_ids[hits]])
    window_end = np.minimum(hits + _CONTEXT_WORDS + 1, text_offsets[text_ids[hits] + 1])
    is_near_pronoun = np.searchsorted(pronoun_positions, window_end) > np.searchsorted(
        pronoun_positions, window_start
    )

    is_all_caps = pc.and_(
        pc.utf8_is_upper(raw_words), pc.greater(pc.utf8_length(normalised), 1)
    )
    return np.column_stack(
        [
            np.log1p(word_counts),
            max_weights,
            *(
                rate(hits[weights[hits] >= threshold])
                for threshold in _WEIGHT_THRESHOLDS
            ),
            rate(pronoun_positions),
            rate(hits[is_near_pronoun]),
            rate(find_positions(is_all_caps)),
            rate(find_positions(pc.invert(pc.utf8_is_alnum(raw_words)))),
            rate(find_positions(pc.match_substring(raw_words, "!"))),
            rate(find_positions(is_obfuscated)),
            rate(hits[np.array(is_obfuscated)[word_ids[hits]]]),
        ]
    )


def _normalise_words(raw_words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lowercase, strip punctuation and decode leetspeak; also return a mask of obfuscated words."""
    words = pc.utf8_trim(pc.utf8_lower(raw_words), _PUNCTUATION)
    is_mixed = pc.and_not(pc.utf8_is_lower(words), pc.utf8_is_alpha(words))
    decoded = pc.replace_substring_regex(words.filter(is_mixed), r"[.*_]", "")
    for leet_char, letter in _LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, leet_char, letter)
    normalised = pc.replace_with_mask(words, is_mixed, decoded)
    return normalised, pc.not_equal(normalised, words)


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return the words, each with a trailing space, followed by their stems of each length."""
    full_words = pc.binary_join_element_wise(words, "", " ")
    stems = (pc.utf8_slice_codeunits(full_words, 0, length) for length in _STEM_LENGTHS)
    return pa.concat_arrays([full_words, *stems])


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``(doc_id, text, toxic, fold)``, removing exact duplicates and most near-duplicates.

    Otherwise every rare word of a heavily duplicated toxic text would look like a toxic term.
    """
    doc_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(int(toxic) > 0) AS toxic"
    ).dropna()
    doc_labels = aggregate(doc_labels, ["doc_id"], "max(toxic) AS toxic")
    matched_labels = doc_labels.join(
        select_texts(docs).select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts = deduplicate_by_id(
        stage(select_texts(docs).join(F.broadcast(sampled_labels), "doc_id"))
    )

    def compute_minhash(texts: pa.Array) -> pa.Array:
        hashes, counts = hash_ngrams(*hash_words(texts), 5)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, run_indices(counts), hashes.view(np.int64))
        return pa.array(min_hashes)

    minhashes = texts.select(
        "doc_id", "toxic", map_text_column(compute_minhash, "bigint").alias("family")
    )
    deduplicated = first_per_key(minhashes, ["family", "toxic"], ["doc_id"])
    folds = deduplicated.selectExpr("doc_id", f"int(pmod(family, {_N_FOLDS})) AS fold")
    return texts.join(F.broadcast(folds), "doc_id")


def _count_terms(
    examples: DataFrame, max_terms: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the highest-weighted terms with their toxic and total text counts per fold."""
    clean_cols, toxic_cols = (
        [f"{label}_{fold}" for fold in range(_N_FOLDS)] for label in ("clean", "toxic")
    )
    count_cols = clean_cols + toxic_cols

    def count_batch(batch: pa.RecordBatch) -> dict:
        raw_words, word_ids, word_counts = split_words(batch["text"])
        terms = _extract_terms(_normalise_words(raw_words)[0]).dictionary_encode()
        term_ids_by_word = (
            terms.indices.to_numpy()
            .reshape(1 + len(_STEM_LENGTHS), -1)
            .astype(np.int64)
        )
        capped_word_ids, text_ids = _cap_occurrences(
            word_ids.astype(np.int64), run_indices(word_counts), 1
        )
        term_ids, text_ids = _cap_occurrences(
            term_ids_by_word[:, capped_word_ids], text_ids, _MAX_FORMS_PER_TEXT
        )
        col_indices = (batch["toxic"].to_numpy() * _N_FOLDS + batch["fold"].to_numpy())[
            text_ids
        ].astype(np.int64)
        n_terms = len(terms.dictionary)
        counts = np.bincount(
            col_indices * n_terms + term_ids, minlength=len(count_cols) * n_terms
        )
        return {"term": terms.dictionary} | dict(
            zip(count_cols, counts.reshape(len(count_cols), n_terms))
        )

    schema = ", ".join(["term string", *(f"{name} bigint" for name in count_cols)])
    partial_counts = map_slices(examples, count_batch, schema)
    totals = aggregate(
        partial_counts, ["term"], *(f"sum({name}) AS {name}" for name in count_cols)
    )

    # Keep a term if it qualifies for any out-of-fold lexicon, regardless of the held-out counts.
    n_toxic = " + ".join(toxic_cols)
    n_texts = " + ".join([*count_cols, str(_SMOOTHING_COUNT)])
    held_out = [*zip(clean_cols, toxic_cols), (0, 0)]
    weights_sql = ", ".join(
        f"({n_toxic} - {t}) / ({n_texts} - {t} - {c})" for c, t in held_out
    )
    weighted_terms = totals.withColumn("weight", F.expr(f"greatest({weights_sql})"))
    ranked_terms = weighted_terms.filter(f"weight >= {_WEIGHT_THRESHOLDS[0]}").orderBy(
        F.desc("weight"), "term"
    )
    table = ranked_terms.limit(max_terms).toArrow()
    clean_counts, toxic_counts = (
        np.array([table[c].to_numpy() for c in cols])
        for cols in (clean_cols, toxic_cols)
    )
    return table["term"].combine_chunks(), toxic_counts, clean_counts + toxic_counts


def _cap_occurrences(
    item_ids: np.ndarray, text_ids: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the item and text ID pairs, keeping at most ``limit`` occurrences of each pair."""
    pairs = np.sort(item_ids << 32 | text_ids, axis=None)
    return np.divmod(
        pairs[pairs != np.append([-1] * limit, pairs)[: len(pairs)]], 1 << 32
    )


def _build_lexicon(
    terms: pa.Array, n_toxic: np.ndarray, n_texts: np.ndarray
) -> Lexicon:
    return Lexicon(
        terms, np.pad(n_toxic / (n_texts + _SMOOTHING_COUNT), ((0, 0), (0, 1)))
    )
