"""Tests for the language and toxicity classifiers, including accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from groupmix.llm.boosting import fit_calibrated, fit_isotonic
from groupmix.llm.language import (
    fit_language_model,
    identify_language,
    spectrum_features,
)
from groupmix.llm.queries import document_languages, toxicity_scores
from groupmix.llm.toxicity import (
    FEATURES,
    Lexicon,
    extract_features,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    TextGenerator,
    frame,
    edge_case_rows,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.tables import to_tuples


def test_spectrum_kernel_counts_shared_ngrams():
    def char_ngrams(text):
        return {text[i : i + n] for n in (1, 2, 3, 4) for i in range(len(text) - n + 1)}

    a = char_ngrams("banana bänd")
    b = char_ngrams("a bandana")
    features = spectrum_features(pa.array(["Banana BÄND", "", "a bandana"]))
    kernel = len(a & b) / (len(a) * len(b)) ** 0.5
    assert np.allclose(
        features @ features.T, [[1, 0, kernel], [0, 0, 0], [kernel, 0, 1]]
    )


def test_language_accuracy_on_held_out_sample(spark):
    labels = dict(read_sample_rows("documents", "doc_id", "lang"))
    rows = to_tuples(document_languages(spark, get_sample_dir()))
    assert len(rows) == len(labels) and all(0 <= score <= 1 for *_, score in rows)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, *_ in rows
    )
    assert (
        np.mean(
            [labels[doc_id] == lang for doc_id, held_out, lang, _ in rows if held_out]
        )
        > 0.98
    )


def test_language_model_learns_rare_language_and_handles_edge_cases(spark):
    generator = TextGenerator(7)
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдеж"}
    langs = ["aa"] * 300 + ["bb"] * 100 + ["cc"] * 3
    rows = [
        (n, " ".join(generator.words(30, alphabets[lang])), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [(900, None, "aa"), (901, "text", None), (None, "text", "dd"), rows[0]]
    train_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_language_model(train_df, max_examples=40, n_landmarks=16)
    assert model.languages == ("aa", "bb", "cc")

    test_rows = [
        (n, " ".join(generator.words(20, alphabet)))
        for n, alphabet in enumerate(alphabets.values())
    ]
    docs = frame(spark, [*test_rows, (3, "12 + 34!"), *edge_case_rows()])
    actual = to_tuples(
        identify_language(docs, model).select("doc_id", "lang_pred", "score")
    )
    assert [lang for _, lang, _ in actual[:3]] == ["aa", "bb", "cc"] and len(
        actual
    ) == docs.count()
    undetermined = {
        doc_id for doc_id, *prediction in actual if prediction == ["und", 0]
    }
    assert undetermined == {3, None, -(2**63), 2**63 - 1, 9001, 9005}


def test_toxicity_recall_and_false_positive_rate_on_held_out_sample(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "toxic"))
    rows = to_tuples(toxicity_scores(spark, get_sample_dir()))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for *_, score, predicted in rows
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert np.mean([predicted for toxic, predicted in outcomes if toxic]) >= 0.7
    assert np.mean([predicted for toxic, predicted in outcomes if not toxic]) <= 0.03


def test_toxicity_model_detects_obfuscated_insults_and_handles_edge_cases(spark):
    # The insults are nonsense words, made up for this test.
    generator = TextGenerator(8)
    insults = ["grobnast", "snerlit", "blatwick"]
    texts = [generator.text(generator.randint(20, 60)) for _ in range(400)]
    rows = [
        (n, text + f" {generator.choice(insults)}" * (n % 5 == 0))
        for n, text in enumerate(texts)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (1, None),
        (None, 1),
        (0, 0),
        (777, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    model = fit_toxicity_model(frame(spark, rows + rows[:3] + edge_case_rows()), labels)

    obfuscated = ["GROBNAST!!", "gr0bn4st", "s.n.e.r.l.i.t", "blatwicks,"]
    docs = frame(
        spark,
        [
            *enumerate(f"{generator.text(40)} {word}" for word in obfuscated),
            *edge_case_rows(),
        ],
    )
    predicted = [
        row[0] for row in to_tuples(score_toxicity(docs, model).select("predicted"))
    ]
    assert predicted == [1] * len(obfuscated) + [0] * len(edge_case_rows())


def test_models_return_defaults_without_training_data(spark):
    docs = frame(spark, [(1, "some text")]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    predictions = identify_language(docs, fit_language_model(docs))
    assert to_tuples(predictions.select("lang_pred", "score")) == [("und", 0)]
    model = fit_toxicity_model(
        docs, spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert to_tuples(score_toxicity(docs, model).select("score", "predicted")) == [
        (0, 0)
    ]


def test_extract_features_matches_hand_computed_values():
    lexicon = Lexicon(pa.array(["snerl "]), np.array([[0.75, 0]]))
    texts = pa.array(["You SNERL! a b c d e f g sn3rl", "you", ""])
    first, second, empty = (
        dict(zip(FEATURES, row)) for row in extract_features(texts, lexicon)
    )
    feature_names = [
        "second_person_rate",
        "second_person_proximity",
        "capitals_rate",
        "punctuation_rate",
    ]
    feature_names += ["exclamation_rate", "obfuscation_rate", "obfuscated_term_rate"]
    assert [first[name] for name in feature_names] == [0.1] * 7
    assert (first["density_70"], first["density_80"], first["greatest_weight"]) == (
        0.2,
        0,
        0.75,
    )
    assert second["second_person_rate"] == 1 and not any(empty.values())


def test_boosted_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(9)
    features = rng.random((6000, 3))
    probabilities = np.where((features[:, 0] > 0.5) & (features[:, 1] < 0.3), 0.8, 0.1)
    labels = (rng.random(6000) < probabilities).astype(int)
    model = fit_calibrated(features[:4000], labels[:4000], np.arange(4000) % 4)
    assert (
        np.abs(model.probability(features[4000:]) - probabilities[4000:]).mean() < 0.04
    )


def test_isotonic_regression_pools_violators_and_ties():
    scores, probabilities = fit_isotonic(
        np.array([1, 2, 3, 3, 4.0]), np.array([0, 1, 0, 1, 1])
    )
    assert (*scores, *probabilities) == pytest.approx((1, 8 / 3, 4, 0, 2 / 3, 1))
