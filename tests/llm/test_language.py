"""Tests for language identification on synthetic languages generated from syllables."""

import pickle
import random
import re
import string
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, ceil, col

from peerprice.llm import language as language_module
from peerprice.llm import queries
from peerprice.llm.arrays import RaggedArray
from peerprice.llm.language import (
    NUM_FEATURES,
    LanguageModel,
    FtrlState,
    SparseMatrix,
    TrainingConfig,
    fit_temperature,
    fit_language_model,
    count_ngrams,
    identify_language,
)
from tests.llm.corpus import make_df, collect_tuples, with_extra_columns

DOC_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"aa": "ka ki ta to na", "bb": "sch en ung ta ö", "cc": "ла то ни ва ка"}
FAST_TRAINING = TrainingConfig(shards=2, passes=2)


def make_sentence(language, seed, length=12):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(length))


def to_dense(matrix):
    return np.stack([*matrix.rows()])


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, make_sentence(lang, n), lang) for n, lang in enumerate([*SYLLABLES] * 40)
    ]
    edge_cases = [
        (200, None, "aa"),
        (201, "123", "zz"),
        (202, "qq", None),
        (None, make_sentence("aa", 1), "aa"),
    ]
    return with_extra_columns(
        make_df(spark, rows + rows[:5] + edge_cases, DOC_SCHEMA),
        "label",
        "draw",
        "position",
    )


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs, FAST_TRAINING)


def test_ngrams_are_counted_per_text():
    texts = ["Abab, AB!", "", "é 1 é"]
    features, counts = count_ngrams(pa.array(texts))
    for text, row_counts in zip(texts, RaggedArray(counts, features.bounds)):
        normalized = re.sub(r"[\W\d]+", " ", f" {text} ".lower())
        ngrams = Counter(
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        )
        assert sorted(row_counts) == sorted(ngrams.values())


def test_single_update_matches_ftrl_formulas():
    config = TrainingConfig(rate=2.0, damping=1.0, l1=0.1, l2=0.25)
    state = FtrlState.untrained(np.arange(6), (3, 2), config)
    state.learn(
        RaggedArray(np.array([0, 2]), np.array([0, 2])),
        np.array([1.0, 0.1]),
        np.array([0]),
    )
    # The gradient of feature 0 is 0.5, so its weight is (0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25).
    assert to_dense(state.by_language()).T == pytest.approx(
        np.array([[0.4, -0.4], [0, 0], [0, 0]])
    )


def test_training_matches_dense_reference_with_unhashed_ngrams(spark):
    rows = [
        (n, make_sentence(lang, n, 4), lang) for n, lang in enumerate([*SYLLABLES] * 5)
    ]
    config = TrainingConfig(
        calibration_share=0, shards=1, passes=3, batch_size=len(rows)
    )
    padded = [f" {text} " for _, text, _ in rows]
    bags = [
        Counter(t[i : i + n] for n in (1, 2, 3) for i in range(len(t) - n + 1))
        for t in padded
    ]
    counts = np.array(
        [[bag[ngram] for ngram in sorted(set().union(*bags))] for bag in bags]
    )
    idf = 1 + np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0)))
    tfidf = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    z, n, weights = np.zeros((3, tfidf.shape[1], 3))
    targets = np.tile(np.eye(3), (5, 1))
    is_supported = counts.T @ targets > 0
    for _ in range(config.passes):
        exp_logits = np.exp(tfidf @ weights)
        gradient = (
            tfidf.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets)
            * is_supported
        )
        z += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / config.rate * weights
        n += gradient**2
        denominator = (config.damping + np.sqrt(n)) / config.rate + config.l2
        weights = np.where(
            abs(z) > config.l1, (np.sign(z) * config.l1 - z) / denominator, 0
        )

    model = fit_language_model(make_df(spark, rows, DOC_SCHEMA), config)
    assert model.logits(pa.array(padded)) == pytest.approx(tfidf @ weights, abs=1e-3)


def test_predict_breaks_ties_by_language_order():
    zero_weights = SparseMatrix((2, NUM_FEATURES), np.empty(0, int), np.empty(0))
    uniform_model = LanguageModel(["aa", "bb"], np.ones(NUM_FEATURES), zero_weights)
    languages, scores = uniform_model.predict(pa.array(["text"]))
    assert (languages.to_pylist(), scores.tolist()) == (["aa"], [0.5])


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_classifies_unseen_sentences(model):
    assert model.languages == ["aa", "bb", "cc"]
    languages, scores = model.predict(
        pa.array([make_sentence(lang, 999) for lang in SYLLABLES])
    )
    assert languages.to_pylist() == model.languages and scores.min() > 0.8


def test_unknown_script_gets_low_score(model):
    assert model.predict(pa.array(["これは知らない文字です"]))[1][0] < 0.5


def test_model_does_not_depend_on_partitioning(docs, model):
    refitted_model = fit_language_model(docs.repartition(5), FAST_TRAINING)
    assert np.array_equal(to_dense(refitted_model.weights), to_dense(model.weights))
    assert refitted_model.temperature == model.temperature


def test_fits_and_classifies_200_languages_with_bounded_memory(spark, monkeypatch):
    def make_text(language_id, seed):
        language_rng = random.Random(language_id)
        text_rng = random.Random(f"{language_id} {seed}")
        syllables = [
            "".join(language_rng.choices(string.ascii_lowercase, k=2))
            for _ in range(20)
        ]
        return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(30))

    byte_sizes = []
    original_averaged_pass = language_module._averaged_pass

    def averaged_pass_spy(examples, idf, initial_state):
        byte_sizes.append(len(pickle.dumps(initial_state)))
        return original_averaged_pass(examples, idf, initial_state)

    monkeypatch.setattr(language_module, "_averaged_pass", averaged_pass_spy)
    rows = [(n, make_text(n % 200, n), f"l{n % 200:03}") for n in range(2000)]
    model = fit_language_model(make_df(spark, rows, DOC_SCHEMA), FAST_TRAINING)
    unseen_texts = pa.array([make_text(language_id, -1) for language_id in range(200)])
    tracemalloc.start()
    predictions, _ = model.predict(unseen_texts)
    byte_sizes.append(tracemalloc.get_traced_memory()[1])
    tracemalloc.stop()
    assert predictions.to_pylist() == model.languages
    dense_matrix_bytes = NUM_FEATURES * 200 * 4
    assert max(byte_sizes) < dense_matrix_bytes / 20


def test_fit_rejects_too_many_languages(docs, monkeypatch):
    monkeypatch.setattr(language_module, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 values"):
        fit_language_model(docs, FAST_TRAINING)


def test_handles_edge_case_rows(spark, model):
    long_mixed_text = "ka " + make_sentence("cc", 1, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "12 ?!"),
        (4, "kakita"),
        (4, "kakita"),
        (5, long_mixed_text),
    ]
    docs = with_extra_columns(make_df(spark, rows), "lang_pred")
    predictions = identify_language(docs, model).select("lang_pred", ceil("lang_score"))
    assert collect_tuples(predictions) == [("und", 0)] * 3 + [("aa", 1)] * 2 + [
        ("cc", 1)
    ]
    assert identify_language(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0.0)), ([(1, "ab", "xx")], ("xx", 1.0))]
)
def test_fits_on_empty_or_single_row_input(spark, rows, verdict):
    model = fit_language_model(make_df(spark, rows, DOC_SCHEMA), FAST_TRAINING)
    assert collect_tuples(identify_language(make_df(spark, [(1, "text")]), model)) == [
        (1, "text", *verdict)
    ]


def test_held_out_accuracy_and_calibration_on_sample(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir).where("held_out")
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    joined = predictions.join(queries.read_table(spark, medium_dir), "doc_id")
    accuracy, confidence = joined.agg(avg(is_correct), avg("score")).first()
    assert accuracy > 0.98 and abs(accuracy - confidence) < 0.08
