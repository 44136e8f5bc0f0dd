"""Tests for the byte-level language classifier: accuracy, full-text coverage and label leakage."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import row_multiset, create_df
from wardflow.llm import jobs, tables
from wardflow.llm.language import WINDOW_BYTES, LanguageModel, _sample_window_batches

# Both languages are synthetic.
SYLLABLES = {"aa": ("ka", "lo", "mi", "tor"), "bb": ("zü", "ña", "che", "vy")}
LABELLED_SCHEMA = "text string, lang string"


def generate_text(language, seed, count):
    return generate_prose(seed, count, syllables=SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, n, 60), language)
        for language in SYLLABLES
        for n in range(20)
    ]
    labelled_df = create_df(
        spark, LABELLED_SCHEMA, [*rows, *rows[:1] * 900, (None, "cc"), ("ka", None)]
    )
    return LanguageModel.fit(
        with_conflicting_columns(labelled_df, "rank", "count"), steps=150
    )


def test_held_out_accuracy(spark, medium_tables):
    docs = tables.read(spark, medium_tables, "documents")
    rows = jobs.identify_languages(spark, medium_tables).join(docs, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == docs.count() and 0.15 < len(is_correct) / len(rows) < 0.25
    assert np.mean(is_correct) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def get_predictions(label_fn):
        rows = [
            (n, generate_text("aa", n, 20), label_fn(n), None, None) for n in range(30)
        ]
        data_dir = write_corpus(spark, tmp_path, documents=rows)
        return jobs.identify_languages(spark, data_dir).collect()

    held_out_ids = {
        row.doc_id for row in get_predictions(lambda n: None) if row.held_out
    }
    assert held_out_ids
    predictions = get_predictions(lambda n: "xx" if n in held_out_ids else "aa")
    assert {row.lang_pred for row in predictions} == {"aa"}


def test_prediction_uses_full_text(model):
    language_pairs = ("aa", "bb"), ("bb", "aa")
    texts = [
        f"{generate_text(prefix_lang, 1, 3000)} {generate_text(body_lang, 2, 200_000)}"
        for prefix_lang, body_lang in language_pairs
    ]
    assert model.predict(pa.array(texts)).field("lang_pred").to_pylist() == ["bb", "aa"]


def reference_probabilities(model, text):
    """Compute each language's probability by looping over windows, filters and positions."""
    padded_bytes = [*text.encode(), *[256] * (WINDOW_BYTES + 3)]
    n_bytes, mean_logits = len(text.encode()), 0
    for start in range(0, n_bytes, WINDOW_BYTES):
        logits = model.output_bias.astype(float)
        for weights, bias, output in zip(
            model.filters.T, model.filter_bias, model.output
        ):
            max_activation = max(
                np.concatenate(
                    [model.embedding[byte] for byte in padded_bytes[pos : pos + 4]]
                )
                @ weights
                for pos in range(start, start + WINDOW_BYTES)
            )
            logits += max(max_activation + bias, 0) * output
        mean_logits += logits * min(n_bytes - start, WINDOW_BYTES) / n_bytes
    return np.exp(mean_logits) / np.exp(mean_logits).sum()


def test_predictions_match_reference(spark, model):
    low_confidence_model = replace(model, output=model.output / 20)
    texts = [
        "k",
        "zü",
        "é" * 64,
        "é" * 65,
        f"{generate_text('aa', 1, 30)} {generate_text('bb', 2, 20)}",
    ]
    for row in low_confidence_model.identify(create_docs_df(spark, texts)).collect():
        probabilities = reference_probabilities(low_confidence_model, row.text)
        assert row.lang_pred == model.languages[probabilities.argmax()]
        assert (
            row.score == pytest.approx(probabilities.max(), abs=1e-5)
            and row.score < 0.99
        )


def test_fit_covers_all_languages_despite_duplicate_texts(spark):
    rows = [(generate_text("aa", n, 5), "aa") for n in range(300)]
    rows += [("zü ña", "bb")] * 20_000 + [("word", "cc")]
    fitted_model = LanguageModel.fit(
        create_df(spark, LABELLED_SCHEMA, rows), max_texts=3, steps=2
    )
    assert fitted_model.languages == ("aa", "bb", "cc")


def test_training_windows_are_sampled_from_full_text():
    text = "".join(letter * 10_000 for letter in "abcdefghij")
    [sampled_batch] = _sample_window_batches(
        [pa.record_batch({"lot": [1], "text": [text]})], count=200
    )
    assert set(np.frombuffer(sampled_batch["windows"][0].as_py(), np.int16)) == set(
        text.encode()
    )


def test_handles_edge_case_and_duplicate_texts(strained, model):
    docs = with_conflicting_columns(
        create_docs_df(strained, EDGE_CASE_TEXTS * 2), "score", "lang_pred"
    )
    rows = sorted(model.identify(docs).collect())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0.5 <= row.score <= 1 if has_letter else row.score == 0
        assert row["odd.name"] == "mine"
    scores = [row.score for row in rows]
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :], abs=1e-5
    )
    assert model.identify(create_docs_df(strained, [])).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    untrained_model = LanguageModel.fit(create_df(spark, LABELLED_SCHEMA, []))
    assert row_multiset(
        untrained_model.identify(create_docs_df(spark, ["word"]))
    ) == row_multiset([(0, "word", "und", 0.0)])


@pytest.mark.parametrize(
    "name", ["embedding", "filters", "filter_bias", "output", "output_bias"]
)
def test_gradients_match_finite_differences(model, name):
    rng = np.random.default_rng(0)
    float64_model = LanguageModel(
        model.languages, *(weight.astype(float) / 3 for weight in model.weights)
    )
    windows = rng.integers(257, size=(4, 131))
    labels = np.array([0, 1, 1, 0])
    weight = getattr(float64_model, name)
    step = 1e-7 * rng.normal(size=weight.shape) * (weight != 0)

    def compute_loss(perturbed_weight):
        logits = replace(float64_model, **{name: perturbed_weight})._logits(windows)
        return np.mean(np.logaddexp(*logits.T) - logits[range(4), labels])

    [gradient] = (
        g
        for g, w in zip(float64_model.gradients(windows, labels), float64_model.weights)
        if w is weight
    )
    central_difference = (compute_loss(weight + step) - compute_loss(weight - step)) / 2
    assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-3)
