from __future__ import annotations

import zlib
from statistics import fmean

import numpy as np
import pytest

from reelrank.llm import gru, queries
from reelrank.llm.corpus import read_table
from reelrank.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    label_spans,
)
from tests.llm.corpora import collect_by_id, documents, sample_rows
from tests.support import make_df, get_sorted_rows


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return fit_language_model(read_table(spark, medium_dir, "documents"))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(w.astype(np.float64) for w in gru.Network.untrained(3, 2, rng))
    )
    symbols = rng.integers(3, size=(6, 4))
    labels = np.array([0, 1, 1, 0])
    symbols[4:, 0] = gru.PADDING

    _, gradients = network.gradients(symbols, labels)

    for weights, gradient in zip(network, gradients):
        for _ in range(5):
            step = 1e-6 * rng.normal(size=weights.shape)
            weights += step
            loss_plus, _ = network.gradients(symbols, labels)
            weights -= 2 * step
            loss_minus, _ = network.gradients(symbols, labels)
            weights += step
            expected = np.vdot(gradient, step)
            assert (loss_plus - loss_minus) / 2 == pytest.approx(
                expected, rel=1e-5, abs=1e-14
            )


def test_network_uses_bidirectional_context_and_ignores_padding():
    network = gru.Network.untrained(4, 2, np.random.default_rng(0))

    def predict_middle(*symbols):
        return network.probabilities(np.array(symbols)[:, None])[1, 0, 0]

    assert (
        len({predict_middle(1, 2, 3), predict_middle(9, 2, 3), predict_middle(1, 2, 9)})
        == 3
    )
    assert predict_middle(1, 2, 3) == predict_middle(1, 2, 3, gru.PADDING, gru.PADDING)


def test_held_out_accuracy(spark, medium_dir):
    report = collect_by_id(
        queries.language_id(spark, medium_dir), "held_out", "lang_pred", "score"
    )
    true_labels = dict(sample_rows(medium_dir, "documents", "doc_id", "lang"))

    held_out = {i for i in true_labels if zlib.crc32(str(i).encode()) % 3 == 1}
    assert {i for i in true_labels if report[i][0]} == held_out
    assert fmean(report[i][1] == true_labels[i] for i in held_out) >= 0.97
    assert all(0 <= score <= 1 for _, _, score in report.values())


def test_pools_predictions_over_full_text_and_labels_every_byte(
    spark, medium_dir, model
):
    rows = sample_rows(medium_dir, "documents", "lang", "text")
    german, french = (
        " ".join(t for lang, t in rows if lang == code) for code in ("de", "fr")
    )
    prefix, suffix = german[:20_000], french[:60_000]
    docs = documents(spark, [(1, prefix + suffix)])

    (row,) = label_spans(identify_languages(docs, model), model).collect()

    assert row.lang_pred == "fr" and row.score == pytest.approx(0.75, abs=0.08)
    labels = [span.lang for span in row.lang_spans for _ in range(span.start, span.end)]
    true_labels = ["de"] * len(prefix.encode()) + ["fr"] * len(suffix.encode())
    assert (
        fmean(
            actual == expected
            for actual, expected in zip(labels, true_labels, strict=True)
        )
        > 0.9
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = documents(spark, list(enumerate([None, "", " 12 + 3 🙂 ", "語"])))
    predicted = collect_by_id(identify_languages(docs, model), "lang_pred", "score")
    assert [predicted[i] for i in range(3)] == [("und", 0.0)] * 3
    assert predicted[3][0] in model.languages


def test_predicts_undetermined_without_usable_training_data(spark):
    train_df = make_df(
        spark, "text string, lang string", [("abc", None), (None, "en"), ("1", "en")]
    )
    model = fit_language_model(train_df)
    assert set(
        get_sorted_rows(identify_languages(train_df, model).select("lang_pred"))
    ) == {("und",)}


def test_training_ignores_row_order_and_duplicates(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    config = TrainingConfig(5, steps=3)
    baseline = fit_language_model(docs, config)
    shuffled = fit_language_model(
        docs.union(docs).repartition(5).drop("doc_id"), config
    )
    assert all(map(np.array_equal, baseline.network, shuffled.network))
