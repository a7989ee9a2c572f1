"""Test the GRU's gradients and language identification on held-out texts."""

import random

import numpy as np
import pytest

from fleetgauge.llm import byte_gru
from fleetgauge.llm.language_id import fit_languages, identify_languages
from tests.llm.corpus import collect_by_id, make_dataframe

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"up": ["abc", "def"], "down": ["cba", "fed"], "greek": ["λα", "μι"]}


def generate_text(language, rng, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    rows = [
        (n, generate_text(lang, rng, 40), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [(100, None, "none"), (101, "123", "digits"), (102, "unlabelled", None)]
    return fit_languages(make_dataframe(spark, rows, LABELLED_SCHEMA), updates=120)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = byte_gru.ByteGru(
        *(w.astype(float) for w in byte_gru.init_network(3, 2, rng))
    )
    symbols = np.array([[1, 2, 1, 3, 2], [3, 1, 2, byte_gru.PAD, byte_gru.PAD]]).T
    labels = np.array([0, 1])

    def compute_loss():
        label_probs = byte_gru.predict_position_probabilities(network, symbols)[
            labels, :, [0, 1]
        ]
        return -np.log(label_probs[symbols.T != byte_gru.PAD]).mean()

    for weights, gradients in zip(
        network, byte_gru.compute_gradients(network, symbols, labels)
    ):
        assert gradients.any()
        for index in zip(*np.nonzero(gradients)):
            baseline_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )


def test_padding_does_not_change_predictions():
    network = byte_gru.init_network(4, 3, np.random.default_rng(1))
    unpadded = np.array([[5], [6]])
    padded = np.array([[5], [6], [byte_gru.PAD]])
    actual = byte_gru.predict_position_probabilities(network, padded)[:, :2]
    assert actual == pytest.approx(
        byte_gru.predict_position_probabilities(network, unpadded)
    )


def test_classifies_held_out_texts_of_any_length(spark, model):
    rng = random.Random(11)
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (2, 19, 300, 20_000)]
    docs = make_dataframe(
        spark,
        [
            (n, generate_text(lang, rng, n_words))
            for n, (lang, n_words) in enumerate(cases)
        ],
    )
    predictions = collect_by_id(identify_languages(docs, model), "lang_pred", "score")
    assert model.languages == ("down", "greek", "up")
    assert [predictions[n][0] for n in range(len(cases))] == [lang for lang, _ in cases]
    assert all(0.7 < score <= 1 for _, score in predictions.values())


def test_mixed_language_shares_reflect_entire_text(spark, model):
    rng = random.Random(12)
    docs = make_dataframe(
        spark,
        [(1, f"{generate_text('up', rng, 1000)} {generate_text('down', rng, 3000)}")],
    )
    language, shares = collect_by_id(
        identify_languages(docs, model), "lang_pred", "lang_shares"
    )[1]
    assert language == "down"
    assert [shares["up"], shares["down"]] == pytest.approx([0.25, 0.75], abs=0.02)


def test_returns_undetermined_for_text_without_letters_or_empty_model(spark, model):
    docs = make_dataframe(spark, enumerate([None, "", "12 + 3 😀"]))
    predictions = collect_by_id(identify_languages(docs, model), "lang_pred", "score")
    assert set(predictions.values()) == {("und", 0)}
    empty_model = fit_languages(make_dataframe(spark, [], LABELLED_SCHEMA))
    alphabetic_docs = make_dataframe(spark, [(1, "abc")])
    assert collect_by_id(
        identify_languages(alphabetic_docs, empty_model), "lang_pred"
    ) == {1: "und"}
