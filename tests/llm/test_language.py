"""Tests for the GRU's gradients and for language identification on synthetic languages."""

import random

import numpy as np
import pytest

from tests.llm.corpora import row_multiset, create_documents_df, random_text
from wattledger.llm.byte_gru import PADDING, ByteGru
from wattledger.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)

# "up" and "down" have identical letter frequencies and differ only in letter order.
SYLLABLES = {
    "up": ["abc", "bcd", "cda", "dab"],
    "down": ["cba", "dcb", "adc", "bad"],
    "greek": list("αβγδεζ"),
}


def generate_language_text(rng, language, n_words):
    return random_text(rng, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    rows = [
        (None, generate_language_text(rng, language, 20), language)
        for language in SYLLABLES
        for _ in range(40)
    ]
    invalid_rows = [(1, None, "silent"), (2, "123", "numeric"), (3, "unlabelled", None)]
    return train_language_model(
        create_documents_df(spark, [*rows, *rows[:1] * 50, *invalid_rows]), steps=120
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*(param.astype(float) for param in ByteGru.random(3, 2, rng)))
    symbols = rng.choice([0, 1, 2, PADDING], (6, 4))
    labels = rng.integers(2, size=(6, 4))

    def compute_loss(gru):
        label_probs = np.take_along_axis(
            gru.probabilities(symbols), labels[:, None], axis=1
        )[:, 0]
        return -np.log(label_probs[symbols != PADDING]).mean()

    for name, gradient in network.gradients(symbols, labels)._asdict().items():
        delta = rng.normal(size=gradient.shape) * 1e-6
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.vdot(gradient, delta), rel=1e-4
        )


def test_batched_forward_pass_matches_per_byte_reference():
    network = ByteGru.random(4, 3, np.random.default_rng(1))
    text = list("Grüße!".encode())

    def iter_hidden_states(direction, symbols):
        state = np.zeros(4)
        for symbol in symbols:
            input_proj = network.embedding[:, 257 * direction + symbol]
            hidden_proj = state @ network.recurrent[:, direction]
            reset, update = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    state_pairs = zip(
        iter_hidden_states(0, text), list(iter_hidden_states(1, text[::-1]))[::-1]
    )
    exp_logits = np.exp(
        [
            network.output[0] @ forward
            + network.output[1] @ backward
            + network.bias[:, 0]
            for forward, backward in state_pairs
        ]
    )
    expected = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    assert network.probabilities(np.array(text)[:, None])[..., 0] == pytest.approx(
        expected, abs=1e-5
    )


def test_ties_are_broken_by_language_sort_order(spark):
    zero_network = ByteGru(
        *map(np.zeros_like, ByteGru.random(4, 2, np.random.default_rng(0)))
    )
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "text")]),
        LanguageModel(("de", "en"), zero_network),
    )
    assert row_multiset(predictions_df, "lang_pred", "score") == {("de", 0.5): 1}


def test_training_sample_includes_all_rare_languages_despite_class_imbalance(spark):
    rng = random.Random(24)
    languages = [f"large {i}" for i in range(40)] * 50 + [
        f"rare {i}" for i in range(20)
    ]
    rows = [(None, random_text(rng, 5), language) for language in languages]
    assert set(
        train_language_model(
            create_documents_df(spark, rows), 50, 500, steps=1
        ).languages
    ) == set(languages)


def test_identifies_unseen_texts_regardless_of_existing_label(spark, model):
    rng = random.Random(14)
    rows = [
        (7, generate_language_text(rng, language, rng.randint(3, 60)), "up", language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    predictions = identify_languages(create_documents_df(spark, rows), model).collect()
    assert model.languages == ("down", "greek", "up")
    assert len(predictions) == 90 and all(
        row.lang_pred == row.source and 0.5 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_full_text_and_spans_locate_language_switch(spark, model):
    rng = random.Random(15)
    prefix = generate_language_text(rng, "up", 5000)
    suffix = generate_language_text(rng, "greek", 30_000)
    row = identify_languages(
        create_documents_df(spark, [(1, prefix + suffix)]), model, spans=True
    ).first()
    total_bytes = len((prefix + suffix).encode())
    assert (row.lang_pred, row.score) == (
        "greek",
        pytest.approx(1 - len(prefix) / total_bytes, abs=0.03),
    )
    assert sum(span.n_bytes for span in row.lang_spans) == total_bytes
    assert min(
        span.first_byte for span in row.lang_spans if span.lang == "greek"
    ) == pytest.approx(len(prefix), abs=4)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, text) for text in (None, "", " \n", "12 + 3 = 15 😀")]
    assert row_multiset(
        identify_languages(create_documents_df(spark, rows), model, spans=True),
        "lang_pred",
        "score",
    ) == {("und", 0): 4}


@pytest.mark.parametrize(
    "labelled, verdict", [([], ("und", 0)), ([(1, "hello", "en")], ("en", 1))]
)
def test_fewer_than_two_languages_yield_trivial_model(spark, labelled, verdict):
    trivial_model = train_language_model(create_documents_df(spark, labelled))
    assert row_multiset(
        identify_languages(create_documents_df(spark, [(1, "text")]), trivial_model),
        "lang_pred",
        "score",
    ) == {verdict: 1}
