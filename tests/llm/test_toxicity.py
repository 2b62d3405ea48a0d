"""Tests for the toxicity model's gradients and held-out accuracy, using synthetic toxic words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cardsift.llm import examples, recurrent, toxicity
from tests.comparing import records
from tests.llm.texts import EDGE_CASE_ROWS, labels, make_random_words, table


def text(rng: random.Random, toxic_suffixes: list[str], num_words: int = 80) -> str:
    """Generate random text with one synthetic toxic word per suffix."""
    words = make_random_words(rng, num_words) + [
        f"grumph{suffix}" for suffix in toxic_suffixes
    ]
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    label_by_id = {n: int(n % 5 == 0) for n in range(300)}
    rows = [
        (n, text(rng, rng.sample("abcdefgh", 2 * label)))
        for n, label in label_by_id.items()
    ]
    labels_df = labels(
        spark, "toxic", label_by_id | {900: 0, 901: None, 903: 0, 904: 2, 5000: 1}
    )
    return toxicity.train(
        table(spark, rows + EDGE_CASE_ROWS),
        labels_df,
        toxicity.ToxicitySettings(steps=80),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial = recurrent.initial_weights(3, 4, rng)
    weights = {name: values.astype(float) for name, values in initial.items()}
    inputs = rng.normal(size=(5, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3]
    logit_grads = np.array([1.0, -2.0])
    weight_grads, input_grads = recurrent.ForwardPass(
        weights, inputs, mask, True
    ).gradients(logit_grads)

    for values, gradient in [
        *zip(weights.values(), weight_grads.values()),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    recurrent.ForwardPass(weights, inputs, mask).logits @ logit_grads
                )
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                gradient[index], abs=1e-7
            )


def test_classifies_unseen_texts_regardless_of_toxic_word_position(spark, model):
    rng = random.Random(4)
    rows = [(n, text(rng, ["a", "h"] * (n % 2))) for n in range(100)]
    long_text = text(rng, [], 30_000)
    rows += [(100, long_text), (101, f"{long_text} Grumphb, GRUMPHC!")]
    scored = records(toxicity.score(table(spark, rows), model).orderBy("doc_id"))
    assert [row["predicted"] for row in scored] == [0, 1] * 51
    assert scored[-1]["n_windows"] == 1250 and scored[-1]["worst_window_start"] > 29_900


def test_character_features_generalize_to_unseen_words(model):
    clean_text = text(random.Random(5), [])
    clean_score, toxic_score = model.scores(
        pa.array([clean_text, f"grumphzz {clean_text} grumphyy"])
    )[0]
    assert toxic_score > 10 * clean_score


def test_edge_case_rows_are_scored_on_text_only(spark, model):
    scored = records(toxicity.score(table(spark, EDGE_CASE_ROWS), model))
    assert [row["doc_id"] for row in scored] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 <= row["score"] < toxicity.THRESHOLD for row in scored)
    assert scored[0]["score"] == pytest.approx(scored[1]["score"], rel=1e-4)
    assert toxicity.score(table(spark, []), model).count() == 0


@pytest.mark.parametrize("known, score", [({}, 1 / 2), ({903: 0, 900: 0}, 1 / 4)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, known, score):
    prior_model = toxicity.train(
        table(spark, EDGE_CASE_ROWS), labels(spark, "toxic", known)
    )
    assert prior_model.scores(pa.array(["", "any text"]))[0] == pytest.approx(score)


def test_sample_respects_limits_without_truncating_texts(spark):
    rows = [(n, f"{n:0100}") for n in range(50)]
    labels_df = labels(spark, "toxic", dict.fromkeys(range(50), 1))
    for max_count, max_size, expected in ((7, 10_000, 7), (50, 350, 3)):
        texts, targets = examples.sample(
            table(spark, rows * 2), labels_df, "toxic", max_count, max_size
        )
        assert [len(doc) for doc in texts.tolist()] == [
            100
        ] * expected and targets.all()
