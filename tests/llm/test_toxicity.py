"""The "toxic" words in these tests are synthetic nonsense words."""

import numpy as np
import pytest

from lapledger.llm import queries
from lapledger.llm.gru import ForwardPass, init_weights
from lapledger.llm.toxicity import NetworkSettings, fit_toxicity_model, train_network
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_words,
    to_string_array,
    text_of,
)

SMALL_NETWORK_SETTINGS = NetworkSettings(window=16, stride=12, steps=120)


def generate_toxic_text(seed: int, suffixes: list[str]) -> str:
    words = generate_words(seed, 20 + seed % 60)
    for i, suffix in enumerate(suffixes):
        words.insert(seed % 17 + 2 * i, f"zorvx{suffix}")
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < np.array([5, 5, 3, 1])
    d_logits = rng.normal(size=4)
    d_weights, d_inputs = ForwardPass(
        weights, inputs, mask, for_training=True
    ).gradients(d_logits)
    for values, gradient in [
        *((weights[name], d_weights[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(ForwardPass(weights, inputs, mask).logits @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_detects_unseen_inflections_at_any_position_and_scores_edge_case_rows(spark):
    train_rows = [
        (
            i,
            (
                generate_toxic_text(i, generate_words(i, 3, "aeiou"))
                if i % 3 == 0
                else text_of(i, 20 + i % 60)
            ),
        )
        for i in range(240)
    ]
    labels_df = labels(
        spark,
        [
            *((i, int(i % 3 == 0)) for i in range(240)),
            (None, 1),
            (1, None),
            (999, 1),
            (500, 1),
        ],
    )
    model = fit_toxicity_model(
        documents(spark, [*train_rows, train_rows[0], (500, None)]),
        labels_df,
        settings=SMALL_NETWORK_SETTINGS,
    )

    clean_words = generate_words(1_000, 60)
    toxic_words = ["zorvxqq", "zorvxwy"]
    toxic_texts = [
        " ".join(clean_words[:position] + toxic_words + clean_words[position:])
        for position in range(61)
    ]
    toxic_texts.append(" ".join(clean_words * 4_000 + toxic_words))
    clean_texts = [
        " ".join(clean_words),
        " ".join(clean_words),
        " ".join(clean_words * 4_000),
        *EDGE_CASE_TEXTS,
    ]
    scored = collect_sorted_rows(
        documents(spark, enumerate(toxic_texts + clean_texts)).select(
            "doc_id", model.score("text")
        )
    )
    scores = [score for _, score in scored]
    assert [0.5 <= score <= 1 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)
    assert scores[len(toxic_texts) + 3 :][:3] == [0, 0, 0]


def test_very_long_labelled_text_does_not_stall_training(spark):
    texts = [
        text_of(0, 1_000_000),
        generate_toxic_text(1, ["a", "e"]),
        generate_toxic_text(2, ["i", "o"]),
        generate_toxic_text(3, ["u", "y"]),
    ]
    model = train_network(
        to_string_array(texts), np.array([0, 1, 1, 1]), SMALL_NETWORK_SETTINGS
    )
    actual = collect_sorted_rows(
        documents(spark, enumerate(texts)).select("doc_id", model.score("text") >= 0.5)
    )
    assert actual == [(0, False), (1, True), (2, True), (3, True)]


@pytest.mark.parametrize(
    ("known", "toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_handles_single_class_or_empty_labels(spark, known, toxic):
    docs_df = documents(spark, [(1, "some words")])
    assert (
        docs_df.select(
            fit_toxicity_model(docs_df, labels(spark, known)).score("text")
        ).first()[0]
        >= 0.5
    ) == toxic


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        collect_sorted_rows(
            docs_df.select(
                fit_toxicity_model(docs_df, labels(spark, [(1, 1)])).score("text")
            )
        )
        == []
    )


def test_held_out_accuracy(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, dataset_dir).where("held_out")
    predictions = held_out_df.join(
        queries.read_labels(spark, dataset_dir, "toxic"), "doc_id"
    ).toPandas()
    assert (predictions.predicted == predictions.label).groupby(
        predictions.label
    ).mean().min() >= 0.9
