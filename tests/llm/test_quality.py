import numpy as np
import pytest

from lapledger.llm import queries
from lapledger.llm.boosting import Boosting, sigmoid
from lapledger.llm.quality import (
    STATISTICS,
    compute_document_statistics,
    fit_quality_model,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    to_string_array,
    text_of,
)


def test_computes_statistics_for_short_text():
    empty_row, row = compute_document_statistics(
        to_string_array(["", "Go go\nto 42!\nto 42!"])
    )
    actual = dict(zip(STATISTICS, row))
    assert not empty_row.any()
    expected = {
        "upper_case": 1 / 19,
        "digits": 4 / 19,
        "words": 6,
        "word_length": 14 / 6,
        "stutter": 1 / 6,
        "repeated_words": 3 / 6,
        "repeated_trigrams": 0,
        "words_per_line": 2,
        "repeated_lines": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "same", "same"]
    unbatched = np.concatenate(
        [compute_document_statistics(to_string_array([text])) for text in texts]
    )
    assert np.allclose(compute_document_statistics(to_string_array(texts)), unbatched)


def test_boosting_learns_interaction_and_matches_recursive_traversal():
    rows = np.random.default_rng(0).normal(size=(3_000, 4))
    targets = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.4)).astype(int)
    model = Boosting().fit(rows[:2_500], targets[:2_500])
    scores = model.probabilities(rows[2_500:])
    assert ((scores >= 0.5) == targets[2_500:]).mean() > 0.96

    def predict_tree(row, features, thresholds, leaves, node=0):
        if node >= len(features):
            return leaves[node - len(features)]
        return predict_tree(
            row,
            features,
            thresholds,
            leaves,
            2 * node + (2 if row[features[node]] > thresholds[node] else 1),
        )

    trees = list(zip(model.features, model.thresholds, model.leaves))
    assert np.allclose(
        scores,
        [
            sigmoid(model.bias + sum(predict_tree(row, *tree) for tree in trees))
            for row in rows[2_500:]
        ],
    )


def test_fits_and_scores_edge_case_rows(spark):
    rows = [
        (i, text_of(i, 30 + i) if i % 2 else "BUY!! " * (30 + i)) for i in range(80)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        rows[1],
        (None, rows[1][1]),
        (200, text_of(0, 400_000)),
        (201, "BUY!! " * 400_000),
    ]
    labels_df = labels(
        spark,
        [
            *((i, i % 2) for i in range(80)),
            (1, 0),
            (None, 1),
            (100, 0),
            (101, None),
            (999, 1),
        ],
    )
    docs_df = documents(spark, rows)
    scored = collect_sorted_rows(
        docs_df.select(
            "doc_id", fit_quality_model(docs_df, labels_df, max_rows=60).score("text")
        )
    )
    scores = dict(scored)
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    assert all((scores[i] >= 0.5) == i % 2 for i in range(80))
    assert scores[None] == scores[1] and scores[100] == scores[101]
    assert scores[200] > 0.5 > scores[201]


@pytest.mark.parametrize(
    ("known", "score"), [([], 1 / 2), ([(1, 1)], 2 / 3), ([(1, 0)], 1 / 3)]
)
def test_falls_back_to_smoothed_prior_with_too_few_labels(spark, known, score):
    docs_df = documents(spark, [(1, "a")])
    assert docs_df.select(
        fit_quality_model(docs_df, labels(spark, known)).score("text")
    ).first()[0] == pytest.approx(score)


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        collect_sorted_rows(
            docs_df.select(
                fit_quality_model(docs_df, labels(spark, [(1, 1)])).score("text")
            )
        )
        == []
    )


def test_held_out_accuracy(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    held_out_df = queries.quality_scores(spark, dataset_dir).where("held_out")
    predictions = held_out_df.join(
        queries.read_labels(spark, dataset_dir, "quality"), "doc_id"
    ).toPandas()
    assert (predictions.predicted == predictions.label).groupby(
        predictions.label
    ).mean().min() >= 0.9
