"""Tests for model performance against simple baselines on held-out data, and for edge-case inputs."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lapledger.analytics.views import (
    SEGMENT_KEY,
    get_dated_activities,
    filter_known_segments,
)
from lapledger.functions.dates import parse_timestamp
from lapledger.models import queries
from lapledger.models.classifiers import predict_no_efforts, predict_sports
from lapledger.models.duration import predict_durations
from lapledger.models.features import TEST_FROM
from lapledger.models.recommend import generate_recommendations
from lapledger.models.terrain import cluster_by_terrain
from lapledger.schemas import DETAILS, EFFORTS, HISTORY
from lapledger.sources.dataset import Dataset
from tests.builders import detail_row, effort_row, make_dataframe, history_row
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("scalable_plans")

PAST = "2024-01-01T00:00:00Z"
LATER = "2024-06-01T00:00:00Z"


@pytest.fixture
def data(spark, data_dir) -> Dataset:
    return Dataset(spark, str(data_dir / "sf0.1"))


def test_duration_model_beats_constant_speed_baseline(spark, data):
    distances_df = (
        get_dated_activities(data.stored(HISTORY))
        .where("distance > 0")
        .select("activity_ids", "distance")
    )
    predictions = distances_df.join(
        queries.predict_moving_time(spark, data.folder), "activity_ids", "full"
    ).toPandas()
    assert (predictions.distance > 0).all() and (
        predictions.predicted_seconds > 0
    ).all()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]

    def median_relative_error(predicted) -> float:
        return (abs(predicted - test.moving_time) / test.moving_time).median()

    assert (
        median_relative_error(test.predicted_seconds)
        <= median_relative_error(
            test.distance / (train.distance / train.moving_time).median()
        )
        / 2
    )


def test_sport_classifier_beats_majority_class_baseline(spark, data):
    predictions = queries.classify_sport(spark, data.folder).toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    baseline_accuracy = (test.sport_type == train.sport_type.mode()[0]).mean()
    assert (test.sport_type == test.predicted_sport).mean() >= baseline_accuracy + 0.3


def test_no_efforts_classifier_meets_roc_auc_threshold(spark, data):
    test = (
        queries.predict_effortless(spark, data.folder)
        .where("split = 'test'")
        .toPandas()
    )
    num_positives = test.effortless.sum()
    u_statistic = (
        test.probability.rank()[test.effortless].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert u_statistic / (num_positives * (len(test) - num_positives)) >= 0.75


@pytest.mark.parametrize(
    ("predict", "label", "other_value", "prediction"),
    [
        (predict_durations, "moving_time", 77, "predicted_seconds"),
        (predict_sports, "sport_type", "Other", "predicted_sport"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, data, predict, label, other_value, prediction
):
    history_df = data.stored(HISTORY)
    modified_label = when(
        parse_timestamp("start_date") >= TEST_FROM, other_value
    ).otherwise(col(label))
    relabelled_df = history_df.withColumn(label, modified_label).repartition(3)
    before, after = (
        collect_sorted_rows(predict(df), "activity_ids", prediction)
        for df in (history_df, relabelled_df)
    )
    assert after == before


def test_models_learn_rare_sports_at_high_cardinality(spark):
    def make_activity(sport: int, index: int, start_date: str) -> dict:
        seconds = 1_800 + 400 * index
        metrics = {"distance": seconds * 1.03**sport, "moving_time": seconds}
        return history_row(
            100 * sport + index,
            start_date=start_date,
            sport_type=f"Sport {sport}",
            **metrics,
        )

    train_rows = [
        make_activity(sport, index, PAST)
        for sport in range(100)
        for index in range(1, 9 if sport < 64 else 4)
    ]
    history_df = make_dataframe(
        spark,
        HISTORY.schema,
        train_rows + [make_activity(sport, 0, LATER) for sport in range(100)],
    )
    assert (
        predict_sports(history_df)
        .where("split = 'test' AND predicted_sport = sport_type")
        .count()
        == 100
    )
    assert (
        predict_durations(history_df)
        .where("abs(predicted_seconds / moving_time - 1) > 0.25")
        .isEmpty()
    )

    efforts = [
        effort_row(row["activity_ids"] // 100 % 2 or None, row["activity_ids"])
        for row in train_rows
    ]
    probabilities_df = predict_no_efforts(
        history_df, make_dataframe(spark, EFFORTS.schema, efforts)
    )
    assert probabilities_df.where(
        "(probability > 0.5) != (activity_ids div 100 % 2 = 0)"
    ).isEmpty()


def test_models_return_valid_predictions_on_edge_case_data(spark, tangled_dir):
    assert all(
        0 < seconds < math.inf
        for *_, seconds in collect_sorted_rows(
            queries.predict_moving_time(spark, tangled_dir)
        )
    )
    assert all(
        0 <= probability <= 1
        for *_, probability in collect_sorted_rows(
            queries.predict_effortless(spark, tangled_dir)
        )
    )
    predictions = collect_sorted_rows(
        queries.classify_sport(spark, tangled_dir),
        "split",
        "sport_type",
        "predicted_sport",
    )
    assert (
        len(predictions)
        == get_dated_activities(Dataset(spark, tangled_dir).stored(HISTORY)).count()
    )
    assert {predicted for *_, predicted in predictions} <= {
        sport for split, sport, _ in predictions if split == "train"
    }


@pytest.mark.parametrize(
    "first_start", [PAST, LATER], ids=["one train row", "no train row"]
)
def test_models_handle_empty_or_single_row_training_set(spark, first_start):
    rows = [
        history_row(
            1, start_date=first_start, distance=900.0, moving_time=300, sport_type="Run"
        ),
        history_row(
            2,
            start_date=LATER,
            distance=1e-300,
            total_elevation_gain=1e300,
            sport_type="Unseen",
        ),
    ]
    history_df = make_dataframe(spark, HISTORY.schema, rows)
    assert collect_sorted_rows(predict_durations(history_df), "predicted_seconds") == [
        (1.0,),
        (300.0,),
    ]
    assert (
        collect_sorted_rows(predict_sports(history_df), "predicted_sport")
        == [("Run" if first_start == PAST else None,)] * 2
    )
    probabilities = collect_sorted_rows(
        predict_no_efforts(
            history_df, make_dataframe(spark, EFFORTS.schema, [effort_row(11, 1)])
        ),
        "probability",
    )
    assert probabilities == [(0.0 if first_start == PAST else 0.5,)] * 2


def test_four_terrain_clusters_explain_most_variance(spark, data):
    segments = queries.cluster_segments(spark, data.folder).toPandas()
    features = segments.assign(length=np.log(segments.segment_distance))[
        ["length", "grade"]
    ]
    features = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((features - features.groupby(segments.cluster_no).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(segments.cluster_no) == {0, 1, 2, 3}
    assert within_cluster_sse <= 0.4 * (features**2).to_numpy().sum()


@pytest.mark.parametrize(
    "distances", [[500.0, 500.0], [500.0, 500.0, 900.0], [500.0, 1e-320]]
)
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, distances):
    elevations = {"segment_elevation_high": 9.0, "segment_elevation_low": 5.0}
    rows = [
        detail_row(
            index, segment_name=str(index), segement_distance=distance, **elevations
        )
        for index, distance in enumerate(distances)
    ]
    assignments = collect_sorted_rows(
        cluster_by_terrain(make_dataframe(spark, DETAILS.schema, rows)),
        "segment_distance",
        "cluster_no",
    )
    assert len(assignments) == len(distances)
    assert (
        len(set(assignments))
        == len({cluster for _, cluster in assignments})
        == len(set(distances))
    )


def validate_and_score_suggestions(dataset: Dataset) -> tuple[int, int]:
    """Validate the recommendations and return hit counts for the model and a popularity baseline."""
    train_segments = defaultdict(set)
    test_segments = defaultdict(set)
    recommended = defaultdict(list)
    details_df = filter_known_segments(dataset.stored(DETAILS)).withColumn(
        "start", parse_timestamp("activity_start_date")
    )
    for account_id, start, *segment in collect_sorted_rows(
        details_df.dropna(subset="start"), "account_id", "start", *SEGMENT_KEY
    ):
        (train_segments if start < TEST_FROM else test_segments)[account_id].add(
            tuple(segment)
        )
    for account_id, rank, *segment in collect_sorted_rows(
        queries.recommend_segments(dataset.spark, dataset.folder)
    ):
        recommended[account_id].append(tuple(segment))
        assert rank == len(recommended[account_id])

    account_counts = Counter(
        segment for seen in train_segments.values() for segment in seen
    )
    by_popularity = sorted(
        account_counts, key=lambda segment: (-account_counts[segment], segment)
    )
    assert recommended.keys() <= train_segments.keys()
    hits = baseline_hits = 0
    for account_id, seen in train_segments.items():
        unseen = [segment for segment in by_popularity if segment not in seen]
        assert (
            len(set(recommended[account_id]).intersection(unseen))
            == len(recommended[account_id])
            == len(unseen[:10])
        )
        hits += len(test_segments[account_id].intersection(recommended[account_id]))
        baseline_hits += len(test_segments[account_id].intersection(unseen[:10]))
    return hits, baseline_hits


def test_recommendations_beat_popularity_baseline(data):
    hits, baseline_hits = validate_and_score_suggestions(data)
    assert hits > 1.5 * baseline_hits


def test_recommendations_are_complete_on_edge_case_data(
    spark, like_a_cluster, tangled_dir
):
    validate_and_score_suggestions(Dataset(spark, tangled_dir))


def test_held_out_rows_do_not_leak_into_recommendations(spark, tangled_dir):
    details_df = Dataset(spark, tangled_dir).stored(DETAILS)
    train_df = details_df.where(parse_timestamp("activity_start_date") < TEST_FROM)
    assert collect_sorted_rows(
        generate_recommendations(details_df)
    ) == collect_sorted_rows(generate_recommendations(train_df))


def test_recommendations_use_single_cooccurrence_with_popular_segment(spark):
    def make_detail(effort_id: int, account_id: int, segment_name: str) -> dict:
        return detail_row(
            effort_id,
            account_id,
            account_id=account_id,
            segment_name=segment_name,
            activity_start_date=PAST,
        )

    rows = [
        make_detail(account_id, account_id, "Main") for account_id in range(600)
    ] + [make_detail(1_000, 0, "Side")]
    rows += [
        make_detail(account_id, account_id, "Elsewhere")
        for account_id in range(600, 650)
    ]
    top_df = generate_recommendations(
        make_dataframe(spark, DETAILS.schema, rows), count=1
    ).where("account_id BETWEEN 1 AND 599")
    assert collect_sorted_rows(top_df, "segment_name") == [("Side",)] * 599
