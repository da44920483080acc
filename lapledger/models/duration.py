"""Regression model that predicts activity duration from distance, elevation gain, sport and account."""

import math
from datetime import datetime
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    when,
    zeroifnull,
)

from lapledger.analytics.views import get_dated_activities, sport
from lapledger.models.features import TEST_FROM, clamp, filter_training_rows, with_split
from lapledger.operators.joins import lookup_join
from lapledger.scratch import materialize

# A pace that deviates from the baseline by more than this factor is treated as a recording error or mislabelled sport.
_OUTLIER_FACTOR = 2.0

# Prior weight, in activities, for shrinking an account's pace towards the sport's baseline.
_PRIOR_ACTIVITIES = 2

# Penalties, in activities, that shrink the intercept, distance and steepness coefficients towards their priors.
_RIDGE_PENALTIES = (0.01, 1.0, 0.01)

# Fallback speed when there is no training data.
_DEFAULT_METRES_PER_SECOND = 3.0


def predict_durations(history: DataFrame, test_from: datetime = TEST_FROM) -> DataFrame:
    """Return ``predicted_seconds`` for every dated activity with a positive distance.

    Regresses log pace on log distance and steepness per sport, refits with outliers downweighted,
    then adds a bias term per account and sport. Sports and accounts can have high cardinality,
    so their coefficients are joined rather than collected to the driver.
    """
    df = with_split(
        get_dated_activities(history).where(col("distance") > 0),
        col("moving_time") > 0,
        test_from,
    )
    if filter_training_rows(df).isEmpty():
        return _format_predictions(df, col("distance") / _DEFAULT_METRES_PER_SECOND)

    baseline_log_pace = col("usual_pace")
    is_inlier = F.abs(_log_pace() - baseline_log_pace) < math.log(_OUTLIER_FACTOR)
    initial_fit_df = _with_baseline_pace(df.select("*", sport()), weight=lit(1.0))
    # Give outliers a small nonzero weight so that the refit has data even if every row is an outlier.
    df = _with_baseline_pace(
        initial_fit_df, weight=when(is_inlier, 1.0).otherwise(1e-3)
    )

    bias = F.sum(_log_pace() - baseline_log_pace) / (count("*") + _PRIOR_ACTIVITIES)
    account_biases = (
        filter_training_rows(df)
        .where(is_inlier)
        .groupBy("account_id", "sport")
        .agg(bias.alias("habit"))
    )
    with_bias_df = lookup_join(df, account_biases, ["account_id", "sport"], "left")
    return _format_predictions(
        with_bias_df, col("distance") * exp(baseline_log_pace + zeroifnull("habit"))
    )


def _log_pace() -> Column:
    return log("moving_time") - log("distance")


def _regression_terms() -> list[Column]:
    log_distance = log(clamp(col("distance"), 100.0, 300_000.0) / 10_000)
    return [
        lit(1.0),
        log_distance,
        clamp(zeroifnull("total_elevation_gain") / col("distance"), 0.0, 0.3),
    ]


def _with_baseline_pace(df: DataFrame, weight: Column) -> DataFrame:
    """Fit ``usual_pace`` per sport by weighted least squares.

    The global fit serves as the prior for each sport and as the fallback for unseen sports.
    """
    terms = _regression_terms()
    variables = [*terms, _log_pace()]
    products = {
        f"sum_{i}_{j}": variables[i] * variables[j]
        for i, j in combinations_with_replacement(range(len(variables)), 2)
    }
    weighted_sums = [
        F.sum(weight * product).alias(name) for name, product in products.items()
    ]
    sport_sums = materialize(
        filter_training_rows(df).groupBy("sport").agg(*weighted_sums)
    )
    global_sums = sport_sums.agg(*[F.sum(name).alias(name) for name in products])
    global_coefs = global_sums.select(
        _solve_ridge_coefficients([-math.log(_DEFAULT_METRES_PER_SECOND), 0.0, 0.0])
    ).first()[0]
    # Use a zero prior for distance: faster sports cover longer distances, so the global coefficient is confounded.
    sport_coefs = sport_sums.select(
        "sport",
        _solve_ridge_coefficients([global_coefs[0], 0.0, global_coefs[2]]).alias(
            "factors"
        ),
    )
    with_coefs_df = lookup_join(df, materialize(sport_coefs), ["sport"], "left")
    coefs = coalesce("factors", lit(global_coefs))
    return with_coefs_df.withColumn(
        "usual_pace", sum(term * coefs[i] for i, term in enumerate(terms))
    ).drop("factors")


def _solve_ridge_coefficients(priors: list[float]) -> Column:
    """Solve the three normal equations of a ridge regression using Cramer's rule."""

    def get_gram_entry(i: int, j: int) -> Column:
        return col(f"sum_{min(i, j)}_{max(i, j)}")

    def determinant(a: list[Column], b: list[Column], c: list[Column]) -> Column:
        return sum(a[i] * (b[i - 2] * c[i - 1] - b[i - 1] * c[i - 2]) for i in range(3))

    matrix_columns = [
        [get_gram_entry(i, j) + _RIDGE_PENALTIES[i] * (i == j) for i in range(3)]
        for j in range(3)
    ]
    rhs = [get_gram_entry(i, 3) + _RIDGE_PENALTIES[i] * priors[i] for i in range(3)]
    matrix_det = determinant(*matrix_columns)
    return array(
        *[
            determinant(*matrix_columns[:j], rhs, *matrix_columns[j + 1 :]) / matrix_det
            for j in range(3)
        ]
    )


def _format_predictions(df: DataFrame, seconds: Column) -> DataFrame:
    predicted_seconds = F.round(clamp(seconds, 1.0, 1e15), 1).alias("predicted_seconds")
    return df.select("activity_ids", "split", "moving_time", predicted_seconds)
