"""Classifiers that predict an activity's sport and whether it has efforts from its measurements.

Sport is a free-text field with unbounded cardinality, so per-sport statistics stay in DataFrames.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log,
    posexplode,
    struct,
    xxhash64,
)

from lapledger.analytics.views import get_dated_activities, sport
from lapledger.models.features import (
    TEST_FROM,
    measurements,
    filter_training_rows,
    with_split,
)
from lapledger.operators.joins import lookup_join

# Each feature subset defines the axes of a grid. The empty subset puts all activities in a single cell.
_FEATURE_SUBSETS = (
    ("speed", "distance", "steepness"),
    ("speed", "steepness", "moving_share"),
    ("speed", "steepness"),
    ("speed", "distance", "steepness", "moving_share"),
    ("overall_speed", "elapsed_time", "climb"),
    ("distance", "moving_time"),
    (),
)

# Grid cell widths in log space, from coarse to fine.
_CELL_WIDTHS = [0.5, 0.25, 0.1, 0.02, 0.002]

# Use wider cells for features with high variance within a sport.
_CELL_WIDTH_MULTIPLIERS = {
    "distance": 4,
    "moving_time": 4,
    "elapsed_time": 4,
    "steepness": 6,
    "climb": 6,
}

# Store votes as integer millionths so that sums and ties don't depend on summation order.
_VOTE_UNIT = 1_000_000

# Prior weight, in activities, for smoothing a sport's no-effort rate towards the global rate.
_PRIOR_ACTIVITIES = 10

_ROWS_PER_TASK = 500_000
_MIN_TASKS = 8


def predict_sports(history: DataFrame, test_from: datetime = TEST_FROM) -> DataFrame:
    """Return ``predicted_sport`` for every dated activity, to suggest missing labels and flag incorrect ones.

    Each activity is binned into one cell per grid. Each cell votes for its most frequent training label,
    weighted by the cell's purity, so a rare sport can still be predicted in a small region that it dominates.
    """
    df = with_split(
        get_dated_activities(history), col("sport_type").isNotNull(), test_from
    )
    purity = F.max("count") / (F.sum("count") + 1)
    cell_votes = (
        _assign_grid_cells(filter_training_rows(df), "sport_type")
        .groupBy("cell", "sport_type")
        .count()
        .groupBy("cell")
        .agg(
            _argmax("sport_type", "count").alias("choice"),
            ceil(_VOTE_UNIT * purity**3).alias("votes"),
        )
    )
    predictions = (
        lookup_join(_assign_grid_cells(df, "activity_ids"), cell_votes, ["cell"])
        .groupBy("activity_ids", "choice")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("activity_ids")
        .agg(_argmax("choice", "votes").alias("predicted_sport"))
    )
    return df.join(predictions, "activity_ids", "left").select(
        "activity_ids", "split", "sport_type", "predicted_sport"
    )


def _argmax(label_col: str, score_col: str) -> Column:
    """Return an aggregate that selects the highest-scoring label, breaking ties by ascending code point order."""
    return F.min(struct(-col(score_col), label_col))[label_col]


def _assign_grid_cells(df: DataFrame, passthrough_col: str) -> DataFrame:
    """Return one row per activity and grid with its cell ID. Zero and missing values get their own cells."""
    scaled_features = [
        coalesce(
            log(value) / _CELL_WIDTH_MULTIPLIERS.get(name, 1), value - 1_000
        ).alias(name)
        for name, value in measurements().items()
    ]
    per_width_df = df.select(passthrough_col, *scaled_features).select(
        "*", posexplode(lit(_CELL_WIDTHS)).alias("level", "width")
    )

    def build_cell_id(subset_index: int, feature_subset: Sequence[str]) -> Column:
        # Offset each grid by a different fraction of a cell so that cell boundaries don't align.
        offset = (col("level") * len(_FEATURE_SUBSETS) + subset_index + 1) * 0.618
        return xxhash64(
            lit(subset_index),
            "level",
            *[floor(col(name) / col("width") + offset) for name in feature_subset],
        )

    return per_width_df.select(
        passthrough_col,
        explode(
            array(*[build_cell_id(*grid) for grid in enumerate(_FEATURE_SUBSETS)])
        ).alias("cell"),
    )


def predict_no_efforts(
    history: DataFrame, efforts: DataFrame, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Predict the ``probability`` that fetching an activity yields only a placeholder, so it can be deprioritised.

    Trains a random forest on the measurements and each sport's smoothed no-effort rate in the training set.
    """
    labels = efforts.groupBy(col("activity_id").alias("activity_ids")).agg(
        (count("segment_id") == 0).alias("effortless")
    )
    activities = (
        get_dated_activities(history)
        .join(labels, "activity_ids", "left")
        .select("*", sport())
    )
    df = with_split(activities, col("effortless").isNotNull(), test_from)
    output_cols = ["activity_ids", "split", "effortless"]
    train_count, no_effort_count = (
        filter_training_rows(df).agg(count("*"), count_if("effortless")).first()
    )
    if train_count == 0:
        return df.select(*output_cols, lit(0.5).alias("probability"))

    global_rate = no_effort_count / train_count
    smoothed_rate = (count_if("effortless") + _PRIOR_ACTIVITIES * global_rate) / (
        count("*") + _PRIOR_ACTIVITIES
    )
    df = lookup_join(
        df,
        filter_training_rows(df).groupBy("sport").agg(smoothed_rate.alias("share")),
        ["sport"],
        "left",
    )
    features = array_to_vector(
        array(*measurements().values(), coalesce("share", lit(global_rate)))
    ).alias("features")
    label = (
        col("effortless")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )

    # Split candidates and bootstrap samples are drawn per partition. Partition and sort based only on the
    # training rows so that the model is reproducible regardless of other rows or task retries.
    train_df = filter_training_rows(df).select("activity_ids", features, label)
    train_df = train_df.repartition(
        train_count // _ROWS_PER_TASK + _MIN_TASKS, "activity_ids"
    ).sortWithinPartitions("activity_ids")
    classifier = RandomForestClassifier(
        numTrees=12,
        featureSubsetStrategy="0.5",
        maxDepth=6,
        maxBins=64,
        minInstancesPerNode=30,
        seed=1,
    )
    predictions = classifier.fit(train_df).transform(df.select(*output_cols, features))
    return predictions.select(
        *output_cols, vector_to_array(col("probability"))[1].alias("probability")
    )
