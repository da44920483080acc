"""Features and the train/test split shared by the activity models."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from lapledger.scratch import materialize

# Default split cutoff: models train on activities that started earlier, and the rest are held out for evaluation.
TEST_FROM = datetime(2024, 5, 1, tzinfo=timezone.utc)

# Sentinel for missing measurements. Valid values are non-negative, so a tree split can isolate it.
_MISSING_VALUE = -1.0


def with_split(
    activities: DataFrame, has_label: Column, test_from: datetime
) -> DataFrame:
    """Add a ``split`` column: train or test by start time, or unlabeled for rows without a label.

    The result is materialized because the models scan it repeatedly.
    """
    time_split = when(col("started_at") < test_from, "train").otherwise("test")
    df = activities.withColumn(
        "split", when(has_label, time_split).otherwise("unlabeled")
    )
    return materialize(
        df.drop(
            "activity_name",
            "start_date",
            "started_at",
            "ingest_file_name",
            "ingested_at",
        )
    )


def filter_training_rows(df: DataFrame) -> DataFrame:
    return df.where(col("split") == "train")


def clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def measurements() -> dict[str, Column]:
    """Return feature expressions by name: four raw measurements plus derived speeds, steepness and moving time ratio."""
    features = {
        "distance": col("distance"),
        "moving_time": col("moving_time"),
        "elapsed_time": col("elapsed_time"),
        "climb": col("total_elevation_gain"),
        "speed": try_divide("distance", "moving_time"),
        "overall_speed": try_divide("distance", "elapsed_time"),
        "steepness": try_divide("total_elevation_gain", "distance"),
        "moving_share": try_divide("moving_time", "elapsed_time"),
    }
    return {
        name: coalesce(clamp(value.cast("double"), 0.0, 1e9), lit(_MISSING_VALUE))
        for name, value in features.items()
    }
