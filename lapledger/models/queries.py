"""Jobs that train and apply the models on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.models import classifiers, duration, recommend, terrain
from lapledger.schemas import DETAILS, EFFORTS, HISTORY
from lapledger.sources.dataset import Dataset


def predict_moving_time(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the moving time of every activity with a distance, including those with no recorded time.

    ``split`` indicates whether a row was used for training, held out for evaluation, or has no
    label.
    """
    return duration.predict_durations(Dataset(spark, folder).stored(HISTORY))


def classify_sport(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each activity's sport from its measurements.

    Activity names are not used as features, so a prediction that differs from ``sport_type`` is
    independent evidence of an incorrect label.
    """
    return classifiers.predict_sports(Dataset(spark, folder).stored(HISTORY))


def predict_effortless(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each activity has no efforts."""
    dataset = Dataset(spark, folder)
    return classifiers.predict_no_efforts(
        dataset.stored(HISTORY), dataset.stored(EFFORTS)
    )


def cluster_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster segments into four terrain types."""
    return terrain.cluster_by_terrain(Dataset(spark, folder).stored(DETAILS))


def recommend_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten unvisited segments for each account."""
    return recommend.generate_recommendations(Dataset(spark, folder).stored(DETAILS))
