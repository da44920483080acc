"""Cleaned views of the stored tables, shared by the reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from lapledger.functions.dates import parse_timestamp
from lapledger.operators.ranking import deduplicate_by_ingestion_order

# The API's segment id isn't stored, so the exact name and distance serve as the natural key.
SEGMENT_KEY = ("segment_name", "segment_distance")


def deduplicate_activities(history: DataFrame) -> DataFrame:
    """Deduplicate activities by id, keeping the first ingested row."""
    return deduplicate_by_ingestion_order(history, ["activity_ids"])


def get_dated_activities(history: DataFrame) -> DataFrame:
    """Return deduplicated activities with a valid start date, parsed into ``started_at``."""
    activities = deduplicate_activities(history).withColumn(
        "started_at", parse_timestamp("start_date")
    )
    return activities.where(col("started_at").isNotNull())


def speeds(history: DataFrame) -> DataFrame:
    """Compute ``speed`` in m/s for deduplicated activities with a sport and a positive distance and moving time."""
    is_valid = (
        col("sport_type").isNotNull() & (col("distance") > 0) & (col("moving_time") > 0)
    )
    speed = try_divide("distance", "moving_time").alias("speed")
    return (
        deduplicate_activities(history)
        .where(is_valid)
        .select("activity_ids", "account_id", "sport_type", speed)
    )


def sport() -> Column:
    """Return the ``sport`` column for reports, replacing nulls with "unknown"."""
    return coalesce("sport_type", lit("unknown")).alias("sport")


def filter_known_segments(details: DataFrame) -> DataFrame:
    """Fix the misspelled distance column name and keep detail rows with non-null ``SEGMENT_KEY`` columns."""
    return details.withColumnRenamed("segement_distance", "segment_distance").where(
        col("segment_name").isNotNull() & col("segment_distance").isNotNull()
    )


def grade() -> Column:
    """Return an aggregate expression for a segment's rise per metre, null without a positive distance or elevations."""
    rise = F.max("segment_elevation_high") - F.min("segment_elevation_low")
    return when(col("segment_distance") > 0, rise / col("segment_distance")).alias(
        "grade"
    )
