"""Flatten parsed payloads into rows for the stored tables.

Flattening preserves the response metadata columns, so callers can still select by time or by run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_contains,
    arrays_zip,
    col,
    inline,
    posexplode,
    when,
)

from lapledger.functions.identifiers import composite_id
from lapledger.operators.ranking import first_per_key, last_per_key
from lapledger.schemas import CALL_ORDER, DETAILS, HISTORY, OBSERVATION_ORDER

# Maps each column of the detail table to its field path in the effort payload.
DETAIL_PATHS = {
    "returned_segment": "id",
    "segment_name": "name",
    "returned_activity": "activity.id",
    "activity_name": "activity.name",
    "activity_type": "activity.type",
    "segment_elevation_high": "segment.elevation_high",
    "segment_elevation_low": "segment.elevation_low",
    "segement_distance": "segment.distance",
    "activity_max_speed": "activity.max_speed",
    "activity_avg_speed": "activity.average_speed",
    "activity_start_date": "activity.start_date",
    "segment_pr_date": "athlete_segment_stats.pr_date",
    "segment_pr_time": "athlete_segment_stats.pr_elapsed_time",
}


def sightings(listings: DataFrame) -> DataFrame:
    """Explode listings into one history row per element with an id, adding its 1-based ``position`` on the page."""
    response_columns = listings.drop("payload").columns
    return (
        listings.select(
            *response_columns, posexplode("payload").alias("index", "element")
        )
        .select(*response_columns, (col("index") + 1).alias("position"), "element.*")
        .withColumnsRenamed({"id": "activity_ids", "name": "activity_name"})
        .where(col("activity_ids").isNotNull())
    )


def get_first_observations(
    listings: DataFrame, order_by: Sequence[str] = OBSERVATION_ORDER
) -> DataFrame:
    """Return the first listing observation for each account and activity."""
    return first_per_key(sightings(listings), HISTORY.account_key, order_by)


def get_latest_observations(listings: DataFrame) -> DataFrame:
    """Return the latest listing observation for each account and activity."""
    return last_per_key(sightings(listings), HISTORY.account_key, OBSERVATION_ORDER)


def ledger_rows(activities: DataFrame) -> DataFrame:
    """Project history rows or observations onto the ledger's key columns."""
    return activities.select("account_id", col("activity_ids").alias("activity_id"))


def effort_rows(responses: DataFrame) -> DataFrame:
    """Explode activity responses into one (``segment_id``, ``activity_id``) row per effort.

    If no effort references the requested activity, the response also produces a *placeholder* with a null
    ``segment_id``, which marks the activity as fetched so that it isn't requested again.
    """
    efforts = col("payload.segment_efforts")
    requested_id = col("request_key")
    parent_ids = efforts["activity"]["id"]
    activity_ids = when(array_contains(parent_ids, requested_id), parent_ids).otherwise(
        array_append(parent_ids, requested_id)
    )
    # arrays_zip pads the shorter array with null, which produces the placeholder.
    id_pairs = arrays_zip(efforts["id"], activity_ids)
    return responses.select(
        "*", inline(id_pairs).alias("segment_id", "activity_id")
    ).drop("payload")


def drop_placeholders(efforts: DataFrame) -> DataFrame:
    return efforts.where(col("segment_id").isNotNull())


def placeholders(efforts: DataFrame) -> DataFrame:
    return efforts.where(col("segment_id").isNull())


def with_joint_id(efforts: DataFrame) -> DataFrame:
    return efforts.withColumn(
        "activity_segment_jointid", composite_id(col("segment_id"), col("activity_id"))
    )


def detail_rows(responses: DataFrame) -> DataFrame:
    """Flatten each effort response into one detail row."""
    columns = {name: col(f"payload.{path}") for name, path in DETAIL_PATHS.items()}
    return responses.withColumns(columns).drop("payload")


def get_latest_details(responses: DataFrame) -> DataFrame:
    """Return one detail row per account and effort, taking every column from its latest response."""
    return last_per_key(detail_rows(responses), DETAILS.account_key, CALL_ORDER)
