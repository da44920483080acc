"""Read and write queries that run against a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators.columns import (
    union_with_label,
    add_ingestion_metadata,
    drop_ingested_at,
)
from lapledger.operators.joins import unstored
from lapledger.schemas import (
    ACTIVITY_FIELDS,
    DOUBLE,
    FLAG,
    HISTORY,
    LISTING,
    listing_endpoint,
)
from lapledger.sources import files, paging
from lapledger.sources.dataset import Dataset
from lapledger.sources.flatten import get_first_observations
from lapledger.sources.responses import usable


def source_paged(spark: SparkSession, folder: str) -> DataFrame:
    """Read each run's paginated listing up to the first partial or missing page.

    Returns one row per listed id with its page and position. ``complete`` is true if the listing reached
    a partial page.
    """
    return paging.read_paged(Dataset(spark, folder).listings())


def load_listing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the listing responses as JSON files, then load all activity observations from the archive alone."""
    dataset = Dataset(spark, folder)
    archive_path = f"{dataset.workspace}/listing_files"
    files.write_response_files(dataset.responses(LISTING), archive_path)
    return files.load_listings(
        spark, archive_path, dataset.output("sightings"), dataset.output("quarantine")
    )


def append_new_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Append new activities with heart rate and commute columns, and return the history with its evolved schema.

    Existing rows aren't rewritten, and read as null in both columns.
    """
    dataset = Dataset(spark, folder)
    extra_columns = {"average_heartrate": DOUBLE, "commute": FLAG}
    activities = get_first_observations(
        usable(dataset.responses(LISTING), listing_endpoint(*extra_columns))
    )
    typed_df = activities.withColumns(
        {
            name: activities[name].try_cast(dtype)
            for name, dtype in extra_columns.items()
        }
    )
    history = dataset.working_table(HISTORY)
    history.append(
        add_ingestion_metadata(
            unstored(typed_df, history.read(), HISTORY.account_key),
            HISTORY,
            extra=list(extra_columns),
        )
    )
    return drop_ingested_at(history.read())


def read_or_init(spark: SparkSession, folder: str) -> DataFrame:
    """Call ``read_or_create`` on an existing, a missing and a newly created history table.

    Only the second call writes. ``call_no`` identifies the call that returned each row.
    """
    dataset = Dataset(spark, folder)
    activities = add_ingestion_metadata(
        get_first_observations(dataset.listings()), HISTORY
    )
    new_table = dataset.output("new_history")
    results_by_call = {
        1: dataset.working_table(HISTORY).read_or_create(activities),
        2: new_table.read_or_create(activities),
        3: new_table.read_or_create(dataset.stored(HISTORY)),
    }
    return union_with_label("call_no", results_by_call).select(
        "call_no", *HISTORY.account_key, *ACTIVITY_FIELDS
    )
