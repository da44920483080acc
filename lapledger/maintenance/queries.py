"""Maintenance jobs that run on a working copy of a dataset folder."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lapledger.maintenance import deletions, edits, repairs, retention
from lapledger.operators.columns import count_rows_by_key
from lapledger.schemas import DETAILS, EFFORT, EFFORTS, HISTORY
from lapledger.scratch import materialize
from lapledger.sources.dataset import Dataset
from lapledger.sources.lake import Lake, Snapshot

RESTORE_POINT = datetime(2024, 6, 1, tzinfo=timezone.utc)


def upsert_activity_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the listings into the history table to pick up upstream edits.

    Returns the merged history with the ``action`` taken for each activity.
    """
    dataset = Dataset(spark, folder)
    return edits.merge_listings(dataset.working_table(HISTORY), dataset.listings())


def activity_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Write an SCD Type 2 table with one version of each activity per edit.

    A version is valid from when it was first seen until the next version was first seen.
    """
    dataset = Dataset(spark, folder)
    return dataset.output("activity_versions").overwrite(
        edits.build_version_history(dataset.listings())
    )


def refresh_pr_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Update the personal record fields in the details table from newer responses.

    The sync stores these fields as of fetch time and never updates them. Returns the efforts that changed.
    """
    dataset = Dataset(spark, folder)
    return edits.refresh_records(
        dataset.working_table(DETAILS), dataset.responses(EFFORT)
    )


def purge_deleted_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Delete activities that are no longer listed upstream from all four tables.

    Returns one row per deleted activity, with the number of rows removed from each table.
    """
    dataset = Dataset(spark, folder)
    return deletions.purge(dataset.working_lake(), dataset.listings())


def repair_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Remove or replace the placeholder rows of activities that have efforts."""
    dataset = Dataset(spark, folder)
    return repairs.resolve_placeholders(dataset.working_table(EFFORTS), dataset.api)


def compact_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Compact all four tables and deduplicate them by key.

    Keeps the first ingested row for each key. Returns dropped row counts per table and account.
    """
    return repairs.compact(Dataset(spark, folder).working_lake())


def overwrite_typed_details(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the details table in place with typed date and timestamp columns.

    No rows are dropped. Unparseable date strings become null.
    """
    typed_df = repairs.retype_details(Dataset(spark, folder).working_table(DETAILS))
    return typed_df.select("account_id", *typed_df.drop("account_id").columns)


def rollback_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back all four tables to ``RESTORE_POINT`` and archive the rows ingested after it.

    A key that was only re-ingested after the restore point keeps its older rows and is not fetched again.
    """
    dataset = Dataset(spark, folder)
    return retention.roll_back(
        dataset.working_lake(),
        Lake.under(spark, f"{dataset.workspace}/rolled_back"),
        RESTORE_POINT,
    )


def expire_replaced_data(spark: SparkSession, folder: str) -> DataFrame:
    """Verify expiry: load, deduplicate and append to each table, expire, then count the raw Parquet rows.

    ``rows_plain`` equals ``rows_current`` if expiry removed exactly the superseded initial load.
    """
    dataset = Dataset(spark, folder)
    is_initial_load = col("ingested_at") < RESTORE_POINT
    lake = Lake.under(spark, dataset.workspace)
    replaced_dfs = []
    for table, df in zip(lake, dataset.snapshot()):
        replaced_dfs.append(table.append(df.where(is_initial_load)))
        table.overwrite(table.read().distinct())
        table.append(df.where(~is_initial_load))

    group_cols = ["table_name", "account_id"]
    replaced_keys = Snapshot(*replaced_dfs).stacked_keys()
    current_keys = lake.snapshot().stacked_keys()
    counts = materialize(
        count_rows_by_key(
            group_cols, rows_replaced=replaced_keys, rows_current=current_keys
        )
    )
    retention.expire(lake)
    parquet_keys = Snapshot(
        *[spark.read.parquet(table.location) for table in lake]
    ).stacked_keys()
    parquet_stats = parquet_keys.groupBy(*group_cols).agg(
        count("*").alias("rows_plain"), F.max("ingested_at").alias("newest_ingested_at")
    )
    return counts.join(parquet_stats, group_cols, "left").fillna(0, ["rows_plain"])
