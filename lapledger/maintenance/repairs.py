"""Cleanup operations that rewrite the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from lapledger.functions.arithmetic import sum_or_zero
from lapledger.functions.dates import parse_date, parse_timestamp
from lapledger.operators.columns import (
    union_by_name,
    add_ingestion_metadata,
    count_rows_by_key,
)
from lapledger.operators.joins import salted_join
from lapledger.operators.ranking import deduplicate_by_ingestion_order
from lapledger.plans.budget import build_request_keys
from lapledger.schemas import ACTIVITY, EFFORTS
from lapledger.scratch import materialize
from lapledger.sources.api import Api
from lapledger.sources.flatten import (
    effort_rows,
    placeholders,
    drop_placeholders,
    with_joint_id,
)
from lapledger.sources.lake import ROW_KEY, Lake
from lapledger.sources.tables import Table


def resolve_placeholders(
    efforts: Table, api: Api, *, run_at: datetime | None = None
) -> DataFrame:
    """Delete the placeholders of activities that have efforts, and report the action for each placeholder.

    A placeholder is *removed* if its activity already has stored efforts. Otherwise the activity is
    fetched again, and the placeholder is *replaced* if efforts are now available or *kept* if not.
    """
    stored_df = efforts.read()
    key_cols = ["account_id", "activity_id"]
    counts = count_rows_by_key(
        key_cols,
        placeholders=placeholders(stored_df),
        stored_efforts=drop_placeholders(stored_df),
    )
    placeholder_activities = materialize(counts.where(col("placeholders") > 0))

    request_keys = build_request_keys(
        placeholder_activities.where(col("stored_efforts") == 0), "activity_id"
    )
    fetched_efforts = drop_placeholders(
        effort_rows(api.answer(ACTIVITY, request_keys).chosen)
    )
    new_efforts = materialize(
        fetched_efforts.where(col("activity_id") == col("request_key"))
        .select(*EFFORTS.account_key)
        .distinct()
    )

    action = (
        when(col("stored_efforts") > 0, "removed")
        .when(col("count") > 0, "replaced")
        .otherwise("kept")
    )
    report = placeholder_activities.join(
        new_efforts.groupBy(*key_cols).count(), key_cols, "left"
    ).select(
        *key_cols,
        action.alias("action"),
        when(action == "kept", 0)
        .otherwise(col("placeholders"))
        .alias("placeholders_removed"),
        zeroifnull("count").alias("efforts_added"),
    )
    stale_placeholders = report.where(col("action") != "kept").select(
        *key_cols, "action"
    )
    if not stale_placeholders.isEmpty():
        should_keep = col("segment_id").isNotNull() | col("action").isNull()
        retained_df = (
            salted_join(stored_df, stale_placeholders, key_cols, "left")
            .where(should_keep)
            .select(*stored_df.columns)
        )
        efforts.overwrite(
            union_by_name(
                [
                    retained_df,
                    add_ingestion_metadata(with_joint_id(new_efforts), EFFORTS, run_at),
                ]
            )
        )
    return report


def compact(lake: Lake) -> DataFrame:
    """Deduplicate every table, keeping the first ingested row per key, and report dropped row counts.

    ``copies_dropped`` counts duplicates ingested with the retained row, and ``rewrites_dropped`` counts
    those ingested later. This also compacts the many small batches from scheduled runs into one.
    """
    original_snapshot = lake.snapshot()
    for table, (spec, df) in zip(lake, original_snapshot.items()):
        table.overwrite(deduplicate_by_ingestion_order(df, spec.account_key))

    group_cols = ["table_name", "account_id"]
    write_counts = count_rows_by_key(
        [*group_cols, *ROW_KEY, "ingested_at"],
        old=original_snapshot.stacked_keys(),
        new=lake.snapshot().stacked_keys(),
    )
    is_retained = col("new") > 0
    dropped_count = col("old") - col("new")
    return write_counts.groupBy(*group_cols).agg(
        F.sum("old").alias("rows_before"),
        F.sum("new").alias("rows_after"),
        sum_or_zero(when(is_retained, dropped_count)).alias("copies_dropped"),
        sum_or_zero(when(~is_retained, dropped_count)).alias("rewrites_dropped"),
        F.max(when(is_retained, col("ingested_at"))).alias("newest_kept_at"),
    )


def retype_details(details: Table) -> DataFrame:
    """Overwrite the details table with typed date columns and a correctly spelled distance column.

    The sync writes the original schema, so use this on an analysis copy or a table that is no longer synced.
    """
    typed_df = details.read().withColumns(
        {
            "activity_start_date": parse_timestamp("activity_start_date"),
            "segment_pr_date": parse_date("segment_pr_date"),
        }
    )
    column_renames = {
        "activity_start_date": "activity_started_at",
        "segment_pr_date": "pr_date",
        "segement_distance": "segment_distance",
    }
    return details.overwrite(typed_df.withColumnsRenamed(column_renames))
