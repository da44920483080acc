"""Apply upstream changes to rows that have already been ingested."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    first,
    lit,
    struct,
    when,
)

from lapledger.functions.dates import utc_now
from lapledger.operators.columns import union_by_name
from lapledger.operators.joins import lookup_join, salted_join, unstored
from lapledger.operators.ordered import max_measure, partition_ordered_groups, total
from lapledger.operators.ranking import deduplicate_by_ingestion_order, last_per_key
from lapledger.schemas import (
    ACTIVITY_FIELDS,
    CALL_ORDER,
    EFFORT,
    HISTORY,
    OBSERVATION_ORDER,
)
from lapledger.scratch import materialize
from lapledger.sources.flatten import detail_rows, get_latest_observations, sightings
from lapledger.sources.responses import usable
from lapledger.sources.tables import Table


def merge_listings(
    history: Table, listings: DataFrame, *, run_at: datetime | None = None
) -> DataFrame:
    """Upsert each activity's latest observation, leaving one row per activity.

    A stored row is updated only if the observation is newer and differs. The table is rewritten only if there
    are updates or duplicates; insert-only changes are appended. Returns the merged rows with the ``action``
    taken: inserted, updated or kept.
    """
    key = HISTORY.account_key
    all_rows = history.read()
    stored = deduplicate_by_ingestion_order(all_rows, key)
    fields = struct(*ACTIVITY_FIELDS)
    incoming = get_latest_observations(listings).select(
        *key, "fetched_at", fields.alias("incoming")
    )
    is_updated = (col("fetched_at") > col("ingested_at")) & (col("incoming") != fields)
    new_values = {
        **{name: col("incoming")[name] for name in ACTIVITY_FIELDS},
        "ingest_file_name": lit(HISTORY.label),
        "ingested_at": lit(run_at or utc_now()),
    }
    changes = materialize(
        incoming.join(stored, list(key), "left")
        .withColumn(
            "action",
            when(col("ingested_at").isNull(), "inserted").when(is_updated, "updated"),
        )
        .where(col("action").isNotNull())
        .withColumns(new_values)
        .select(*stored.columns, "action")
    )

    duplicate_keys = all_rows.groupBy(*key).count().where(col("count") > 1)
    if changes.where(col("action") == "updated").isEmpty() and duplicate_keys.isEmpty():
        history.append_if_any(changes.drop("action"))
    else:
        history.overwrite(
            union_by_name([unstored(stored, changes, key), changes.drop("action")])
        )
    merged = history.read().join(changes.select(*key, "action"), list(key), "left")
    return merged.select(
        *key, *ACTIVITY_FIELDS, coalesce("action", lit("kept")).alias("action")
    )


def build_version_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each activity: one row per run of consecutive observations with equal fields.

    Reverting an edit creates a third version. ``valid_to`` is null for the current version.
    """
    key = HISTORY.account_key
    observations = sightings(listings.dropDuplicates(["response_id"])).select(
        *key, *OBSERVATION_ORDER, *ACTIVITY_FIELDS
    )
    fields = struct(*ACTIVITY_FIELDS)
    is_new_version = ~col("previous.fields").eqNullSafe(fields)
    versioned = (
        partition_ordered_groups(observations, key, OBSERVATION_ORDER)
        .with_earlier(
            previous=max_measure(struct(*OBSERVATION_ORDER, fields.alias("fields")))
        )
        .with_earlier(started_before=total(is_new_version.cast("int")))
        .rows.withColumn(
            "own_version",
            (col("started_before") + is_new_version.cast("int")).cast("int"),
        )
    )

    # Also assign each version's first observation to the previous version, to set that version's valid_to.
    row_version = col("own_version")
    target_versions = when(
        is_new_version & (row_version > 1), array(row_version, row_version - 1)
    )
    in_version = col("version_no") == row_version
    return (
        versioned.withColumn(
            "version_no", explode(target_versions.otherwise(array(row_version)))
        )
        .groupBy(*key, "version_no")
        .agg(
            first(when(in_version, fields), ignorenulls=True).alias("fields"),
            count_if(in_version).alias("sightings"),
            F.min("fetched_at").alias("valid_from"),
            F.min(when(~in_version, col("fetched_at"))).alias("valid_to"),
        )
        .select(*key, "version_no", "fields.*", "sightings", "valid_from", "valid_to")
    )


def refresh_records(details: Table, effort_responses: DataFrame) -> DataFrame:
    """Update stored personal records from newer responses for the same account and segment.

    An effort's first ingested row is canonical, so that row and its exact duplicates are updated, in
    the two personal record columns only. Returns the old and new values of each updated effort.
    """
    segment_key = ["account_id", "segment_name", "segement_distance"]
    incoming = detail_rows(usable(effort_responses, EFFORT)).dropna(
        subset=[*segment_key, "segment_pr_time"]
    )
    latest = last_per_key(incoming, segment_key, CALL_ORDER).select(
        *segment_key,
        col("segment_pr_date").alias("new_pr_date"),
        col("segment_pr_time").alias("new_pr_time"),
        col("fetched_at").alias("reported_at"),
    )
    stored = details.read()
    row_key = ["returned_segment", "ingested_at"]
    has_changed = struct("segment_pr_date", "segment_pr_time") != struct(
        "new_pr_date", "new_pr_time"
    )
    updates = materialize(
        lookup_join(
            deduplicate_by_ingestion_order(stored, ["returned_segment"]),
            latest,
            segment_key,
        )
        .where((col("reported_at") > col("ingested_at")) & has_changed)
        .select(
            *row_key,
            "account_id",
            col("segment_pr_date").alias("old_pr_date"),
            col("segment_pr_time").alias("old_pr_time"),
            "new_pr_date",
            "new_pr_time",
            "reported_at",
        )
    )
    if not updates.isEmpty():
        is_unchanged = col("new_pr_time").isNull()
        new_values = {
            "segment_pr_date": when(is_unchanged, col("segment_pr_date")).otherwise(
                col("new_pr_date")
            ),
            "segment_pr_time": coalesce("new_pr_time", "segment_pr_time"),
        }
        joined = salted_join(
            stored,
            updates.select(*row_key, "new_pr_date", "new_pr_time"),
            row_key,
            "left",
        )
        details.overwrite(joined.withColumns(new_values).select(*stored.columns))
    return updates.drop("ingested_at")
