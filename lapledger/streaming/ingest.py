"""Streaming versions of the three sync stages. The target tables are their only state.

Micro-batches must be processed in arrival order, so that the first response to arrive is kept regardless
of batch boundaries. The ingestion timestamp is ``run_at`` if given, otherwise the batch's processing time.
"""

from datetime import datetime

from pyspark.sql.functions import min_by

from lapledger.operators.columns import union_by_name, add_ingestion_metadata
from lapledger.operators.joins import find_missing_keys, unstored
from lapledger.operators.ranking import first_per_key
from lapledger.plans.store import insert_new_activities
from lapledger.schemas import ACTIVITY, DETAILS, EFFORT, EFFORTS, LEDGER, LISTING
from lapledger.scratch import materialize
from lapledger.sources import flatten
from lapledger.sources.lake import Lake
from lapledger.sources.responses import (
    ResponseReader,
    get_valid_responses,
    classify_responses,
    get_rejected_responses,
    usable,
)
from lapledger.sources.tables import Table
from lapledger.streaming.runner import Inbox, StreamJob
from lapledger.streaming.upserts import compact_table, get_affected_rows


def ingest_activities(
    inbox: Inbox, lake: Lake, run_at: datetime | None = None
) -> StreamJob:
    """Append each newly listed activity to the history and ledger tables, unless already present."""

    def process_batch(read_responses: ResponseReader, batch_id: int) -> None:
        activities = flatten.get_first_observations(
            usable(read_responses(LISTING), LISTING), ["response_id", "position"]
        )
        insert_new_activities(lake, activities, run_at, small_batch=True)

    def compact_tables() -> None:
        compact_table(lake.history, "activity_ids")
        compact_table(lake.ledger, "activity_id")

    return StreamJob(inbox, [LISTING], process_batch, compact_tables)


def ingest_efforts(
    inbox: Inbox, efforts: Table, run_at: datetime | None = None
) -> StreamJob:
    """Append new efforts, plus a placeholder for each activity whose first valid response has no efforts."""
    activity_key = LEDGER.account_key

    def process_batch(read_responses: ResponseReader, batch_id: int) -> None:
        flattened_efforts = flatten.effort_rows(
            usable(read_responses(ACTIVITY), ACTIVITY)
        )
        batch_df = materialize(
            flattened_efforts.select(*EFFORTS.account_key, "response_id")
        )
        existing_keys = materialize(
            get_affected_rows(
                efforts.read().select(*EFFORTS.account_key).distinct(),
                batch_df,
                activity_key,
            )
        )
        first_per_activity = batch_df.groupBy(*activity_key).agg(
            min_by("segment_id", "response_id").alias("segment_id")
        )
        new_placeholders = unstored(
            flatten.placeholders(first_per_activity), existing_keys, activity_key
        )
        new_keys = find_missing_keys(
            union_by_name([flatten.drop_placeholders(batch_df), new_placeholders]),
            existing_keys,
            EFFORTS.account_key,
        )
        efforts.append_if_any(
            add_ingestion_metadata(
                flatten.with_joint_id(new_keys), EFFORTS, run_at
            ).sortWithinPartitions("activity_id")
        )

    return StreamJob(
        inbox, [ACTIVITY], process_batch, lambda: compact_table(efforts, "activity_id")
    )


def ingest_details(
    inbox: Inbox, details: Table, quarantine: Table, run_at: datetime | None = None
) -> StreamJob:
    """Append each effort's details from its first valid response, and quarantine invalid responses."""

    def process_batch(read_responses: ResponseReader, batch_id: int) -> None:
        batch_df = materialize(classify_responses(read_responses(EFFORT), EFFORT))
        quarantine.append_missing(get_rejected_responses(batch_df), ["response_id"])
        first_details = first_per_key(
            flatten.detail_rows(get_valid_responses(batch_df)),
            DETAILS.account_key,
            ["response_id"],
        )
        details.append_missing(
            add_ingestion_metadata(first_details, DETAILS, run_at), DETAILS.account_key
        )

    def compact_tables() -> None:
        compact_table(details, "returned_segment")
        compact_table(quarantine, "response_id")

    return StreamJob(inbox, [EFFORT], process_batch, compact_tables)
