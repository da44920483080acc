"""Idempotent, insert-only writes.

Rows are checked against the keys of their own target table, so retrying an interrupted run inserts
no duplicates. The write is skipped if there are no new rows. Each function returns the rows it appended.
"""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lapledger.functions.dates import utc_now
from lapledger.operators.columns import add_ingestion_metadata
from lapledger.operators.joins import (
    build_range_filter,
    find_existing_keys,
    find_missing_keys,
    unstored,
)
from lapledger.schemas import DETAILS, EFFORTS, HISTORY, LEDGER, TableSpec
from lapledger.scratch import materialize
from lapledger.sources.flatten import (
    effort_rows,
    get_latest_details,
    ledger_rows,
    with_joint_id,
)
from lapledger.sources.lake import Lake
from lapledger.sources.tables import Table

AfterWriteHook = Callable[[TableSpec], None]
"""Progress callback, invoked once a table is up to date. Raising an exception aborts the job at that point."""


class NewActivities(NamedTuple):
    history: DataFrame
    ledger: DataFrame


def insert_new_activities(
    lake: Lake,
    activities: DataFrame,
    run_at: datetime | None = None,
    after_write: AfterWriteHook = lambda spec: None,
    small_batch: bool = False,
) -> NewActivities:
    """Append missing activities to the history and then to the ledger. Expects one row per activity.

    Both existence checks share one shuffle of the input, and only activities missing from either table are kept.
    With ``small_batch``, the input is materialized first, so only its id range is read and only its ids are shuffled.
    """
    run_at = run_at or utc_now()
    activities = materialize(activities) if small_batch else activities
    range_filter = (
        build_range_filter(activities, "activity_ids") if small_batch else None
    )

    def read_existing_ids(table: Table, spec: TableSpec, flag_column: str) -> DataFrame:
        ids = table.read().select(
            "account_id", col(spec.activity_column).alias("activity_ids")
        )
        ids = (
            find_existing_keys(activities, ids.where(range_filter), HISTORY.account_key)
            if small_batch
            else ids.distinct()
        )
        return ids.withColumn(flag_column, lit(True))

    missing_from_history = col("in_history").isNull()
    missing_from_ledger = col("in_ledger").isNull()
    new_activities = materialize(
        activities.join(
            read_existing_ids(lake.history, HISTORY, "in_history"),
            list(HISTORY.account_key),
            "left",
        )
        .join(
            read_existing_ids(lake.ledger, LEDGER, "in_ledger"),
            list(HISTORY.account_key),
            "left",
        )
        .where(missing_from_history | missing_from_ledger)
        .sortWithinPartitions("activity_ids")
    )
    history = lake.history.append_if_any(
        add_ingestion_metadata(
            new_activities.where(missing_from_history), HISTORY, run_at
        )
    )
    after_write(HISTORY)
    ledger = lake.ledger.append_if_any(
        add_ingestion_metadata(
            ledger_rows(new_activities.where(missing_from_ledger)), LEDGER, run_at
        )
    )
    after_write(LEDGER)
    return NewActivities(history, ledger)


def insert_new_efforts(
    table: Table, responses: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Deduplicate the efforts and placeholders from the responses and append those not already in the table."""
    new_efforts = find_missing_keys(
        effort_rows(responses), table.read(), EFFORTS.account_key
    )
    return table.append_if_any(
        add_ingestion_metadata(with_joint_id(new_efforts), EFFORTS, run_at)
    )


def insert_new_details(
    table: Table, responses: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Deduplicate the details from the responses and append those not already in the table."""
    new_details = unstored(
        get_latest_details(responses), table.read(), DETAILS.account_key
    )
    return table.append_if_any(add_ingestion_metadata(new_details, DETAILS, run_at))
