"""Detect and purge activities that were deleted upstream.

The API doesn't report deletions. An activity is considered deleted only if it is missing from a *complete*
listing that started after the activity was stored, and from every listing since.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, size

from lapledger.limits import PAGE_SIZE
from lapledger.operators.columns import count_rows_by_key
from lapledger.operators.joins import lookup_join, anti_join
from lapledger.plans.store import AfterWriteHook
from lapledger.schemas import DETAILS, EFFORTS, HISTORY, LEDGER
from lapledger.scratch import materialize
from lapledger.sources.lake import Lake
from lapledger.sources.paging import RUN_KEY, find_last_pages

_REMOVED_COUNT_COLUMNS = {
    LEDGER: "ledger_rows",
    HISTORY: "history_rows",
    EFFORTS: "effort_rows",
    DETAILS: "detail_rows",
}


def find_deleted_activities(
    ledger: DataFrame, listings: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return stored activities deleted upstream, with the start time of the latest complete run (``checked_at``)."""
    pages = materialize(
        listings.select(
            *RUN_KEY,
            "page_no",
            "fetched_at",
            size("payload").alias("length"),
            col("payload.id").alias("ids"),
        )
    )
    latest_complete_runs = (
        pages.groupBy(*RUN_KEY)
        .agg(F.min("fetched_at").alias("started_at"))
        .join(find_last_pages(pages, page_size).where("complete"), list(RUN_KEY))
        .groupBy("account_id")
        .agg(F.max("started_at").alias("checked_at"))
    )
    key = list(LEDGER.account_key)
    last_seen = (
        pages.withColumn("activity_id", explode("ids"))
        .groupBy(*key)
        .agg(F.max("fetched_at").alias("seen_at"))
    )
    stored = ledger.groupBy(*key).agg(F.min("ingested_at").alias("stored_at"))
    return (
        lookup_join(
            stored.join(last_seen, key, "left"), latest_complete_runs, ["account_id"]
        )
        .where(greatest("stored_at", "seen_at") < col("checked_at"))
        .select(*key, "checked_at")
    )


def purge(
    lake: Lake,
    listings: DataFrame,
    *,
    page_size: int = PAGE_SIZE,
    after_write: AfterWriteHook = lambda spec: None
) -> DataFrame:
    """Remove activities deleted upstream from all four tables, and return the removed row counts per activity.

    The ledger is rewritten last, so rerunning an interrupted purge still detects the deleted activities
    and completes it. Tables with no rows to delete aren't rewritten.
    """
    snapshot = dict(lake.snapshot().items())
    key = list(LEDGER.account_key)
    row_counts = count_rows_by_key(
        key,
        **{
            count_col: snapshot[spec].select(
                "account_id", col(spec.activity_column).alias("activity_id")
            )
            for spec, count_col in _REMOVED_COUNT_COLUMNS.items()
        },
    )
    deleted = materialize(
        find_deleted_activities(snapshot[LEDGER], listings, page_size).join(
            row_counts, key
        )
    )
    totals = deleted.agg(
        *[
            F.sum(count_col).alias(count_col)
            for count_col in _REMOVED_COUNT_COLUMNS.values()
        ]
    ).first()

    for spec, table in reversed(lake.items()):
        if totals[_REMOVED_COUNT_COLUMNS[spec]]:
            deleted_keys = deleted.withColumnRenamed(
                "activity_id", spec.activity_column
            )
            table.overwrite(
                anti_join(
                    snapshot[spec], deleted_keys, ["account_id", spec.activity_column]
                )
            )
        after_write(spec)
    return deleted
