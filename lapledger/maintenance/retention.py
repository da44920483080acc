"""Load rollback and expiry of superseded data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lapledger.operators.columns import union_by_name
from lapledger.operators.joins import anti_join
from lapledger.plans.store import AfterWriteHook
from lapledger.sources.lake import ROW_KEY, Lake


def roll_back(
    lake: Lake,
    archive: Lake,
    restore_point: datetime,
    *,
    after_write: AfterWriteHook = lambda spec: None
) -> DataFrame:
    """Move rows ingested after ``restore_point`` to ``archive`` so that the sync fetches their keys again.

    Rows are archived before they are deleted, and loads that are already archived are skipped, so an
    interrupted rollback can be completed by rerunning it. Returns, per table and account, the number of
    rows removed and ``keys_reopened``, the number of keys with no remaining rows.
    """
    original_snapshot = lake.snapshot()
    is_after_restore_point = col("ingested_at") > restore_point
    for (spec, df), table, archive_table in zip(
        original_snapshot.items(), lake, archive
    ):
        if not df.where(is_after_restore_point).isEmpty():
            archive_table.append_if_any(
                anti_join(
                    df.where(is_after_restore_point),
                    archive_table.read(),
                    ["account_id", "ingested_at"],
                )
            )
            table.overwrite(df.where(~is_after_restore_point))
        after_write(spec)

    group_cols = ["table_name", "account_id"]
    kept_at = col("kept_at")
    retained_keys = (
        lake.snapshot().stacked_keys().withColumnRenamed("ingested_at", "kept_at")
    )
    return (
        union_by_name([original_snapshot.stacked_keys(), retained_keys])
        .groupBy(*group_cols, *ROW_KEY)
        .agg(
            count("ingested_at").alias("old"),
            count(kept_at).alias("new"),
            F.max(kept_at).alias("kept_at"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("old").alias("rows_before"),
            (F.sum("old") - F.sum("new")).alias("rows_removed"),
            F.sum("new").alias("rows_after"),
            count_if(col("new") == 0).alias("keys_reopened"),
            F.max(kept_at).alias("newest_kept_at"),
        )
    )


def expire(lake: Lake) -> list[str]:
    """Delete superseded batches written by this process, and return unreferenced folders it did not write.

    The library never deletes data written by an earlier run. Once the owner deletes the returned folders,
    reading a table's location directly yields only the current rows. Interrupting expiry never loses current rows.
    """
    return [folder for table in lake for folder in table.expire()]
