"""Sync progress metrics: backlog, table growth and stage latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from lapledger.functions.arithmetic import ceil_div
from lapledger.functions.dates import (
    parse_timestamp,
    utc_day,
    utc_month,
    whole_seconds_between,
)
from lapledger.limits import DEFAULT_QUOTA, RUN_BUDGET, Quota
from lapledger.operators.columns import (
    union_by_name,
    union_with_label,
    count_rows_by_key,
)
from lapledger.operators.quantiles import percentile_rank, compute_order_statistics
from lapledger.operators.ranking import deduplicate_by_ingestion_order
from lapledger.schemas import LEDGER, LISTING
from lapledger.sources.flatten import ledger_rows, drop_placeholders, sightings
from lapledger.sources.lake import ROW_KEY, Snapshot
from lapledger.sources.responses import usable


def compute_backlog(
    snapshot: Snapshot,
    listing_responses: DataFrame,
    budget: int = RUN_BUDGET,
    quota: Quota = DEFAULT_QUOTA,
) -> DataFrame:
    """Return each account's backlog size, oldest pending timestamp, and the runs and days needed to clear it."""
    activity_key = LEDGER.account_key
    effort_key = ("account_id", "segment_id")
    done_flag = lit(True).alias("done")
    first_ingested_at = F.min("ingested_at")
    is_pending = count("done") == 0

    listed_activities = ledger_rows(
        sightings(usable(listing_responses, LISTING))
    ).withColumn("listed", lit(True))
    activity_status = (
        union_by_name(
            [
                listed_activities,
                snapshot.ledger.select(*activity_key, "ingested_at"),
                snapshot.efforts.select(*activity_key, done_flag),
            ]
        )
        .groupBy(*activity_key)
        .agg(
            (F.max("listed") & first_ingested_at.isNull()).alias("unstored"),
            is_pending.alias("pending_activity"),
            when(is_pending, first_ingested_at).alias("waiting_since"),
        )
    )
    completed_efforts = snapshot.details.select(
        "account_id", col("returned_segment").alias("segment_id"), done_flag
    )
    pending_efforts = (
        union_by_name(
            [
                drop_placeholders(snapshot.efforts).select(*effort_key, "ingested_at"),
                completed_efforts,
            ]
        )
        .groupBy(*effort_key)
        .agg(
            is_pending.alias("pending_effort"), first_ingested_at.alias("waiting_since")
        )
        .where("pending_effort")
    )
    return (
        union_by_name(
            [activity_status, pending_efforts, listing_responses.select("account_id")]
        )
        .groupBy("account_id")
        .agg(
            count_if("unstored").alias("unstored_activities"),
            count_if("pending_activity").alias("pending_activities"),
            count_if("pending_effort").alias("pending_efforts"),
            F.min("waiting_since").alias("waiting_since"),
        )
        .withColumn(
            "runs_needed",
            ceil_div(col("pending_activities") + col("pending_efforts"), budget),
        )
        .withColumn("days_needed", ceil_div(col("runs_needed"), quota.runs_per_day))
    )


def compute_daily_growth(snapshot: Snapshot) -> DataFrame:
    """Count the rows and new keys added per table and day, with end-of-day running totals."""
    all_keys = snapshot.stacked_keys().withColumn("ingest_day", utc_day("ingested_at"))
    first_seen_keys = all_keys.groupBy("table_name", *ROW_KEY).agg(
        F.min("ingest_day").alias("ingest_day")
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("ingest_day")
    return count_rows_by_key(
        ["table_name", "ingest_day"], rows_added=all_keys, keys_added=first_seen_keys
    ).withColumns(
        {
            "total_rows": F.sum("rows_added").over(cumulative_window),
            "total_keys": F.sum("keys_added").over(cumulative_window),
        }
    )


def compute_stage_lags(snapshot: Snapshot) -> DataFrame:
    """Compute exact latency percentiles, in seconds, per stage and completion month.

    *listed* measures activity start to history ingestion, *expanded* measures history ingestion to
    effort ingestion, and *detailed* measures effort ingestion to detail ingestion.
    """

    def get_first_ingestion_times(
        df: DataFrame, id_col: str, output_col: str
    ) -> DataFrame:
        return df.groupBy(col(id_col).alias("id")).agg(
            F.min("ingested_at").alias(output_col)
        )

    activities = deduplicate_by_ingestion_order(snapshot.history, ["activity_ids"])
    stages = {
        "listed": activities.select(
            parse_timestamp("start_date").alias("start"),
            col("ingested_at").alias("end"),
        ),
        "expanded": get_first_ingestion_times(
            snapshot.history, "activity_ids", "start"
        ).join(get_first_ingestion_times(snapshot.efforts, "activity_id", "end"), "id"),
        "detailed": get_first_ingestion_times(
            snapshot.efforts, "segment_id", "start"
        ).join(
            get_first_ingestion_times(snapshot.details, "returned_segment", "end"), "id"
        ),
    }
    lags = union_with_label("stage", stages).select(
        "stage",
        utc_month("end").alias("month_start"),
        whole_seconds_between("start", "end").alias("lag"),
    )
    return compute_order_statistics(
        lags,
        ["stage", "month_start"],
        "lag",
        p50_seconds=percentile_rank(50),
        p95_seconds=percentile_rank(95),
        max_seconds=percentile_rank(100),
    )
