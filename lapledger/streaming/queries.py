"""Queries that run the streaming jobs against a dataset folder's responses.

The responses are replayed in chunks. After each chunk the job is rebuilt, resumes from its
checkpoint, processes the available data and stops, as it would under a scheduler.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapledger.functions.dates import utc_now
from lapledger.operators.columns import drop_ingested_at
from lapledger.schemas import (
    ACTIVITY,
    DETAILS,
    EFFORT,
    EFFORTS,
    ENDPOINTS,
    LISTING,
    Endpoint,
)
from lapledger.sources.dataset import Dataset
from lapledger.streaming import ingest
from lapledger.streaming.alerts import DetailWaitTracker, RecordAlerts
from lapledger.streaming.runner import Inbox, StreamJob, land_in_waves
from lapledger.streaming.totals import QuotaWindows, WeeklyTotals


def _replay(
    dataset: Dataset,
    endpoints: Sequence[Endpoint],
    build_job: Callable[[Inbox], StreamJob],
) -> None:
    inbox = Inbox(dataset.spark, f"{dataset.workspace}/inbox")
    for _ in land_in_waves(dataset.responses, endpoints, inbox.root):
        build_job(inbox).catch_up(f"{dataset.workspace}/checkpoint")


def stream_ingest_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the listing responses and return the history, with appended rows flagged as ``streamed``."""
    dataset = Dataset(spark, folder)
    run_at = utc_now()
    lake = dataset.working_lake()
    _replay(
        dataset, [LISTING], lambda inbox: ingest.ingest_activities(inbox, lake, run_at)
    )
    return drop_ingested_at(
        lake.history.read().withColumn("streamed", col("ingested_at") == run_at)
    )


def stream_ingest_efforts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the activity responses and return the appended efforts and placeholders.

    Every valid response contributes, not only the latest. The table is append-only, so a placeholder
    remains even if efforts arrive later.
    """
    dataset = Dataset(spark, folder)
    run_at = utc_now()
    efforts = dataset.working_table(EFFORTS)
    _replay(
        dataset, [ACTIVITY], lambda inbox: ingest.ingest_efforts(inbox, efforts, run_at)
    )
    return drop_ingested_at(efforts.read().where(col("ingested_at") == run_at))


def stream_ingest_details(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the effort responses and return the appended details.

    Invalid responses go to a quarantine table and don't block a later valid response.
    """
    dataset = Dataset(spark, folder)
    run_at = utc_now()
    details = dataset.working_table(DETAILS)
    quarantine = dataset.output("quarantine")
    _replay(
        dataset,
        [EFFORT],
        lambda inbox: ingest.ingest_details(inbox, details, quarantine, run_at),
    )
    return drop_ingested_at(details.read().where(col("ingested_at") == run_at))


def stream_quota_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally count calls and failures per account and quota window.

    Each call is counted once in its event-time window, even if it arrives late or is duplicated.
    """
    dataset = Dataset(spark, folder)
    windows = QuotaWindows(
        dataset.output("quota_windows"), dataset.output("counted_calls")
    )
    _replay(dataset, ENDPOINTS, windows.job)
    return windows.read()


def stream_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute weekly totals. Editing an activity replaces its previous contribution."""
    dataset = Dataset(spark, folder)
    totals = WeeklyTotals(dataset.output("weekly_totals"), dataset.output("sightings"))
    _replay(dataset, [LISTING], totals.job)
    return totals.read()


def stream_detail_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Return every announced effort with the time its details were fetched, or flagged as overdue."""
    dataset = Dataset(spark, folder)
    tracker = DetailWaitTracker(
        dataset.output("detail_waits"), dataset.output("effort_events")
    )
    _replay(dataset, [ACTIVITY, EFFORT], tracker.job)
    return tracker.read()


def stream_pr_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for every response that improves on the best known personal record.

    The first time reported for a segment only sets the baseline.
    """
    dataset = Dataset(spark, folder)
    alerts = RecordAlerts(
        dataset.output("alerts"), dataset.output("marks"), dataset.stored(DETAILS)
    )
    _replay(dataset, [EFFORT], alerts.job)
    return alerts.read()
