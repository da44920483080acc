"""Run the load jobs on a working copy of a dataset folder, replaying its landed responses as the API."""

from contextlib import suppress
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapledger.functions.dates import utc_now
from lapledger.monitoring.failures import park_keys
from lapledger.operators.columns import (
    union_with_label,
    count_rows_by_key,
    drop_ingested_at,
)
from lapledger.plans import backfill, budget, rebuild, store, sync
from lapledger.schemas import (
    ACTIVITY,
    DETAILS,
    EFFORT,
    EFFORTS,
    HISTORY,
    LEDGER,
    TableSpec,
)
from lapledger.sources.dataset import Dataset
from lapledger.sources.flatten import get_first_observations
from lapledger.sources.lake import Lake

# Landed responses have no URL, so their requests are labelled with a reserved domain.
OFFLINE_URL = "https://api.example.invalid"

BACKFILL_START = datetime(2024, 7, 1, tzinfo=timezone.utc)


def sync_all(spark: SparkSession, folder: str) -> DataFrame:
    """Run one scheduled sync and report the API calls made and rows added per account.

    New activities are stored first. Each account's budget of 99 calls is then spent on its newest unexpanded
    activities, followed by its newest efforts without details. Accounts with no pending work report zeros.
    """
    dataset = Dataset(spark, folder)
    return sync.run_sync(dataset.working_lake(), dataset.api)


def sync_skip_parked(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sync after parking keys that have failed three times, freeing their budget for other keys."""
    dataset = Dataset(spark, folder)
    parked_table = dataset.output("parked_keys")
    park_keys(dataset.responses, parked_table)
    return sync.run_sync(
        dataset.working_lake(), dataset.api, parked=parked_table.read()
    )


def sync_within_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sync within what remains of each account's two quotas after its landed calls.

    Quotas are evaluated as of the account's latest call. Accounts with no ``allowance`` skip even the listing.
    """
    dataset = Dataset(spark, folder)
    return sync.run_within_quota(dataset.working_lake(), dataset.responses)


def sync_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the first stage and return the activities appended to the history.

    Each activity is stored with the values from its first listing. The ledger is loaded in the same step.
    """
    dataset = Dataset(spark, folder)
    inserted = store.insert_new_activities(
        dataset.working_lake(), get_first_observations(dataset.listings())
    )
    return drop_ingested_at(inserted.history)


def sync_efforts(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the second stage and return the appended efforts and placeholders.

    A placeholder has a null ``segment_id`` and prevents an activity without efforts from being fetched
    again.
    """
    dataset = Dataset(spark, folder)
    return drop_ingested_at(
        sync.expand_activities(
            dataset.working_lake(), dataset.api, dataset.stored(LEDGER)
        ).added
    )


def sync_details(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the third stage, reserving one call per pending activity, and return the appended details."""
    dataset = Dataset(spark, folder)
    reserved_calls = budget.pending_activities(
        dataset.stored(LEDGER), dataset.stored(EFFORTS)
    )
    return drop_ingested_at(
        sync.fetch_details(
            dataset.working_lake(), dataset.api, spent=reserved_calls
        ).added
    )


def sync_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial sync into an empty lake and return the ids of every stored row.

    ``effort_id`` is null in the two activity tables and for placeholders.
    """
    dataset = Dataset(spark, folder)
    lake = Lake.under(spark, dataset.workspace)
    sync.run_sync(lake, dataset.api)
    effort_id_columns = {EFFORTS: col("segment_id"), DETAILS: col("returned_segment")}
    tables = {
        spec.name: df.select(
            "account_id",
            col(spec.activity_column).alias("activity_id"),
            effort_id_columns.get(spec, lit(None).cast("long")).alias("effort_id"),
            "ingest_file_name",
        )
        for spec, df in lake.snapshot().items()
    }
    return union_with_label("table_name", tables)


class RunStopped(Exception):
    """Raised to deliberately interrupt a run between two writes."""


def stop_after(stop_spec: TableSpec) -> store.AfterWriteHook:
    def after_write(written_spec: TableSpec) -> None:
        if written_spec == stop_spec:
            raise RunStopped(f"stopped after writing {stop_spec.name}")

    return after_write


def sync_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate recovery: interrupt two runs, complete a third, and report row counts per table and account.

    Each run reopens the tables, so the stored data is the only state shared between runs.
    """
    dataset = Dataset(spark, folder)
    for stop_spec in (HISTORY, EFFORTS):
        with suppress(RunStopped):
            sync.run_sync(
                dataset.working_lake(), dataset.api, after_write=stop_after(stop_spec)
            )
    lake = dataset.working_lake()
    sync.run_sync(lake, dataset.api)
    return count_rows_by_key(
        ["table_name", "account_id"],
        rows_before=dataset.snapshot().stacked_keys(),
        rows_after=lake.snapshot().stacked_keys(),
    )


def budget_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the next run will allocate each account's call budget between efforts and details.

    Returns one row per account and stage. ``lowest_granted_key`` is the lowest id that the run will
    request.
    """
    return budget.plan_next_run(Dataset(spark, folder).snapshot())


def expand_history_efforts(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill efforts from the history instead of the ledger, and report row counts before and after.

    In a correct load, ``rows_after`` equals ``rows_before`` plus the efforts and placeholders added.
    """
    dataset = Dataset(spark, folder)
    return backfill.expand_from_history(dataset.working_lake(), dataset.api)


def fetch_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the raw response or error for every pending activity and effort.

    No budget or validation is applied. Keys that are missing from the source get the error "no
    response".
    """
    dataset = Dataset(spark, folder)
    return backfill.land_pending(
        dataset.snapshot(), dataset.api, dataset.output("answers"), OFFLINE_URL
    )


def fetch_throttled(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch all missing details under the rate limit, and report each call's quota window and outcome.

    Scheduling starts at ``BACKFILL_START`` with both quotas unused. Failed calls also count against
    the quotas.
    """
    dataset = Dataset(spark, folder)
    error_table = dataset.output("failed_efforts")
    return backfill.fetch_all_details(
        dataset.working_lake(), dataset.api, error_table, start=BACKFILL_START
    ).drop("deferred")


def drain_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the entire backlog and report what each budget-limited run would add.

    Each key is requested once, activities before efforts. A row is attributed to the first run that
    fetches it.
    """
    dataset = Dataset(spark, folder)
    return backfill.drain_pending_requests(dataset.working_lake(), dataset.api)


def reconcile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the ledger to the current listing, backfill the history, and report row counts per activity.

    The before and after counts show which ids were removed from the ledger and which were added to the history.
    """
    dataset = Dataset(spark, folder)
    return rebuild.reconcile(dataset.working_lake(), dataset.listings())


def trial_sample_load(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the ledger and the history with a sample of ten activities per account."""
    dataset = Dataset(spark, folder)
    return drop_ingested_at(
        rebuild.load_trial_sample(dataset.working_lake(), dataset.listings())
    )


def rebuild_details(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the detail table with fifteen refetched efforts per account."""
    dataset = Dataset(spark, folder)
    return drop_ingested_at(
        rebuild.refetch_detail_sample(dataset.working_lake(), dataset.api)
    )


def manual_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile, backfill all efforts and rebuild all details, then report table row counts before and after.

    Equivalent to the ``reconcile``, ``backfill`` and ``rebuild`` commands. Each step reopens the tables, and no
    budget applies.
    """
    dataset = Dataset(spark, folder)
    run_at = utc_now()
    rebuild.reconcile(dataset.working_lake(), dataset.listings(), run_at=run_at)
    backfill.expand_from_history(
        dataset.working_lake(), dataset.api, budget=None, run_at=run_at
    )
    rebuild.refetch_detail_sample(
        dataset.working_lake(), dataset.api, sample_size=None, run_at=run_at
    )
    keys_after = dataset.working_lake().snapshot().stacked_keys()
    return count_rows_by_key(
        ["table_name", "account_id"],
        rows_before=dataset.snapshot().stacked_keys(),
        rows_after=keys_after,
        rows_new=keys_after.where(col("ingested_at") == run_at),
    )


def replay_efforts(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new effort table from all landed activity responses.

    This recovers a lost or corrupted table without using any API quota.
    """
    dataset = Dataset(spark, folder)
    return drop_ingested_at(
        rebuild.rebuild_efforts_from_responses(
            dataset.responses(ACTIVITY), dataset.output(EFFORTS.name)
        )
    )


def replay_details(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new detail table from all landed effort responses.

    Each row comes entirely from the latest usable response and is never merged with older values.
    """
    dataset = Dataset(spark, folder)
    return drop_ingested_at(
        rebuild.rebuild_details_from_responses(
            dataset.responses(EFFORT), dataset.output(DETAILS.name)
        )
    )
