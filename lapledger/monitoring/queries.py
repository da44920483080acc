"""Monitoring reports that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.monitoring import (
    consistency,
    failures,
    payloads,
    progress,
    quota,
    sketches,
)
from lapledger.operators.bloom import build_filter, probe_filter
from lapledger.schemas import DETAILS, EFFORT, EFFORTS, HISTORY, LISTING
from lapledger.sources.dataset import Dataset
from lapledger.sources.responses import build_call_log


def quota_usage(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Report used and remaining calls under the 15-minute and daily quotas.

    Returns one row per account and window with calls. Failed calls count towards usage, and ``calls_left``
    is the smaller of the two remaining quotas.
    """
    return quota.compute_usage(build_call_log(Dataset(spark, dataset_dir).responses))


def rolling_quota_peaks(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Report each account's peak call rates over sliding 15-minute and 24-hour windows.

    ``calls_over`` counts the calls that would exceed a quota if the API switched from fixed to sliding
    windows.
    """
    return quota.compute_sliding_peaks(
        build_call_log(Dataset(spark, dataset_dir).responses)
    )


def run_report(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Report call counts, duration, failures and redundant calls for each sync run.

    ``repeat_calls`` counts requests for a key that had already returned status 200, in this run or an earlier one.
    """
    return quota.summarise_runs(build_call_log(Dataset(spark, dataset_dir).responses))


def failure_streaks(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Report streaks of three or more consecutive failed calls, and when each account recovered.

    A streak can span endpoints and runs. ``recovered_at`` is null while the streak is ongoing.
    """
    return failures.find_failure_streaks(
        build_call_log(Dataset(spark, dataset_dir).responses)
    )


def park_failed_keys(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return keys with no valid response, and write those that failed three times to ``parked_keys``."""
    dataset = Dataset(spark, dataset_dir)
    return failures.park_keys(dataset.responses, dataset.output("parked_keys"))


def quarantine_responses(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Split responses into clean and quarantine tables, and return the rejection reason for each invalid one.

    The ``reason`` is no_answer, rate_limited, http_error, empty, malformed or wrong_shape.
    """
    dataset = Dataset(spark, dataset_dir)
    invalid_df = failures.split_responses(
        dataset.responses, dataset.output("clean"), dataset.output("quarantine")
    )
    return invalid_df.select(
        "endpoint", "response_id", "account_id", "status", "fetched_at", "reason"
    )


def payload_field_drift(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Report schema drift: the fields and JSON types each endpoint has returned, and when."""
    return payloads.profile_fields(Dataset(spark, dataset_dir).responses)


def table_counts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Count the rows, distinct keys and null keys in each stored table."""
    return consistency.count_all_keys(Dataset(spark, dataset_dir).snapshot())


def latest_activities(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return the twenty history rows with the highest ids for each account."""
    return consistency.get_latest_rows(Dataset(spark, dataset_dir).stored(HISTORY))


def integrity_audit(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Report inconsistencies between the four tables.

    ``subject_id`` is the activity id, or the effort id for a detail row whose effort isn't stored.
    """
    return consistency.find_inconsistencies(Dataset(spark, dataset_dir).snapshot())


def joint_key_collisions(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Find composite ids that map to more than one (effort, activity) pair."""
    return consistency.find_composite_id_collisions(
        Dataset(spark, dataset_dir).stored(EFFORTS)
    )


def sync_backlog(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Estimate each account's backlog in keys, runs and days of quota.

    Activities that are listed but not yet stored count as pending. Efforts of activities that haven't been
    expanded yet are unknown, so the estimate is a lower bound.
    """
    dataset = Dataset(spark, dataset_dir)
    return progress.compute_backlog(dataset.snapshot(), dataset.responses(LISTING))


def table_growth(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Report each table's end-of-day size for every day on which it grew."""
    return progress.compute_daily_growth(Dataset(spark, dataset_dir).snapshot())


def ingest_lag(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Report ingestion lag by stage and month.

    An id's arrival time in a table is that of its first row there. Clock skew can make a lag negative.
    """
    return progress.compute_stage_lags(Dataset(spark, dataset_dir).snapshot())


def approx_distinct_keys(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Write monthly HyperLogLog sketches of the effort table, and use them to estimate distinct key counts."""
    dataset = Dataset(spark, dataset_dir)
    sketches_df = dataset.output("monthly_sketches").overwrite(
        sketches.monthly_sketches(dataset.stored(EFFORTS))
    )
    return sketches.estimate_monthly_distinct_counts(sketches_df)


def approx_stored_filter(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Write a Bloom filter of the efforts that have details, and probe it for every requested effort.

    ``maybe_stored`` has no false negatives, so only rows where it is true need an exact check.
    """
    dataset = Dataset(spark, dataset_dir)
    bloom_df = dataset.output("stored_efforts").overwrite(
        build_filter(dataset.stored(DETAILS), "returned_segment")
    )
    requested_df = dataset.responses(EFFORT).select("request_key").distinct()
    return probe_filter(requested_df, "request_key", bloom_df, "maybe_stored")
