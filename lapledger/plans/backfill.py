"""Backfill jobs that run outside the scheduled sync."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from lapledger.functions.arithmetic import ceil_div
from lapledger.functions.dates import utc_now
from lapledger.functions.identifiers import request_url
from lapledger.limits import DEFAULT_QUOTA, RUN_BUDGET, Quota
from lapledger.operators.columns import union_by_name, count_rows_by_key
from lapledger.operators.joins import lookup_join
from lapledger.operators.ranking import last_per_key
from lapledger.plans.budget import pending_activities, pending_efforts
from lapledger.plans.store import insert_new_details, insert_new_efforts
from lapledger.plans.sync import expand_activities
from lapledger.schemas import (
    ACTIVITY,
    CALL_ORDER,
    DETAILS,
    EFFORT,
    EFFORTS,
    REQUEST_KEY,
    Endpoint,
    TableSpec,
)
from lapledger.scratch import materialize
from lapledger.sources import flatten
from lapledger.sources.api import Api
from lapledger.sources.lake import Lake, Snapshot
from lapledger.sources.pacing import add_call_numbers, schedule_calls
from lapledger.sources.responses import outcomes
from lapledger.sources.tables import Table


def expand_from_history(
    lake: Lake,
    api: Api,
    *,
    budget: int | None = RUN_BUDGET,
    run_at: datetime | None = None,
) -> DataFrame:
    """Backfill efforts for activities in the history table, including those missing from the ledger.

    Returns each account's effort row counts before and after the write, for validating the load.
    If ``budget`` is None, all pending activities are requested.
    """
    history = lake.history.read()
    efforts_before = lake.efforts.read()
    result = expand_activities(
        lake, api, flatten.ledger_rows(history), budget=budget, run_at=run_at
    )
    return count_rows_by_key(
        ["account_id"],
        history_rows=history,
        calls=result.calls,
        efforts_added=flatten.drop_placeholders(result.added),
        placeholders_added=flatten.placeholders(result.added),
        rows_before=efforts_before,
        rows_after=lake.efforts.read(),
    ).where(col("history_rows") > 0)


def land_pending(
    snapshot: Snapshot, api: Api, landing_table: Table, base_url: str
) -> DataFrame:
    """Request each pending activity and effort once and land the raw responses, including failures."""

    def get_latest_raw_responses(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
        return last_per_key(responses, REQUEST_KEY, CALL_ORDER)

    def fetch_responses(endpoint: Endpoint, pending: DataFrame) -> DataFrame:
        latest_responses, requests = api.answer(
            endpoint, materialize(pending), get_latest_raw_responses
        )
        was_attempted = col("called") | col("response_id").isNotNull()
        return (
            requests.join(latest_responses, list(REQUEST_KEY), "left")
            .where(was_attempted)
            .select(
                "account_id",
                lit(endpoint.name).alias("endpoint"),
                "request_key",
                request_url(base_url, endpoint, col("request_key")).alias(
                    "request_url"
                ),
                "status",
                "body",
                when(col("response_id").isNull(), "no response")
                .otherwise(col("error"))
                .alias("error"),
            )
        )

    activities = fetch_responses(
        ACTIVITY, pending_activities(snapshot.ledger, snapshot.efforts)
    )
    efforts = fetch_responses(
        EFFORT, pending_efforts(snapshot.efforts, snapshot.details)
    )
    return landing_table.append(union_by_name([activities, efforts]))


def fetch_all_details(
    lake: Lake,
    api: Api,
    error_table: Table,
    *,
    quota: Quota = DEFAULT_QUOTA,
    start: datetime | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Fetch all missing details, scheduling each call in the earliest available quota window from ``start``.

    Each key is requested at most once. Details are stored, and calls without a usable response go to
    ``error_table``. The result has a row for every key. Keys scheduled beyond a live source's
    ``max_wait`` are not requested and are marked ``deferred``.
    """
    start = start or utc_now()
    pending = pending_efforts(lake.efforts.read(), lake.details.read())
    results = _call(
        api, EFFORT, schedule_calls(pending, quota, start, api.quota_used(quota, start))
    )
    insert_new_details(lake.details, results.where("fetched"), run_at)
    error_table.append(
        results.where("called AND NOT fetched").select(
            *REQUEST_KEY, "window_start", "status", "error"
        )
    )
    return results.select(
        "account_id",
        col("request_key").alias("segment_id"),
        "call_no",
        "window_start",
        "fetched",
        col("payload.name").alias("segment_name"),
        col("payload.athlete_segment_stats.pr_elapsed_time").alias("segment_pr_time"),
        (~col("called") & ~col("fetched")).alias("deferred"),
    )


def drain_pending_requests(
    lake: Lake, api: Api, *, budget: int = RUN_BUDGET, run_at: datetime | None = None
) -> DataFrame:
    """Process the entire backlog and report what each successive run of ``budget`` calls adds.

    A key's position in its account's queue determines its run number. All runs are therefore processed in
    two passes, one for activities and one for efforts, regardless of the size of any account's backlog.
    """
    if budget < 1:
        raise ValueError("a run needs a budget of at least one call")
    run_at = run_at or utc_now()
    snapshot = lake.snapshot()
    run_no = ceil_div(col("call_no"), budget)

    queue = add_call_numbers(pending_activities(snapshot.ledger, snapshot.efforts))
    activity_calls = _call(api, ACTIVITY, queue).withColumn("run_no", run_no)
    efforts_added = insert_new_efforts(
        lake.efforts, activity_calls.where("fetched"), run_at
    )

    queue = add_call_numbers(pending_efforts(lake.efforts.read(), snapshot.details))
    effort_results = _call(api, EFFORT, queue)
    details_added = insert_new_details(
        lake.details, effort_results.where("fetched"), run_at
    )
    effort_calls = (
        lookup_join(
            effort_results,
            activity_calls.groupBy("account_id").count(),
            ["account_id"],
            "left",
        )
        .withColumn("call_no", col("call_no") + zeroifnull("count"))
        .withColumn("run_no", run_no)
    )

    efforts = flatten.effort_rows(activity_calls.where("fetched"))
    details = flatten.detail_rows(effort_calls.where("fetched"))
    run_key = ["account_id", "run_no"]
    all_calls = union_by_name(
        calls.where("called").select(*run_key, "fetched")
        for calls in (activity_calls, effort_calls)
    )
    return count_rows_by_key(
        run_key,
        activity_calls=activity_calls.where("called"),
        effort_calls=effort_calls.where("called"),
        failed_calls=all_calls.where(~col("fetched")),
        effort_rows_added=_assign_first_run(efforts_added, efforts, EFFORTS),
        details_added=_assign_first_run(details_added, details, DETAILS),
    )


def _call(api: Api, endpoint: Endpoint, queue: DataFrame) -> DataFrame:
    """Request the queued keys and return each outcome with ``called`` and ``fetched`` (usable response) flags."""
    responses, requests = api.answer(endpoint, materialize(queue), outcomes)
    results = requests.join(responses, list(REQUEST_KEY), "left")
    return materialize(results.withColumn("fetched", col("payload").isNotNull()))


def _assign_first_run(
    inserted: DataFrame, fetched: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the key of each inserted row with the number of the first run that fetched it."""
    key = spec.account_key
    combined = union_by_name(
        [
            fetched.select(*key, "run_no"),
            inserted.select(*key, lit(True).alias("added")),
        ]
    )
    return (
        combined.groupBy(*key)
        .agg(F.min("run_no").alias("run_no"), F.max("added").alias("added"))
        .where("added")
    )
