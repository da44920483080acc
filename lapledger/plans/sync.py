"""The scheduled incremental sync. Activities, efforts and effort details all follow the same steps:

    anti-join against stored keys -> limit to the budget -> fetch -> validate -> flatten -> add metadata -> append

A failed call adds no row, so its key remains pending for the next run.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit

from lapledger.functions.dates import utc_now
from lapledger.limits import DEFAULT_QUOTA, RUN_BUDGET, Quota
from lapledger.operators.columns import union_by_name, count_rows_by_key
from lapledger.operators.joins import lookup_join, unstored
from lapledger.plans.budget import pending_activities, pending_efforts, limit_to_budget
from lapledger.plans.store import (
    AfterWriteHook,
    insert_new_activities,
    insert_new_details,
    insert_new_efforts,
)
from lapledger.schemas import (
    ACTIVITY,
    DETAILS,
    EFFORT,
    EFFORTS,
    LISTING,
    REQUEST_KEY,
    Endpoint,
)
from lapledger.scratch import materialize
from lapledger.sources.api import Api, LandedApi
from lapledger.sources.flatten import (
    get_first_observations,
    placeholders,
    drop_placeholders,
)
from lapledger.sources.lake import Lake
from lapledger.sources.pacing import calls_left, quota_used
from lapledger.sources.responses import ResponseReader, read_landed_calls, usable


class StageResult(NamedTuple):
    """A stage's pending keys, the keys it actually requested, and the rows it appended."""

    pending: DataFrame
    calls: DataFrame
    added: DataFrame


def expand_activities(
    lake: Lake,
    api: Api,
    known: DataFrame,
    *,
    budget: int | None = RUN_BUDGET,
    spent: DataFrame | None = None,
    parked: DataFrame | None = None,
    run_at: datetime | None = None,
) -> StageResult:
    """Fetch each account's newest ``known`` activities that have no effort rows yet, and store their efforts."""
    pending = _exclude_parked(
        pending_activities(known, lake.efforts.read()), parked, ACTIVITY
    )
    result = api.answer(ACTIVITY, materialize(limit_to_budget(pending, budget, spent)))
    return StageResult(
        pending, result.calls, insert_new_efforts(lake.efforts, result.chosen, run_at)
    )


def fetch_details(
    lake: Lake,
    api: Api,
    *,
    budget: int | None = RUN_BUDGET,
    spent: DataFrame | None = None,
    parked: DataFrame | None = None,
    run_at: datetime | None = None,
) -> StageResult:
    """Fetch and store each account's newest missing details, within the budget remaining after ``spent``."""
    pending = _exclude_parked(
        pending_efforts(lake.efforts.read(), lake.details.read()), parked, EFFORT
    )
    result = api.answer(EFFORT, materialize(limit_to_budget(pending, budget, spent)))
    return StageResult(
        pending, result.calls, insert_new_details(lake.details, result.chosen, run_at)
    )


def run_sync(
    lake: Lake,
    api: Api,
    *,
    budget: int = RUN_BUDGET,
    parked: DataFrame | None = None,
    run_at: datetime | None = None,
    after_write: AfterWriteHook = lambda spec: None,
) -> DataFrame:
    """Run all three stages for every account, and return per-account counts of calls made and rows added.

    Each stage sees the writes of earlier stages, and the two keyed stages share ``budget``. A key counts
    as one call regardless of retries, and is not counted if it was skipped because of the quota.
    Missing tables are created. Keys in ``parked`` (see ``monitoring.failures``) are skipped. The
    run can be interrupted at any point and restarted without data loss or duplicates.
    """
    accounts = _accounts(lake, api)
    listed_activities = get_first_observations(usable(api.listings(), LISTING))
    metric_dfs, _ = _run_stages(
        lake,
        api,
        listed_activities,
        budget,
        [],
        parked,
        run_at or utc_now(),
        after_write,
    )
    return count_rows_by_key(["account_id"], known=accounts, **metric_dfs).drop("known")


def run_within_quota(
    lake: Lake,
    read_responses: ResponseReader,
    *,
    quota: Quota = DEFAULT_QUOTA,
    now: datetime | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Sync like ``run_sync``, but from landed responses and with each account's remaining quota as its budget.

    This ``allowance`` is computed as of ``now``, defaulting to the account's latest call. The listing uses one
    call, and accounts with no allowance are skipped. ``deferred`` counts the keys left for a later run.
    """
    api = LandedApi(read_responses)
    usage = quota_used(read_landed_calls(read_responses), quota, now)
    accounts = _accounts(lake, api).distinct().join(usage, "account_id", "left")
    allowances = materialize(
        accounts.select("account_id", calls_left(quota).alias("allowance"))
    )

    allowance = col("allowance")
    budget = quota.per_window - 1
    listed_activities = get_first_observations(usable(api.listings(), LISTING))
    listed_activities = lookup_join(
        listed_activities,
        allowances.where(allowance > 0).select("account_id"),
        ["account_id"],
    )
    consumed_quota = allowances.select(
        "account_id", (quota.per_window - allowance).alias("calls")
    )
    metric_dfs, pending = _run_stages(
        lake,
        api,
        listed_activities,
        budget,
        [consumed_quota],
        None,
        run_at or utc_now(),
    )
    return allowances.join(
        count_rows_by_key(
            ["account_id"], known=allowances, pending=pending, **metric_dfs
        ),
        "account_id",
    ).select(
        "account_id",
        allowance,
        least(allowance, lit(1)).alias("listing_calls"),
        *metric_dfs,
        (col("pending") - col("activity_calls") - col("effort_calls")).alias(
            "deferred"
        ),
    )


def _accounts(lake: Lake, api: Api) -> DataFrame:
    """Return the account ids from the API and all four tables.

    Opening every table makes an unreadable one fail the run before any API call or write.
    """
    return union_by_name(
        df.select("account_id") for df in (api.accounts(), *lake.snapshot())
    )


def _run_stages(
    lake: Lake,
    api: Api,
    listed_activities: DataFrame,
    budget: int,
    spent: list[DataFrame],
    parked: DataFrame | None,
    run_at: datetime,
    after_write: AfterWriteHook = lambda spec: None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Run the stages, returning the rows to count for each report column and the keys found pending."""
    stage_kwargs = {"budget": budget, "parked": parked, "run_at": run_at}
    activities = insert_new_activities(lake, listed_activities, run_at, after_write)
    efforts = expand_activities(
        lake,
        api,
        lake.ledger.read(),
        spent=union_by_name(spent) if spent else None,
        **stage_kwargs,
    )
    after_write(EFFORTS)
    details = fetch_details(
        lake, api, spent=union_by_name([*spent, efforts.calls]), **stage_kwargs
    )
    after_write(DETAILS)
    metric_dfs = {
        "activities_added": activities.history,
        "ledger_added": activities.ledger,
        "activity_calls": efforts.calls,
        "efforts_added": drop_placeholders(efforts.added),
        "placeholders_added": placeholders(efforts.added),
        "effort_calls": details.calls,
        "details_added": details.added,
    }
    return metric_dfs, union_by_name([efforts.pending, details.pending])


def _exclude_parked(
    pending: DataFrame, parked: DataFrame | None, endpoint: Endpoint
) -> DataFrame:
    if parked is None:
        return pending
    return unstored(
        pending, parked.where(col("endpoint") == endpoint.name), REQUEST_KEY
    )
