"""Jobs that initialize or rebuild tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from lapledger.functions.dates import utc_now
from lapledger.operators.columns import (
    align_to_schema,
    union_by_name,
    add_ingestion_metadata,
    count_rows_by_key,
)
from lapledger.operators.joins import lookup_join, semi_join, anti_join, unstored
from lapledger.operators.ranking import last_per_key, top_per_group
from lapledger.plans.budget import build_request_keys, limit_to_budget
from lapledger.schemas import (
    ACTIVITY,
    CALL_ORDER,
    DETAILS,
    EFFORT,
    EFFORTS,
    HISTORY,
    LEDGER,
    REQUEST_KEY,
    TableSpec,
)
from lapledger.scratch import materialize
from lapledger.sources.api import Api
from lapledger.sources.flatten import (
    effort_rows,
    get_first_observations,
    get_latest_details,
    ledger_rows,
    with_joint_id,
)
from lapledger.sources.lake import Lake
from lapledger.sources.paging import RUN_KEY
from lapledger.sources.responses import latest_answers, usable
from lapledger.sources.tables import Table


def import_rows(
    table: Table, spec: TableSpec, df: DataFrame, account_id: int | None = None
) -> DataFrame:
    """Import an external table with its audit columns, skipping accounts that already exist in the target.

    Pass ``account_id`` for a single-account source that has no such column.
    """
    if account_id is not None:
        df = df.withColumn("account_id", lit(account_id))
    missing_columns = set(spec.schema.names) - {name.lower() for name in df.columns}
    if missing_columns:
        raise ValueError(
            f"{spec.name} needs the columns {', '.join(sorted(missing_columns))}"
        )
    return table.append(
        anti_join(align_to_schema(df, spec.schema), table.read(), ["account_id"])
    )


def reconcile(
    lake: Lake, listings: DataFrame, *, run_at: datetime | None = None
) -> DataFrame:
    """Reset each account's ledger to its latest run's listing, and append missing activities to the history.

    Accounts without a usable listing keep their ledger rows, and history rows are never deleted.
    Returns each activity's row counts in both tables, before and after.
    """
    run_at = run_at or utc_now()
    ledger_before = lake.ledger.read()
    history_before = lake.history.read()
    listings = materialize(listings)
    latest_runs = last_per_key(
        listings.drop("payload"), ["account_id"], CALL_ORDER
    ).select(*RUN_KEY)
    current_pages = lookup_join(listings, latest_runs, RUN_KEY)
    activities = materialize(
        get_first_observations(current_pages, ["page_no", "response_id", "position"])
    )

    unchanged_rows = align_to_schema(
        lookup_join(ledger_before, latest_runs, ["account_id"], "left_anti"),
        LEDGER.schema,
    )
    ledger_after = lake.ledger.overwrite(
        union_by_name(
            [
                unchanged_rows,
                add_ingestion_metadata(ledger_rows(activities), LEDGER, run_at),
            ]
        )
    )
    lake.history.append_missing(
        add_ingestion_metadata(activities, HISTORY, run_at), HISTORY.account_key
    )
    return count_rows_by_key(
        LEDGER.account_key,
        ledger_rows_before=ledger_before,
        ledger_rows_after=ledger_after,
        history_rows_before=ledger_rows(history_before),
        history_rows_after=ledger_rows(lake.history.read()),
    )


def sample_latest_activities(listings: DataFrame, sample_size: int) -> DataFrame:
    """Return a deterministic sample: each account's listed activities with the highest ids."""
    return top_per_group(
        get_first_observations(listings),
        ["account_id"],
        [desc("activity_ids")],
        sample_size,
    )


def load_trial_sample(
    lake: Lake,
    listings: DataFrame,
    *,
    sample_size: int = 10,
    run_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the ledger and the history with the same sample, and return the new history."""
    run_at = run_at or utc_now()
    history = lake.history.overwrite(
        add_ingestion_metadata(
            sample_latest_activities(listings, sample_size), HISTORY, run_at
        )
    )
    lake.ledger.overwrite(add_ingestion_metadata(ledger_rows(history), LEDGER, run_at))
    return history


def refetch_detail_sample(
    lake: Lake,
    api: Api,
    *,
    sample_size: int | None = 15,
    run_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the detail table by refetching each account's newest efforts (all if ``sample_size`` is None).

    Efforts that the source defers, e.g. because of its quota, keep their existing rows and ingestion metadata.
    Efforts that are requested but get no usable response produce no row.

    To bypass cached responses, set ``reuse_for`` to zero on a live source.
    """
    effort_keys = build_request_keys(lake.efforts.read(), "segment_id").distinct()
    requests = materialize(limit_to_budget(effort_keys, sample_size))
    result = api.answer(EFFORT, requests)
    details = add_ingestion_metadata(get_latest_details(result.chosen), DETAILS, run_at)
    unsent_requests = result.requests.where(~col("called"))
    if unsent_requests.isEmpty():
        return lake.details.overwrite(details)

    # A cached response resolves a key without a call, and a body may describe a different effort than requested.
    resolved_keys = union_by_name(
        [
            result.chosen.select(*REQUEST_KEY),
            build_request_keys(details, "returned_segment"),
        ]
    )
    deferred_keys = unstored(
        unsent_requests, resolved_keys, REQUEST_KEY
    ).withColumnRenamed("request_key", "returned_segment")
    retained_details = semi_join(
        align_to_schema(lake.details.read(), DETAILS.schema),
        deferred_keys,
        DETAILS.account_key,
    )
    return lake.details.overwrite(union_by_name([details, retained_details]))


def rebuild_efforts_from_responses(
    responses: DataFrame, target: Table, *, run_at: datetime | None = None
) -> DataFrame:
    """Rebuild an effort table from the latest usable response for every activity ever requested."""
    efforts = (
        effort_rows(latest_answers(responses, ACTIVITY))
        .select(*EFFORTS.account_key)
        .distinct()
    )
    return target.overwrite(
        add_ingestion_metadata(with_joint_id(efforts), EFFORTS, run_at)
    )


def rebuild_details_from_responses(
    responses: DataFrame, target: Table, *, run_at: datetime | None = None
) -> DataFrame:
    """Rebuild a detail table from the latest usable response describing each effort."""
    return target.overwrite(
        add_ingestion_metadata(
            get_latest_details(usable(responses, EFFORT)), DETAILS, run_at
        )
    )
