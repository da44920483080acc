"""Tests for the table contents written by the sync, backfill and rebuild jobs."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from lapledger.limits import Quota
from lapledger.monitoring.failures import park_keys
from lapledger.plans import backfill, rebuild, store
from lapledger.plans.queries import RunStopped, stop_after
from lapledger.plans.sync import run_sync, run_within_quota
from lapledger.schemas import (
    ACTIVITY,
    EFFORT,
    EFFORTS,
    ENDPOINTS,
    LISTING,
    STORED_TABLES,
)
from lapledger.sources.lake import Lake
from lapledger.sources.responses import usable
from lapledger.sources.tables import Table
from tests.builders import (
    START,
    activity_response,
    activity_body,
    make_landed_api,
    at,
    detail_row,
    effort_response,
    effort_row,
    populate_lake,
    make_dataframe,
    history_row,
    landed,
    ledger_row,
    listing,
    response,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def api(spark):
    """Return an API stub serving three activities with zero, one and two distinct efforts."""
    return make_landed_api(
        spark,
        listing=[listing([1, 2, 3])],
        activity=[
            activity_response(1),
            activity_response(2, [21]),
            activity_response(3, [31, 32, 32]),
        ],
        effort=[effort_response(key) for key in (21, 31, 32)],
    )


def keys(lake: Lake) -> list[list[tuple]]:
    return [collect_sorted_rows(df, *spec.key) for spec, df in lake.snapshot().items()]


EXPECTED_SYNCED_KEYS = [
    [(1,), (2,), (3,)],
    [(1,), (2,), (3,)],
    [(None, 1), (21, 2), (31, 3), (32, 3)],
    [(21,), (31,), (32,)],
]


def test_sync_creates_tables_with_audit_columns_and_rerun_writes_nothing(
    lake, api, tmp_path
):
    assert collect_sorted_rows(run_sync(lake, api, run_at=START)) == [
        (1, 3, 3, 3, 3, 1, 3, 3)
    ]
    assert keys(lake) == EXPECTED_SYNCED_KEYS
    for spec, df in lake.snapshot().items():
        assert set(collect_sorted_rows(df, "ingest_file_name", "ingested_at")) == {
            (spec.label, START)
        }

    paths_before = set(tmp_path.rglob("*"))
    assert collect_sorted_rows(run_sync(lake, api)) == [(1, 0, 0, 0, 0, 0, 0, 0)]
    assert set(tmp_path.rglob("*")) == paths_before


def test_empty_tables_are_created_with_full_schemas(spark, lake):
    run_sync(lake, make_landed_api(spark))
    assert [Table(spark, table.location).read().schema for table in lake] == [
        spec.schema for spec in STORED_TABLES
    ]


def test_report_includes_accounts_from_every_table_and_endpoint(spark, lake):
    populate_lake(
        lake,
        ledger_row(1),
        history_row(2, account_id=2),
        effort_row(3, 3, account_id=3),
        detail_row(4, account_id=4),
    )
    failures = {
        endpoint.name: [response(None, account_id=account_id, status=None)]
        for account_id, endpoint in enumerate(ENDPOINTS, 5)
    }
    assert collect_sorted_rows(
        run_sync(lake, make_landed_api(spark, **failures)), "account_id"
    ) == [(account_id,) for account_id in range(1, 8)]


def test_budget_limited_runs_converge_to_full_sync(lake, api):
    call_counts = [
        collect_sorted_rows(
            run_sync(lake, api, budget=2), "activity_calls", "effort_calls"
        )
        for _ in range(3)
    ]
    assert call_counts == [[(2, 0)], [(1, 1)], [(0, 2)]]
    assert keys(lake) == EXPECTED_SYNCED_KEYS


@pytest.mark.parametrize("last_table", STORED_TABLES[:3], ids=lambda spec: spec.name)
def test_sync_recovers_from_interruption_between_writes(
    spark, lake, api, tmp_path, last_table
):
    with pytest.raises(RunStopped):
        run_sync(lake, api, after_write=stop_after(last_table))
    assert not lake.details.exists()
    reopened_lake = Lake.under(spark, str(tmp_path / "lake"))
    run_sync(reopened_lake, api)
    assert keys(reopened_lake) == EXPECTED_SYNCED_KEYS


def test_failed_request_stays_pending_without_placeholder(spark, lake, api):
    failures = [
        activity_response(2, status=429),
        response({"message": "Try later"}, request_key=3),
    ]
    run_sync(
        lake,
        make_landed_api(
            spark,
            listing=[listing([1, 2, 3])],
            activity=[activity_response(1), *failures],
        ),
    )
    assert collect_sorted_rows(lake.efforts.read(), *EFFORTS.key) == [(None, 1)]
    run_sync(lake, api)
    assert keys(lake) == EXPECTED_SYNCED_KEYS


def test_response_with_mismatched_keys_inserts_only_new_rows(spark, lake):
    populate_lake(lake, ledger_row(1), effort_row(21, 2), detail_row(21))
    responses = {
        "activity": [response(activity_body(2, [21, 22, 23]), request_key=1)],
        "effort": [
            response({"id": 21}, request_key=22),
            response({"id": 24}, request_key=23),
        ],
    }
    run_sync(lake, make_landed_api(spark, **responses))
    assert keys(lake)[2:] == [[(None, 1), (21, 2), (22, 2), (23, 2)], [(21,), (24,)]]


def test_effort_and_detail_inserts_are_idempotent(spark, lake, api):
    requests_df = make_dataframe(
        spark, "account_id long, request_key long", [(1, 1), (1, 2), (1, 21)]
    )
    for _ in range(2):
        store.insert_new_efforts(lake.efforts, api.answer(ACTIVITY, requests_df).chosen)
        store.insert_new_details(lake.details, api.answer(EFFORT, requests_df).chosen)
    assert keys(lake)[2:] == [[(None, 1), (21, 2)], [(21,)]]


def test_each_account_is_limited_to_remaining_window_and_daily_quota(spark, lake):
    minutes_by_account = {
        1: [30, 31, 32, 44],
        2: [0, 1, 2, 15, 16, 17],
        3: [-1],
        4: [0, 15, 16, 31],
    }
    listings = [
        listing([1, 2], account_id=account_id, fetched_at=at(minute))
        for account_id, minutes in minutes_by_account.items()
        for minute in minutes
    ]
    activity_responses = [
        activity_response(2, [21, 22], account_id=account_id, fetched_at=at(-1))
        for account_id in minutes_by_account
    ]
    populate_lake(lake, ledger_row(7), ledger_row(7, account_id=5))
    report_df = run_within_quota(
        lake,
        landed(spark, listing=listings * 2, activity=activity_responses),
        quota=Quota(4, 6),
        now=at(44),
    )
    assert collect_sorted_rows(
        report_df,
        "account_id",
        "allowance",
        "ledger_added",
        "activity_calls",
        "effort_calls",
        "deferred",
    ) == [
        (1, 0, 0, 0, 0, 1),
        (2, 0, 0, 0, 0, 0),
        (3, 4, 2, 2, 1, 1),
        (4, 2, 2, 1, 0, 3),
        (5, 4, 0, 1, 0, 0),
    ]


def test_dead_lettered_keys_do_not_consume_budget(spark, lake, api, tmp_path):
    dead_letter_table = Table(spark, str(tmp_path / "parked"))
    failures = [
        activity_response(key, status=status)
        for key, status in [(3, 404), (2, 429)] * 3
    ]
    park_keys(landed(spark, activity=failures), dead_letter_table)
    assert collect_sorted_rows(dead_letter_table.read(), "endpoint", "request_key") == [
        ("activity", 3)
    ]
    run_sync(lake, api, budget=1, parked=dead_letter_table.read())
    assert collect_sorted_rows(lake.efforts.read(), *EFFORTS.key) == [(21, 2)]


def test_nothing_is_written_if_any_table_is_unreadable(lake, api):
    Path(lake.details.location).mkdir(parents=True)
    # Simulate a corrupt Parquet file.
    Path(lake.details.location, "part-0.parquet").write_text(
        "this is not a Parquet file"
    )
    with pytest.raises(Py4JJavaError):
        run_sync(lake, api)
    assert not any(table.exists() for table in lake[:3])


def test_draining_pending_requests_matches_full_sync(lake, api):
    populate_lake(lake, *map(ledger_row, (1, 2, 3)), *map(history_row, (1, 2, 3)))
    runs_df = backfill.drain_pending_requests(lake, api, budget=2).drop("account_id")
    assert collect_sorted_rows(runs_df) == [
        (1, 2, 0, 0, 3, 0),
        (2, 1, 1, 0, 1, 1),
        (3, 0, 2, 0, 0, 2),
    ]
    assert keys(lake) == EXPECTED_SYNCED_KEYS


def test_throttled_fetch_stores_details_and_routes_failures_to_error_table(
    spark, lake, tmp_path
):
    populate_lake(lake, *[effort_row(key, 1) for key in (11, 12, 13)])
    error_table = Table(spark, str(tmp_path / "errors"))
    backfill.fetch_all_details(
        lake,
        make_landed_api(
            spark, effort=[effort_response(11), effort_response(12, status=500)]
        ),
        error_table,
    )
    assert collect_sorted_rows(lake.details.read(), "returned_segment") == [(11,)]
    assert collect_sorted_rows(error_table.read(), "request_key", "status") == [
        (12, 500),
        (13, None),
    ]


def test_reconcile_overwrites_only_accounts_with_listings(spark, lake):
    populate_lake(
        lake, ledger_row(1), ledger_row(7, account_id=2), ledger_row(8, account_id=3)
    )
    pages = [
        listing([1, 9], run_id=1),
        listing([{"id": 2, "name": "second page"}], 2, run_id=2, fetched_at=at(1)),
        listing([{"id": 2, "name": "first page"}], 1, run_id=2, fetched_at=at(2)),
        listing([], account_id=3),
    ]
    rebuild.reconcile(
        lake,
        usable(make_dataframe(spark, LISTING.response_schema, pages), LISTING),
        run_at=at(9),
    )
    assert collect_sorted_rows(lake.ledger.read(), "activity_id", "ingested_at") == [
        (2, at(9)),
        (7, at(-60)),
    ]
    assert collect_sorted_rows(
        lake.history.read(), "activity_ids", "activity_name"
    ) == [(2, "first page")]


def test_sample_loads_overwrite_tables(lake, api):
    populate_lake(
        lake,
        ledger_row(9),
        history_row(9),
        detail_row(99),
        *[effort_row(key, 3) for key in (None, 21, 31, 32)]
    )
    rebuild.load_trial_sample(lake, usable(api.listings(), LISTING), sample_size=2)
    rebuild.refetch_detail_sample(lake, api, sample_size=2)
    ledger_keys, history_keys, _, detail_keys = keys(lake)
    assert ledger_keys == history_keys == [(2,), (3,)]
    assert detail_keys == [(31,), (32,)]


def test_single_account_table_import_is_idempotent(spark, lake):
    legacy_df = make_dataframe(spark, EFFORTS.schema, [effort_row(11, 1)] * 2).drop(
        "account_id"
    )
    legacy_df = legacy_df.withColumnRenamed(
        "activity_segment_jointid", "Activity_Segment_JointID"
    )
    with pytest.raises(ValueError, match="account_id"):
        rebuild.import_rows(lake.efforts, EFFORTS, legacy_df)
    for _ in range(2):
        rebuild.import_rows(lake.efforts, EFFORTS, legacy_df, account_id=5)
    assert lake.efforts.read().schema == EFFORTS.schema
    assert (
        collect_sorted_rows(lake.efforts.read())
        == [("111", 11, 1, EFFORTS.label, at(-60), 5)] * 2
    )
