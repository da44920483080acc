"""Test exact boundary values, which random data rarely covers."""

from datetime import timedelta

from lapledger.analytics.queries import flag_speed_outliers, overlapping_uploads
from lapledger.maintenance.queries import purge_deleted_activities
from lapledger.monitoring.queries import quota_usage, rolling_quota_peaks, run_report
from lapledger.plans.queries import drain_backlog
from lapledger.streaming.queries import stream_detail_wait
from tests.builders import (
    activity_response,
    activity_body,
    at,
    effort_response,
    history_row,
    ledger_row,
    listing,
    response,
    write_dataset,
)
from tests.comparing import collect_sorted_rows

MINUTES_PER_DAY = 24 * 60
TICK = timedelta(microseconds=1)


def test_quota_usage_is_flagged_only_above_limit(spark, tmp_path):
    burst_calls = {1: 99, 2: 100, 3: 101}
    daily_calls = {4: 1_000, 5: 1_001}
    call_times = [
        (account_id, at(0))
        for account_id, calls in burst_calls.items()
        for _ in range(calls)
    ]
    call_times += [
        (account_id, at(minute))
        for account_id, calls in daily_calls.items()
        for minute in range(calls)
    ]
    rows = [
        effort_response(1, account_id=account_id, fetched_at=fetched_at)
        for account_id, fetched_at in call_times
    ]
    dataset_dir = write_dataset(tmp_path, effort_responses=rows)

    assert collect_sorted_rows(
        quota_usage(spark, dataset_dir).where("over_quota"), "account_id", "calls_left"
    ) == [(3, 0), (5, 0)]
    peaks_df = rolling_quota_peaks(spark, dataset_dir).where("calls_over > 0")
    assert collect_sorted_rows(peaks_df) == [
        (3, 101, 101, 101, at(0)),
        (5, 15, 1_001, 1, at(1_000)),
    ]
    assert collect_sorted_rows(
        run_report(spark, dataset_dir).where("NOT over_budget"), "account_id"
    ) == [(1,)]


def test_detail_wait_joins_within_inclusive_one_day_window(spark, tmp_path):
    fetch_times = {
        11: at(0) - TICK,
        12: at(0),
        13: at(MINUTES_PER_DAY),
        14: at(MINUTES_PER_DAY) + TICK,
    }
    dataset_dir = write_dataset(
        tmp_path,
        activity_responses=[activity_response(1, fetch_times)],
        effort_responses=[
            effort_response(effort_id, fetched_at=fetched_at)
            for effort_id, fetched_at in fetch_times.items()
        ],
    )
    actual = collect_sorted_rows(
        stream_detail_wait(spark, dataset_dir), "effort_id", "detailed_at"
    )
    assert actual == [(11, None), (12, at(0)), (13, at(MINUTES_PER_DAY)), (14, None)]


def test_any_partial_page_response_marks_listing_complete(spark, tmp_path):
    pages = [listing(range(199)), listing(range(200), fetched_at=at(1))]
    dataset_dir = write_dataset(
        tmp_path,
        listing_responses=pages,
        activity_ledger=[ledger_row(199), ledger_row(200)],
    )
    assert collect_sorted_rows(
        purge_deleted_activities(spark, dataset_dir), "activity_id", "checked_at"
    ) == [(200, at(0))]


def test_row_duplicated_across_runs_counts_in_first_run(spark, tmp_path):
    responses = [
        response(activity_body(1, [11]), request_key=100),
        activity_response(1, [11]),
    ]
    ledger = [ledger_row(activity_id) for activity_id in range(1, 101)]
    runs_df = drain_backlog(
        spark,
        write_dataset(tmp_path, activity_responses=responses, activity_ledger=ledger),
    )
    assert collect_sorted_rows(
        runs_df, "run_no", "activity_calls", "effort_rows_added"
    ) == [(1, 99, 2), (2, 1, 0)]


def test_adjacent_activities_do_not_overlap(spark, tmp_path):
    intervals = {
        1: ("10:00:00", 3_600),
        2: ("11:00:00", 3_601),
        3: ("12:00:00", 2**63 - 1),
        4: ("23:00:00", 1),
    }
    rows = [
        history_row(
            activity_id, start_date=f"2024-06-01T{start}Z", elapsed_time=seconds
        )
        for activity_id, (start, seconds) in intervals.items()
    ]
    groups_df = overlapping_uploads(spark, write_dataset(tmp_path, activities=rows))
    assert collect_sorted_rows(groups_df, "activity_ids", "group_id", "is_kept") == [
        (2, 2, True),
        (3, 2, False),
        (4, 2, False),
    ]


def test_speed_at_exactly_five_deviations_is_not_an_outlier(spark, tmp_path):
    speeds = [("Ride", speed) for speed in (5, 9, 9, 10, 11, 11, 16)] + [
        ("Run", speed) for speed in (3, 3, 3, 90)
    ]
    rows = [
        history_row(activity_id, sport_type=sport, distance=float(speed), moving_time=1)
        for activity_id, (sport, speed) in enumerate(speeds)
    ]
    outliers_df = flag_speed_outliers(spark, write_dataset(tmp_path, activities=rows))
    assert collect_sorted_rows(outliers_df, "sport_type", "speed", "score") == [
        ("Ride", 16.0, 6.0)
    ]
