"""Tests of each query's handling of ties, nulls and duplicates against hand-calculated results."""

from datetime import date, datetime, timedelta, timezone

import pytest

from lapledger.catalog import discover_queries
from lapledger.schemas import STORED_TABLES
from tests.builders import (
    activity_response,
    at,
    detail_row,
    effort_response,
    effort_row,
    history_row,
    ledger_row,
    listing,
    response,
    write_dataset,
)
from tests.comparing import collect_sorted_rows

MINUTES_PER_DAY = 24 * 60
LATER_INGESTION = {"ingested_at": at(MINUTES_PER_DAY)}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on responses and stored rows, routed to tables by `ingest_file_name`."""

    def run_query(
        name: str, *stored_rows: dict, session=spark, **responses: list[dict]
    ):
        tables = {
            spec.name: [
                row for row in stored_rows if row["ingest_file_name"] == spec.label
            ]
            for spec in STORED_TABLES
        }
        tables |= {
            f"{endpoint}_responses": rows for endpoint, rows in responses.items()
        }
        return discover_queries()[name](session, write_dataset(tmp_path, **tables))

    return run_query


def june(day: int) -> date:
    return date(2024, 6, day)


def activity_on_day(activity_id: int, day: int, **overrides) -> dict:
    return history_row(activity_id, start_date=f"{june(day)}T10:00:00Z", **overrides)


def test_budget_cascade(run):
    ledger = [ledger_row(key) for key in (*range(1, 100), 99)]
    efforts = [
        effort_row(None, 1),
        *[effort_row(key, 2) for key in (21, 22, 23, 23, 24)],
        effort_row(None, 5, account_id=2),
    ]
    assert collect_sorted_rows(
        run(
            "budget_cascade",
            *ledger,
            *efforts,
            detail_row(24),
            detail_row(23, account_id=3),
        )
    ) == [
        (1, "details", 3, 2, 1, 22),
        (1, "efforts", 97, 97, 0, 3),
        (2, "details", 0, 0, 0, None),
        (2, "efforts", 0, 0, 0, None),
    ]


def test_expand_history_efforts(run):
    stored_rows = [
        *map(history_row, (1, 2, 2, 3, 4)),
        effort_row(11, 1),
        effort_row(11, 1),
        effort_row(51, 5, account_id=2),
    ]
    responses = [
        activity_response(1, [12]),
        activity_response(2, [21, 21, 22]),
        activity_response(3),
        activity_response(4, status=500),
    ]
    assert collect_sorted_rows(
        run("expand_history_efforts", *stored_rows, activity=responses)
    ) == [(1, 5, 3, 2, 1, 2, 5)]


def test_fetch_by_key(run):
    responses = [
        response("late", request_key=1, status=503, fetched_at=at(1)),
        activity_response(1),
    ]
    stored_rows = [ledger_row(1), ledger_row(1), effort_row(21, 2), effort_row(None, 3)]
    format_url = "https://api.example.invalid/{}?include_all_efforts=true".format
    assert collect_sorted_rows(
        run(
            "fetch_by_key",
            *stored_rows,
            activity=responses,
            effort=[effort_response(21, account_id=2)],
        )
    ) == [
        (1, "activity", 1, format_url("activities/1"), 503, "late", None),
        (1, "effort", 21, format_url("segment_efforts/21"), None, None, "no response"),
    ]


def test_activity_versions(run):
    snapshots = [
        {"distance": 5},
        {"distance": 5.0, "name": None, "kudos": 3},
        {"distance": 5, "name": "a"},
        {"distance": 5},
    ]
    pages = [
        listing([{"id": 1, **snapshot}], fetched_at=at(minute))
        for minute, snapshot in enumerate(snapshots)
    ]
    versions_df = run("activity_versions", listing=[*pages, pages[2]])
    assert collect_sorted_rows(
        versions_df,
        "version_no",
        "activity_name",
        "sightings",
        "valid_from",
        "valid_to",
    ) == [
        (1, None, 2, at(0), at(2)),
        (2, "a", 1, at(2), at(3)),
        (3, None, 1, at(3), None),
    ]


def test_failure_streaks(run):
    statuses = [500, 500, 200, 429, None, 429, 500, 500, 404]
    responses = [
        effort_response(1, status=status, fetched_at=at(minute))
        for minute, status in enumerate(statuses)
    ]
    # At minute 6 the listing response sorts before the effort response, although it landed later.
    streaks_df = run(
        "failure_streaks",
        effort=[*responses, responses[0]],
        listing=[listing([], fetched_at=at(6))],
    )
    assert collect_sorted_rows(streaks_df) == [
        (1, 1, at(3), at(5), 3, 2, at(6)),
        (1, 2, at(6), at(8), 3, 0, None),
    ]


def test_payload_field_drift_with_default_session_config(spark, run):
    default_session = spark.newSession()
    default_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    page = response(
        '[{"id":1},{"id":"2","m":{"a":1,"a":2}},{"id":3.5,"m":null},7,"{}"]', page_no=1
    )
    effort_responses = [
        response('{"a\\"":[],"":true,"s":"{"}', fetched_at=at(1)),
        response('[{"id":1}]'),
        response('{"id":1'),
    ]
    assert collect_sorted_rows(
        run(
            "payload_field_drift",
            session=default_session,
            listing=[page, page],
            effort=effort_responses,
        ).drop("last_seen")
    ) == [
        ("effort", "", "boolean", 1, at(1)),
        ("effort", 'a"', "array", 1, at(1)),
        ("effort", "s", "string", 1, at(1)),
        ("listing", "id", "number", 2, at(0)),
        ("listing", "id", "string", 1, at(0)),
        ("listing", "m", "null", 1, at(0)),
        ("listing", "m", "object", 1, at(0)),
    ]


def test_latest_activities(run):
    rows = [
        history_row(30, activity_name="again", **LATER_INGESTION),
        history_row(30),
        *map(history_row, range(1, 31)),
    ]
    expected = [
        (30, None),
        (30, None),
        (30, "again"),
        *((key, None) for key in range(29, 12, -1)),
    ]
    actual = collect_sorted_rows(
        run("latest_activities", *rows), "position", "activity_ids", "activity_name"
    )
    assert actual == [(position, *row) for position, row in enumerate(expected, 1)]


def test_integrity_audit(run):
    rows = [
        ledger_row(1),
        history_row(1),
        ledger_row(2),
        ledger_row(2),
        history_row(2, account_id=2, **LATER_INGESTION),
    ]
    rows += [
        effort_row(11, 1),
        effort_row(12, 1),
        effort_row(None, 1),
        effort_row(None, 3),
        detail_row(11, 1),
        detail_row(12),
    ]
    assert collect_sorted_rows(run("integrity_audit", *rows)) == [
        ("detail_without_effort", 1, 12, 1),
        ("efforts_without_ledger", 1, 3, 1),
        ("history_without_ledger", 2, 2, 1),
        ("ledger_without_history", 1, 2, 2),
        ("placeholder_beside_efforts", 1, 1, 1),
    ]


def test_joint_key_collisions(run):
    rows = [
        effort_row(1, 23),
        effort_row(1, 23),
        effort_row(12, 3, account_id=2),
        effort_row(None, 123),
        *[effort_row(4, 5)] * 2,
    ]
    assert collect_sorted_rows(run("joint_key_collisions", *rows)) == [
        ("123", None, 123, 3, 1),
        ("123", 1, 23, 3, 2),
        ("123", 12, 3, 3, 1),
    ]


def test_sync_backlog(run):
    rows = [
        ledger_row(1, ingested_at=at(-99)),
        ledger_row(2),
        effort_row(11, 1, ingested_at=at(-70)),
        effort_row(12, 1),
    ]
    pages = [listing(range(1, 101)), listing([1], account_id=2, status=500)]
    assert collect_sorted_rows(
        run("sync_backlog", *rows, detail_row(12), listing=pages)
    ) == [
        (1, 98, 99, 1, at(-70), 2, 1),
        (2, 0, 0, 0, None, 0, 0),
    ]


def test_table_growth(run):
    rows = [
        effort_row(None, 1),
        effort_row(None, 1),
        effort_row(None, 1, account_id=2, **LATER_INGESTION),
        effort_row(11, 1, **LATER_INGESTION),
    ]
    assert collect_sorted_rows(run("table_growth", *rows)) == [
        ("segment_efforts", june(9), 2, 1, 2, 1),
        ("segment_efforts", june(11), 2, 1, 4, 2),
    ]


def test_ingest_lag(run):
    start = datetime(2024, 6, 1, 10, tzinfo=timezone.utc)
    rows = [
        activity_on_day(key, 1, ingested_at=start + timedelta(seconds=lag))
        for key, lag in enumerate([-0.5, 10.9, 20, 30])
    ]
    rows += [
        activity_on_day(1, 1, **LATER_INGESTION),
        history_row(9, start_date="soon"),
        effort_row(None, 9, ingested_at=at(-60.01)),
    ]
    assert collect_sorted_rows(run("ingest_lag", *rows)) == [
        ("expanded", june(1), 1, -1, -1, -1),
        ("listed", june(1), 4, 10, 30, 30),
    ]


def test_weekly_totals(run):
    utc_sunday_row = history_row(
        2, start_date="2024-06-10T01:00:00+05:30", distance=2.0
    )
    rows = [
        activity_on_day(1, 3, distance=1.0, moving_time=5),
        activity_on_day(1, 3, distance=9.0, **LATER_INGESTION),
        utc_sunday_row,
        activity_on_day(3, 10),
    ]
    assert collect_sorted_rows(
        run(
            "weekly_totals",
            *rows,
            activity_on_day(4, 24, distance=4.0),
            history_row(5, start_date="2024-06-03"),
        )
    ) == [
        (1, june(3), "unknown", 2, 3.0, 5, 0.0, 0.0),
        (1, june(10), "unknown", 1, 0.0, 0, 0.0, 3.0),
        (1, june(24), "unknown", 1, 4.0, 0, 0.0, 0.0),
    ]


def test_sport_rollup(run):
    run_activities = [
        activity_on_day(1, 1, sport_type="Run", distance=6.0, moving_time=2),
        activity_on_day(2, 1, sport_type="Run", distance=4.0, account_id=2),
    ]
    assert collect_sorted_rows(
        run(
            "sport_rollup",
            *run_activities,
            run_activities[0],
            history_row(3, start_date="2024-01-01T00:00:00+01:00"),
        )
    ) == [
        ("all", -1, "all", 3, 2, 10.0, 2, 3.0),
        ("sport", -1, "Run", 2, 2, 10.0, 2, 3.0),
        ("sport", -1, "unknown", 1, 1, 0.0, 0, None),
        ("year", 2023, "all", 1, 1, 0.0, 0, None),
        ("year", 2024, "all", 2, 2, 10.0, 2, 3.0),
        ("year_sport", 2023, "unknown", 1, 1, 0.0, 0, None),
        ("year_sport", 2024, "Run", 2, 2, 10.0, 2, 3.0),
    ]


def test_rolling_load(run):
    seconds_by_day = {1: 1, 7: 3, 8: 4, 9: 0, 28: 8, 29: 17}
    assert collect_sorted_rows(
        run(
            "rolling_load",
            *[
                activity_on_day(day, day, moving_time=seconds)
                for day, seconds in seconds_by_day.items()
            ]
            * 2,
        )
    ) == [
        (1, june(1), 1, 1, 1, 4.0),
        (1, june(7), 3, 4, 4, 4.0),
        (1, june(8), 4, 7, 8, 3.5),
        (1, june(28), 8, 8, 16, 2.0),
        (1, june(29), 17, 25, 32, 3.125),
    ]


def test_activity_streaks(run):
    streaks_df = run(
        "activity_streaks",
        *[activity_on_day(key, day) for key, day in enumerate([1, 2, 4, 6, 7, 7])],
    )
    assert collect_sorted_rows(streaks_df) == [
        (1, june(1), june(2), 2, 2, True),
        (1, june(6), june(7), 2, 3, False),
    ]


def test_personal_bests(run):
    distances = [(1, 0.0), (2, 5.0), (2, 7.0), (3, 7.0), (4, None)]
    rows = [
        activity_on_day(key, day, sport_type="Run", distance=metres)
        for key, (day, metres) in enumerate(distances)
    ]
    personal_bests_df = run(
        "personal_bests", *rows, activity_on_day(9, 1, distance=99.0)
    )
    assert collect_sorted_rows(
        personal_bests_df,
        "activity_ids",
        "metric",
        "best_value",
        "previous_best",
        "still_stands",
    ) == [
        (1, "distance", 5.0, None, False),
        (2, "distance", 7.0, 5.0, True),
    ]


def test_effort_facts(run):
    rows = [
        activity_on_day(1, 1, sport_type="Run"),
        activity_on_day(1, 1, sport_type="Ride", **LATER_INGESTION),
        effort_row(None, 2),
        effort_row(12, 1),
    ]
    rows += [
        effort_row(11, 1),
        effort_row(11, 1),
        detail_row(11, segment_elevation_high=3.0, segment_elevation_low=-1.0),
    ]
    facts_df = run(
        "effort_facts",
        *rows,
        detail_row(11, **LATER_INGESTION),
        detail_row(12, account_id=2),
    )
    assert collect_sorted_rows(
        facts_df, "segment_id", "state", "sport_type", "segment_name", "segment_rise"
    ) == [
        (None, "no_efforts", None, None, None),
        (11, "complete", "Run", "Hill", 4.0),
        (12, "pending", "Run", None, None),
    ]


def test_pr_on_activity_date(run):
    dates = [
        ("2024-06-01T23:00:00-08:00", "2024-06-02"),
        ("2024-06-01T23:00:00-08:00", "2024-06-01"),
        ("", "2024-02-30"),
    ]
    rows = [
        detail_row(key, activity_start_date=start_date, segment_pr_date=pr_date)
        for key, (start_date, pr_date) in enumerate(dates)
    ]
    assert collect_sorted_rows(
        run("pr_on_activity_date", *rows, detail_row(0, **LATER_INGESTION)),
        "activity_day",
        "pr_day",
        "pr_on_date",
    ) == [
        (None, None, False),
        (june(2), june(1), False),
        (june(2), june(2), True),
    ]


def test_max_speed_in_segment(run):
    common_fields = {
        "activity_start_date": "2024-06-01T10:00:00Z",
        "segment_pr_date": "2024-06-01",
    }
    common_fields |= {"activity_max_speed": 10.0, "activity_avg_speed": 5.0}
    efforts = [
        (1, "A", 55),
        (1, "B", 60),
        (1, "C", 200),
        (1, "D", 40),
        (2, "A", 55),
        (2, "A", 55),
        (None, "A", 55),
    ]
    rows = [
        detail_row(
            key,
            activity_id,
            segment_name=name,
            segment_pr_time=pr_time,
            **common_fields,
        )
        for key, (activity_id, name, pr_time) in enumerate(efforts)
    ]
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(
            run("max_speed_in_segment", *rows, rows[0]), "returned_segment", "verdict"
        )
    ]
    assert verdicts == [
        "likely",
        "unknown",
        "unlikely",
        "inconsistent",
        "ambiguous",
        "ambiguous",
        "unknown",
    ]


def test_effort_performance(run):
    def make_timed_response(
        key: int, elapsed_time: object, pr_time: int = 0, **overrides
    ) -> dict:
        body = {
            "id": key,
            "name": "Hill",
            "segment": {"distance": 600},
            "elapsed_time": elapsed_time,
        }
        return response(
            {**body, "athlete_segment_stats": {"pr_elapsed_time": pr_time}},
            request_key=key,
            **overrides,
        )

    responses = [
        make_timed_response(1, 60, 70),
        make_timed_response(2, 60),
        make_timed_response(3, 100, 60),
        make_timed_response(4, 50, account_id=2),
        make_timed_response(5, 60.0),
        make_timed_response(6, "60"),
    ]
    responses += [
        make_timed_response(7, 10),
        make_timed_response(7, None, fetched_at=at(1)),
        responses[0],
        make_timed_response(None, 5),
    ]
    performance_df = run("effort_performance", effort=responses)
    assert collect_sorted_rows(
        performance_df,
        "effort_id",
        "speed",
        "seconds_behind_pr",
        "personal_rank",
        "field_size",
        "share_slower",
    ) == [
        (1, 10.0, -10, 1, 4, 0.25),
        (2, 10.0, None, 1, 4, 0.25),
        (3, 6.0, 40, 3, 4, 0.0),
        (4, 12.0, None, 1, 4, 0.75),
    ]


def test_segment_catalog(run):
    rows = [
        detail_row(
            1, 7, activity_type="run", segment_elevation_high=60.0, segment_pr_time=0
        ),
        detail_row(
            2, 7, activity_type="Walk", segment_elevation_low=10.0, segment_pr_time=90
        ),
        detail_row(2, 8, segment_pr_time=1, **LATER_INGESTION),
        detail_row(3, account_id=2),
        detail_row(
            4,
            segement_distance=0.0,
            segment_elevation_high=1.0,
            segment_elevation_low=0.0,
        ),
        detail_row(5, segment_name=None),
    ]
    assert collect_sorted_rows(run("segment_catalog", *rows)) == [
        ("Hill", 0.0, 1, 0, 1, None, None, None),
        ("Hill", 500.0, 3, 1, 2, 0.1, 90, "Walk"),
    ]


def test_segment_leaderboard(run):
    pr_times = [50, 50, *range(53, 60), 60, 60, 61, 0, None]
    rows = [
        detail_row(index, account_id=index, segment_pr_time=pr_time)
        for index, pr_time in enumerate(pr_times)
    ]
    leaderboard_df = run(
        "segment_leaderboard", *rows, detail_row(99, account_id=0, segment_pr_time=70)
    )
    assert collect_sorted_rows(
        leaderboard_df, "account_id", "place", "gap_seconds", "field_size"
    ) == [
        (index, rank, pr_times[index] - 50, 12)
        for index, rank in enumerate([1, 1, 3, 4, 5, 6, 7, 8, 9, 10, 10])
    ]


def test_pr_progression(run):
    reported_prs = [
        ("06-01", 90),
        ("06-01", 80),
        ("06-02", 80),
        ("06-03", 85),
        ("06-05", 70),
        ("06-31", 10),
        ("06-06", 0),
    ]
    rows = [
        detail_row(
            1,
            segment_pr_date=f"2024-{day}",
            segment_pr_time=pr_time,
            ingested_at=at(minute),
        )
        for minute, (day, pr_time) in enumerate(reported_prs)
    ]
    actual = collect_sorted_rows(
        run("pr_progression", *rows),
        "pr_day",
        "pr_time",
        "seconds_gained",
        "days_since",
    )
    assert actual == [(june(1), 80, None, None), (june(5), 70, 10, 4)]


def test_repeated_routes(run):
    routes = {1: "AB", 2: "BAB", 3: "ABC", 4: "Ab", 5: "A", 6: "A", None: "AB"}
    efforts = [
        (activity_id, name, 1)
        for activity_id, names in routes.items()
        for name in names
    ] + [(7, "A", 2), (7, "B", 2)]
    rows = [
        detail_row(key, activity_id, segment_name=name, account_id=account_id)
        for key, (activity_id, name, account_id) in enumerate(efforts)
    ]
    assert collect_sorted_rows(run("repeated_routes", *rows)) == [
        (1, 1, 2, 2, 2, 1_000.0)
    ]


def test_stream_pr_alerts(run):
    reported_prs = [
        (1, 100),
        (1, 90),
        (2, 50),
        (1, 95),
        (1, 0),
        (2, 40),
        (1, 90),
        (1, 80),
    ]
    responses = [
        effort_response(1, pr_time, account_id=account_id, response_id=index)
        for index, (account_id, pr_time) in enumerate(reported_prs)
    ]
    alerts_df = run(
        "stream_pr_alerts", detail_row(1, segment_pr_time=100), effort=responses * 2
    )
    assert collect_sorted_rows(
        alerts_df, "response_id", "pr_time", "previous_best"
    ) == [(1, 90, 100), (5, 40, 50), (7, 80, 90)]
