"""Tests for the live API source using a fake HTTP transport. All tokens are dummy values."""

import io
import json
import sys
import urllib.error
import urllib.request
from collections import Counter
from datetime import timedelta
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import TaskContext, cloudpickle

from lapledger.limits import Quota
from lapledger.monitoring.quota import count_calls_per_window
from lapledger.plans.backfill import fetch_all_details
from lapledger.plans.rebuild import refetch_detail_sample
from lapledger.plans.sync import run_sync
from lapledger.schemas import ACTIVITY, EFFORT, ENDPOINTS, LISTING
from lapledger.sources.flatten import sightings
from lapledger.sources.http import Client, QuotaTracker, fetch_keys, http_get
from lapledger.sources.live import Landing, LiveApi
from lapledger.sources.pacing import schedule_calls
from lapledger.sources.responses import build_call_log, usable
from lapledger.sources.tables import Table
from tests.builders import (
    activity_body,
    at,
    detail_row,
    effort_row,
    populate_lake,
    make_dataframe,
)
from tests.comparing import collect_sorted_rows

for module in (__name__, "tests.builders"):
    cloudpickle.register_pickle_by_value(sys.modules[module])

NOW = at(5).timestamp()


def make_fake_transport(num_activities: int):
    """Return a fake transport that serves activities 1 to `num_activities`, each with one effort."""

    def transport(url, headers, timeout):
        assert headers == {"Authorization": "Bearer made-up-1"}
        parsed_url = urlsplit(url)
        _, resource, key = parsed_url.path.split("/")
        if resource == "athlete":
            page_size, page = (
                int(parse_qs(parsed_url.query)[name][0])
                for name in ("per_page", "page")
            )
            return 200, json.dumps(
                [{"id": key} for key in range(1, num_activities + 1)][
                    (page - 1) * page_size : page * page_size
                ]
            )
        if resource == "activities":
            return 200, json.dumps(activity_body(int(key), [int(key) + 2**62]))
        return 200, json.dumps({"id": int(key)})

    return transport


def make_client(transport, **options) -> Client:
    options = {"clock": lambda: NOW, "sleep": lambda seconds: None, **options}
    tokens = {1: "made-up-1\n", 2: "made-up-2", 3: None}
    return Client(
        "https://api.example.invalid", tokens.__getitem__, transport, **options
    )


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def live(spark, landing):
    def make_api(transport, now: float = NOW, **options) -> LiveApi:
        accounts_df = make_dataframe(spark, "account_id long", [(1,)])
        return LiveApi(
            accounts_df,
            make_client(transport, clock=lambda: now),
            landing,
            tasks=2,
            **options,
        )

    return make_api


def requests(spark, *keys: int):
    return make_dataframe(
        spark, "account_id long, request_key long", [(1, key) for key in keys]
    )


@pytest.mark.parametrize(
    ("max_pages", "pages", "listed"), [(None, 3, 450), (1, 1, 200)]
)
def test_pagination_stops_at_partial_page_or_max_pages(live, max_pages, pages, listed):
    responses_df = live(make_fake_transport(450), max_pages=max_pages).listings()
    assert responses_df.count() == pages
    assert sightings(usable(responses_df, LISTING)).count() == listed


def test_live_sync_lands_each_call_once_without_leaking_tokens(live, lake, landing):
    assert collect_sorted_rows(run_sync(lake, live(make_fake_transport(3)))) == [
        (1, 3, 3, 3, 3, 0, 3, 3)
    ]
    assert collect_sorted_rows(lake.details.read(), "returned_segment") == [
        (2**62 + key,) for key in (1, 2, 3)
    ]
    assert build_call_log(landing.responses).count() == 7
    assert "made-up" not in str(
        [collect_sorted_rows(landing.responses(endpoint)) for endpoint in ENDPOINTS]
    )


def test_pagination_resumes_across_runs_without_starving_keyed_calls(
    live, lake, landing
):
    reports = [
        run_sync(lake, live(make_fake_transport(20_500), at(15 * run).timestamp()))
        for run in range(3)
    ]
    assert [
        collect_sorted_rows(report_df, "ledger_added", "activity_calls")
        for report_df in reports
    ] == [[(10_000, 50)]] * 2 + [[(500, 97)]]
    assert (
        collect_sorted_rows(
            count_calls_per_window(build_call_log(landing.responses)), "calls"
        )
        == [(100,)] * 3
    )
    assert landing.bookmarks.read().isEmpty()


def test_retries_consume_quota_and_only_attempted_keys_are_reported(
    live, lake, landing
):
    listing_transport = make_fake_transport(450)
    report_df = run_sync(
        lake,
        live(
            lambda url, *args: (
                listing_transport(url, *args) if "page=" in url else (503, "busy")
            )
        ),
    )
    assert build_call_log(landing.responses).count() == 100
    assert landing.responses(ACTIVITY).select("request_key").distinct().count() == 33
    assert collect_sorted_rows(report_df, "activity_calls", "effort_calls") == [(33, 0)]


def test_throttled_fetch_does_not_retry_and_defers_calls_over_quota(
    spark, live, lake, landing, tmp_path
):
    populate_lake(lake, *[effort_row(key, 1) for key in range(250)])
    live(make_fake_transport(450)).listings()
    error_table = Table(spark, str(tmp_path / "errors"))
    report_df = fetch_all_details(
        lake, live(lambda *args: (503, "busy")), error_table, start=at(5)
    )
    attempted_keys = [(key,) for key in range(153, 250)]
    assert (
        collect_sorted_rows(error_table.read(), "request_key")
        == collect_sorted_rows(landing.responses(EFFORT), "request_key")
        == attempted_keys
    )
    assert collect_sorted_rows(report_df.where("deferred"), "segment_id") == [
        (key,) for key in range(153)
    ]


def test_rebuild_preserves_stored_details_of_deferred_efforts(live, lake):
    populate_lake(
        lake,
        *[effort_row(key, 1) for key in range(250)],
        *[detail_row(key) for key in (*range(250), 999)],
    )
    for minute, num_deferred in [(5, 150), (20, 50)]:
        api = live(make_fake_transport(0), at(minute).timestamp())
        rebuilt_df = refetch_detail_sample(
            lake, api, sample_size=None, run_at=at(minute)
        )
        assert rebuilt_df.count() == 250
        assert collect_sorted_rows(
            rebuilt_df, "returned_segment", "segment_name", "ingested_at"
        ) == [
            (key, "Hill", at(-60)) if key < num_deferred else (key, None, at(minute))
            for key in range(250)
        ]


def test_deferred_effort_returned_by_another_request_is_not_duplicated(live, lake):
    populate_lake(
        lake, *[effort_row(key, 1) for key in range(102)], detail_row(0), detail_row(1)
    )
    rebuilt_df = refetch_detail_sample(
        lake, live(lambda *args: (200, '{"id": 1}')), sample_size=None, run_at=at(5)
    )
    assert collect_sorted_rows(rebuilt_df, "returned_segment", "ingested_at") == [
        (0, at(-60)),
        (1, at(5)),
    ]


def test_quota_tracker_charges_attempts_to_current_window_and_day():
    tracker = QuotaTracker(((10, 2), (100, 4)), 5, {"window_used": 1, "day_used": 1})
    assert [tracker.charge(second) for second in (6, 9, 10, 11, 12, 20, 100)] == [
        True,
        False,
        True,
        True,
        False,
        False,
        True,
    ]


def test_rejects_task_count_exceeding_response_id_capacity(spark, landing):
    with pytest.raises(ValueError, match="1024"):
        LiveApi(
            make_dataframe(spark, "account_id long", []),
            make_client(make_fake_transport(1)),
            landing,
            tasks=1_025,
        )


def test_quota_is_enforced_across_runs_and_not_charged_for_cached_responses(
    spark, live, landing
):
    def fetch(minute: int, **options) -> list[int]:
        api = live(
            make_fake_transport(9),
            at(minute).timestamp(),
            quota=Quota(per_window=3, per_day=5),
            **options,
        )
        return [
            key
            for key, in collect_sorted_rows(
                api.answer(EFFORT, requests(spark, *range(1, 10))).chosen, "request_key"
            )
        ]

    assert fetch(1) == fetch(14) == [7, 8, 9]
    assert fetch(15) == fetch(600) == [5, 6, 7, 8, 9]
    assert fetch(24 * 60, reuse_for=timedelta(0)) == [7, 8, 9]
    assert landing.responses(EFFORT).count() == 8


def test_task_retry_does_not_duplicate_landed_responses(spark, live, landing):
    transport = make_fake_transport(3)

    def flaky_transport(url, headers, timeout):
        if "/1?" in url and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is gone")
        return transport(url, headers, timeout)

    live(flaky_transport).answer(ACTIVITY, requests(spark, 1, 2, 3))
    assert collect_sorted_rows(
        landing.responses(ACTIVITY), "request_key", "status"
    ) == [(1, 200), (2, 200), (3, 200)]


def test_only_server_errors_and_timeouts_are_retried():
    delays = []
    outcomes = iter(
        [
            TimeoutError("slow for made-up-1"),
            (503, "busy"),
            (404, "made-up-1 sees nothing"),
        ]
    )

    def transport(url, headers, timeout):
        if isinstance(outcome := next(outcomes), Exception):
            raise outcome
        return outcome

    attempts = make_client(transport, retries=5, sleep=delays.append).call(1, "url")
    assert [(row["status"], row.get("body") or row["error"]) for row in attempts] == [
        (None, "TimeoutError: slow for [token]"),
        (503, "busy"),
        (404, "[token] sees nothing"),
    ]
    assert delays == [1.0, 2.0]


def test_rate_limit_pauses_only_affected_account_until_next_window():
    delays = []
    client = make_client(
        lambda url, headers, timeout: (int(url), ""), sleep=delays.append
    )
    schedule = [
        (NOW, 1, "429"),
        (NOW, 1, "200"),
        (NOW, 2, "200"),
        (NOW + 600, 1, "200"),
    ]
    calls = [
        {"not_before": start, "account_id": account_id, "url": url, "request_key": key}
        for key, (start, account_id, url) in enumerate(schedule)
    ]
    assert [
        row["request_key"] for row in fetch_keys(client, lambda call: None, calls)
    ] == [0, 2, 3]
    assert delays == [600]


@pytest.mark.parametrize("account_id", [3, 99])
def test_missing_token_records_error_without_retrying_or_raising(account_id):
    attempts = make_client(make_fake_transport(1)).call(account_id, "url")
    assert [(row["status"], row["error"]) for row in attempts] == [
        (None, "no credential for this account")
    ]


def test_default_transport_returns_error_statuses_and_omits_token_on_redirect(
    monkeypatch,
):
    def fake_urlopen(request, timeout):
        assert (request.headers, request.unredirected_hdrs, timeout) == (
            {},
            {"Authorization": "Bearer made-up"},
            3,
        )
        raise urllib.error.HTTPError(
            request.full_url, 429, "Too Many", {}, io.BytesIO("später".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get(
        "https://api.example.invalid", {"Authorization": "Bearer made-up"}, 3
    ) == (429, "später")


@pytest.mark.parametrize(
    ("quota", "start_minute", "used"),
    [
        (Quota(3, 7), 0, (0, 0)),
        (Quota(3, 7), 23 * 60 + 50, (1, 1)),
        (Quota(3, 7), 20, (5, 5)),
        (Quota(3, 7), 20, (0, 9)),
        (Quota(2, 100, 6 * 3600), 7 * 60, (0, 2)),
    ],
)
def test_schedule_matches_sequential_simulation(
    spark, like_a_cluster, quota, start_minute, used
):
    window_length = timedelta(seconds=quota.window_seconds)
    window_start = (
        at(0) + timedelta(minutes=start_minute) // window_length * window_length
    )
    (window_used, day_used), expected = used, Counter()
    while expected.total() < 40:
        if window_used < quota.per_window and day_used < quota.per_day:
            window_used = window_used + 1
            day_used = day_used + 1
            expected[window_start] += 1
        else:
            window_used = 0
            day_used = (
                day_used
                if (window_start + window_length).date() == window_start.date()
                else 0
            )
            window_start += window_length

    usage_df = make_dataframe(
        spark, "account_id long, window_used long, day_used long", [(1, *used)]
    )
    calls_df = schedule_calls(
        requests(spark, *range(40)), quota, at(start_minute), usage_df
    )
    assert collect_sorted_rows(calls_df, "call_no", "request_key", "window_start") == [
        (call_no, 40 - call_no, start)
        for call_no, start in enumerate(expected.elements(), 1)
    ]
