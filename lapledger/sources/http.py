"""Executor-side code for live fetches: makes the HTTP calls and emits one row per attempt.

This module imports nothing else from the package, so it can be pickled by value and sent to the executors.
"""

import time
import urllib.error
import urllib.request
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from itertools import groupby, islice
from json import loads

import pyarrow as pa
from pyspark import TaskContext

# A response id combines the call's timestamp in microseconds with the partition id of its task.
MAX_TASKS = 1_024

_ROWS_PER_BATCH = 200

# Statuses after which the account's remaining calls in this window would also fail.
_ACCOUNT_BLOCKED_STATUSES = (401, 429)

# The error on the single row emitted for an account that has no credential.
NO_CREDENTIAL_ERROR = "no credential for this account"

RateLimits = tuple[tuple[int, int], tuple[int, int]]

Transport = Callable[[str, Mapping[str, str], float], tuple[int, str | None]]
"""Takes a URL, headers and a timeout, and returns status and body. Raises OSError if there is no response."""


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str]:
    request = urllib.request.Request(url)
    for name, value in headers.items():
        # Unlike regular headers, these aren't forwarded on redirects.
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", "replace")


class QuotaTracker:
    """Counts one account's attempts against the quota window and the day in which they actually occur.

    ``limits`` holds (duration in seconds, maximum calls) for the window and for the day. ``usage`` holds
    the calls already used in each as of ``usage_timestamp``.
    """

    def __init__(
        self,
        limits: RateLimits,
        usage_timestamp: float,
        usage: Mapping[str, int | None],
    ) -> None:
        self._limits = limits
        initial_counts = [usage["window_used"] or 0, usage["day_used"] or 0]
        self._used = Counter(dict(zip(self._periods(usage_timestamp), initial_counts)))

    def _periods(self, timestamp: float) -> list[tuple[int, int]]:
        return [
            (limit_index, int(timestamp // seconds))
            for limit_index, (seconds, _) in enumerate(self._limits)
        ]

    def charge(self, timestamp: float) -> bool:
        """Record an attempt and return True, or return False if either limit has been reached."""
        periods = self._periods(timestamp)
        if any(
            self._used[period] >= max_calls
            for period, (_, max_calls) in zip(periods, self._limits)
        ):
            return False
        self._used.update(periods)
        return True


@dataclass(frozen=True)
class Client:
    """HTTP client for the API. ``token_for`` runs on the executors, so tokens never appear in a column."""

    base_url: str
    token_for: Callable[[int], str | None]
    transport: Transport = http_get
    timeout_seconds: float = 30.0
    retries: int = 2
    backoff_seconds: float = 1.0
    clock: Callable[[], float] = time.time
    sleep: Callable[[float], None] = time.sleep

    def call(
        self, account_id: int, url: str, tracker: QuotaTracker | None = None
    ) -> list[dict]:
        """Send a request within the quota and return all attempts. Only transport and server errors are retried."""
        token = self._token(account_id)
        if not token:
            return [
                {
                    **self._new_row(account_id, self.clock()),
                    "error": NO_CREDENTIAL_ERROR,
                }
            ]
        attempts = []
        while len(attempts) <= self.retries:
            if attempts:
                self.sleep(self.backoff_seconds * 2 ** (len(attempts) - 1))
            now = self.clock()
            if tracker and not tracker.charge(now):
                break
            attempts.append(self._attempt(self._new_row(account_id, now), url, token))
            if attempts[-1]["status"] is not None and attempts[-1]["status"] < 500:
                break
        return attempts

    def _token(self, account_id: int) -> str:
        """Return the account's token, stripped because a trailing newline would raise an error that leaks it."""
        try:
            return (self.token_for(account_id) or "").strip()
        except LookupError:
            return ""

    def _new_row(self, account_id: int, now: float) -> dict:
        return {
            "account_id": account_id,
            "status": None,
            "fetched_at": int(now * 1_000_000),
        }

    def _attempt(self, row: dict, url: str, token: str) -> dict:
        try:
            status, body = self.transport(
                url, {"Authorization": f"Bearer {token}"}, self.timeout_seconds
            )
        except (OSError, HTTPException) as error:
            return {
                **row,
                "error": f"{type(error).__name__}: {error}".replace(token, "[token]"),
            }
        if status != 200 and body:
            body = body.replace(token, "[token]")
        return {**row, "status": status, "body": body}


def fetch_keys(
    client: Client, new_meter: Callable[[dict], QuotaTracker], calls: Iterable[dict]
) -> Iterator[dict]:
    """Request each ``url`` once its window has started. ``calls`` must be sorted by window and account.

    If an account is blocked or its retries exhaust the quota, its remaining calls in that window are skipped.
    """
    trackers: dict[int, QuotaTracker] = {}
    for (not_before, account_id), group in groupby(
        calls, lambda call: (call["not_before"], call["account_id"])
    ):
        if (wait_seconds := not_before - client.clock()) > 0:
            client.sleep(wait_seconds)
        for call in group:
            if account_id not in trackers:
                trackers[account_id] = new_meter(call)
            attempts = client.call(account_id, call["url"], trackers[account_id])
            yield from (
                {**attempt, "request_key": call["request_key"]} for attempt in attempts
            )
            if (
                not attempts
                or attempts[-1]["status"] in _ACCOUNT_BLOCKED_STATUSES
                or attempts[-1].get("error") == NO_CREDENTIAL_ERROR
            ):
                break


def fetch_pages(
    client: Client,
    new_meter: Callable[[dict], QuotaTracker],
    url: str,
    page_size: int,
    accounts: Iterable[dict],
) -> Iterator[dict]:
    """Paginate each account from ``first_page`` to ``last_page``, stopping at a partial or failed page."""
    for account in accounts:
        tracker = new_meter(account)
        for page_no in range(account["first_page"], account["last_page"] + 1):
            attempts = client.call(
                account["account_id"],
                f"{url}?per_page={page_size}&page={page_no}",
                tracker,
            )
            yield from ({**attempt, "page_no": page_no} for attempt in attempts)
            if not attempts or _page_length(attempts[-1]) < page_size:
                break


def _page_length(attempt: dict) -> int:
    if attempt["status"] != 200 or not attempt["body"]:
        return 0
    try:
        page = loads(attempt["body"])
    except ValueError:
        return 0
    return len(page) if isinstance(page, list) else 0


def land(
    fetch: Callable[[Iterable[dict]], Iterator[dict]],
    run_id: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run ``fetch`` over a partition's rows and assign each response an id. Passed to ``mapInArrow``."""
    partition_id = TaskContext.get().partitionId()
    monotonic_micros = 0
    responses = fetch(row for batch in batches for row in batch.to_pylist())
    while rows := list(islice(responses, _ROWS_PER_BATCH)):
        for row in rows:
            monotonic_micros = max(monotonic_micros + 1, row["fetched_at"])
            row.update(
                run_id=run_id, response_id=monotonic_micros * MAX_TASKS + partition_id
            )
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
