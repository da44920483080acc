"""The live API source: executors make the calls, and every raw response is landed before it is used.

API calls are side effects inside a lazy plan, so each additional action on that plan would consume quota
again. The only action ever run on it is therefore the write to the landing table, and jobs read back what
was written. A retried task repeats its calls, but only one task attempt's rows are committed.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    least,
    lit,
    max_by,
    size,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lapledger.functions.identifiers import request_url
from lapledger.limits import DEFAULT_QUOTA, PAGE_SIZE, SECONDS_PER_DAY, Quota
from lapledger.operators.columns import union_by_name
from lapledger.operators.joins import lookup_join, semi_join, unstored
from lapledger.schemas import (
    ENDPOINTS,
    INT,
    LISTING,
    LONG,
    REQUEST_KEY,
    Endpoint,
    struct_of,
)
from lapledger.scratch import materialize
from lapledger.sources import http
from lapledger.sources.api import FetchResult, ResponseSelector
from lapledger.sources.pacing import calls_left, quota_used, schedule_calls
from lapledger.sources.responses import read_landed_calls, latest_answers, usable
from lapledger.sources.tables import Table

cloudpickle.register_pickle_by_value(http)


class Landing:
    """The three raw response tables, which also serve as the error log, attempt counter and quota log.

    ``bookmarks`` stores the ``next_page`` for each account whose listing is incomplete.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.bookmarks = Table(
            spark,
            f"{root}/listing_bookmarks",
            struct_of(account_id=LONG, next_page=INT),
        )
        self._tables = {
            endpoint.name: Table(
                spark, f"{root}/{endpoint.table}", endpoint.response_schema
            )
            for endpoint in ENDPOINTS
        }

    def table(self, endpoint: Endpoint) -> Table:
        return self._tables[endpoint.name]

    def responses(self, endpoint: Endpoint) -> DataFrame:
        return self.table(endpoint).read()


class LiveApi:
    """Makes one run's API calls for the given accounts, within each account's remaining quota.

    Every attempt counts, including retries. Listing is capped at ``listing_share`` of the remaining quota so that
    a long listing doesn't starve keyed calls; the next run resumes it. ``max_pages`` caps the pagination depth.

    A call whose quota window starts more than ``max_wait`` from now is skipped, and its key stays
    pending. Valid responses fetched within ``reuse_for`` are reused for their keys, so restarting a run
    that stopped after fetching consumes no quota for them. Older response bodies are never read.
    """

    def __init__(
        self,
        accounts: DataFrame,
        client: http.Client,
        landing_zone: Landing,
        *,
        quota: Quota = DEFAULT_QUOTA,
        page_size: int = PAGE_SIZE,
        max_pages: int | None = None,
        listing_share: float = 0.5,
        max_wait: timedelta = timedelta(0),
        reuse_for: timedelta = timedelta(days=1),
        tasks: int | None = None,
    ) -> None:
        if tasks is not None and not 1 <= tasks <= http.MAX_TASKS:
            raise ValueError(
                f"response ids can tell 1 to {http.MAX_TASKS} tasks apart, not {tasks}"
            )
        if not 0 < listing_share <= 1:
            raise ValueError("listing_share must be above 0 and at most 1")
        self._accounts = accounts.select(col("account_id").cast("long")).distinct()
        self._client = client
        self._landing = landing_zone
        self._quota = quota
        self._page_size = page_size
        self._max_pages = max_pages
        self._listing_share = listing_share
        self._max_wait = max_wait
        self._reuse_for = reuse_for
        self._tasks = tasks or min(
            accounts.sparkSession.sparkContext.defaultParallelism, http.MAX_TASKS
        )
        self.run_id = int(client.clock() * 1_000_000)

    def accounts(self) -> DataFrame:
        return self._accounts

    def quota_used(self, quota: Quota, now: datetime) -> DataFrame:
        return quota_used(read_landed_calls(self._landing.responses), quota, now)

    def listings(self) -> DataFrame:
        now = self._now()
        bookmarks = self._landing.bookmarks.read()
        first_page = coalesce("next_page", lit(1))
        page_budget = ceil(calls_left(self._quota) * self._listing_share)
        last_page = least(first_page + page_budget - 1, lit(self._max_pages))
        accounts = (
            self._accounts.join(self.quota_used(self._quota, now), "account_id", "left")
            .join(bookmarks.where(self._within_max_pages()), "account_id", "left")
            .withColumns({"first_page": first_page, "last_page": last_page})
            .repartition(self._tasks, "account_id")
        )
        url = f"{self._client.base_url.rstrip('/')}/{LISTING.path}"
        fetch = partial(
            http.fetch_pages, self._client, self._meters(now), url, self._page_size
        )
        pages = self._land(LISTING, accounts, fetch)
        self._move_bookmarks(bookmarks, pages)
        return pages

    def answer(
        self,
        endpoint: Endpoint,
        requests: DataFrame,
        selector: ResponseSelector = latest_answers,
    ) -> FetchResult:
        recent_responses = self._landing.responses(endpoint).where(
            col("fetched_at") > self._now() - self._reuse_for
        )
        cached_responses = materialize(
            semi_join(
                recent_responses.where(col("status") == 200), requests, REQUEST_KEY
            )
        )
        cache_hits = materialize(
            usable(cached_responses, endpoint).select(*REQUEST_KEY, "response_id")
        )
        new_responses = self._call(
            endpoint, unstored(requests, cache_hits, REQUEST_KEY)
        )

        sent_attempts = new_responses.where(
            ~col("error").eqNullSafe(http.NO_CREDENTIAL_ERROR)
        )
        called_keys = sent_attempts.select(
            *REQUEST_KEY, lit(True).alias("called")
        ).distinct()
        return FetchResult(
            selector(
                union_by_name(
                    [
                        lookup_join(
                            cached_responses, cache_hits, ["response_id"], "left_semi"
                        ),
                        new_responses,
                    ]
                ),
                endpoint,
            ),
            requests.join(called_keys, list(REQUEST_KEY), "left").fillna(
                False, ["called"]
            ),
        )

    def _within_max_pages(self) -> Column:
        return (
            lit(True)
            if self._max_pages is None
            else col("next_page") <= self._max_pages
        )

    def _move_bookmarks(self, bookmarks: DataFrame, pages: DataFrame) -> None:
        """Advance each bookmark past the last valid page if it was full. Accounts with no valid page keep theirs."""
        progress = materialize(
            usable(pages, LISTING)
            .groupBy("account_id")
            .agg(
                (F.max("page_no") + 1).alias("next_page"),
                max_by(size("payload"), "page_no").alias("length"),
            )
        )
        new_bookmarks = progress.where(
            (col("length") >= self._page_size) & self._within_max_pages()
        ).drop("length")
        if not (new_bookmarks.isEmpty() and bookmarks.isEmpty()):
            self._landing.bookmarks.overwrite(
                union_by_name(
                    [unstored(bookmarks, progress, ["account_id"]), new_bookmarks]
                )
            )

    def _call(self, endpoint: Endpoint, calls: DataFrame) -> DataFrame:
        now, client = self._now(), self._client
        usage = materialize(self.quota_used(self._quota, now))
        if "window_start" in calls.columns:
            # A supplied schedule fills every slot, so a retry would consume another key's quota.
            client = replace(client, retries=0)
        else:
            calls = schedule_calls(calls.select(*REQUEST_KEY), self._quota, now, usage)
        due_calls = calls.where(col("window_start") <= now + self._max_wait).select(
            *REQUEST_KEY,
            unix_seconds("window_start").alias("not_before"),
            request_url(client.base_url, endpoint, col("request_key")).alias("url"),
        )
        partitioned_calls = (
            lookup_join(due_calls, usage, ["account_id"], "left")
            .repartition(self._tasks, "account_id")
            .sortWithinPartitions("not_before", "account_id", desc("request_key"))
        )
        return self._land(
            endpoint,
            partitioned_calls,
            partial(http.fetch_keys, client, self._meters(now)),
        )

    def _meters(self, usage_as_of: datetime) -> Callable[[dict], http.QuotaTracker]:
        limits = (self._quota.window_seconds, self._quota.per_window), (
            SECONDS_PER_DAY,
            self._quota.per_day,
        )
        return partial(http.QuotaTracker, limits, usage_as_of.timestamp())

    def _land(
        self, endpoint: Endpoint, requests: DataFrame, fetch: Callable
    ) -> DataFrame:
        schema = endpoint.response_schema
        responses = requests.mapInArrow(
            partial(http.land, fetch, self.run_id, to_arrow_schema(schema)), schema
        )
        return self._landing.table(endpoint).append(responses)

    def _now(self) -> datetime:
        return datetime.fromtimestamp(self._client.clock(), timezone.utc)
