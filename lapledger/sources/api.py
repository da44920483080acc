"""The API interface used by the sync jobs, and an implementation backed by landed responses."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from lapledger.limits import Quota
from lapledger.operators.columns import union_by_name
from lapledger.operators.joins import fits_broadcast
from lapledger.schemas import ENDPOINTS, LISTING, REQUEST_KEY, Endpoint
from lapledger.sources.responses import ResponseReader, latest_answers

ResponseSelector = Callable[[DataFrame, Endpoint], DataFrame]
"""Reduces raw responses to at most one row per request, evaluating each request independently."""


class FetchResult(NamedTuple):
    """The ``chosen`` response for each request that has one, and all ``requests`` with a ``called`` flag."""

    chosen: DataFrame
    requests: DataFrame

    @property
    def calls(self) -> DataFrame:
        return self.requests.where("called").drop("called")


class Api(Protocol):
    """A source of raw responses matching ``Endpoint.response_schema``. Failed calls are also returned as rows."""

    def accounts(self) -> DataFrame:
        """Return the ``account_id`` values this source covers, possibly with duplicates."""

    def listings(self) -> DataFrame:
        """Return the activity listing responses for all accounts."""

    def answer(
        self,
        endpoint: Endpoint,
        requests: DataFrame,
        selector: ResponseSelector = latest_answers,
    ) -> FetchResult:
        """Fetch responses for materialized, distinct (``account_id``, ``request_key``) rows, subject to the quota.

        If the requests have a ``window_start``, each is sent at most once, and not before that time.
        """

    def quota_used(self, quota: Quota, now: datetime) -> DataFrame | None:
        """Return quota usage per account, as in ``pacing.quota_used``, or None if the source has no quota."""


class LandedApi:
    """Serves requests from landed responses, with no network access, quota or volume limit."""

    def __init__(self, responses: ResponseReader) -> None:
        self._responses = responses

    def accounts(self) -> DataFrame:
        return union_by_name(
            self._responses(endpoint).select("account_id") for endpoint in ENDPOINTS
        )

    def listings(self) -> DataFrame:
        return self._responses(LISTING)

    def answer(
        self,
        endpoint: Endpoint,
        requests: DataFrame,
        selector: ResponseSelector = latest_answers,
    ) -> FetchResult:
        """Filter responses with a broadcast semi-join if the keys fit; otherwise apply ``selector`` before joining.

        Either way, only the columns the selector keeps are shuffled, and only one row per request and task.
        """
        responses = self._responses(endpoint)
        keys = requests.select(*REQUEST_KEY)
        if fits_broadcast(keys):
            selected = selector(
                responses.join(broadcast(keys), list(REQUEST_KEY), "left_semi"),
                endpoint,
            )
        else:
            selected = selector(responses, endpoint).join(keys, list(REQUEST_KEY))
        return FetchResult(selected, requests.withColumn("called", lit(True)))

    def quota_used(self, quota: Quota, now: datetime) -> None:
        return None
