"""Validate and classify landed API responses.

A response is *valid* if it has status 200 and its entire body decodes to the endpoint's payload
schema with all required ids. Any other response is a failure, and must never be interpreted as
"this activity has no efforts".
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, forall, lit, when

from lapledger.operators.columns import union_with_label
from lapledger.operators.decoding import decode_json, is_json
from lapledger.operators.ranking import first_per_key, last_per_key
from lapledger.schemas import (
    ACTIVITY,
    CALL_ORDER,
    EFFORT,
    ENDPOINTS,
    REQUEST_KEY,
    Endpoint,
)

ResponseReader = Callable[[Endpoint], DataFrame]
"""A callable that returns the landed responses for an endpoint."""


def succeeded() -> Column:
    """Check whether a call returned status 200. Evaluates to false, not null, if there was no response."""
    return col("status").eqNullSafe(200)


def rate_limited() -> Column:
    return col("status").eqNullSafe(429)


def _has_ids(endpoint: Endpoint, payload: Column) -> Column:
    if endpoint.name == ACTIVITY.name:
        return forall(
            payload["segment_efforts"],
            lambda effort: effort["id"].isNotNull()
            & effort["activity"]["id"].isNotNull(),
        )
    return payload["id"].isNotNull() if endpoint.name == EFFORT.name else lit(True)


def with_payload(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Add a ``payload`` column holding the decoded body, or null if the response is invalid."""
    body = when(succeeded(), col("body"))
    return decode_json(
        responses,
        body,
        endpoint.payload,
        "payload",
        lambda payload: _has_ids(endpoint, payload),
    )


def usable(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the valid responses, with ``payload`` replacing the raw response columns."""
    decoded_df = with_payload(responses.where(col("status") == 200), endpoint)
    return decoded_df.where(col("payload").isNotNull()).drop("status", "body", "error")


def latest_answers(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the latest valid response per account and request key, ignoring any later failures."""
    return last_per_key(usable(responses, endpoint), REQUEST_KEY, CALL_ORDER)


def classify_responses(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return each response with its ``payload`` if valid, otherwise its raw ``body`` and a rejection ``reason``."""
    reason = (
        when(col("status").isNull(), "no_answer")
        .when(rate_limited(), "rate_limited")
        .when(~succeeded(), "http_error")
        .when(col("body").isNull() | (col("body") == ""), "empty")
        .when(is_json(col("body")), "wrong_shape")
        .otherwise("malformed")
    )
    is_invalid = col("payload").isNull()
    return with_payload(responses, endpoint).withColumns(
        {"reason": when(is_invalid, reason), "body": when(is_invalid, col("body"))}
    )


def get_valid_responses(classified_responses: DataFrame) -> DataFrame:
    """Return the valid responses from the output of ``classify_responses``."""
    return classified_responses.where(col("reason").isNull()).drop(
        "status", "body", "error", "reason"
    )


def get_rejected_responses(classified_responses: DataFrame) -> DataFrame:
    """Return the invalid responses from the output of ``classify_responses``, deduplicated for quarantine."""
    rejected_df = classified_responses.where(col("payload").isNull()).drop("payload")
    return rejected_df.distinct()


def outcomes(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the latest valid response per account and request key, falling back to the latest failure."""
    priority_order = [col("payload").isNull(), *map(desc, CALL_ORDER)]
    decoded_df = with_payload(responses, endpoint).select(
        *REQUEST_KEY, *CALL_ORDER, "status", "error", "payload"
    )
    return first_per_key(decoded_df, REQUEST_KEY, priority_order)


def read_landed_calls(responses: ResponseReader) -> DataFrame:
    """Union the landed rows of all endpoints, without their bodies. ``endpoint_no`` is the index in ``ENDPOINTS``."""
    calls_by_endpoint = {
        index: responses(endpoint).drop("body", "error")
        for index, endpoint in enumerate(ENDPOINTS)
    }
    return union_with_label("endpoint_no", calls_by_endpoint)


def build_call_log(responses: ResponseReader) -> DataFrame:
    """Return the output of ``read_landed_calls``, deduplicated to one row per call."""
    return read_landed_calls(responses).dropDuplicates(["endpoint_no", "response_id"])
