"""API failure monitoring: failed keys, failure streaks and response quarantine."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from lapledger.operators.columns import union_with_label
from lapledger.operators.ordered import partition_ordered_groups, add_row_numbers, total
from lapledger.schemas import (
    ACTIVITY,
    CALL_ORDER,
    EFFORT,
    ENDPOINTS,
    REQUEST_KEY,
    Endpoint,
)
from lapledger.scratch import materialize
from lapledger.sources.responses import (
    ResponseReader,
    classify_responses,
    rate_limited,
    get_rejected_responses,
    succeeded,
    with_payload,
)
from lapledger.sources.tables import Table


def find_failed_keys(
    read_responses: ResponseReader, max_attempts: int = 3
) -> DataFrame:
    """Return requested keys with no usable response, flagged as ``parked`` once they reach ``max_attempts``.

    Rate-limited calls don't count as attempts because they don't indicate a problem with the key.
    """

    def read_calls(endpoint: Endpoint) -> DataFrame:
        decoded_df = with_payload(read_responses(endpoint), endpoint)
        return decoded_df.select(
            *REQUEST_KEY,
            *CALL_ORDER,
            "status",
            col("payload").isNotNull().alias("usable")
        )

    attempts = count_if(~rate_limited())
    last_call = F.max(struct(*CALL_ORDER, "status"))
    return (
        union_with_label(
            "endpoint",
            {endpoint.name: read_calls(endpoint) for endpoint in (ACTIVITY, EFFORT)},
        )
        .distinct()
        .groupBy("endpoint", *REQUEST_KEY)
        .agg(
            F.max("usable").alias("answered"),
            attempts.alias("attempts"),
            count_if(rate_limited()).alias("rate_limited"),
            (attempts >= max_attempts).alias("parked"),
            last_call["status"].alias("last_status"),
            last_call["fetched_at"].alias("last_fetched_at"),
        )
        .where(~col("answered"))
        .drop("answered")
    )


def park_keys(
    read_responses: ResponseReader, parked_table: Table, max_attempts: int = 3
) -> DataFrame:
    """Return the result of ``find_failed_keys`` and persist the parked keys so that ``run_sync`` can skip them."""
    failed_keys = materialize(find_failed_keys(read_responses, max_attempts))
    parked_table.overwrite(failed_keys.where("parked"))
    return failed_keys


def find_failure_streaks(calls: DataFrame, min_calls: int = 3) -> DataFrame:
    """Find consecutive failed calls per account, such as from outages, expired credentials or exhausted quotas.

    Groups by the running count of prior successes, which is the same for a streak and the success that ends it.
    """
    order_cols = ["fetched_at", "endpoint_no", "response_id"]
    ordered_calls = partition_ordered_groups(
        calls.select("account_id", *order_cols, "status"), ["account_id"], order_cols
    )
    failed_at = when(~succeeded(), col("fetched_at"))
    streaks = (
        ordered_calls.with_earlier(successes=total(succeeded().cast("int")))
        .rows.groupBy("account_id", "successes")
        .agg(
            F.min(failed_at).alias("started_at"),
            F.max(failed_at).alias("ended_at"),
            count(failed_at).alias("calls"),
            count_if(rate_limited()).alias("rate_limited"),
            F.min(when(succeeded(), col("fetched_at"))).alias("recovered_at"),
        )
        .where(col("calls") >= min_calls)
    )
    return add_row_numbers(streaks, ["account_id"], ["successes"], "streak_no").select(
        "account_id",
        "streak_no",
        "started_at",
        "ended_at",
        "calls",
        "rate_limited",
        "recovered_at",
    )


def split_responses(
    read_responses: ResponseReader, clean_table: Table, quarantine_table: Table
) -> DataFrame:
    """Write each distinct raw response to either the clean or the quarantine table, and return the quarantined rows.

    Bodies are decoded only once, to populate the quarantine table. Clean rows are then found by anti join.
    """

    def union_endpoints(get_df: Callable[[Endpoint], DataFrame]) -> DataFrame:
        return union_with_label(
            "endpoint", {endpoint.name: get_df(endpoint) for endpoint in ENDPOINTS}
        )

    quarantined_df = quarantine_table.overwrite(
        union_endpoints(
            lambda endpoint: get_rejected_responses(
                classify_responses(read_responses(endpoint), endpoint)
            )
        )
    )
    key_cols = ["endpoint", "response_id"]
    successful_df = (
        union_endpoints(read_responses).where(succeeded()).dropDuplicates(key_cols)
    )
    clean_table.overwrite(
        successful_df.join(quarantined_df.where(succeeded()), key_cols, "left_anti")
    )
    return quarantined_df
