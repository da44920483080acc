"""Rate limiting by scheduling: every API call is assigned a quota window before any call is made.

This avoids a shared counter across executors. A single task makes all of an account's calls, each after its window starts.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from lapledger.functions.arithmetic import floor_div
from lapledger.limits import SECONDS_PER_DAY, Quota
from lapledger.operators.joins import lookup_join
from lapledger.operators.ordered import add_row_numbers


def add_call_numbers(pending_calls: DataFrame) -> DataFrame:
    """Add a 1-based ``call_no`` per account, ordered by descending id so that the newest come first."""
    return add_row_numbers(
        pending_calls, ["account_id"], [desc("request_key")], "call_no"
    )


def quota_used(calls: DataFrame, quota: Quota, now: datetime | None) -> DataFrame:
    """Count each account's calls in the current quota window and on the current day.

    ``calls`` is the output of ``read_landed_calls``. If ``now`` is None, each account's latest call time is used.
    """
    fetched_at_seconds = unix_seconds("fetched_at")
    if now is None:
        latest_call_times = calls.groupBy("account_id").agg(
            F.max(fetched_at_seconds).alias("now")
        )
        calls, now_seconds = lookup_join(calls, latest_call_times, ["account_id"]), col(
            "now"
        )
    else:
        now_seconds = lit(int(now.timestamp()))

    def is_in_current_period(period_seconds: int) -> Column:
        period_start = now_seconds - pmod(now_seconds, lit(period_seconds))
        at_or_after_start = col("fetched_at") >= timestamp_seconds(period_start)
        return at_or_after_start & (
            col("fetched_at") < timestamp_seconds(period_start + period_seconds)
        )

    return (
        calls.where(is_in_current_period(SECONDS_PER_DAY))
        .select(
            "account_id",
            "endpoint_no",
            "response_id",
            is_in_current_period(quota.window_seconds).alias("in_window"),
        )
        .distinct()
        .groupBy("account_id")
        .agg(count_if("in_window").alias("window_used"), count("*").alias("day_used"))
    )


def calls_left(quota: Quota) -> Column:
    """Return the number of calls remaining under both quotas, from the ``quota_used`` columns. Null usage counts as zero."""
    remaining = least(
        quota.per_window - zeroifnull("window_used"),
        quota.per_day - zeroifnull("day_used"),
    )
    return greatest(remaining, lit(0))


def schedule_calls(
    pending_calls: DataFrame,
    quota: Quota,
    start: datetime,
    usage: DataFrame | None = None,
) -> DataFrame:
    """Add ``call_no`` and ``window_start``, the earliest window from ``start`` onward that both quotas allow.

    ``usage`` is the output of ``quota_used``. If omitted, the full quotas are assumed to be available.
    """
    calls = add_call_numbers(pending_calls)
    window_remaining = lit(quota.per_window)
    day_remaining = lit(quota.per_day)
    if usage is not None:
        calls = lookup_join(calls, usage, ["account_id"], "left")
        window_remaining = greatest(
            window_remaining - zeroifnull("window_used"), lit(0)
        )
        day_remaining = greatest(day_remaining - zeroifnull("day_used"), lit(0))

    first_window = int(start.timestamp()) // quota.window_seconds
    first_day_windows = quota.windows_per_day - first_window % quota.windows_per_day
    first_day_capacity = least(
        day_remaining,
        window_remaining.cast("long") + (first_day_windows - 1) * quota.per_window,
    )
    daily_capacity = min(quota.per_day, quota.windows_per_day * quota.per_window)

    call_index = col("call_no") - 1
    first_day_offset = floor_div(
        call_index + quota.per_window - window_remaining, quota.per_window
    )
    overflow_index = call_index - first_day_capacity
    overflow_offset = (
        first_day_windows
        + floor_div(overflow_index, daily_capacity) * quota.windows_per_day
        + floor_div(overflow_index % daily_capacity, quota.per_window)
    )
    window_index = first_window + when(
        call_index < first_day_capacity, first_day_offset
    ).otherwise(overflow_offset)
    window_start = timestamp_seconds(window_index * quota.window_seconds)
    return calls.withColumn("window_start", window_start).drop(
        "window_used", "day_used"
    )
