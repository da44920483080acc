"""API quota usage per account. DataFrame inputs are call logs from ``build_call_log``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from lapledger.functions.dates import utc_day
from lapledger.limits import DEFAULT_QUOTA, RUN_BUDGET, SECONDS_PER_DAY, Quota
from lapledger.operators.joins import lookup_join
from lapledger.operators.ordered import partition_ordered_groups, total
from lapledger.schemas import CALL_ORDER, ENDPOINTS, REQUEST_KEY
from lapledger.sources.responses import rate_limited, succeeded


def remaining_quota(limit: int, used: Column) -> Column:
    return greatest(limit - used, lit(0))


def count_calls_per_window(
    calls_df: DataFrame, quota: Quota = DEFAULT_QUOTA
) -> DataFrame:
    """Count calls and failures per account and quota window."""
    window_start = window("fetched_at", quota.window)["start"].alias("window_start")
    return calls_df.groupBy("account_id", window_start).agg(
        count("*").alias("calls"),
        count_if(~succeeded()).alias("failed_calls"),
        count_if(rate_limited()).alias("rate_limited"),
    )


def compute_usage(calls_df: DataFrame, quota: Quota = DEFAULT_QUOTA) -> DataFrame:
    """Compute each account's used and remaining calls under both quotas at the end of every window with calls."""
    day_window = Window.partitionBy("account_id", utc_day("window_start")).orderBy(
        "window_start"
    )
    return (
        count_calls_per_window(calls_df, quota)
        .withColumn("day_calls", F.sum("calls").over(day_window))
        .withColumn("window_left", remaining_quota(quota.per_window, col("calls")))
        .withColumn("day_left", remaining_quota(quota.per_day, col("day_calls")))
        .select(
            "account_id",
            "window_start",
            "calls",
            "day_calls",
            "window_left",
            "day_left",
            least("window_left", "day_left").alias("calls_left"),
            (
                (col("calls") > quota.per_window) | (col("day_calls") > quota.per_day)
            ).alias("over_quota"),
        )
    )


def compute_sliding_peaks(
    calls_df: DataFrame, quota: Quota = DEFAULT_QUOTA
) -> DataFrame:
    """Compute each account's peak rates and over-quota calls using sliding instead of fixed windows.

    Each call increments both counts when it is made and decrements each when it leaves that window. The
    counts are running sums of these deltas, which avoids a range self-join.
    """
    call_micros = unix_micros("fetched_at")

    def build_event(
        offset_seconds: int, call_count: int, window_delta: int, day_delta: int
    ) -> Column:
        return struct(
            (call_micros + offset_seconds * 1_000_000).alias("at"),
            lit(call_count).alias("made"),
            lit(window_delta).alias("window_step"),
            lit(day_delta).alias("day_step"),
        )

    events = array(
        build_event(0, 1, 1, 1),
        build_event(quota.window_seconds, 0, -1, 0),
        build_event(SECONDS_PER_DAY, 0, 0, -1),
    )
    deltas_df = (
        calls_df.select("account_id", inline(events))
        .groupBy("account_id", "at")
        .agg(*[F.sum(name).alias(name) for name in ("made", "window_step", "day_step")])
    )
    running_totals = partition_ordered_groups(
        deltas_df, ["account_id"], ["at"]
    ).with_earlier(window_before=total("window_step"), day_before=total("day_step"))
    window_calls = col("window_before") + col("window_step")
    day_calls = col("day_before") + col("day_step")
    is_over_quota = (window_calls > quota.per_window) | (day_calls > quota.per_day)
    return (
        running_totals.rows.where(col("made") > 0)
        .groupBy("account_id")
        .agg(
            F.max(window_calls).alias("peak_15m"),
            F.max(day_calls).alias("peak_24h"),
            F.sum(when(is_over_quota, col("made")).otherwise(0)).alias("calls_over"),
            timestamp_micros(F.min(when(is_over_quota, col("at")))).alias(
                "first_over_at"
            ),
        )
    )


def summarise_runs(calls_df: DataFrame, budget: int = RUN_BUDGET) -> DataFrame:
    """Summarise each run's call counts, duration, failures and redundant calls for keys that already succeeded."""
    request_cols = ["endpoint_no", *REQUEST_KEY]
    call_order = struct(*CALL_ORDER)
    first_success_df = (
        calls_df.where(succeeded())
        .groupBy(*request_cols)
        .agg(F.min(call_order).alias("first_answer"))
    )
    return (
        lookup_join(calls_df, first_success_df, request_cols, "left")
        .groupBy("account_id", "run_id")
        .agg(
            F.min("fetched_at").alias("first_call_at"),
            F.max("fetched_at").alias("last_call_at"),
            *[
                count_if(col("endpoint_no") == i).alias(f"{endpoint.name}_calls")
                for i, endpoint in enumerate(ENDPOINTS)
            ],
            count_if(~succeeded()).alias("failed_calls"),
            count_if(rate_limited()).alias("rate_limited"),
            count_if(call_order > col("first_answer")).alias("repeat_calls"),
            (count("request_key") > budget).alias("over_budget"),
        )
    )
