"""Activity-level analytics: personal records, overlapping recordings and speed outliers."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from lapledger.analytics.views import get_dated_activities, speeds
from lapledger.operators.joins import lookup_join
from lapledger.operators.ordered import max_measure, partition_ordered_groups, total
from lapledger.operators.quantiles import compute_medians
from lapledger.scratch import materialize

METRICS = ("distance", "moving_time", "total_elevation_gain")

# Exceeds any interval between four-digit years, but can be added to an epoch timestamp without overflow.
_UNBOUNDED_SECONDS = 10**12


def find_personal_records(
    history: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return one row per activity and metric that set a new personal record for the account and sport."""
    group_keys = ["account_id", "sport_type"]
    order_cols = ["started_at", "activity_ids"]
    metric_cols = [
        when(col(metric) > 0, col(metric)).alias(metric) for metric in metrics
    ]
    activities = get_dated_activities(history).where(col("sport_type").isNotNull())
    ordered = partition_ordered_groups(
        activities.select(*group_keys, *order_cols, *metric_cols),
        group_keys,
        order_cols,
    )
    all_time_bests = ordered.rows.groupBy(*group_keys).agg(
        *[F.max(metric).alias(f"top_{metric}") for metric in metrics]
    )
    with_previous_bests = ordered.with_earlier(
        **{f"earlier_{metric}": max_measure(metric) for metric in metrics}
    ).rows

    is_record = {
        metric: col(metric) > zeroifnull(f"earlier_{metric}") for metric in metrics
    }
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            is_record[metric].alias("is_best"),
            col(metric).cast("double").alias("best_value"),
            col(f"earlier_{metric}").cast("double").alias("previous_best"),
            (col(metric) == col(f"top_{metric}")).alias("still_stands"),
        )
        for metric in metrics
    ]
    return (
        lookup_join(
            with_previous_bests.where(reduce(or_, is_record.values())),
            all_time_bests,
            group_keys,
        )
        .select(*group_keys, *order_cols, inline(array(*metric_structs)))
        .where("is_best")
        .select(
            "activity_ids",
            "metric",
            *group_keys,
            "started_at",
            "best_value",
            "previous_best",
            "still_stands",
        )
    )


def group_overlapping_activities(history: DataFrame) -> DataFrame:
    """Group each account's activities that overlap in time, directly or transitively. Flag the longest by distance.

    In start-time order, an activity starts a new group unless an earlier one is still in progress.
    This merges the intervals in a single pass, with no pairwise comparisons.
    """
    start = unix_seconds("started_at")
    end = start + least("elapsed_time", lit(_UNBOUNDED_SECONDS))
    intervals = (
        get_dated_activities(history)
        .where(col("elapsed_time") > 0)
        .select(
            "account_id",
            "activity_ids",
            "distance",
            start.alias("start"),
            end.alias("end"),
        )
    )
    new_group_flag = when(col("start") < col("busy_until"), 0).otherwise(1)
    members = materialize(
        partition_ordered_groups(intervals, ["account_id"], ["start", "activity_ids"])
        .with_earlier(busy_until=max_measure("end"))
        .with_earlier(groups_before=total(new_group_flag))
        .rows.select(
            "account_id",
            "activity_ids",
            "distance",
            (col("groups_before") + new_group_flag).alias("group_no"),
        )
    )
    group_keys = ["account_id", "group_no"]
    longest_first = struct(col("distance").isNull(), -col("distance"), "activity_ids")
    groups = members.groupBy(*group_keys).agg(
        F.min("activity_ids").alias("group_id"),
        count("*").alias("group_size"),
        F.min(longest_first)["activity_ids"].alias("kept_id"),
    )
    return lookup_join(members, groups.where(col("group_size") > 1), group_keys).select(
        "activity_ids",
        "account_id",
        "group_id",
        "group_size",
        (col("activity_ids") == col("kept_id")).alias("is_kept"),
    )


def find_speed_outliers(history: DataFrame, max_score: float = 5.0) -> DataFrame:
    """Return activities whose speed is over ``max_score`` median absolute deviations from their sport's median."""
    group_keys = ["sport_type"]
    speed_df = materialize(speeds(history))
    with_median = lookup_join(
        speed_df,
        materialize(compute_medians(speed_df, group_keys, "speed", "median_speed")),
        group_keys,
    )
    residual = col("speed") - col("median_speed")
    mad_by_sport = compute_medians(
        with_median.withColumn("off_by", F.abs(residual)),
        group_keys,
        "off_by",
        "deviation",
    )
    return (
        lookup_join(with_median, materialize(mad_by_sport), group_keys)
        .select(
            *speed_df.columns,
            "median_speed",
            "deviation",
            try_divide(residual, "deviation").alias("score"),
        )
        .where(F.abs("score") > max_score)
    )


def estimate_speed_percentiles(
    history: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate speed percentiles per sport using mergeable sketches, with a rank error of at most 0.05%."""
    estimates = percentile_approx(
        "speed", [percentile / 100 for percentile in percentiles], 2_000
    )
    return (
        speeds(history)
        .groupBy("sport_type")
        .agg(count("*").alias("activity_count"), estimates.alias("speeds"))
        .select(
            "*",
            inline(arrays_zip(lit(list(percentiles)), "speeds")).alias("pct", "speed"),
        )
        .select("sport_type", "pct", "activity_count", "speed")
    )
