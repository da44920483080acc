"""Training volume over time.

Window functions here run over daily or weekly aggregates, so partition size is bounded by the date range
regardless of how many activities an account has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    row_number,
    unix_date,
    when,
    year,
    zeroifnull,
)

from lapledger.analytics.views import get_dated_activities, sport
from lapledger.functions.arithmetic import sum_or_zero
from lapledger.functions.dates import utc_day, utc_week
from lapledger.operators.columns import union_by_name
from lapledger.operators.smoothing import add_exponential_moving_averages


def aggregate_weekly_volume(history: DataFrame) -> DataFrame:
    """Compute totals per account, week and sport, with the previous calendar week's distance."""
    weekly_groups = get_dated_activities(history).groupBy(
        "account_id", utc_week("started_at").alias("week_start"), sport()
    )
    prev_week_window = (
        Window.partitionBy("account_id", "sport")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_groups.agg(
        count("*").alias("activity_count"),
        sum_or_zero("distance").alias("total_distance"),
        sum_or_zero("moving_time").alias("total_moving_time"),
        sum_or_zero("total_elevation_gain").alias("total_gain"),
    ).withColumn(
        "previous_distance", zeroifnull(F.max("total_distance").over(prev_week_window))
    )


def aggregate_yearly_volume(history: DataFrame) -> DataFrame:
    """Compute totals across accounts by year and sport, by year, by sport and overall, labelled by ``grain``."""
    has_measurements = (col("distance") > 0) & (col("moving_time") > 0)
    per_account = (
        get_dated_activities(history)
        .groupBy(year(utc_day("started_at")).alias("start_year"), sport(), "account_id")
        .agg(
            count("*").alias("activities"),
            F.sum("distance").alias("distance"),
            F.sum("moving_time").alias("moving_time"),
            F.sum(when(has_measurements, col("distance"))).alias("timed_distance"),
            F.sum(when(has_measurements, col("moving_time"))).alias("timed_seconds"),
        )
    )
    metrics = {
        "activity_count": sum_or_zero("activities"),
        "account_count": count_distinct("account_id"),
        "total_distance": sum_or_zero("distance"),
        "total_moving_time": sum_or_zero("moving_time"),
        "mean_speed": F.sum("timed_distance") / F.sum("timed_seconds"),
    }
    agg_exprs = [expr.alias(name) for name, expr in metrics.items()]
    grouping_sets = [["start_year", "sport"], ["start_year"], ["sport"]]
    # Aggregate the grand total separately so that it produces a row even when there are no activities.
    rolled_up = union_by_name(
        [
            per_account.groupingSets(grouping_sets, "start_year", "sport").agg(
                *agg_exprs
            ),
            per_account.agg(*agg_exprs),
        ]
    )
    has_year = col("start_year").isNotNull()
    has_sport = col("sport").isNotNull()
    grain = (
        when(has_year & has_sport, "year_sport")
        .when(has_year, "year")
        .when(has_sport, "sport")
        .otherwise("all")
    )
    return rolled_up.select(
        grain.alias("grain"), "start_year", "sport", *metrics
    ).fillna({"start_year": -1, "sport": "all"})


def _aggregate_training_days(history: DataFrame) -> DataFrame:
    return (
        get_dated_activities(history)
        .where(col("moving_time") > 0)
        .groupBy("account_id", utc_day("started_at").alias("activity_day"))
        .agg(F.sum("moving_time").alias("day_seconds"))
    )


def compute_load_ratios(history: DataFrame) -> DataFrame:
    """Compute each training day's ratio of trailing 7-day moving time to the weekly mean over the last 28 days."""
    day_window = Window.partitionBy("account_id").orderBy(unix_date("activity_day"))
    rolling_sums = {
        f"seconds_{days}d": F.sum("day_seconds").over(
            day_window.rangeBetween(1 - days, 0)
        )
        for days in (7, 28)
    }
    ratio = 4.0 * col("seconds_7d") / col("seconds_28d")
    return (
        _aggregate_training_days(history)
        .withColumns(rolling_sums)
        .withColumn("load_ratio", ratio)
    )


def compute_fitness_fatigue(
    history: DataFrame, fitness_days: int = 42, fatigue_days: int = 7
) -> DataFrame:
    """Compute fitness and fatigue per training day as slow and fast exponential moving averages of minutes trained."""
    daily_load = (
        _aggregate_training_days(history)
        .withColumn("load_minutes", col("day_seconds") / 60)
        .drop("day_seconds")
    )
    return add_exponential_moving_averages(
        daily_load,
        ["account_id"],
        "activity_day",
        "load_minutes",
        fitness=fitness_days,
        fatigue=fatigue_days,
    )


def find_active_streaks(history: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive active days and flag each account's longest (the earliest on a tie)."""
    daily_counts = (
        get_dated_activities(history)
        .groupBy("account_id", utc_day("started_at").alias("day"))
        .count()
    )
    account_window = Window.partitionBy("account_id")
    # Gaps and islands: the date minus the row number is constant within a streak, so it identifies the streak.
    streak_id = unix_date("day") - row_number().over(account_window.orderBy("day"))
    return (
        daily_counts.withColumn("streak", streak_id)
        .groupBy("account_id", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.sum("count").alias("activity_count"),
        )
        .where(col("day_count") >= min_days)
        .withColumn(
            "is_longest",
            row_number().over(account_window.orderBy(desc("day_count"), "first_day"))
            == 1,
        )
        .drop("streak")
    )
