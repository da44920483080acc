"""Segment statistics and personal records, derived from the per-effort details."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    datediff,
    from_json,
    inline,
    lag,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from lapledger.analytics.views import SEGMENT_KEY, grade, filter_known_segments
from lapledger.functions.dates import parse_date
from lapledger.operators.joins import lookup_join
from lapledger.operators.ranking import deduplicate_by_ingestion_order, top_per_group

# Per-task sketches are first merged into this many groups, so that no single task receives all of them.
_MERGE_GROUPS = 256


def build_segment_catalog(details: DataFrame) -> DataFrame:
    """Build one row per segment with its usage counts, grade, best time and most frequent activity type.

    The first aggregation uses grouping sets to find each segment's types, activities and accounts in one pass,
    which spreads a hot segment across many tasks. The second only rolls up those partial results.
    """
    dimensions = ["activity_type", "returned_activity", "account_id"]
    partial_aggs = (
        filter_known_segments(
            deduplicate_by_ingestion_order(details, ["returned_segment"])
        )
        .groupingSets(
            [[*SEGMENT_KEY, dimension] for dimension in dimensions],
            *SEGMENT_KEY,
            *dimensions
        )
        .agg(
            count("*").alias("efforts"),
            F.max("segment_elevation_high").alias("segment_elevation_high"),
            F.min("segment_elevation_low").alias("segment_elevation_low"),
            F.min(when(col("segment_pr_time") > 0, col("segment_pr_time"))).alias(
                "pr_time"
            ),
        )
    )
    most_frequent_first = when(
        col("activity_type").isNotNull(), struct(-col("efforts"), "activity_type")
    )
    return partial_aggs.groupBy(*SEGMENT_KEY).agg(
        F.sum(when(col("account_id").isNotNull(), col("efforts"))).alias(
            "effort_count"
        ),
        count("returned_activity").alias("activity_count"),
        count("account_id").alias("account_count"),
        grade(),
        F.min("pr_time").alias("best_pr_time"),
        F.min(most_frequent_first)["activity_type"].alias("main_type"),
    )


def _get_best_times(details: DataFrame, *extra_keys) -> DataFrame:
    valid_details = filter_known_segments(details).where(col("segment_pr_time") > 0)
    return valid_details.groupBy("account_id", *SEGMENT_KEY, *extra_keys).agg(
        F.min("segment_pr_time").alias("pr_time")
    )


def build_leaderboard(details: DataFrame, max_rank: int = 10) -> DataFrame:
    """Return the accounts ranked up to ``max_rank`` on each segment. Ties share a rank and are all included.

    Ranks are computed over distinct times, so a large group of tied accounts never ends up in a single task.
    """
    best_times = _get_best_times(details)
    time_counts = best_times.groupBy(*SEGMENT_KEY, "pr_time").count()
    field_sizes = time_counts.groupBy(*SEGMENT_KEY).agg(
        F.sum("count").alias("field_size")
    )
    rank_window = Window.partitionBy(*SEGMENT_KEY).orderBy("pr_time")
    ranked_times = (
        top_per_group(time_counts, SEGMENT_KEY, ["pr_time"], max_rank)
        .withColumn("place", F.sum("count").over(rank_window) - col("count") + 1)
        .withColumn("gap_seconds", col("pr_time") - F.min("pr_time").over(rank_window))
        .where(col("place") <= max_rank)
        .join(field_sizes, list(SEGMENT_KEY))
    )
    return lookup_join(best_times, ranked_times, [*SEGMENT_KEY, "pr_time"]).select(
        *SEGMENT_KEY,
        "account_id",
        col("place").cast("int"),
        "pr_time",
        "gap_seconds",
        "field_size"
    )


def get_pr_progression(details: DataFrame) -> DataFrame:
    """Return every PR improvement per account and segment, using the PR snapshots stored with efforts."""
    dated_details = details.withColumn("pr_day", parse_date("segment_pr_date")).where(
        col("pr_day").isNotNull()
    )
    day_window = Window.partitionBy("account_id", *SEGMENT_KEY).orderBy("pr_day")
    return (
        _get_best_times(dated_details, "pr_day")
        .withColumn(
            "to_beat",
            F.min("pr_time").over(
                day_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where(col("to_beat").isNull() | (col("pr_time") < col("to_beat")))
        .withColumn("seconds_gained", col("to_beat") - col("pr_time"))
        .withColumn("days_since", datediff("pr_day", lag("pr_day").over(day_window)))
        .drop("to_beat")
    )


def find_heavy_hitters(details: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find segments that account for at least ``min_share`` of all rows, using frequent-item sketches.

    Runs in a single pass and shuffles only the sketches. The estimation error is below ``min_share / 8``,
    so a segment with a share below ``min_share / 2`` is never reported.
    """
    max_items_tracked = math.ceil(24 / min_share)
    item = to_json(
        struct(
            "segment_name", (col("segment_distance") + 0.0).alias("segment_distance")
        )
    )
    sketch = call_function(
        "approx_top_k_accumulate", col("item"), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_items = call_function(
        "approx_top_k_estimate", merged_sketch, lit(math.ceil(2 / min_share))
    )
    return (
        filter_known_segments(details)
        .select(
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
            item.alias("item"),
        )
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant so that empty input, which has no sketches to merge, returns no rows.
        .groupBy(lit("all"))
        .agg(top_items.alias("top"), F.sum("rows").alias("total_rows"))
        .select(inline("top").alias("item", "estimated_rows"), "total_rows")
        .where(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
        .withColumn(
            "segment", from_json("item", "segment_name string, segment_distance double")
        )
        .select("segment.*", "estimated_rows", "total_rows")
    )
