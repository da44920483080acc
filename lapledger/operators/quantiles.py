"""Exact order statistics of groups that are too large to sort in one task."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lapledger.functions.arithmetic import ceil_div, floor_div
from lapledger.operators.ordered import SLICE_COLUMN, partition_ordered_groups
from lapledger.scratch import materialize

RankFunction = Callable[[Column], Column]


def percentile_rank(percent: int) -> RankFunction:
    """Return a nearest-rank function: the lowest rank that covers at least this percentage of the values."""
    return lambda size: ceil_div(size * percent, 100)


def compute_order_statistics(
    df: DataFrame, group_cols: Sequence[str], value_col: str, **rank_fns: RankFunction
) -> DataFrame:
    """Compute each group's non-null count (``items``) and the value at each requested rank.

    A rank function maps the group size to a 1-based rank in ascending order. Value counts are computed
    first and range-partitioned into slices. The slice totals identify which slices contain a requested
    rank, and only those are sorted. ``group_cols`` must not contain nulls.
    """
    counts_df = (
        df.where(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("_count"))
    )
    sliced_df = partition_ordered_groups(counts_df, group_cols, [value_col]).sliced

    def contains_rank(rank_fn: RankFunction) -> Column:
        return rank_fn(col("items")).between(
            col("_through") - col("_count") + 1, col("_through")
        )

    group_window = Window.partitionBy(*group_cols)
    target_slices_df = materialize(
        sliced_df.groupBy(*group_cols, SLICE_COLUMN)
        .agg(F.sum("_count").alias("_count"))
        .withColumn("items", F.sum("_count").over(group_window))
        .withColumn(
            "_through", F.sum("_count").over(group_window.orderBy(SLICE_COLUMN))
        )
        .where(reduce(or_, [contains_rank(rank_fn) for rank_fn in rank_fns.values()]))
        .select(
            *group_cols,
            SLICE_COLUMN,
            "items",
            (col("_through") - col("_count")).alias("_before")
        )
    )
    slice_window = (
        Window.partitionBy(*group_cols, SLICE_COLUMN)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rank_aggs = [
        F.max(when(contains_rank(rank_fn), col(value_col))).alias(name)
        for name, rank_fn in rank_fns.items()
    ]
    return (
        sliced_df.join(target_slices_df, [*group_cols, SLICE_COLUMN])
        .withColumn("_through", col("_before") + F.sum("_count").over(slice_window))
        .groupBy(*group_cols, "items")
        .agg(*rank_aggs)
    )


def compute_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median, averaging the two middle values when the count is even."""
    middle_values_df = compute_order_statistics(
        df,
        group_cols,
        value_col,
        lower=lambda size: ceil_div(size, 2),
        upper=lambda size: floor_div(size, 2) + 1,
    )
    return middle_values_df.select(
        *group_cols, ((col("lower") + col("upper")) / 2).alias(output_col)
    )
