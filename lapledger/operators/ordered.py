"""Running sums, minima and maxima over groups of any size.

A window partitioned by account sorts the largest account in a single task. This module first
range-partitions the rows into similarly sized partitions (slices), so a large group spans many of them.
Each slice computes a local window and combines it with the carry-over from the group's preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from lapledger.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Measure:
    """An aggregate of ``value`` whose partial results can be combined."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> Measure:
    """Build a sum measure, which is 0 when there are no rows."""
    return Measure(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_measure(value: Column | str) -> Measure:
    """Build a maximum measure, which is null when there are no non-null values."""
    return Measure(value, F.max, greatest)


def min_measure(value: Column | str) -> Measure:
    """Build a minimum measure, which is null when there are no non-null values."""
    return Measure(value, F.min, least)


def _preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[Column | str]
):
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned by group and sort order. Created by ``partition_ordered_groups``."""

    sliced: DataFrame
    by: tuple[str, ...]
    order: tuple[Column | str, ...]

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN)

    def with_earlier(self, **measures: Measure) -> OrderedGroups:
        """Add a column per measure, aggregated over the group's preceding rows and excluding the current row."""
        partition_cols = (*self.by, SLICE_COLUMN)
        slice_window = _preceding_rows_window(partition_cols, self.order)
        partial_df = self.sliced.withColumns(
            {
                name: measure.aggregate(measure.value).over(slice_window)
                for name, measure in measures.items()
            }
        )
        # Only a slice's first group can start in an earlier slice, so at most one row per slice is broadcast.
        joined_df = partial_df.join(
            broadcast(self._carried(measures)),
            struct(*partition_cols) == col("_part"),
            "left",
        )
        combined_df = joined_df.withColumns(
            {
                name: measure.combine(col(name), col("_carry")[name])
                for name, measure in measures.items()
            }
        )
        return replace(self, sliced=combined_df.drop("_part", "_carry"))

    def _carried(self, measures: dict[str, Measure]) -> DataFrame:
        partition_cols = (*self.by, SLICE_COLUMN)
        slice_aggs_df = self.sliced.groupBy(*partition_cols).agg(
            *[
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            ]
        )
        preceding_window = _preceding_rows_window(self.by, [SLICE_COLUMN])
        carry_cols = [
            measure.aggregate(name).over(preceding_window).alias(name)
            for name, measure in measures.items()
        ]
        return (
            slice_aggs_df.select(
                struct(*partition_cols).alias("_part"),
                struct(*carry_cols).alias("_carry"),
                count("*").over(preceding_window).alias("_slices_before"),
            )
            .where(col("_slices_before") > 0)
            .drop("_slices_before")
        )


def partition_ordered_groups(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> OrderedGroups:
    """Range-partition rows for running aggregates. ``order_cols`` must uniquely identify rows within a group.

    Range bounds are sampled, so the slices are materialized to keep them stable across downstream steps
    and retries.
    """
    sliced_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    return OrderedGroups(materialize(sliced_df), tuple(group_cols), tuple(order_cols))


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted_groups = partition_ordered_groups(df, group_cols, order_cols).with_earlier(
        **{output_col: total(lit(1))}
    )
    return counted_groups.rows.withColumn(output_col, col(output_col) + 1)
