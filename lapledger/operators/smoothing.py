"""Exponential moving averages over calendar days, without generating rows for missing days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lead,
    lit,
    pmod,
    struct,
    unix_date,
    when,
)

# Blocks of this many days keep the weights well below overflow, even at a span of 2.
_BLOCK_DAYS = 256


def add_exponential_moving_averages(
    df: DataFrame, by: Sequence[str], date_col: str, value_col: str, **spans: int
) -> DataFrame:
    """Add an EMA column per span: the previous day's EMA times ``1 - 1/span``, plus the value divided by ``span``.

    ``df`` has one row per group and day, so group size is bounded by the date range. Missing days count
    as 0. The recurrence is computed as a running sum with exponentially growing weights. These would
    overflow over several years, so they reset in each block of days, and the final values of earlier
    blocks are decayed to the current row's date and added.
    """
    if min(spans.values()) < 2:
        raise ValueError("a span must be at least 2 days")
    epoch_day = unix_date(date_col)
    offset = pmod(epoch_day, lit(_BLOCK_DAYS))
    group_window = Window.partitionBy(*by).orderBy(date_col)
    block_window = Window.partitionBy(*by, epoch_day - offset).orderBy(date_col)
    decay = {name: lit(1 - 1 / span) for name, span in spans.items()}

    def compute_block_ema(name: str) -> Column:
        weighted_sum = F.sum(
            col(value_col) / spans[name] * F.pow(decay[name], -offset)
        ).over(block_window)
        return weighted_sum * F.pow(decay[name], offset)

    def compute_ema(name: str) -> Column:
        return aggregate(
            "_closings",
            col(name),
            lambda acc, block: acc
            + block[name] * F.pow(decay[name], epoch_day - block["_day"]),
        )

    block_end_state = when(
        col("_closes_block"), struct(epoch_day.alias("_day"), *spans)
    )
    return (
        df.withColumn(
            "_closes_block",
            lead(epoch_day).over(group_window) >= epoch_day - offset + _BLOCK_DAYS,
        )
        .withColumns({name: compute_block_ema(name) for name in spans})
        .withColumn(
            "_closings",
            collect_list(block_end_state).over(
                group_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumns({name: compute_ema(name) for name in spans})
        .drop("_closes_block", "_closings")
    )
