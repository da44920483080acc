"""Approximate distinct counts from monthly HyperLogLog sketches, which merge without rescanning the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from lapledger.functions.dates import utc_month

# HyperLogLog with 2^14 buckets: at most 16 kB per sketch, and a standard error of 0.8%.
_PRECISION = 14

_SKETCH_COLUMNS = {
    "accounts": "account_id",
    "activities": "activity_id",
    "efforts": "segment_id",
}


def monthly_sketches(efforts_df: DataFrame) -> DataFrame:
    """Aggregate efforts into one row of sketches per ingestion month. Later loads can append their own rows."""
    return efforts_df.groupBy(utc_month("ingested_at").alias("month_start")).agg(
        count("*").alias("row_count"),
        *[
            hll_sketch_agg(column, _PRECISION).alias(name)
            for name, column in _SKETCH_COLUMNS.items()
        ],
    )


def estimate_monthly_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct accounts, activities and efforts per month, plus cumulative distinct accounts."""
    monthly_df = sketches_df.groupBy("month_start").agg(
        F.sum("row_count").alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS],
    )
    # Only one row per month remains, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("month_start")
    return monthly_df.select(
        "month_start",
        "row_count",
        hll_sketch_estimate("accounts").alias("account_count"),
        hll_sketch_estimate("activities").alias("activity_count"),
        hll_sketch_estimate("efforts").alias("effort_count"),
        hll_sketch_estimate(hll_union_agg("accounts").over(cumulative_window)).alias(
            "accounts_to_date"
        ),
    )
