"""Top-N selection and deduplication per group.

Spark plans a ``row_number`` filtered by a small constant as a window group limit: each task applies the
limit to every group before the shuffle, so even a skewed group shuffles only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from lapledger.operators.ordered import add_row_numbers


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based integer row number in ``rank_col``."""
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
        )
    else:
        ranked_df = add_row_numbers(df, group_cols, order_cols, rank_col)
    return ranked_df.where(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols``."""
    return top_per_group(df, key_cols, order_cols, 1, "_rank").drop("_rank")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_cols``."""
    return first_per_key(df, key_cols, [desc(name) for name in order_cols])


def deduplicate_by_ingestion_order(
    stored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate a stored table, keeping the earliest ingested row per key."""
    return first_per_key(stored_df, key_cols, ["ingested_at"])
