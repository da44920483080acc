"""Joins and key comparisons that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lapledger.operators.columns import count_rows_by_key

# Caps both the number of hot keys and the number of salts per hot key.
_MAX_SALTS = 1_000

# Hot key detection merges one sketch per task, so the task count is capped too.
_MAX_SUMMARIES = 4_000


def _key_hash(df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key after casting it to the types in ``df``, so both sides of a join hash identically."""
    return xxhash64(*[col(name).cast(df.schema[name].dataType) for name in on])


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate, based on file sizes, is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup DataFrame with few rows per key.

    Adaptive query execution broadcasts ``lookup_df`` if it is small, and otherwise splits the skewed
    partitions of ``df``. It won't split a join that shares its shuffle with an upstream or downstream
    aggregation, which is the case when joining an aggregate back to its source. Adding one bit of the
    key's hash to the join key forces a separate shuffle, so skew handling can always apply.
    """
    left_df, right_df = (
        side_df.withColumn("_hash_bit", _key_hash(df, on) < 0)
        for side_df in (df, lookup_df)
    )
    return left_df.join(right_df, [*on, "_hash_bit"], how).drop("_hash_bit")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, but salts hot keys, for rows read from storage that may contain many exact duplicates.

    Duplicates compress so well that Spark's skew detection misses them. A scan of the key columns finds
    the hot keys, those with more than one partition's share of the rows. Their rows are salted by input
    partition, and only the matching lookup rows are replicated. Filter ``df`` beforehand: later filters
    are not pushed down past the salt column.
    """
    if fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, on, how)
    num_salts = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )
    key_hash = _key_hash(df, on)
    top_hashes = call_function(
        "approx_top_k", key_hash, lit(num_salts), lit(10 * num_salts)
    )
    candidates, row_count = (
        df.coalesce(_MAX_SUMMARIES).agg(top_hashes, count("*")).first()
    )
    hot_hashes = [
        candidate["item"]
        for candidate in candidates
        if candidate["count"] * num_salts > row_count
    ]
    if not hot_hashes:
        return lookup_join(df, lookup_df, on, how)

    salts_per_key = when(key_hash.isin(hot_hashes), num_salts).otherwise(1)
    salted_df = df.withColumn("_salt", spark_partition_id() % salts_per_key)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def semi_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return stored rows whose key is in ``other_df``, preserving duplicates."""
    return salted_join(df, other_df.select(*on).distinct(), on, "left_semi").select(
        *df.columns
    )


def anti_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return stored rows whose key is not in ``other_df``, preserving duplicates. Null keys never match."""
    return salted_join(df, other_df.select(*on).distinct(), on, "left_anti").select(
        *df.columns
    )


def unstored(df: DataFrame, stored_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Like ``anti_join``, for rows already deduplicated by key. Reuses the deduplication shuffle."""
    return df.join(
        stored_df.select(*key_cols).distinct(), list(key_cols), "left_anti"
    ).select(*df.columns)


def build_range_filter(batch_df: DataFrame, column: str) -> Column:
    """Build a predicate covering a column's min-max range in a materialized batch.

    The predicate is pushed down to the scan, which skips files and row groups outside the range. Ids increase
    over time, so a batch of recent ids reads only a small part of a large table.
    """
    min_value, max_value = (
        batch_df.agg(F.min(column), F.max(column)).toArrow().to_pylist()[0].values()
    )
    return col(column).between(lit(min_value), lit(max_value))


def find_existing_keys(
    batch_df: DataFrame, stored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct stored keys that also appear in a materialized batch.

    If the batch is small enough to broadcast, Spark joins it in the scan stage and the table isn't shuffled.
    """
    return (
        stored_df.select(*key_cols)
        .distinct()
        .join(batch_df.select(*key_cols).distinct(), list(key_cols), "left_semi")
    )


def find_missing_keys(
    expected_df: DataFrame, stored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in ``expected_df`` but not ``stored_df``, using one shuffle. Matching is null-safe."""
    return (
        count_rows_by_key(key_cols, _wanted=expected_df, _stored=stored_df)
        .where(col("_stored") == 0)
        .select(*key_cols)
    )
