"""Consistency checks for the stored tables, which are written independently and can diverge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from lapledger.functions.arithmetic import sum_or_zero
from lapledger.operators.columns import union_by_name, count_rows_by_key
from lapledger.operators.joins import lookup_join
from lapledger.operators.ranking import top_per_group
from lapledger.schemas import ACTIVITY_FIELDS, EFFORTS, LEDGER
from lapledger.sources.flatten import ledger_rows, placeholders, drop_placeholders
from lapledger.sources.lake import Snapshot


def count_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return a single row with the row, distinct key and null key counts. Null counts as one distinct key."""
    return (
        df.groupBy(key_col)
        .count()
        .agg(
            sum_or_zero("count").alias("row_count"),
            count("*").alias("distinct_keys"),
            sum_or_zero(when(col(key_col).isNull(), col("count"))).alias("null_keys"),
        )
    )


def count_all_keys(snapshot: Snapshot) -> DataFrame:
    """Run ``count_keys`` on every key column of every table, for comparison before and after a load."""
    return union_by_name(
        count_keys(df, key_col).select(
            lit(spec.name).alias("table_name"), lit(key_col).alias("key_column"), "*"
        )
        for spec, df in snapshot.items()
        for key_col in (
            [*spec.key, "activity_segment_jointid"] if spec == EFFORTS else spec.key
        )
    )


def get_latest_rows(history: DataFrame, limit: int = 20) -> DataFrame:
    """Return each account's history rows with the highest activity IDs, keeping duplicates for inspection."""
    latest_df = top_per_group(
        history,
        ["account_id"],
        [desc("activity_ids"), "ingested_at"],
        limit,
        "position",
    )
    return latest_df.select(
        "account_id", "position", "activity_ids", *ACTIVITY_FIELDS, "ingested_at"
    )


def find_inconsistencies(snapshot: Snapshot) -> DataFrame:
    """Count inconsistent rows per problem type, account and ID. Pending work is not reported."""
    activity_counts = count_rows_by_key(
        LEDGER.account_key,
        ledger=snapshot.ledger,
        history=ledger_rows(snapshot.history),
        efforts=drop_placeholders(snapshot.efforts),
        placeholders=placeholders(snapshot.efforts),
    )
    ledger_count, history_count, effort_count, placeholder_count = map(
        col, ("ledger", "history", "efforts", "placeholders")
    )
    violation_counts = [
        when(history_count == 0, ledger_count).alias("ledger_without_history"),
        when(ledger_count == 0, history_count).alias("history_without_ledger"),
        when(ledger_count == 0, effort_count + placeholder_count).alias(
            "efforts_without_ledger"
        ),
        when(effort_count > 0, placeholder_count).alias("placeholder_beside_efforts"),
    ]
    activity_violations = activity_counts.select(
        "account_id", col("activity_id").alias("subject_id"), *violation_counts
    ).unpivot(["account_id", "subject_id"], None, "problem", "row_count")

    details = snapshot.details.withColumnsRenamed(
        {"returned_segment": "segment_id", "returned_activity": "activity_id"}
    )
    detail_violations = (
        count_rows_by_key(
            EFFORTS.account_key,
            details=details,
            efforts=drop_placeholders(snapshot.efforts),
        )
        .where(effort_count == 0)
        .groupBy("account_id", col("segment_id").alias("subject_id"))
        .agg(
            lit("detail_without_effort").alias("problem"),
            F.sum("details").alias("row_count"),
        )
    )
    violations = union_by_name([activity_violations, detail_violations]).where(
        col("row_count") > 0
    )
    return violations.select("problem", "account_id", "subject_id", "row_count")


def find_composite_id_collisions(efforts: DataFrame) -> DataFrame:
    """Return distinct (effort, activity) pairs whose composite IDs collide because the ID has no separator."""
    composite_id_col = "activity_segment_jointid"
    pair_counts = efforts.groupBy(composite_id_col, *EFFORTS.key).agg(
        count("*").alias("row_count")
    )
    colliding_ids = (
        pair_counts.groupBy(composite_id_col)
        .agg(count("*").alias("pairs"))
        .where(col("pairs") > 1)
    )
    return lookup_join(pair_counts, colliding_ids, [composite_id_col]).select(
        composite_id_col, *EFFORTS.key, "pairs", "row_count"
    )
