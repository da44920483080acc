"""Find pending requests and limit them to a run's API call budget.

There is no cursor: progress is derived entirely from the stored keys. Pending requests are DataFrames
of (``account_id``, ``request_key``) and are never collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, lit, zeroifnull

from lapledger.limits import RUN_BUDGET
from lapledger.operators.columns import union_by_name, union_with_label
from lapledger.operators.joins import find_missing_keys
from lapledger.operators.ranking import top_per_group
from lapledger.schemas import REQUEST_KEY
from lapledger.sources.lake import Snapshot


def build_request_keys(df: DataFrame, id_column: str) -> DataFrame:
    """Select ``id_column`` as the request key. Null ids (placeholders) are dropped, as they need no API call."""
    keys = df.select("account_id", col(id_column).alias("request_key"))
    return keys.where(col("request_key").isNotNull())


def pending_activities(activities: DataFrame, efforts: DataFrame) -> DataFrame:
    """Return request keys for activities that have neither an effort nor a placeholder."""
    return find_missing_keys(
        build_request_keys(activities, "activity_id"),
        build_request_keys(efforts, "activity_id"),
        REQUEST_KEY,
    )


def pending_efforts(efforts: DataFrame, details: DataFrame) -> DataFrame:
    """Return request keys for efforts that have no detail row."""
    return find_missing_keys(
        build_request_keys(efforts, "segment_id"),
        build_request_keys(details, "returned_segment"),
        REQUEST_KEY,
    )


def limit_to_budget(
    pending: DataFrame, budget: int | None, spent: DataFrame | None = None
) -> DataFrame:
    """Return each account's highest pending keys, up to ``budget`` minus the calls already ``spent``.

    If ``budget`` is None, all keys are returned. Each row of ``spent`` counts as one call unless its
    ``calls`` column gives a count.
    """
    if budget is None:
        return pending.select(*REQUEST_KEY)
    selected = top_per_group(
        pending, ["account_id"], [desc("request_key")], budget, "call_no"
    )
    if spent is not None:
        call_count = (
            F.sum(coalesce("calls", lit(1))) if "calls" in spent.columns else count("*")
        )
        usage = spent.groupBy("account_id").agg(call_count.alias("spent"))
        selected = selected.join(usage, "account_id", "left").where(
            col("call_no") + zeroifnull("spent") <= budget
        )
    return selected.select(*REQUEST_KEY)


def plan_next_run(snapshot: Snapshot, budget: int = RUN_BUDGET) -> DataFrame:
    """Count the pending keys per account and stage, and how many of them the next run will request.

    Expanding activities into efforts takes priority. Details get the remaining budget.
    """
    pending_by_stage = {
        "efforts": pending_activities(snapshot.ledger, snapshot.efforts),
        "details": pending_efforts(snapshot.efforts, snapshot.details),
    }
    queue = union_with_label("stage", pending_by_stage)
    priority = [col("stage") == "details", desc("request_key")]
    granted = top_per_group(queue, ["account_id"], priority, budget)
    accounts = union_by_name(
        df.select("account_id") for df in (snapshot.ledger, snapshot.efforts)
    ).distinct()
    combined = union_by_name(
        [
            accounts.withColumn("stage", explode(lit(list(pending_by_stage)))),
            queue,
            granted.select(
                "account_id", "stage", col("request_key").alias("granted_key")
            ),
        ]
    )
    return combined.groupBy("account_id", "stage").agg(
        count("request_key").alias("pending"),
        count("granted_key").alias("granted"),
        (count("request_key") - count("granted_key")).alias("deferred"),
        F.min("granted_key").alias("lowest_granted_key"),
    )
