"""Individual sync steps, each run over an entire dataset folder.

Each previews a step's output without writing to the lake, which helps with debugging why
a row was or wasn't loaded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get

from lapledger.functions import identifiers
from lapledger.limits import RUN_BUDGET
from lapledger.operators.columns import (
    align_to_schema,
    union_by_name,
    union_with_label,
    add_ingestion_metadata,
    drop_ingested_at,
)
from lapledger.operators.joins import semi_join, find_missing_keys
from lapledger.plans import rebuild
from lapledger.plans.budget import (
    pending_activities,
    pending_efforts,
    build_request_keys,
    limit_to_budget,
)
from lapledger.plans.queries import BACKFILL_START, OFFLINE_URL
from lapledger.schemas import (
    ACTIVITY,
    ACTIVITY_FIELDS,
    DETAILS,
    EFFORT,
    EFFORTS,
    HISTORY,
    LEDGER,
    REQUEST_KEY,
)
from lapledger.scratch import materialize
from lapledger.sources import flatten
from lapledger.sources.dataset import Dataset
from lapledger.sources.responses import latest_answers, usable, with_payload

_EFFORT_COLUMNS = (
    "account_id",
    "activity_segment_jointid",
    "segment_id",
    "activity_id",
)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the history table the same way the jobs do."""
    return Dataset(spark, folder).working_table(HISTORY).read()


def json_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each activity response and return whether it is usable, its effort count and its first effort id."""
    efforts = col("payload.segment_efforts")
    parsed = with_payload(Dataset(spark, folder).responses(ACTIVITY), ACTIVITY).select(
        "response_id",
        *REQUEST_KEY,
        col("payload").isNotNull().alias("usable"),
        array_size(efforts).alias("effort_count"),
        get(efforts["id"], 0).alias("first_effort"),
    )
    return parsed.distinct()


def flatten_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the usable listings into one row per activity observation."""
    observations = flatten.sightings(Dataset(spark, folder).listings())
    return observations.select(
        "response_id", "position", *HISTORY.account_key, *ACTIVITY_FIELDS
    ).distinct()


def project_activity_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Derive distinct ledger rows from the listings alone."""
    return flatten.ledger_rows(
        flatten.sightings(Dataset(spark, folder).listings())
    ).distinct()


def stamp_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Add ingestion metadata to the derived ledger rows, using ``BACKFILL_START`` as the run time."""
    return add_ingestion_metadata(
        project_activity_ids(spark, folder), LEDGER, BACKFILL_START
    )


def semi_join_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all observations of activities that are missing from the ledger."""
    observations = materialize(flatten_activities(spark, folder))
    new_keys = find_missing_keys(
        flatten.ledger_rows(observations),
        Dataset(spark, folder).stored(LEDGER),
        LEDGER.account_key,
    )
    return semi_join(
        observations,
        new_keys.withColumnRenamed("activity_id", "activity_ids"),
        HISTORY.account_key,
    )


def limit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten activities per account that a trial load would sample."""
    return rebuild.sample_latest_activities(
        Dataset(spark, folder).listings(), 10
    ).select(*HISTORY.account_key, "rank")


def anti_join_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger activities that haven't been expanded into efforts."""
    dataset = Dataset(spark, folder)
    return pending_activities(dataset.stored(LEDGER), dataset.stored(EFFORTS))


def budget_take(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pending activities that fit within the next run's budget."""
    return limit_to_budget(anti_join_pending(spark, folder), RUN_BUDGET)


def request_url(spark: SparkSession, folder: str) -> DataFrame:
    """Build the request URL for every pending activity and effort."""
    dataset = Dataset(spark, folder)
    pending = {
        ACTIVITY: anti_join_pending(spark, folder),
        EFFORT: pending_efforts(dataset.stored(EFFORTS), dataset.stored(DETAILS)),
    }
    requests_by_endpoint = {
        endpoint.name: keys.withColumn(
            "url", identifiers.request_url(OFFLINE_URL, endpoint, col("request_key"))
        )
        for endpoint, keys in pending.items()
    }
    return union_with_label("endpoint", requests_by_endpoint)


def outer_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the efforts of each activity with a usable response, or a placeholder if it has none."""
    responses = latest_answers(Dataset(spark, folder).responses(ACTIVITY), ACTIVITY)
    return (
        flatten.with_joint_id(flatten.effort_rows(responses))
        .select("request_key", *_EFFORT_COLUMNS)
        .distinct()
    )


def explode_efforts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per effort in each activity's latest usable response."""
    return flatten.drop_placeholders(outer_complete(spark, folder))


def placeholder_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return a placeholder for each activity whose latest usable response has no efforts belonging to it."""
    return flatten.placeholders(outer_complete(spark, folder))


def align_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Align the placeholders to the effort table's schema, leaving the ingestion metadata null."""
    return align_to_schema(placeholder_rows(spark, folder), EFFORTS.schema)


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Union the effort table with all fetched efforts and placeholders, without deduplicating."""
    fetched_efforts = add_ingestion_metadata(outer_complete(spark, folder), EFFORTS)
    return drop_ingested_at(
        union_by_name([Dataset(spark, folder).stored(EFFORTS), fetched_efforts])
    )


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated keys of the stored efforts and placeholders."""
    return (
        Dataset(spark, folder).stored(EFFORTS).select(*EFFORTS.account_key).distinct()
    )


def composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected composite key for each stored pair of activity and effort ids."""
    return flatten.with_joint_id(dedup_rows(spark, folder))


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's distinct effort ids, including one null if it has placeholders."""
    return (
        Dataset(spark, folder)
        .stored(EFFORTS)
        .select("account_id", "segment_id")
        .distinct()
    )


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the distinct effort ids to request keys, dropping nulls so that they use no API call."""
    return build_request_keys(distinct_keys(spark, folder), "segment_id")


def flatten_effort_details(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each usable effort response into one row."""
    details = flatten.detail_rows(
        usable(Dataset(spark, folder).responses(EFFORT), EFFORT)
    )
    return details.select("response_id", "account_id", *flatten.DETAIL_PATHS).distinct()
