"""Responses stored as JSON Lines files, one call per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from lapledger.schemas import ACTIVITY_FIELDS, LISTING, TEXT, Endpoint
from lapledger.scratch import materialize
from lapledger.sources.flatten import sightings
from lapledger.sources.responses import (
    get_valid_responses,
    classify_responses,
    get_rejected_responses,
)
from lapledger.sources.tables import Table

# Spark's default JSON timestamp format would truncate to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_response_files(responses: DataFrame, path: str) -> None:
    """Archive responses, unchanged, in a new directory."""
    responses.write.json(path, timestampFormat=_TIME_FORMAT)


def read_response_files(
    spark: SparkSession, path: str, endpoint: Endpoint
) -> DataFrame:
    """Read responses from a directory. A corrupt record gets a null status and the raw line as its body."""
    records = spark.read.json(
        path,
        endpoint.response_schema.add("damaged_line", TEXT),
        columnNameOfCorruptRecord="damaged_line",
    )
    is_well_formed = col("damaged_line").isNull()
    return records.withColumns(
        {
            "status": when(is_well_formed, col("status")),
            "body": coalesce("damaged_line", "body"),
            "error": when(is_well_formed, col("error")).otherwise("damaged line"),
        }
    ).drop("damaged_line")


def load_listings(
    spark: SparkSession, path: str, target: Table, quarantine: Table
) -> DataFrame:
    """Flatten a directory of listing responses into one row per observation, and quarantine invalid responses.

    Both tables are overwritten, so the load is idempotent. The files are read and parsed once.
    """
    responses = materialize(
        classify_responses(read_response_files(spark, path, LISTING), LISTING)
    )
    quarantine.overwrite(get_rejected_responses(responses))
    observations = sightings(
        get_valid_responses(responses).dropDuplicates(["response_id"])
    )
    columns = [
        "response_id",
        "position",
        "fetched_at",
        "account_id",
        "activity_ids",
        *ACTIVITY_FIELDS,
    ]
    return target.overwrite(observations.select(*columns))
