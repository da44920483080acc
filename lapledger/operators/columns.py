"""Schema and column helpers for unioning, counting and storing DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructField, StructType

from lapledger.functions.dates import utc_now
from lapledger.schemas import TableSpec


class SchemaConflict(ValueError):
    """Raised when a column's type in a batch differs from its stored type."""


def merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Append new columns to the stored schema. Names are matched case-insensitively, as in Spark."""
    stored_types = {field.name.lower(): field.dataType for field in stored}
    for field in incoming:
        expected_type = stored_types.get(
            field.name.lower(), field.dataType
        ).simpleString()
        if field.dataType.simpleString() not in (expected_type, "void"):
            raise SchemaConflict(
                f"{field.name} is stored as {expected_type}, not {field.dataType.simpleString()}"
            )
    return StructType(
        [
            *stored,
            *[field for field in incoming if field.name.lower() not in stored_types],
        ]
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns by name to match the schema, filling missing columns with null."""
    existing_cols = {name.lower() for name in df.columns}

    def align_column(field: StructField):
        value = col(field.name) if field.name.lower() in existing_cols else lit(None)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*[align_column(field) for field in schema])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return align_to_schema(spark.range(0).drop("id"), schema).limit(0)


def add_ingestion_metadata(
    df: DataFrame,
    spec: TableSpec,
    run_at: datetime | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Add the table label and run timestamp, then select the table's columns followed by ``extra``.

    The timestamp is a literal, so it is identical across all tables written by a run and stable across retries.
    """
    audit_cols = {
        "ingest_file_name": lit(spec.label),
        "ingested_at": lit(run_at or utc_now()),
    }
    return df.withColumns(audit_cols).select(*spec.schema.names, *extra)


def drop_ingested_at(stored_df: DataFrame) -> DataFrame:
    """Drop ``ingested_at`` and move ``account_id`` first, so rows can be compared across runs."""
    return stored_df.select(
        "account_id", *stored_df.drop("account_id", "ingested_at").columns
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Like ``union_by_name``, with a leading column that identifies each row's source DataFrame."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def count_rows_by_key(key: Sequence[str], **dfs: DataFrame) -> DataFrame:
    """Return one row per key in any input, with a row count column named after each input.

    Uses a single shuffle with partial aggregation; separate counts and outer joins would need one per input.
    """
    labelled_df = union_with_label(
        "_frame", {i: df.select(*key) for i, df in enumerate(dfs.values())}
    )
    counts = [count_if(col("_frame") == i).alias(name) for i, name in enumerate(dfs)]
    return labelled_df.groupBy(*key).agg(*counts)
