"""Builders for small test tables. All IDs, names and response bodies are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lapledger.schemas import (
    DETAILS,
    EFFORTS,
    ENDPOINTS,
    HISTORY,
    LEDGER,
    STORED_TABLES,
    TableSpec,
)
from lapledger.sources.api import LandedApi
from lapledger.sources.lake import Lake
from lapledger.sources.responses import ResponseReader

START = datetime(2024, 6, 10, tzinfo=timezone.utc)

SCHEMAS = {
    **{endpoint.table: endpoint.response_schema for endpoint in ENDPOINTS},
    **{spec.name: spec.schema for spec in STORED_TABLES},
}

_response_ids = count(1)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_dataset(dataset_dir: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table and return the directory. Omitted tables are written empty."""
    dataset_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            dataset_dir / f"{name}.parquet",
        )
    return str(dataset_dir)


def response(body: object, **columns) -> dict:
    """Build a landed API response row. The body is serialized as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {
        "response_id": next(_response_ids),
        "account_id": 1,
        "run_id": 1,
        "status": 200,
        "fetched_at": START,
    }
    return {**defaults, "body": text, **columns}


def listing(elements: Iterable[int | dict | None], page_no: int = 1, **columns) -> dict:
    page = [
        {"id": element} if isinstance(element, int) else element for element in elements
    ]
    return response(page, page_no=page_no, **columns)


def activity_body(activity_id: int, effort_ids: Iterable[int]) -> dict:
    return {
        "segment_efforts": [
            {"id": effort_id, "activity": {"id": activity_id}}
            for effort_id in effort_ids
        ]
    }


def activity_response(
    activity_id: int, effort_ids: Iterable[int] = (), **columns
) -> dict:
    return response(
        activity_body(activity_id, effort_ids), request_key=activity_id, **columns
    )


def effort_response(
    effort_id: int, pr_time: int | None = None, pr_date: str | None = None, **columns
) -> dict:
    segment_stats = {"pr_elapsed_time": pr_time, "pr_date": pr_date}
    body = {
        "id": effort_id,
        "name": "Hill",
        "segment": {"distance": 500},
        "athlete_segment_stats": segment_stats,
    }
    return response(body, request_key=effort_id, **columns)


def stored(spec: TableSpec, **columns) -> dict:
    return {
        "account_id": 1,
        "ingest_file_name": spec.label,
        "ingested_at": at(-60),
        **columns,
    }


def ledger_row(activity_id: int, **columns) -> dict:
    return stored(LEDGER, activity_id=activity_id, **columns)


def history_row(activity_id: int, **columns) -> dict:
    return stored(HISTORY, activity_ids=activity_id, **columns)


def effort_row(effort_id: int | None, activity_id: int, **columns) -> dict:
    composite_key = f"{'' if effort_id is None else effort_id}{activity_id}"
    return stored(
        EFFORTS,
        activity_segment_jointid=composite_key,
        segment_id=effort_id,
        activity_id=activity_id,
        **columns,
    )


def detail_row(effort_id: int, activity_id: int | None = None, **columns) -> dict:
    columns = {"segment_name": "Hill", "segement_distance": 500.0, **columns}
    return stored(
        DETAILS, returned_segment=effort_id, returned_activity=activity_id, **columns
    )


def landed(spark: SparkSession, **responses: list[dict]) -> ResponseReader:
    """Build a reader over the given responses, keyed by endpoint name."""
    return lambda endpoint: make_dataframe(
        spark, endpoint.response_schema, responses.get(endpoint.name, [])
    )


def make_landed_api(spark: SparkSession, **responses: list[dict]) -> LandedApi:
    return LandedApi(landed(spark, **responses))


def populate_lake(lake: Lake, *rows: dict) -> None:
    """Append each row to the table whose label matches its ``ingest_file_name``."""
    for spec, table in lake.items():
        if table_rows := [row for row in rows if row["ingest_file_name"] == spec.label]:
            table.append(make_dataframe(table.spark, spec.schema, table_rows))
