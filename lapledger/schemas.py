"""Explicit schemas for the stored tables, landed responses and API payloads.

Schemas are never inferred, so an all-null batch has the same types as any other.

Some column names are misleading but are kept for compatibility with existing tables:
``segment_id`` and ``returned_segment`` hold the id of an *effort* (one pass over a segment),
``activity_ids`` holds a single id, and ``segement_distance`` is misspelled.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """The definition of one of the four stored tables."""

    name: str
    label: str
    """The constant written to ``ingest_file_name`` for new rows."""
    key: tuple[str, ...]
    """The columns that identify a row within its account."""
    activity_column: str
    """The column that holds the row's activity id."""
    schema: StructType

    @property
    def account_key(self) -> tuple[str, ...]:
        return ("account_id", *self.key)


def _stored(**fields: DataType) -> StructType:
    return struct_of(**fields, ingest_file_name=TEXT, ingested_at=TIME, account_id=LONG)


# Activity attributes stored in the history table, excluding the id.
ACTIVITY_FIELDS = {
    "start_date": TEXT,
    "activity_name": TEXT,
    "distance": DOUBLE,
    "moving_time": LONG,
    "elapsed_time": LONG,
    "sport_type": TEXT,
    "total_elevation_gain": DOUBLE,
}

LEDGER = TableSpec(
    name="activity_ledger",
    label="activity_ids",
    key=("activity_id",),
    activity_column="activity_id",
    schema=_stored(activity_id=LONG),
)

HISTORY = TableSpec(
    name="activities",
    label="activity_information",
    key=("activity_ids",),
    activity_column="activity_ids",
    schema=_stored(activity_ids=LONG, **ACTIVITY_FIELDS),
)

EFFORTS = TableSpec(
    name="segment_efforts",
    label="segment_efforts_ids",
    key=("segment_id", "activity_id"),
    activity_column="activity_id",
    schema=_stored(activity_segment_jointid=TEXT, segment_id=LONG, activity_id=LONG),
)

DETAILS = TableSpec(
    name="segment_details",
    label="segment_details",
    key=("returned_segment",),
    activity_column="returned_activity",
    schema=_stored(
        returned_segment=LONG,
        segment_name=TEXT,
        returned_activity=LONG,
        activity_name=TEXT,
        activity_type=TEXT,
        segment_elevation_high=DOUBLE,
        segment_elevation_low=DOUBLE,
        segement_distance=DOUBLE,
        activity_max_speed=DOUBLE,
        activity_avg_speed=DOUBLE,
        activity_start_date=TEXT,
        segment_pr_date=TEXT,
        segment_pr_time=LONG,
    ),
)

STORED_TABLES = (LEDGER, HISTORY, EFFORTS, DETAILS)


@dataclass(frozen=True)
class Endpoint:
    """One of the three API endpoints, with the schema of the payload fields to parse."""

    name: str
    path: str
    request_field: StructField
    """The request parameter: a page number or an id."""
    payload: DataType

    @property
    def table(self) -> str:
        return f"{self.name}_responses"

    @property
    def response_schema(self) -> StructType:
        """The landing schema, one row per call. With no response, ``status`` is null and ``error`` says why."""
        return struct_of(
            response_id=LONG,
            account_id=LONG,
            run_id=LONG,
            **{self.request_field.name: self.request_field.dataType},
            status=INT,
            body=TEXT,
            error=TEXT,
            fetched_at=TIME,
        )


def listing_endpoint(*extra_fields: str) -> Endpoint:
    """Build the activity listing endpoint. Extra fields are variants, so their type can't invalidate a page."""
    element_schema = struct_of(
        id=LONG,
        start_date=TEXT,
        name=TEXT,
        distance=DOUBLE,
        moving_time=LONG,
        elapsed_time=LONG,
        sport_type=TEXT,
        total_elevation_gain=DOUBLE,
        **dict.fromkeys(extra_fields, VariantType()),
    )
    return Endpoint(
        "listing",
        "athlete/activities",
        StructField("page_no", INT),
        ArrayType(element_schema),
    )


LISTING = listing_endpoint()

ACTIVITY = Endpoint(
    name="activity",
    path="activities",
    request_field=StructField("request_key", LONG),
    payload=struct_of(
        segment_efforts=ArrayType(struct_of(id=LONG, activity=struct_of(id=LONG)))
    ),
)

EFFORT = Endpoint(
    name="effort",
    path="segment_efforts",
    request_field=StructField("request_key", LONG),
    payload=struct_of(
        id=LONG,
        name=TEXT,
        activity=struct_of(
            id=LONG,
            name=TEXT,
            type=TEXT,
            max_speed=DOUBLE,
            average_speed=DOUBLE,
            start_date=TEXT,
        ),
        segment=struct_of(elevation_high=DOUBLE, elevation_low=DOUBLE, distance=DOUBLE),
        athlete_segment_stats=struct_of(pr_date=TEXT, pr_elapsed_time=LONG),
    ),
)

ENDPOINTS = (LISTING, ACTIVITY, EFFORT)

# The columns that identify a keyed request.
REQUEST_KEY = ("account_id", "request_key")

# Sort order for calls, oldest first. The response id breaks timestamp ties in landing order.
CALL_ORDER = ("fetched_at", "response_id")

# Sort order for an activity's observations in listings, oldest first.
OBSERVATION_ORDER = (*CALL_ORDER, "position")
