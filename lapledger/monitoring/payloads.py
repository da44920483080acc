"""API payload profiling to detect schema drift before it breaks a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    create_map,
    from_json,
    inline,
    lit,
    map_entries,
    posexplode,
    substr,
    substring,
    to_json,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from lapledger.operators.columns import union_with_label
from lapledger.operators.decoding import STRING_MARKER, decode_json, mark_strings
from lapledger.schemas import ENDPOINTS, TEXT, Endpoint
from lapledger.sources.responses import ResponseReader

# Maps the first character of a non-numeric value to its JSON type, after ``mark_strings`` is applied.
_JSON_TYPES = {
    STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def _json_type(value: Column) -> Column:
    type_map = create_map(*[lit(item) for pair in _JSON_TYPES.items() for item in pair])
    type_name = try_element_at(type_map, substring(value, 1, 1))
    return coalesce(type_name, when(value.isNull(), "null").otherwise("number"))


def _parse_records(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse each JSON object in the responses into a map of field name to value text, keeping string markers."""
    successful_df = responses.where(col("status") == 200)
    marked_body = mark_strings(col("body"))
    if isinstance(endpoint.payload, ArrayType):
        pages = decode_json(
            successful_df, marked_body, ArrayType(TEXT), "page", raw_strings=True
        )
        elements = pages.select("*", posexplode("page").alias("position", "element"))
    else:
        elements = decode_json(
            successful_df, marked_body, TEXT, "element", raw_strings=True
        ).withColumn("position", lit(0))
    objects = elements.where(col("element").startswith("{"))
    return objects.withColumn("record", from_json("element", MapType(TEXT, TEXT)))


def profile_fields(read_responses: ResponseReader) -> DataFrame:
    """Return record counts and first and last seen times per endpoint, top-level field and JSON type.

    Each record is reduced to its schema before the first shuffle, so only the few distinct schemas
    need to be exploded into fields.
    """
    record_schema = to_json(
        transform_values("record", lambda name, value: _json_type(value))
    )
    schemas_by_endpoint = {
        endpoint.name: _parse_records(read_responses(endpoint), endpoint).select(
            "response_id", "position", "fetched_at", record_schema.alias("layout")
        )
        for endpoint in ENDPOINTS
    }
    fields = array_distinct(map_entries(from_json("layout", "map<string, string>")))
    return (
        union_with_label("endpoint", schemas_by_endpoint)
        .distinct()
        .groupBy("endpoint", "layout")
        .agg(
            count("*").alias("records"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
        .select("*", inline(fields).alias("marked_name", "json_type"))
        .groupBy(
            "endpoint", substr("marked_name", lit(2)).alias("field_name"), "json_type"
        )
        .agg(
            F.sum("records").alias("records"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
