"""Composite keys, request URLs and fingerprints derived from IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, concat, concat_ws, lit, struct, xxhash64

from lapledger.schemas import Endpoint


def composite_id(effort_id: Column, activity_id: Column) -> Column:
    """Concatenate both IDs without a separator. Placeholder rows get only the activity ID.

    Different pairs can collide, such as (1, 23) and (12, 3), so the value is stored for downstream
    consumers but never used as a join or deduplication key.
    """
    return concat_ws("", effort_id.cast("string"), activity_id.cast("string"))


def request_url(base_url: str, endpoint: Endpoint, key: Column) -> Column:
    """Build the request URL for an activity or effort."""
    prefix = f"{base_url.rstrip('/')}/{endpoint.path}/"
    return concat(lit(prefix), key.cast("string"), lit("?include_all_efforts=true"))


def set_fingerprint(*columns: Column | str) -> Column:
    """Aggregate a group of distinct values into an order-independent 128-bit fingerprint.

    Unlike a sorted list of the values, it has a fixed size and is partially aggregated before the shuffle.
    """
    return struct(
        *[
            bit_xor(xxhash64(lit(half), *columns)).alias(half)
            for half in ("high", "low")
        ]
    )
