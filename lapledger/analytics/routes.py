"""Segment co-occurrence and route analytics. An activity's *route* is the set of segments that it covers."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
)

from lapledger.analytics.views import SEGMENT_KEY, filter_known_segments
from lapledger.functions.identifiers import set_fingerprint
from lapledger.operators.components import connected_components
from lapledger.operators.cooccurrence import deduplicate_sets, find_frequent_pairs
from lapledger.operators.joins import lookup_join, salted_join
from lapledger.operators.similarity import find_similar_sets
from lapledger.scratch import materialize


def get_activity_segments(details: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct (activity, segment) pairs, deduplicating repeated laps."""
    valid_details = filter_known_segments(details).where(
        col("returned_activity").isNotNull()
    )
    return valid_details.select(
        *extra_cols, "returned_activity", *SEGMENT_KEY
    ).distinct()


def with_segment_surrogate_keys(segments: DataFrame, key_col: str) -> DataFrame:
    """Add a numeric surrogate key per segment to reduce shuffle size, materializing it to keep the keys stable."""
    return materialize(segments.withColumn(key_col, monotonically_increasing_id()))


def find_cooccurring_segments(details: DataFrame, min_support: int = 3) -> DataFrame:
    """Return segment pairs that co-occur in at least ``min_support`` activities, with their lift."""
    activity_segments = materialize(get_activity_segments(details))
    activity_count = activity_segments.select("returned_activity").distinct().count()
    segments = with_segment_surrogate_keys(
        activity_segments.groupBy(*SEGMENT_KEY)
        .count()
        .where(col("count") >= min_support),
        "item",
    )
    members = salted_join(activity_segments, segments, SEGMENT_KEY).select(
        col("returned_activity").alias("set_id"), "item"
    )

    pairs = find_frequent_pairs(members, min_support)
    for side in ("a", "b"):
        segment_lookup = segments.select(
            col("item").alias(f"item_{side}"), struct(*SEGMENT_KEY, "count").alias(side)
        )
        pairs = lookup_join(pairs, segment_lookup, [f"item_{side}"])
    first = least("a", "b")
    second = greatest("a", "b")
    return pairs.select(
        first["segment_name"].alias("name_a"),
        first["segment_distance"].alias("distance_a"),
        second["segment_name"].alias("name_b"),
        second["segment_distance"].alias("distance_b"),
        "shared",
        first["count"].alias("count_a"),
        second["count"].alias("count_b"),
        (
            col("shared") * float(activity_count) / first["count"] / second["count"]
        ).alias("lift"),
    )


def find_repeated_routes(
    details: DataFrame, min_segments: int = 2, min_activities: int = 2
) -> DataFrame:
    """Find routes that an account has repeated with exactly the same set of segments."""
    routes = (
        get_activity_segments(details, "account_id")
        .groupBy("account_id", "returned_activity")
        .agg(
            set_fingerprint(*SEGMENT_KEY).alias("route"),
            count("*").alias("segment_count"),
            F.sum("segment_distance").alias("route_distance"),
        )
        .where(col("segment_count") >= min_segments)
    )
    return (
        routes.groupBy("account_id", "route")
        .agg(
            F.min("returned_activity").alias("first_activity"),
            F.max("returned_activity").alias("last_activity"),
            count("*").alias("activity_count"),
            F.min("segment_count").alias("segment_count"),
            F.min("route_distance").alias("route_distance"),
        )
        .where(col("activity_count") >= min_activities)
        .drop("route")
    )


def find_similar_routes(
    details: DataFrame, threshold: Fraction = Fraction(4, 5), min_segments: int = 3
) -> DataFrame:
    """Find all pairs of distinct routes with a Jaccard similarity of at least ``threshold``.

    Activities with identical routes are deduplicated, keeping the lowest activity id.
    """
    activity_segments = materialize(
        get_activity_segments(details).select(
            col("returned_activity").alias("set_id"), struct(*SEGMENT_KEY).alias("item")
        )
    )
    members = deduplicate_sets(activity_segments, min_segments).select("set_id", "item")
    return find_similar_sets(members, threshold).withColumnsRenamed(
        {"set_a": "route_a", "set_b": "route_b"}
    )


def find_segment_networks(details: DataFrame) -> DataFrame:
    """Assign each segment to a network: a connected component of segments linked by shared activities.

    Linking an activity's segments to a single hub yields the same components as linking every pair.
    Each network is identified by its lowest effort id.
    """
    first_efforts = (
        filter_known_segments(details)
        .groupBy(*SEGMENT_KEY)
        .agg(F.min("returned_segment").alias("first_effort"))
    )
    segments = with_segment_surrogate_keys(first_efforts, "node")
    valid_details = filter_known_segments(details).where(
        col("returned_activity").isNotNull()
    )
    activity_nodes = materialize(
        salted_join(valid_details, segments, SEGMENT_KEY)
        .select("returned_activity", col("node").alias("a"))
        .distinct()
    )
    hubs = activity_nodes.groupBy("returned_activity").agg(F.min("a").alias("b"))
    components = connected_components(
        salted_join(activity_nodes, hubs, ["returned_activity"])
    )

    component_id = coalesce("component", "node")
    segment_components = materialize(
        segments.join(components, "node", "left").withColumn("component", component_id)
    )
    component_stats = segment_components.groupBy("component").agg(
        F.min("first_effort").alias("network_id"), count("*").alias("network_size")
    )
    return salted_join(segment_components, component_stats, ["component"]).select(
        *SEGMENT_KEY, "network_id", "network_size"
    )
