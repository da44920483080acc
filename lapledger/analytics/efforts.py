"""Effort-level fact table and performance analytics."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    schema_of_variant,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType, VariantType

from lapledger.analytics.views import SEGMENT_KEY, filter_known_segments
from lapledger.functions.dates import parse_date, parse_timestamp, utc_day
from lapledger.operators.joins import lookup_join
from lapledger.operators.ordered import partition_ordered_groups, total
from lapledger.operators.ranking import deduplicate_by_ingestion_order
from lapledger.schemas import DETAILS, EFFORT, EFFORTS, HISTORY
from lapledger.scratch import materialize
from lapledger.sources.flatten import get_latest_details
from lapledger.sources.lake import Snapshot
from lapledger.sources.responses import usable


def build_effort_facts(snapshot: Snapshot) -> DataFrame:
    """Build one typed row per effort or placeholder, with its activity, details and ingestion state."""
    activities = deduplicate_by_ingestion_order(
        snapshot.history, HISTORY.account_key
    ).select(
        "account_id",
        col("activity_ids").alias("activity_id"),
        parse_timestamp("start_date").alias("started_at"),
        "sport_type",
        col("distance").alias("activity_distance"),
    )
    details = deduplicate_by_ingestion_order(
        snapshot.details, DETAILS.account_key
    ).select(
        "account_id",
        col("returned_segment").alias("segment_id"),
        lit("complete").alias("state"),
        "segment_name",
        col("segement_distance").alias("segment_distance"),
        (col("segment_elevation_high") - col("segment_elevation_low")).alias(
            "segment_rise"
        ),
        "segment_pr_time",
    )
    facts = snapshot.efforts.select(*EFFORTS.account_key).distinct()
    facts = lookup_join(facts, activities, ["account_id", "activity_id"], "left")
    facts = lookup_join(facts, details, ["account_id", "segment_id"], "left")
    state = coalesce(
        "state", when(col("segment_id").isNull(), "no_efforts").otherwise("pending")
    )
    leading_cols = ["account_id", "activity_id", "segment_id", "state"]
    return facts.withColumn("state", state).select(
        *leading_cols, *facts.drop(*leading_cols).columns
    )


def _with_pr_date_flag(details: DataFrame) -> DataFrame:
    date_cols = {
        "activity_day": utc_day(parse_timestamp("activity_start_date")),
        "pr_day": parse_date("segment_pr_date"),
    }
    is_same_day = coalesce(col("activity_day") == col("pr_day"), lit(False))
    return (
        deduplicate_by_ingestion_order(details, ["returned_segment"])
        .withColumns(date_cols)
        .withColumn("pr_on_date", is_same_day)
    )


def flag_pr_dates(details: DataFrame) -> DataFrame:
    """Flag efforts where the account's personal record (PR) on the segment was set on the activity's UTC date."""
    return _with_pr_date_flag(details).select(
        "returned_segment",
        "account_id",
        "returned_activity",
        "activity_day",
        "pr_day",
        "segment_pr_time",
        "pr_on_date",
    )


def assess_top_speed_evidence(
    details: DataFrame, min_speed_ratio: float = 0.8
) -> DataFrame:
    """Classify each effort by how likely it is that the activity's top speed was reached during it.

    This is a heuristic: top speed is stored per activity, and the effort's elapsed time isn't stored.
    However, a PR set on the activity's date gives the mean speed over the segment, ``record_speed``,
    which is a lower bound on the peak speed there. The ``verdict`` is based on its ``share_of_max``:

    - ``likely``: the segment's mean speed is at least ``min_speed_ratio`` of the top speed, and no other
      segment in the activity is closer. Ties go to the last segment ordered by name and distance.
    - ``ambiguous``: the activity has multiple laps of that segment, and only one of them set the PR.
    - ``unlikely``: even the PR speed is below the activity's mean speed.
    - ``inconsistent``: the same-day PR speed exceeds the top speed, so one of the values is wrong.
    - ``unknown``: all other cases, including missing measurements or a missing activity.
    """
    has_measurements = (col("segement_distance") > 0) & (col("segment_pr_time") > 0)
    speed_ratio = col("share_of_max")
    is_pr_date = col("pr_on_date")
    top_speed = col("activity_max_speed")
    efforts = (
        _with_pr_date_flag(details)
        .withColumn("segment", struct("segment_name", "segement_distance"))
        .withColumn(
            "record_speed",
            when(has_measurements, col("segement_distance") / col("segment_pr_time")),
        )
        .withColumn(
            "share_of_max", when(top_speed > 0, col("record_speed") / top_speed)
        )
    )
    activity_keys = ["account_id", "returned_activity"]
    candidate_ratio = when(
        is_pr_date & speed_ratio.between(min_speed_ratio, 1), speed_ratio
    )
    best_candidates = (
        efforts.groupBy(*activity_keys, "segment")
        .agg(F.max(candidate_ratio).alias("best"), count("*").alias("laps"))
        .where(col("best").isNotNull())
        .groupBy(*activity_keys)
        .agg(F.max(struct("best", "segment", "laps")).alias("closest"))
    )
    candidate_verdict = when(col("closest.laps") > 1, "ambiguous").otherwise("likely")
    verdict = (
        when(is_pr_date & (speed_ratio > 1), "inconsistent")
        .when(col("segment") == col("closest.segment"), candidate_verdict)
        .when(
            speed_ratio.isNotNull() & (col("record_speed") < col("activity_avg_speed")),
            "unlikely",
        )
        .otherwise("unknown")
    )
    return lookup_join(efforts, best_candidates, activity_keys, "left").select(
        "returned_segment",
        *activity_keys,
        "activity_max_speed",
        "record_speed",
        "share_of_max",
        verdict.alias("verdict"),
    )


def compare_effort_performance(effort_responses: DataFrame) -> DataFrame:
    """Return each effort's time and speed, compared with the account's PR and all other efforts on the segment.

    Elapsed time isn't in the stored details, so it is read from the effort's latest valid response. Efforts
    without a segment, a positive distance or a positive integer elapsed time are excluded. Ranks use running
    counts over distinct times to handle skew, so a segment with a third of all efforts is never sorted in one task.
    """
    extended_spec = replace(
        EFFORT,
        payload=StructType(
            [*EFFORT.payload, StructField("elapsed_time", VariantType())]
        ),
    )
    raw_elapsed = col("payload.elapsed_time")
    parsed_elapsed = when(
        schema_of_variant(raw_elapsed) == "BIGINT", raw_elapsed.try_cast("long")
    )
    latest_details = get_latest_details(
        usable(effort_responses, extended_spec).withColumn(
            "elapsed_time", parsed_elapsed
        )
    )
    elapsed = col("elapsed_time")
    pr_time = col("segment_pr_time")
    efforts = materialize(
        filter_known_segments(latest_details)
        .where((col("segment_distance") > 0) & (elapsed > 0))
        .select(
            "account_id",
            col("returned_segment").alias("effort_id"),
            col("returned_activity").alias("activity_id"),
            *SEGMENT_KEY,
            elapsed,
            (col("segment_distance") / elapsed).alias("speed"),
            when(pr_time > 0, elapsed - pr_time).alias("seconds_behind_pr"),
        )
    )

    def count_faster_efforts(*group_keys: str) -> DataFrame:
        time_counts = efforts.groupBy(*group_keys, elapsed).agg(
            count("*").alias("equal")
        )
        return (
            partition_ordered_groups(time_counts, group_keys, ["elapsed_time"])
            .with_earlier(quicker=total("equal"))
            .rows
        )

    personal_join_keys = ["account_id", *SEGMENT_KEY, "elapsed_time"]
    overall_join_keys = [*SEGMENT_KEY, "elapsed_time"]
    personal_ranks = count_faster_efforts("account_id", *SEGMENT_KEY).select(
        *personal_join_keys, (col("quicker") + 1).alias("personal_rank")
    )
    overall_counts = lookup_join(
        count_faster_efforts(*SEGMENT_KEY),
        efforts.groupBy(*SEGMENT_KEY).agg(count("*").alias("field_size")),
        SEGMENT_KEY,
    )
    share_slower = (col("field_size") - col("quicker") - col("equal")) / col(
        "field_size"
    )
    ranked = lookup_join(
        lookup_join(efforts, personal_ranks, personal_join_keys),
        overall_counts,
        overall_join_keys,
    )
    return ranked.select(
        *efforts.columns,
        "personal_rank",
        "field_size",
        share_slower.alias("share_slower"),
    )
