"""Item-based segment recommendations, using the segments that other accounts visit consecutively."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lapledger.analytics.views import SEGMENT_KEY, filter_known_segments
from lapledger.functions.arithmetic import ceil_div
from lapledger.functions.dates import parse_timestamp
from lapledger.models.features import TEST_FROM
from lapledger.operators.columns import union_by_name
from lapledger.operators.joins import lookup_join
from lapledger.operators.ordered import (
    max_measure,
    partition_ordered_groups,
    add_row_numbers,
)
from lapledger.operators.ranking import top_per_group
from lapledger.scratch import materialize

# Store scores as integer millionths so that sums and ties don't depend on summation order.
_SCORE_UNIT = 1_000_000

_RANKS_PER_ROW = 10_000
_ACCOUNTS_PER_BLOCK = 256


def generate_recommendations(
    details: DataFrame, count: int = 10, cutoff: datetime = TEST_FROM
) -> DataFrame:
    """Return the top ``count`` unvisited segments per account, using activities that started before ``cutoff``.

    Each segment an account has visited votes for its neighbours, weighted by the fraction of the segment's
    accounts that visited both consecutively. Popularity breaks ties and fills any remaining positions.
    """
    train_df = filter_known_segments(details).where(
        parse_timestamp("activity_start_date") < cutoff
    )
    activity_segments = train_df.groupBy(
        "account_id", "returned_activity", *SEGMENT_KEY
    ).agg(F.min("returned_segment").alias("first_effort"))
    account_counts = train_df.groupBy(*SEGMENT_KEY).agg(
        count_distinct("account_id").alias("accounts")
    )
    # Use each segment's popularity rank as its surrogate key from here on.
    segments = materialize(
        add_row_numbers(account_counts, [], [desc("accounts"), *SEGMENT_KEY], "segment")
    )
    visits = materialize(
        lookup_join(activity_segments, segments, SEGMENT_KEY).drop(
            *SEGMENT_KEY, "accounts"
        )
    )
    visited_segments = visits.select("account_id", "segment").distinct()

    votes = _compute_votes(
        lookup_join(visited_segments, segments.drop(*SEGMENT_KEY), ["segment"]),
        _score_neighbours(visits, segments),
    )
    candidates = (
        union_by_name(
            [
                votes,
                _get_popular_candidates(visited_segments, count),
                visited_segments.withColumn("tried", lit(True)),
            ]
        )
        .groupBy("account_id", "segment")
        .agg(F.sum("score").alias("score"), F.max("tried").alias("tried"))
        .where(col("tried").isNull())
    )
    top_candidates = top_per_group(
        candidates,
        ["account_id"],
        [desc_nulls_last("score"), "segment"],
        count,
        "position",
    )
    return lookup_join(top_candidates, segments, ["segment"]).select(
        "account_id", "position", *SEGMENT_KEY
    )


def _compute_votes(visited_segments: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return each account's votes for the neighbours of its visited segments.

    The join is salted to handle skew: a popular segment's accounts are split into blocks, and its
    neighbours are replicated to each block. Blocks are small but have a high fan-out, so the partition
    count is set explicitly to stop AQE from coalescing them by size.
    """
    num_blocks = ceil_div(col("accounts"), _ACCOUNTS_PER_BLOCK)
    salted_visits = visited_segments.withColumn(
        "block", pmod(xxhash64("account_id"), num_blocks)
    )
    replicated_neighbours = neighbours.withColumn(
        "block", explode(sequence(lit(0), num_blocks - 1))
    )
    num_partitions = int(
        visited_segments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = ["segment", "block"]
    joined_df = salted_visits.repartition(num_partitions, *join_keys).join(
        replicated_neighbours.repartition(num_partitions, *join_keys), join_keys
    )
    return joined_df.select("account_id", col("neighbour").alias("segment"), "score")


def _score_neighbours(visits: DataFrame, segments: DataFrame) -> DataFrame:
    """Score ``segment`` -> ``neighbour`` association rules by confidence, counting visits in either order.

    Only consecutive efforts are paired, so the number of pairs is linear in an activity's segment count.
    """
    activity_visits = visits.where(col("returned_activity").isNotNull())
    order_cols = ["first_effort", "segment"]
    ordered_visits = partition_ordered_groups(
        activity_visits, ["account_id", "returned_activity"], order_cols
    ).with_earlier(last=max_measure(struct(*order_cols)))
    current_segment = col("segment")
    previous_segment = col("last.segment")
    symmetric_pairs = arrays_zip(
        array(current_segment, previous_segment),
        array(previous_segment, current_segment),
    )
    pair_counts = (
        ordered_visits.rows.where(previous_segment.isNotNull())
        .select("account_id", inline(symmetric_pairs).alias("segment", "neighbour"))
        .groupBy("segment", "neighbour")
        .agg(count_distinct("account_id").alias("linking"))
    )
    score = ceil(col("linking") / col("accounts") * _SCORE_UNIT)
    return lookup_join(pair_counts, segments, ["segment"]).select(
        "segment", "accounts", "neighbour", score.alias("score")
    )


def _get_popular_candidates(visited_segments: DataFrame, count: int) -> DataFrame:
    """Return enough top popularity ranks per account to include at least ``count`` unvisited ones."""
    start_rank = col("start")
    max_rank = col("count") + count
    return (
        visited_segments.groupBy("account_id")
        .count()
        .withColumn("start", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW))))
        .repartition("account_id", "start")
        .select(
            "account_id",
            explode(
                sequence(start_rank, least(start_rank + _RANKS_PER_ROW - 1, max_rank))
            ).alias("segment"),
        )
    )
