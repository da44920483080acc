"""Tests comparing the generic operators with brute-force implementations on skewed inputs."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from lapledger.operators import similarity
from lapledger.operators.columns import count_rows_by_key
from lapledger.operators.components import connected_components
from lapledger.operators.cooccurrence import find_frequent_pairs
from lapledger.operators.joins import (
    lookup_join,
    semi_join,
    find_missing_keys,
    anti_join,
    salted_join,
)
from lapledger.operators.ordered import (
    SLICE_COLUMN,
    max_measure,
    partition_ordered_groups,
    min_measure,
    total,
)
from lapledger.operators.quantiles import (
    compute_medians,
    percentile_rank,
    compute_order_statistics,
)
from lapledger.operators.ranking import top_per_group
from lapledger.operators.similarity import find_similar_sets
from lapledger.operators.smoothing import add_exponential_moving_averages
from tests.builders import make_dataframe
from tests.comparing import get_physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SKEWED_SCHEMA = "key string, place int, value long"


def generate_skewed_rows(keys=("hot", "hot", "hot", "hot", "a", "z")) -> list[tuple]:
    rng = Random(0)
    return [
        (rng.choice(keys), position, rng.choice([None, 7, rng.randint(-99, 99)]))
        for position in range(600)
    ]


def make_set_members(spark, sets: dict[int, set[int]]):
    return make_dataframe(
        spark,
        "set_id long, item long",
        [(key, item) for key, items in sets.items() for item in items],
    )


def test_running_aggregates_carry_across_slices(spark):
    rows = generate_skewed_rows(keys=("hot", "hot", "hot", "a", None, None))
    ordered = partition_ordered_groups(
        make_dataframe(spark, SKEWED_SCHEMA, rows), ["key"], [desc("place")]
    )
    result_df = ordered.with_earlier(
        sum=total("value"), low=min_measure("value"), high=max_measure("value")
    ).rows

    expected, seen = [], defaultdict(list)
    for key, position, value in reversed(rows):
        expected.append(
            (
                position,
                sum(seen[key]),
                min(seen[key], default=None),
                max(seen[key], default=None),
            )
        )
        seen[key] += [] if value is None else [value]
    assert collect_sorted_rows(result_df, "place", "sum", "low", "high") == sorted(
        expected
    )


def test_single_hot_key_is_partitioned_evenly(spark):
    ordered = partition_ordered_groups(
        make_dataframe(spark, SKEWED_SCHEMA, generate_skewed_rows(keys=["hot"])),
        ["key"],
        ["place"],
    )
    sizes = [
        size
        for _, size in collect_sorted_rows(ordered.sliced.groupBy(SLICE_COLUMN).count())
    ]
    assert len(sizes) == 4
    assert max(sizes) < 200


@pytest.mark.parametrize("threshold", ["1000", "2"], ids=["group limit", "slices"])
def test_top_rows_per_group(spark, configure, threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    rows = generate_skewed_rows()
    top_df = top_per_group(
        make_dataframe(spark, SKEWED_SCHEMA, rows), ["key"], [desc("place")], 3
    )
    assert dict(top_df.dtypes)["rank"] == "int"
    assert collect_sorted_rows(top_df, "key", "rank", "place") == [
        (key, rank, position)
        for key in ("a", "hot", "z")
        for rank, position in enumerate(
            [row[1] for row in reversed(rows) if row[0] == key][:3], 1
        )
    ]


def test_exact_percentiles_and_medians(spark):
    rows = [
        *generate_skewed_rows(),
        ("single", 0, 5),
        ("pair", 0, 1),
        ("pair", 1, 2),
        ("nothing", 0, None),
    ]
    groups = defaultdict(list)
    for key, _, value in sorted(
        (row for row in rows if row[2] is not None), key=lambda row: row[2]
    ):
        groups[key].append(value)
    percentiles = (1, 33, 50, 95, 100)
    ranks = {
        f"p{percentile}": percentile_rank(percentile) for percentile in percentiles
    }
    assert collect_sorted_rows(
        compute_order_statistics(
            make_dataframe(spark, SKEWED_SCHEMA, rows), ["key"], "value", **ranks
        )
    ) == sorted(
        (
            key,
            len(values),
            *[
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles
            ],
        )
        for key, values in groups.items()
    )
    assert dict(
        collect_sorted_rows(
            compute_medians(
                make_dataframe(spark, SKEWED_SCHEMA, rows), ["key"], "value", "median"
            )
        )
    ) == {key: statistics.median(values) for key, values in groups.items()}


def test_key_comparisons_handle_nulls(spark):
    requested_df = make_dataframe(spark, "key long", [(1,), (1,), (2,), (2,), (None,)])
    stored_df = make_dataframe(spark, "key int", [(1,), (1,), (None,), (3,)])
    assert collect_sorted_rows(find_missing_keys(requested_df, stored_df, ["key"])) == [
        (2,)
    ]
    assert collect_sorted_rows(
        find_missing_keys(requested_df, stored_df.dropna(), ["key"])
    ) == [(None,), (2,)]
    assert collect_sorted_rows(semi_join(requested_df, stored_df, ["key"])) == [
        (1,),
        (1,),
    ]
    assert collect_sorted_rows(anti_join(requested_df, stored_df, ["key"])) == [
        (None,),
        (2,),
        (2,),
    ]
    assert collect_sorted_rows(
        count_rows_by_key(["key"], wanted=requested_df, stored=stored_df)
    ) == [(None, 1, 1), (1, 2, 2), (2, 2, 0), (3, 0, 1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_identical_rows_and_matches_plain_join(
    spark, configure, how
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    id_col = col("id")
    left_df = spark.range(0, 30_000, 1, 16).select(
        when(id_col % 3 == 0, -1).when(id_col % 3 == 1, id_col).alias("key")
    )
    right_df = spark.range(-1, 30_000, 2).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )
    joined_df = salted_join(left_df, right_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )
    partition_sizes = Counter(
        collect_sorted_rows(joined_df.select(spark_partition_id()))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_lookup_join_allows_aqe_skew_handling_unlike_plain_join(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 40_000, 1, 8).withColumn(
        "key", when(col("id") % 20 > 0, 0).otherwise(col("id"))
    )
    summary_df = skewed_df.groupBy("key").agg(F.max("id").alias("last"))

    def uses_skew_join(joined_df) -> bool:
        result_df = joined_df.groupBy("key").agg(F.sum(col("last") - col("id")))
        result_df.collect()
        return "skew=true" in get_physical_plan(result_df)

    assert uses_skew_join(lookup_join(skewed_df, summary_df, ["key"]))
    assert not uses_skew_join(skewed_df.join(summary_df, "key"))


def test_exponential_moving_averages_match_daily_recurrence_over_decades(spark):
    rng = Random(0)
    daily_loads = {
        day: rng.uniform(1, 300)
        for day in [-3, 0, *rng.sample(range(19_000, 20_000), 300)]
    }
    rows = [
        (1, date(1970, 1, 1) + timedelta(days=day), load)
        for day, load in daily_loads.items()
    ]
    daily_df = make_dataframe(spark, "key int, day date, load double", rows)
    result_df = add_exponential_moving_averages(
        daily_df, ["key"], "day", "load", a=42, b=2
    )

    expected, slow_ema, fast_ema = [], 0.0, 0.0
    for day in range(min(daily_loads), max(daily_loads) + 1):
        slow_ema = slow_ema * 41 / 42 + daily_loads.get(day, 0) / 42
        fast_ema = fast_ema / 2 + daily_loads.get(day, 0) / 2
        expected += [slow_ema, fast_ema] if day in daily_loads else []
    assert [
        ema
        for row in collect_sorted_rows(result_df, "day", "a", "b")
        for ema in row[1:]
    ] == pytest.approx(expected, rel=1e-11)


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark):
    chain_edges = [(node, node + 1) for node in range(600)]
    star_edges = [(node, 1_000) for node in range(1_000, 1_400)]
    pair_edges = [
        edge
        for node in range(2_000, 2_100, 2)
        for edge in [(node, node + 1), (node + 1, node)]
    ]
    nodes_by_component = defaultdict(list)
    edges_df = make_dataframe(
        spark,
        "a long, b long",
        [*chain_edges, *star_edges, *pair_edges, (9_999, 9_999)],
    )
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(601)),
        list(range(1_000, 1_400)),
        *[[node, node + 1] for node in range(2_000, 2_100, 2)],
    ]


@pytest.mark.parametrize(
    ("min_shared", "block_size"), [(3, 128), (3, 4), (6, 1), (1, 6)]
)
def test_frequent_pairs_are_exact_regardless_of_pruning(spark, min_shared, block_size):
    rng = Random(1)
    sets = {
        key: set(rng.sample(range(40), rng.choice([1, 2, 3, 5, 9, 35])))
        for key in range(20)
    }
    sets |= {key: sets[rng.randrange(20)] for key in range(20, 32)}
    pair_counts = Counter(
        pair for items in sets.values() for pair in combinations(sorted(items), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )
    assert (
        collect_sorted_rows(
            find_frequent_pairs(make_set_members(spark, sets), min_shared, block_size)
        )
        == expected
    )


def test_frequent_pairs_count_large_sets_without_pair_explosion(spark):
    sets = {0: set(range(100_000)), 1: set(range(90_000)), 2: {5, 6, 95_000}}
    assert collect_sorted_rows(
        find_frequent_pairs(make_set_members(spark, sets), 3)
    ) == [(5, 6, 3)]


@pytest.mark.parametrize(
    ("threshold", "bucket_size"),
    [(Fraction(4, 5), 1_000), (Fraction(4, 5), 3), (Fraction(1, 2), 25)],
    ids=str,
)
def test_similarity_join_finds_all_pairs_with_near_duplicates_or_oversized_buckets(
    spark, threshold, bucket_size
):
    rng = Random(2)
    base_sets = [
        rng.sample(range(1, 200), size)
        for size in (0, 1, 3, 4, 7, 8, 9, 14, 20, 30, 45, 130)
    ]
    sets = {
        key: {0, *[item for item in rng.choice(base_sets) if rng.random() > 0.07]}
        | set(rng.sample(range(200), rng.choice([0, 0, 1, 2])))
        for key in range(200)
    }
    sets |= {
        key: set(rng.sample(range(300, 316), rng.randint(2, 7)))
        for key in range(200, 700)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert (
        collect_sorted_rows(
            find_similar_sets(make_set_members(spark, sets), threshold, bucket_size)
        )
        == expected
    )


@pytest.fixture
def loads(monkeypatch) -> list[int]:
    """Record the maximum row count per join key for each side of every similarity join the test plans."""
    original_join_side = similarity._join_side
    max_row_counts = []

    def spy_join_side(*args):
        side_df = original_join_side(*args)
        max_row_counts.append(
            side_df.groupBy(*similarity._BLOCK_PAIR_KEY)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return side_df

    monkeypatch.setattr(similarity, "_join_side", spy_join_side)
    return max_row_counts


def make_near_duplicate_sets(spark, num_sets: int):
    return make_set_members(
        spark, {set_id: {*range(12), 100 + set_id} for set_id in range(num_sets)}
    )


def test_near_duplicate_sets_stay_within_bucket_size_per_join_key(spark, loads):
    assert (
        find_similar_sets(
            make_near_duplicate_sets(spark, 200), Fraction(4, 5), bucket_size=40
        ).count()
        == 200 * 199 // 2
    )
    assert 0 < max(loads) <= 40


def test_thousands_of_near_duplicate_sets_stay_within_default_bucket_size(spark, loads):
    find_similar_sets(make_near_duplicate_sets(spark, 5_000), Fraction(4, 5))
    assert 0 < max(loads) <= 1_000
