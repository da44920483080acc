"""Test that approximate results stay within their documented error bounds of the exact results."""

import math
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from lapledger.analytics.activities import estimate_speed_percentiles
from lapledger.analytics.queries import approx_popular_segments, approx_speed_quantiles
from lapledger.analytics.segments import find_heavy_hitters
from lapledger.monitoring.queries import approx_distinct_keys, approx_stored_filter
from lapledger.monitoring.sketches import (
    estimate_monthly_distinct_counts,
    monthly_sketches,
)
from lapledger.operators.bloom import build_filter, probe_filter
from lapledger.schemas import EFFORTS
from lapledger.sources.tables import Table
from tests.builders import at, effort_row, make_dataframe
from tests.comparing import collect_sorted_rows, run_sql

pytestmark = pytest.mark.usefixtures("scalable_plans")


@pytest.fixture(params=["realistic", "tangled"])
def folder(request, data_dir, tangled_dir) -> str:
    return tangled_dir if request.param == "tangled" else str(data_dir / "sf0.1")


def test_distinct_counts(spark, folder):
    exact = run_sql(
        folder,
        """
        WITH dated AS (SELECT *, date_trunc('month', ingested_at)::DATE AS month FROM segment_efforts)
        SELECT month, count(*), count(DISTINCT account_id), count(DISTINCT activity_id), count(DISTINCT segment_id),
               (SELECT count(DISTINCT account_id) FROM dated e WHERE e.month <= d.month)
        FROM dated d GROUP BY month
        """,
    )
    for actual, expected in zip(
        collect_sorted_rows(approx_distinct_keys(spark, folder)),
        collect_sorted_rows(exact),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_merges_sketches_across_batches(spark, tmp_path):
    sketch_table = Table(spark, str(tmp_path))
    next_month_row = effort_row(None, 3, account_id=2, ingested_at=at(60 * 24 * 30))
    for batch in (
        [effort_row(None, 1)],
        [effort_row(21, 2), effort_row(22, 2)],
        [effort_row(21, 2), next_month_row],
    ):
        sketch_table.append(
            monthly_sketches(make_dataframe(spark, EFFORTS.schema, batch))
        )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            estimate_monthly_distinct_counts(sketch_table.read())
        )
    ] == [(4, 1, 2, 2, 1), (1, 1, 1, 0, 2)]


def test_speed_percentiles(spark, folder):
    exact = run_sql(
        folder,
        """
        SELECT sport_type, list_sort(list(distance / moving_time))
        FROM (SELECT DISTINCT ON (activity_ids) * FROM activities ORDER BY ingested_at)
        WHERE sport_type IS NOT NULL AND distance > 0 AND moving_time > 0 GROUP BY sport_type
        """,
    )
    speeds = dict(collect_sorted_rows(exact))
    actual = collect_sorted_rows(approx_speed_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (sport, pct) for sport in speeds for pct in (5, 25, 50, 75, 95)
    ]
    for sport, pct, count, speed in actual:
        assert count == len(speeds[sport])
        min_rank = max(count * (pct - 1) // 100, 1)
        max_rank = math.ceil(count * (pct + 1) / 100)
        assert speeds[sport][min_rank - 1] <= speed <= speeds[sport][max_rank - 1]


def test_speed_percentiles_are_exact_for_small_groups(spark):
    sizes_df = spark.range(1, 150).select(
        col("id").cast("string").alias("sport_type"), col("id").alias("size")
    )
    history_df = sizes_df.withColumn(
        "distance", explode(sequence(lit(1), "size"))
    ).selectExpr(
        "*",
        "size * 1000 + distance AS activity_ids",
        "1 AS moving_time",
        "1 AS account_id",
        "1 AS ingested_at",
    )
    for _, pct, count, speed in collect_sorted_rows(
        estimate_speed_percentiles(history_df)
    ):
        assert speed == math.ceil(count * pct / 100)


def assert_heavy_hitters(
    actual: list[tuple], exact_counts: dict[tuple, int], total: int
) -> None:
    assert {row[:2] for row in actual} >= {
        segment for segment, count in exact_counts.items() if count >= 0.002 * total
    }
    for name, distance, estimate, total_rows in actual:
        assert total_rows == total
        assert exact_counts[name, distance] >= 0.001 * total
        assert abs(estimate - exact_counts[name, distance]) <= math.ceil(0.0005 * total)


def test_popular_segments(spark, folder):
    exact = run_sql(
        folder,
        "SELECT segment_name, segement_distance, count(*) FROM segment_details GROUP BY ALL",
    )
    exact_counts = {
        row[:2]: row[2] for row in collect_sorted_rows(exact) if None not in row
    }
    assert_heavy_hitters(
        collect_sorted_rows(approx_popular_segments(spark, folder)),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_popular_segments_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    distance = (
        when(row_id % 2 == 0, row_id % 500)
        .when(row_id % 10 == 1, row_id % 1_010)
        .otherwise(-row_id)
    )
    details_df = spark.range(0, 505_000, 1, 8).select(
        lit("Hill").alias("segment_name"),
        distance.cast("double").alias("segement_distance"),
    )
    exact_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            details_df.groupBy(*details_df.columns).count().where("count > 1")
        )
    }
    assert_heavy_hitters(
        collect_sorted_rows(find_heavy_hitters(details_df)), exact_counts, 505_000
    )


def test_bloom_filter_has_no_false_negatives(spark, folder):
    select_clause = "SELECT DISTINCT request_key, request_key IN (SELECT returned_segment FROM segment_details)"
    is_stored = dict(
        collect_sorted_rows(run_sql(folder, f"{select_clause} FROM effort_responses"))
    )
    actual = collect_sorted_rows(approx_stored_filter(spark, folder))
    assert [key for key, _ in actual] == list(is_stored)
    assert all(flag for key, flag in actual if is_stored[key])
    absent_key_flags = [flag for key, flag in actual if not is_stored[key]]
    assert sum(absent_key_flags) <= max(10, 0.02 * len(absent_key_flags))


def test_saved_bloom_filter_is_compact_and_distinguishes_adjacent_ids(spark, tmp_path):
    num_keys = 200_000
    ids_df = spark.range(2 * num_keys).select((col("id") + 2**62).alias("key"))
    Table(spark, str(tmp_path)).overwrite(
        build_filter(ids_df.where("key % 2 = 0"), "key")
    )
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*.parquet"))
        <= 4 * num_keys
    )

    matched_df = probe_filter(
        ids_df, "key", Table(spark, str(tmp_path)).read(), "maybe"
    ).where("maybe")
    hits_by_parity = dict(
        collect_sorted_rows(matched_df.groupBy(col("key") % 2).count())
    )
    assert hits_by_parity[0] == num_keys
    assert hits_by_parity.get(1, 0) < 0.002 * num_keys
