"""Tests that streaming results are independent of micro-batch boundaries and idempotent under batch replay."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from lapledger.catalog import discover_queries, load_expected_sql
from lapledger.schemas import EFFORT, LISTING
from lapledger.sources.live import Landing
from lapledger.sources.tables import Table
from lapledger.streaming import queries
from lapledger.streaming.ingest import ingest_details
from lapledger.streaming.runner import Inbox, StreamJob, land_in_waves
from lapledger.streaming.totals import WeeklyTotals
from lapledger.streaming.upserts import UpsertTable
from tests.builders import at, effort_response, make_dataframe, landed, listing
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

STREAMING_QUERIES = [
    query
    for query in discover_queries().values()
    if query.__module__ == queries.__name__
]
ORDER_INDEPENDENT_QUERIES = [
    queries.stream_quota_windows,
    queries.stream_weekly_totals,
    queries.stream_detail_wait,
]


def crash_and_resume(job: StreamJob, checkpoint: str) -> None:
    """Fail after a batch is written and compacted but before Spark commits it, then restart to replay it."""

    def compact_and_crash():
        job.compact()
        raise RuntimeError("lost before the commit")

    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        replace(job, compact=compact_and_crash, compact_every=1).start(
            checkpoint
        ).awaitTermination()
    job.start(checkpoint).awaitTermination()


def land_shuffled(responses, endpoints, root):
    """Write responses in two out-of-order batches, with about a third of the rows duplicated across them."""
    for batch_index in range(2):
        for endpoint in endpoints:
            batch_df = responses(endpoint).where(
                pmod(F.hash("response_id"), lit(3)) != batch_index
            )
            batch_df.write.parquet(f"{root}/{endpoint.table}/wave-{batch_index}")
        yield batch_index


@pytest.mark.parametrize("query", STREAMING_QUERIES, ids=lambda query: query.__name__)
def test_results_are_unaffected_by_batch_boundaries_and_replay(
    spark, tangled_dir, monkeypatch, query
):
    land_batches = (
        land_shuffled
        if query in ORDER_INDEPENDENT_QUERIES
        else lambda *args: land_in_waves(*args, waves=2)
    )
    monkeypatch.setattr(queries, "land_in_waves", land_batches)
    monkeypatch.setattr(StreamJob, "catch_up", crash_and_resume)
    assert_same_rows(
        query(spark, tangled_dir), run_sql(tangled_dir, load_expected_sql(query))
    )


def test_invalid_response_is_quarantined_exactly_once(spark, lake, tmp_path):
    rows = [effort_response(1), effort_response(2, status=429)]
    Landing(spark, str(tmp_path)).table(EFFORT).append(
        make_dataframe(spark, EFFORT.response_schema, rows * 2)
    )
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    job = ingest_details(Inbox(spark, str(tmp_path)), lake.details, quarantine)
    crash_and_resume(job, str(tmp_path / "checkpoint"))
    assert collect_sorted_rows(lake.details.read(), "returned_segment") == [(1,)]
    assert collect_sorted_rows(quarantine.read(), "request_key", "reason", "body") == [
        (2, "rate_limited", rows[1]["body"])
    ]


def test_running_stream_moves_updated_activity_to_new_sport(spark, tmp_path):
    landing_table = Landing(spark, str(tmp_path)).table(LISTING)
    totals = WeeklyTotals(
        Table(spark, str(tmp_path / "totals")),
        Table(spark, str(tmp_path / "sightings")),
    )

    def append_listing(sport: str, minute: int) -> None:
        page = listing(
            [{"id": 1, "start_date": "2024-06-04T10:00:00Z", "sport_type": sport}],
            fetched_at=at(minute),
        )
        landing_table.append(make_dataframe(spark, LISTING.response_schema, [page]))

    append_listing("Run", 1)
    streaming_query = totals.job(Inbox(spark, str(tmp_path))).start(
        str(tmp_path / "checkpoint"), "100 milliseconds"
    )
    try:
        for sport, minute, expected_sport in [
            ("Run", 1, "Run"),
            ("Ride", 3, "Ride"),
            ("Walk", 2, "Ride"),
        ]:
            append_listing(sport, minute)
            streaming_query.processAllAvailable()
            assert collect_sorted_rows(totals.read(), "sport", "activity_count") == [
                (expected_sport, 1)
            ]
    finally:
        streaming_query.stop()
    assert collect_sorted_rows(totals.totals.log.read(), "sport", "activity_count") == [
        ("Ride", 1),
        ("Run", 0),
        ("Run", 1),
    ]


def test_upsert_table_compaction_preserves_current_and_previous_batch_state(
    spark, tmp_path
):
    table = UpsertTable(Table(spark, str(tmp_path)), ["key"])
    for batch_id, rows in enumerate(
        [[(1, "a"), (2, "b")], [(1, "c"), (2, "d")], [(1, "e")]]
    ):
        table.upsert(make_dataframe(spark, "key int, value string", rows), batch_id)
    table.compact()
    assert table.log.read().count() == 3
    assert collect_sorted_rows(table.read()) == [(1, "e"), (2, "d")]
    assert collect_sorted_rows(table.before_batch(2, table.read())) == [
        (1, "c"),
        (2, "d"),
    ]


def test_lookup_pushes_down_batch_key_range(spark, configure, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    table = UpsertTable(Table(spark, str(tmp_path)), ["id"])
    table.upsert(spark.range(1_000), 0)
    assert "GreaterThanOrEqual(id,990), LessThanOrEqual(id,994)" in get_physical_plan(
        table.before_batch(1, spark.range(990, 995))
    )


def test_ingestion_waits_for_success_marker_and_compacts_small_files(
    spark, lake, tmp_path
):
    landing_table = Landing(spark, str(tmp_path)).table(EFFORT)
    for key in (1, 2):
        landing_table.append(
            make_dataframe(spark, EFFORT.response_schema, [effort_response(key)])
        )
    success_marker = tmp_path / EFFORT.table / "generation=0" / "batch=2" / "_SUCCESS"
    success_marker.unlink()
    job = ingest_details(
        Inbox(spark, str(tmp_path)),
        lake.details,
        Table(spark, str(tmp_path / "quarantine")),
    )

    def ingest_and_collect_keys() -> list[tuple]:
        replace(job, compact_every=1).catch_up(str(tmp_path / "checkpoint"))
        return collect_sorted_rows(lake.details.read(), "returned_segment")

    assert ingest_and_collect_keys() == ingest_and_collect_keys() == [(1,)]
    success_marker.touch()
    assert ingest_and_collect_keys() == [(1,), (2,)]
    assert len(lake.details.read().inputFiles()) == 1


def test_distance_retraction_leaves_no_rounding_error(spark, tmp_path):
    totals = WeeklyTotals(
        Table(spark, str(tmp_path / "totals")),
        Table(spark, str(tmp_path / "sightings")),
    )
    for batch_id, distances in enumerate([{1: 0.1, 2: 0.2, 3: 1e300}, {2: None, 3: 0}]):
        page = [
            {"id": key, "start_date": "2024-06-04T10:00:00Z", "distance": metres}
            for key, metres in distances.items()
        ]
        totals.job(Inbox(spark, str(tmp_path))).handle_batch(
            landed(spark, listing=[listing(page)]), batch_id
        )
    assert collect_sorted_rows(totals.read(), "activity_count", "total_distance") == [
        (3, 0.1)
    ]
