"""Tests for table contents after maintenance jobs. Job reports are compared with reference SQL elsewhere."""

import pytest
from pyspark.sql.functions import col

from lapledger.maintenance import deletions, edits, repairs, retention
from lapledger.monitoring.failures import split_responses
from lapledger.plans.queries import RunStopped, stop_after
from lapledger.schemas import EFFORT, EFFORTS, LISTING
from lapledger.sources.dataset import Dataset
from lapledger.sources.lake import Lake
from lapledger.sources.responses import build_call_log, usable
from lapledger.sources.tables import Table
from tests.builders import (
    activity_response,
    activity_body,
    make_landed_api,
    at,
    detail_row,
    effort_response,
    effort_row,
    populate_lake,
    make_dataframe,
    history_row,
    ledger_row,
    listing,
    response,
)
from tests.comparing import collect_sorted_rows


def listings(spark, *pages: dict):
    return usable(make_dataframe(spark, LISTING.response_schema, pages), LISTING)


def test_merge_timestamps_changed_rows_and_is_idempotent(spark, lake):
    populate_lake(
        lake, *[history_row(key, activity_name="old") for key in (1, 1, 2, 3)]
    )
    pages_df = listings(
        spark, listing([{"id": 1, "name": "old"}, {"id": 2}, {"id": 4, "name": "new"}])
    )
    expected = [
        (1, "old", at(-60)),
        (2, None, at(5)),
        (3, "old", at(-60)),
        (4, "new", at(5)),
    ]
    for minute, expected_actions in [
        (5, ["kept", "updated", "kept", "inserted"]),
        (6, ["kept"] * 4),
    ]:
        merged_df = edits.merge_listings(lake.history, pages_df, run_at=at(minute))
        assert [
            action
            for _, action in collect_sorted_rows(merged_df, "activity_ids", "action")
        ] == expected_actions
        assert (
            collect_sorted_rows(
                lake.history.read(), "activity_ids", "activity_name", "ingested_at"
            )
            == expected
        )


def test_merge_rewrites_table_only_for_updates_or_duplicates(spark, lake):
    populate_lake(lake, history_row(1))
    for _ in range(2):
        edits.merge_listings(lake.history, listings(spark, listing([1, 2])))
    assert collect_sorted_rows(lake.history.read(), "activity_ids") == [(1,), (2,)]
    assert lake.history.unused_folders() == []


def test_purge_does_not_treat_malformed_body_as_empty_listing(spark, lake):
    populate_lake(lake, ledger_row(9))
    # Synthetic response body with deliberately malformed JSON.
    assert (
        deletions.purge(lake, listings(spark, response('[]],"x":[', page_no=1))).count()
        == 0
    )


def test_interrupted_rollback_completes_on_rerun(spark, lake, tmp_path, monkeypatch):
    after_cutoff = {"ingested_at": at(1)}
    populate_lake(
        lake,
        ledger_row(1, ingested_at=at(0)),
        ledger_row(1, **after_cutoff),
        *[ledger_row(2, **after_cutoff)] * 2,
        effort_row(None, 1, **after_cutoff),
    )
    archive = Lake.under(spark, str(tmp_path / "aside"))
    with monkeypatch.context() as patch, pytest.raises(RunStopped):
        patch.setattr(
            Table, "overwrite", lambda table, df: stop_after(EFFORTS)(EFFORTS)
        )
        retention.roll_back(lake, archive, at(0))

    report = collect_sorted_rows(retention.roll_back(lake, archive, at(0)))
    assert report == [
        ("activity_ledger", 1, 4, 3, 1, 1, at(0)),
        ("segment_efforts", 1, 1, 1, 0, 1, None),
    ]
    assert collect_sorted_rows(
        retention.roll_back(lake, archive, at(0)), "rows_removed"
    ) == [(0,)]
    assert collect_sorted_rows(archive.ledger.read(), "activity_id") == [
        (1,),
        (2,),
        (2,),
    ]
    assert collect_sorted_rows(archive.efforts.read()) == collect_sorted_rows(
        make_dataframe(spark, EFFORTS.schema, [effort_row(None, 1, **after_cutoff)])
    )


def test_refresh_records_updates_only_personal_record_columns(spark, lake):
    pr_fields = {"segment_pr_date": "2024-01-01", "segment_pr_time": 60}
    populate_lake(
        lake,
        detail_row(1, **pr_fields),
        detail_row(1, **pr_fields),
        detail_row(2, segment_name="Flat", **pr_fields),
    )
    before_df = lake.details.read()
    edits.refresh_records(
        lake.details,
        make_dataframe(spark, EFFORT.response_schema, [effort_response(9, pr_time=70)]),
    )
    after_df = lake.details.read()
    assert after_df.schema == before_df.schema
    assert collect_sorted_rows(after_df.drop(*pr_fields)) == collect_sorted_rows(
        before_df.drop(*pr_fields)
    )
    assert collect_sorted_rows(after_df, "returned_segment", *pr_fields) == [
        (1, None, 70),
        (1, None, 70),
        (2, "2024-01-01", 60),
    ]


def test_interrupted_purge_completes_on_rerun(spark, lake):
    for key in (1, 2):
        populate_lake(
            lake,
            ledger_row(key),
            history_row(key),
            effort_row(key * 11, key),
            detail_row(key * 11, key),
        )
    populate_lake(
        lake,
        detail_row(33, None),
        ledger_row(3, ingested_at=at(1)),
        ledger_row(2, account_id=2, ingested_at=at(-9)),
    )
    initial_snapshot = lake.snapshot()
    pages_df = listings(spark, listing([1]))

    with pytest.raises(RunStopped):
        deletions.purge(lake, pages_df, after_write=stop_after(EFFORTS))
    assert collect_sorted_rows(deletions.purge(lake, pages_df)) == [
        (1, 2, at(0), 1, 1, 0, 0)
    ]
    for (spec, before_df), after_df in zip(initial_snapshot.items(), lake.snapshot()):
        is_deleted = col(spec.activity_column).eqNullSafe(2) & (col("account_id") == 1)
        assert collect_sorted_rows(after_df) == collect_sorted_rows(
            before_df.where(~is_deleted)
        )


def test_purge_ignores_incomplete_listing(spark, lake):
    populate_lake(lake, ledger_row(9))
    assert (
        deletions.purge(
            lake, listings(spark, listing([1, 2], 1), listing([3], 3)), page_size=2
        ).count()
        == 0
    )
    assert lake.ledger.unused_folders() == []


def test_placeholders_remain_only_for_activities_without_efforts(spark, lake):
    populate_lake(
        lake,
        effort_row(None, 1),
        effort_row(11, 1),
        effort_row(None, 2),
        effort_row(None, 2),
        effort_row(None, 3),
    )
    mismatched_response = response(activity_body(2, [22]), request_key=3)
    api = make_landed_api(
        spark,
        activity=[
            activity_response(1, [12]),
            activity_response(2, [21, 21]),
            mismatched_response,
        ],
    )
    repairs.resolve_placeholders(lake.efforts, api, run_at=at(5))
    expected = [
        effort_row(11, 1),
        effort_row(21, 2, ingested_at=at(5)),
        effort_row(None, 3),
    ]
    assert collect_sorted_rows(lake.efforts.read()) == collect_sorted_rows(
        make_dataframe(spark, EFFORTS.schema, expected)
    )


def test_compaction_keeps_rows_intact_and_is_idempotent(spark, tangled_dir):
    lake = Dataset(spark, tangled_dir).working_lake()
    initial_snapshot = lake.snapshot()
    repairs.compact(lake)
    for before_df, after_df in zip(initial_snapshot, lake.snapshot()):
        assert after_df.schema == before_df.schema
        assert set(collect_sorted_rows(after_df)) <= set(collect_sorted_rows(before_df))
    assert repairs.compact(lake).where("rows_before != rows_after").count() == 0


def test_each_response_is_written_to_exactly_one_table(spark, tangled_dir, tmp_path):
    dataset = Dataset(spark, tangled_dir)
    tables = [Table(spark, str(tmp_path / name)) for name in ("clean", "quarantine")]
    split_responses(dataset.responses, *tables)
    written_rows = [
        row
        for table in tables
        for row in collect_sorted_rows(table.read(), "endpoint", "response_id", "body")
    ]
    assert (
        len(written_rows)
        == len(set(written_rows))
        == build_call_log(dataset.responses).count()
    )
    effort_bodies = {row[1:] for row in written_rows if row[0] == EFFORT.name}
    assert effort_bodies == set(
        collect_sorted_rows(dataset.responses(EFFORT), "response_id", "body")
    )
