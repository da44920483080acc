import pytest

from lapledger.catalog import discover_queries
from lapledger.cli import MAINTENANCE_JOBS, main
from lapledger.schemas import ENDPOINTS, LEDGER
from lapledger.sources.lake import Lake
from lapledger.sources.live import Landing
from tests.builders import (
    activity_response,
    effort_response,
    make_dataframe,
    ledger_row,
    listing,
    write_dataset,
)
from tests.comparing import collect_sorted_rows


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries())


def test_live_sync_requires_accounts_and_tokens(tmp_path):
    with pytest.raises(SystemExit):
        main(
            [
                "sync",
                "--root",
                str(tmp_path),
                "--api-url",
                "https://api.example.invalid",
            ]
        )


def test_import_sync_maintain_and_report(spark, tmp_path):
    root_dir, legacy_dir, report_dir = (
        str(tmp_path / name) for name in ("root", "old", "report")
    )
    responses_dir = write_dataset(
        tmp_path / "landed",
        listing_responses=[listing([1])],
        activity_responses=[activity_response(1, [11])],
        effort_responses=[effort_response(11)],
    )
    make_dataframe(
        spark, LEDGER.schema, [ledger_row(1), ledger_row(1), ledger_row(2)]
    ).drop("account_id").write.orc(legacy_dir)

    main(
        [
            "import",
            "activity_ledger",
            legacy_dir,
            "--format",
            "orc",
            "--account-id",
            "1",
            "--root",
            root_dir,
        ]
    )
    main(["sync", "--root", root_dir, "--responses", responses_dir])
    assert [df.count() for df in Lake.under(spark, root_dir).snapshot()] == [3, 1, 1, 1]
    for job in MAINTENANCE_JOBS:
        main(["maintain", job, "--root", root_dir, "--responses", responses_dir])
    main(["query", "table_counts", "--root", root_dir, "--output", report_dir])
    assert (
        collect_sorted_rows(spark.read.parquet(report_dir), "row_count") == [(1,)] * 6
    )


def test_streams_populate_lake_from_landing_tables(spark, tmp_path):
    landing_zone = Landing(spark, str(tmp_path))
    responses_by_stage = {
        "activities": listing([1]),
        "efforts": activity_response(1, [11]),
        "details": effort_response(11),
    }
    for endpoint, (stage, row) in zip(ENDPOINTS, responses_by_stage.items()):
        landing_zone.table(endpoint).append(
            make_dataframe(spark, endpoint.response_schema, [row])
        )
        main(["stream", stage, "--root", str(tmp_path)])
    assert [df.count() for df in Lake.under(spark, str(tmp_path)).snapshot()] == [
        1,
        1,
        1,
        1,
    ]


def test_manual_jobs_update_tables_in_configured_format(spark, tmp_path, capsys):
    responses_dir = write_dataset(
        tmp_path / "landed",
        listing_responses=[listing([1, 2])],
        activity_responses=[activity_response(1, [11, 12, 13])],
        effort_responses=[effort_response(effort_id) for effort_id in (11, 12)],
    )
    table_args = ["--root", str(tmp_path / "root"), "--table-format", "orc"]
    lake = Lake.under(spark, table_args[1], "orc")
    for job in ("reconcile", "backfill", "rebuild"):
        main([job, *table_args, "--responses", responses_dir])
    assert [spark.read.orc(table.location).count() for table in lake] == [2, 2, 3, 2]

    main(["rollback", "2024-06-01T00:00:00Z", *table_args])
    assert [df.count() for df in lake.snapshot()] == [0, 0, 0, 0]
    capsys.readouterr()
    main(["unused", *table_args])
    assert len(capsys.readouterr().out.splitlines()) == 4
