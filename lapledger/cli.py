"""Sync fitness activities into tables under a root folder, maintain them and report on them."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from lapledger.catalog import discover_queries
from lapledger.limits import RUN_BUDGET
from lapledger.maintenance import deletions, edits, repairs, retention
from lapledger.monitoring import consistency, failures
from lapledger.plans import backfill, rebuild
from lapledger.plans.sync import run_sync
from lapledger.schemas import EFFORT, STORED_TABLES
from lapledger.session import build_session
from lapledger.sources.api import Api
from lapledger.sources.dataset import Dataset
from lapledger.sources.http import Client
from lapledger.sources.lake import TABLE_FORMATS, Lake
from lapledger.sources.live import Landing, LiveApi
from lapledger.sources.tables import Table
from lapledger.streaming import ingest
from lapledger.streaming.runner import Inbox

# Every retry is recorded as an attempt. Require three failed runs so a single outage doesn't park a key.
PARK_AFTER_ATTEMPTS = 3 * (1 + Client.retries)


def _open_parked_keys(spark: SparkSession, root: str) -> Table:
    return Table(spark, f"{root}/parked_keys")


# Each job takes the lake, the dataset of landed responses and the parked keys table.
MAINTENANCE_JOBS = {
    "compact": lambda lake, dataset, parked: repairs.compact(lake),
    "merge-edits": lambda lake, dataset, parked: edits.merge_listings(
        lake.history, dataset.listings()
    ),
    "park-keys": lambda lake, dataset, parked: failures.park_keys(
        dataset.responses, parked, PARK_AFTER_ATTEMPTS
    ),
    "purge-deleted": lambda lake, dataset, parked: deletions.purge(
        lake, dataset.listings()
    ),
    "refresh-records": lambda lake, dataset, parked: edits.refresh_records(
        lake.details, dataset.responses(EFFORT)
    ),
    "repair-placeholders": lambda lake, dataset, parked: repairs.resolve_placeholders(
        lake.efforts, dataset.api
    ),
}


def _open_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake.under(spark, options.root, options.table_format)


def _open_landed_dataset(spark: SparkSession, options: argparse.Namespace) -> Dataset:
    return Dataset(spark, options.responses or options.root)


def _build_api(spark: SparkSession, options: argparse.Namespace, **api_kwargs) -> Api:
    if not options.api_url:
        return _open_landed_dataset(spark, options).api
    client = Client(options.api_url, resolve_name(options.tokens))
    return LiveApi(
        spark.read.parquet(options.accounts),
        client,
        Landing(spark, options.root),
        **api_kwargs,
    )


def _sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    api = _build_api(spark, options, max_pages=options.max_pages)
    parked_table = _open_parked_keys(spark, options.root)
    parked_df = parked_table.read() if parked_table.exists() else None
    return run_sync(
        _open_lake(spark, options), api, budget=options.budget, parked=parked_df
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lake = _open_lake(spark, options)
    inbox = Inbox(spark, options.responses or options.root)
    if options.stage == "activities":
        job = ingest.ingest_activities(inbox, lake)
    elif options.stage == "efforts":
        job = ingest.ingest_efforts(inbox, lake.efforts)
    else:
        job = ingest.ingest_details(
            inbox, lake.details, Table(spark, f"{options.root}/quarantine")
        )
    job.start(
        f"{options.root}/checkpoints/{options.stage}", options.every
    ).awaitTermination()
    return consistency.count_all_keys(lake.snapshot())


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return rebuild.reconcile(
        _open_lake(spark, options), _open_landed_dataset(spark, options).listings()
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return backfill.expand_from_history(
        _open_lake(spark, options), _build_api(spark, options), budget=options.budget
    )


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return rebuild.refetch_detail_sample(
        _open_lake(spark, options),
        _build_api(spark, options),
        sample_size=options.sample,
    )


def _maintain(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = MAINTENANCE_JOBS[options.job]
    return job(
        _open_lake(spark, options),
        _open_landed_dataset(spark, options),
        _open_parked_keys(spark, options.root),
    )


def _rollback(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    archive_lake = Lake.under(
        spark, f"{options.root}/rolled_back", options.table_format
    )
    return retention.roll_back(
        _open_lake(spark, options), archive_lake, options.restore_point
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    spec, table = next(
        pair
        for pair in _open_lake(spark, options).items()
        if pair[0].name == options.table
    )
    source_df = spark.read.load(options.source, options.format)
    return (
        rebuild.import_rows(table, spec, source_df, options.account_id)
        .groupBy("account_id")
        .count()
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return discover_queries()[options.name](spark, options.root)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError("the time needs a Z or an offset")
    return timestamp


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lapledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--root", required=True, help="the folder that holds the tables"
        )
        if handler:
            subparser.add_argument(
                "--output",
                help="write the result to this new Parquet folder instead of showing it",
            )
        subparser.set_defaults(run=handler, api_url=None)
        return subparser

    sync_cmd = add_command(
        "sync", _sync, "run one sync, against the API or from landed responses"
    )
    sync_cmd.add_argument(
        "--budget", type=int, default=RUN_BUDGET, help="keyed calls per account"
    )
    sync_cmd.add_argument(
        "--max-pages",
        type=int,
        help="list only this many of each account's newest pages",
    )

    stream_cmd = add_command(
        "stream",
        _stream,
        "store landed responses with a stream that resumes where it stopped",
    )
    stream_cmd.add_argument("stage", choices=["activities", "efforts", "details"])
    stream_cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '1 minute'; else stop when caught up",
    )

    reconcile_cmd = add_command(
        "reconcile",
        _reconcile,
        "reset the ledger to the latest listing, and fill the history",
    )
    backfill_cmd = add_command(
        "backfill",
        _backfill,
        "fetch the efforts of the history's unexpanded activities",
    )
    backfill_cmd.add_argument(
        "--budget", type=int, help="calls per account; all that are needed by default"
    )
    rebuild_cmd = add_command(
        "rebuild",
        _rebuild,
        "fetch the detail table anew; efforts that must wait keep their rows",
    )
    rebuild_cmd.add_argument(
        "--sample", type=int, help="only this many of each account's newest efforts"
    )

    maintain_cmd = add_command(
        "maintain", _maintain, "change the stored tables with a maintenance job"
    )
    maintain_cmd.add_argument("job", choices=MAINTENANCE_JOBS)
    rollback_cmd = add_command(
        "rollback",
        _rollback,
        "move all rows ingested after a time to <root>/rolled_back",
    )
    rollback_cmd.add_argument(
        "restore_point",
        type=_parse_timestamp,
        metavar="TIME",
        help="as in 2024-06-01T00:00:00Z",
    )
    unused_cmd = add_command(
        "unused",
        None,
        "print the folders of replaced data, which can be deleted while no job writes",
    )

    import_cmd = add_command(
        "import", _import, "take over a table that was kept elsewhere"
    )
    import_cmd.add_argument("table", choices=[spec.name for spec in STORED_TABLES])
    import_cmd.add_argument("source", help="location of the existing table")
    import_cmd.add_argument(
        "--format", default="parquet", help="any format that the session can read"
    )
    import_cmd.add_argument(
        "--account-id", type=int, help="the owner, if the table has no account_id"
    )

    query_cmd = add_command(
        "query",
        _query,
        "run a report, or try a job on a working copy of the Parquet tables",
    )
    query_cmd.add_argument("name", choices=discover_queries(), metavar="NAME")

    api_cmds = [sync_cmd, backfill_cmd, rebuild_cmd]
    response_cmds = [*api_cmds, stream_cmd, reconcile_cmd, maintain_cmd]
    for api_cmd in api_cmds:
        api_cmd.add_argument(
            "--api-url",
            help="base address of the API; without it, landed responses are used",
        )
        api_cmd.add_argument(
            "--accounts",
            help="Parquet table with the account_id of each account to call for",
        )
        api_cmd.add_argument(
            "--tokens",
            metavar="MODULE:FUNCTION",
            help="gives the bearer token for an account id",
        )
    for response_cmd in response_cmds:
        response_cmd.add_argument(
            "--responses", help="the folder with the landed responses, if not the root"
        )
    for table_cmd in [*response_cmds, rollback_cmd, unused_cmd, import_cmd]:
        table_cmd.add_argument(
            "--table-format",
            choices=TABLE_FORMATS,
            default="parquet",
            help="of the stored tables",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:26}{inspect.getdoc(query).splitlines()[0]}"
                for name, query in discover_queries().items()
            )
        )
        return
    if options.command == "unused":
        for table in _open_lake(build_session(), options):
            for folder in table.unused_folders():
                print(folder)
        return
    if options.api_url and not (options.accounts and options.tokens):
        parser.error("--api-url needs --accounts and --tokens")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lapledger").setLevel(logging.INFO)
    result_df = options.run(build_session(), options)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
