"""Run the lake, warehouse, export, audit and streaming jobs, one command per scheduled task."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import SparkSession

from vaultloom.functions.years import LAST_YEAR, year_range
from vaultloom.jobs.erasure import erase_users
from vaultloom.jobs.lake import Lake
from vaultloom.jobs.launches import ROCKET_PARTITIONS, LaunchExport
from vaultloom.jobs.master_data import UserMaster
from vaultloom.jobs.warehouse import (
    Warehouse,
    open_payment_vault,
    materialize_typed_inputs,
)
from vaultloom.marts.reports import REPORTS, WarehouseSnapshot
from vaultloom.plans import layouts
from vaultloom.quality import feed_audits, vault_audits
from vaultloom.quality.vault_suites import WAREHOUSE_SUITES, check_vault
from vaultloom.queries.catalog import QUERIES
from vaultloom.session import build_session
from vaultloom.sources.feeds import (
    EVENT_FEEDS,
    FEEDS,
    MASTER_EDITS,
    Inputs,
    read_named_inputs,
)
from vaultloom.sources.launches import RESPONSES, read_response_files
from vaultloom.storage.folders import write_and_read_parquet
from vaultloom.streaming import payments, traffic
from vaultloom.streaming.vault import USER_ACCOUNT_MODEL, USER_HUB_MODEL, VaultStream

log = logging.getLogger(__name__)

STREAM_JOBS = {
    "lake-traffic": traffic.LakeTrafficStream,
    "user-traffic": traffic.UserTrafficStream,
    "device-current": traffic.CurrentAddressStream,
    "device-daily": traffic.DeviceDailyStream,
    "payment-dedup": payments.PaymentDedupStream,
    "payment-quality": payments.PaymentQualityStream,
    "bill-match": payments.BillMatchStream,
    "user-hub": partial(VaultStream, model=USER_HUB_MODEL),
    "user-account": partial(VaultStream, model=USER_ACCOUNT_MODEL),
    "vault": VaultStream,
}


def _resolve_inputs(
    spark: SparkSession, args: Namespace, feeds: Iterable[str] = FEEDS
) -> Inputs:
    """Read each feed from its specified table, falling back to the input directory."""
    default_paths = (
        {feed: FEEDS[feed].path(args.input) for feed in feeds} if args.input else {}
    )
    locations = (
        default_paths | dict(args.table) | ({"mdm": args.master} if args.master else {})
    )
    if missing := [feed for feed in feeds if feed not in locations]:
        raise SystemExit(
            f"give --input, or a --table for each of: {', '.join(missing)}"
        )
    return read_named_inputs(spark, {feed: locations[feed] for feed in feeds})


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return (
        Warehouse.in_schema(spark, args.schema)
        if args.schema
        else Warehouse(spark, args.output)
    )


def load_lake(spark: SparkSession, args: Namespace) -> None:
    """Overwrite year partitions in the lake's four typed tables and its traffic mart."""
    lake = (
        Lake.in_schema(spark, args.schema) if args.schema else Lake(spark, args.output)
    )
    lake.load(_resolve_inputs(spark, args, EVENT_FEEDS), args.years)


def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Reload ODS year partitions and load them into the hubs, links and satellites."""
    _open_warehouse(spark, args).load(
        _resolve_inputs(spark, args), args.years, args.load_time
    )


def refill_years(spark: SparkSession, args: Namespace) -> None:
    """Backfill completed ODS years and, given a load time, add them to the vault as a new load."""
    _open_warehouse(spark, args).refill(
        _resolve_inputs(spark, args), args.years, args.load_time
    )


def load_payment_vault(spark: SparkSession, args: Namespace) -> None:
    """Load the given years into the payment-only vault."""
    vault = open_payment_vault(spark, args.output)
    sources = materialize_typed_inputs(
        vault.model, _resolve_inputs(spark, args, ["payment"]), args.years
    )
    vault.load(sources, args.years, args.load_time)


def reload_late_years(spark: SparkSession, args: Namespace) -> None:
    """Reload only the ODS years that have received late-arriving rows since a given time."""
    inputs = _resolve_inputs(spark, args, EVENT_FEEDS)
    for feed, years in (
        _open_warehouse(spark, args).ods.reload_late_years(inputs, args.since).items()
    ):
        log.info("reloaded years of %s: %s", feed, years)


def delete_year(spark: SparkSession, args: Namespace) -> None:
    """Delete one year partition from an ODS table."""
    _open_warehouse(spark, args).ods.delete_year(args.feed, args.year)


def compact_vault(spark: SparkSession, args: Namespace) -> None:
    """Compact the vault's small files and print the superseded directories, which can be expired."""
    for directory in _open_warehouse(spark, args).vault.compact(
        args.file_megabytes << 20
    ):
        print(directory)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the given users from the ODS, its quarantine tables and the vault."""
    users_df = (
        spark.read.parquet(args.users) if "/" in args.users else spark.table(args.users)
    )
    erase_users(_open_warehouse(spark, args), users_df)


def make_report(spark: SparkSession, args: Namespace) -> None:
    """Build a report from an existing warehouse and write it as a new Parquet table."""
    write_and_read_parquet(
        REPORTS[args.name](WarehouseSnapshot(_open_warehouse(spark, args), args.as_of)),
        args.to,
    )


def merge_master(spark: SparkSession, args: Namespace) -> None:
    """Upsert master records and their edits into the user master table."""
    master = UserMaster(spark, args.output)
    master.add_records(_resolve_inputs(spark, args, ["mdm"])["mdm"])
    master.apply_edits(MASTER_EDITS.read(spark, args.input))


def export_launches(spark: SparkSession, args: Namespace) -> None:
    """Export raw launch documents as CSV, partitioned by year and rocket."""
    read_responses = read_response_files if args.json_files else RESPONSES.read
    LaunchExport(spark, args.output).export(
        read_responses(spark, args.input), args.years, args.rockets
    )


def audit_warehouse(spark: SparkSession, args: Namespace) -> int:
    """Run data quality checks on a loaded warehouse and write the reports alongside its tables."""
    warehouse = _open_warehouse(spark, args)
    inputs = _resolve_inputs(spark, args)
    ods = warehouse.ods_tables()
    reports = {
        "checks": feed_audits.run_ods_checks(ods, inputs),
        "vault-checks": check_vault(warehouse.vault, WAREHOUSE_SUITES),
        "reconciliation": vault_audits.reconcile(ods, warehouse.vault),
        "links": vault_audits.link_integrity(warehouse.vault),
        "satellites": vault_audits.satellite_integrity(warehouse.vault),
    }
    run_partition = f"run={datetime.now(timezone.utc):%Y%m%dT%H%M%S}"
    should_fail = False
    for name, report_df in reports.items():
        written_df = write_and_read_parquet(
            report_df, f"{warehouse.ods.root}/reports/{name}/{run_partition}"
        )
        failure_count = written_df.where("NOT success").count()
        log.info("reports/%s/%s has %d failures", name, run_partition, failure_count)
        should_fail |= failure_count > 0 and name in args.fail_on
    return int(should_fail)


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a landing directory, either until caught up or continuously."""
    job = STREAM_JOBS[args.job](spark, args.output)
    options = {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
    if args.every:
        job.follow(args.input, args.every, **options)
    else:
        job.catch_up(args.input, **options)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result as a new Parquet table."""
    write_and_read_parquet(QUERIES[args.name].run(spark, args.input), args.output)


def parse_years(text: str) -> range:
    """Parse a year (`2020`), an inclusive range (`2012-2019`) or an open-ended range (`2012-`)."""
    first, dash, last = text.partition("-")
    return year_range(int(first), int(last or LAST_YEAR) if dash else int(first))


def parse_table(text: str) -> tuple[str, str]:
    """Parse a feed name and its catalog table or path, e.g. `payment=staging.payments`."""
    feed, _, location = text.partition("=")
    if feed not in FEEDS or not location:
        raise ValueError(text)
    return feed, location


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each job subcommand stores its handler in `run`."""
    parser = argparse.ArgumentParser(prog="vaultloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    lake = add_command("lake", load_lake)
    warehouse = add_command("warehouse", load_warehouse)
    refill = add_command("refill", refill_years)
    payment_vault = add_command("payment-vault", load_payment_vault)
    late_years = add_command("late-years", reload_late_years)
    delete = add_command("delete-year", delete_year)
    compact = add_command("compact", compact_vault)
    erasure = add_command("erase", erase)
    master = add_command("merge-master", merge_master)
    export = add_command("launch-export", export_launches)
    audit = add_command("audit", audit_warehouse)
    report = add_command("report", make_report)
    stream = add_command("stream", run_stream)
    query = add_command("query", run_query)
    subparsers.add_parser("list", help="List the ready-made queries.")

    for subparser in (
        lake,
        warehouse,
        refill,
        payment_vault,
        late_years,
        master,
        audit,
    ):
        subparser.add_argument(
            "--input", help="the folder of the raw tables that are not named"
        )
        help_text = "a feed's catalog table or path, such as payment=staging.payments"
        subparser.add_argument(
            "--table", type=parse_table, action="append", default=[], help=help_text
        )
        subparser.add_argument("--master", help="short for --table mdm=MASTER")
    for subparser in (export, stream, query):
        subparser.add_argument(
            "--input", required=True, help="the folder of the raw tables"
        )
    for subparser in (
        lake,
        warehouse,
        refill,
        late_years,
        delete,
        compact,
        erasure,
        audit,
        report,
    ):
        location_group = subparser.add_mutually_exclusive_group(required=True)
        flag = "--warehouse" if subparser is report else "--output"
        location_group.add_argument(
            flag, dest="output", help="the folder of the stored tables"
        )
        location_group.add_argument(
            "--schema", help="the catalog schema that holds the tables by name"
        )
    for subparser in (payment_vault, master, export, stream, query):
        subparser.add_argument(
            "--output", required=True, help="the folder of the job's own tables"
        )
    for subparser, years in (
        (lake, layouts.LAKE_YEARS),
        (export, layouts.LAUNCH_YEARS),
    ):
        help_text = f"2020, 2012-2019 or 2012- (default: {years[0]}-)"
        subparser.add_argument(
            "--years", type=parse_years, default=years, help=help_text
        )
    for subparser in (warehouse, refill, payment_vault):
        # A vault loads each scheduled year only once, so a default must not include an incomplete year.
        subparser.add_argument(
            "--years", type=parse_years, required=True, help="2020 or 2012-2019"
        )
        help_text = (
            "make one load at this UTC time, not one on the 1 January after each year"
        )
        subparser.add_argument(
            "--load-time", type=datetime.fromisoformat, help=help_text
        )
    compact.add_argument(
        "--file-megabytes", type=int, default=256, help="the size to aim for"
    )
    erasure.add_argument(
        "--users", required=True, help="a path or catalog table with user_id"
    )
    report.add_argument("name", choices=REPORTS)
    report.add_argument(
        "--as-of", type=date.fromisoformat, required=True, help="the last day"
    )
    report.add_argument("--to", required=True, help="a new folder for the report")
    late_years.add_argument(
        "--since", type=datetime.fromisoformat, required=True, help="a UTC time"
    )
    delete.add_argument("--feed", choices=FEEDS, required=True)
    delete.add_argument("--year", type=int, required=True)
    export.add_argument(
        "--rockets", nargs="+", default=ROCKET_PARTITIONS, help="folders to replace"
    )
    export.add_argument(
        "--json-files", action="store_true", help="the input is plain JSON files"
    )
    audit.add_argument(
        "--fail-on",
        nargs="*",
        choices=["checks", "vault-checks", "reconciliation", "links", "satellites"],
        default=["links", "satellites"],
        help="the reports in which a failure sets the exit status (default: links satellites)",
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every", help="keep running, with a batch per interval: '10 minutes'"
    )
    stream.add_argument(
        "--batch-bytes", help="about how many bytes of a feed a batch may take"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a Spark session if none is given."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {query.summary}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("vaultloom").setLevel(logging.INFO)
    return args.run(spark or build_session(f"vaultloom {args.command}"), args) or 0
