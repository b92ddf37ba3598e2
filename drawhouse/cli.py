"""Command-line interface: `python -m drawhouse <command>`.

A command exits with status 1 if a check failed, after it has written all of its output, and with
status 2 if an argument is invalid or an input is missing.
"""

import argparse
import inspect
import logging
import sys
import warnings
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from drawhouse.operators.check_result import CheckFailed, CheckResult
from drawhouse.plans.catalog import select_tables
from drawhouse.plans.dictionaries import (
    FIRST_HOLIDAY_YEAR,
    LookupTables,
    build_holiday_lookup,
    read_lookup_tables,
)
from drawhouse.plans.expiry import expire_versions
from drawhouse.plans.publishing import publish, register_published
from drawhouse.plans.rebuild import rebuild, refresh
from drawhouse.plans.refresh import merge_marts
from drawhouse.plans.warehouse import Warehouse, verify_keys, write_dictionary
from drawhouse.quality.suite import run_suite
from drawhouse.registry import QUERIES
from drawhouse.session import build_session
from drawhouse.sources.documents import complete_draws
from drawhouse.sources.draw_folder import read_draw_folder, write_draw_folder
from drawhouse.sources.saves import classify_saves, get_latest_readable
from drawhouse.sources.store import CsvTable, Table
from drawhouse.sources.tables import SCHEMAS, read_table
from drawhouse.streaming.alerts import SimilarDrawAlerts
from drawhouse.streaming.health import DailyIntake, RefetchBursts
from drawhouse.streaming.job import read_save_stream
from drawhouse.streaming.landing import LandingStream
from drawhouse.streaming.summaries import BallCounts, MonthlySales

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], CheckResult | None]

_SUMMARY_STREAMS = {
    "ball-counts": BallCounts,
    "monthly-sales": MonthlySales,
    "daily-intake": DailyIntake,
    "refetch-bursts": RefetchBursts,
}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--data": {
        "required": True,
        "help": "folder of the input tables, one <name>.parquet each",
    },
    "--saves": {
        "required": True,
        "help": "the save log, or with --json a folder of documents",
    },
    "--json": {"action": "store_true", "help": "--saves is a folder of .json files"},
    "--landed": {"help": "Parquet landing table whose rows to copy in"},
    "--skip-load": {"action": "store_true", "help": "do not change the landing table"},
    "--export": {"help": "also save the new contests as JSON files into this folder"},
    "--start": {"type": int, "default": 1, "help": "first contest number (default: 1)"},
    "--end": {"type": int, "help": "last contest number (default: the highest)"},
    "--latest": {
        "action": "store_true",
        "help": "only the contest with the highest number",
    },
    "--first-year": {
        "type": int,
        "default": FIRST_HOLIDAY_YEAR,
        "help": "first year of holidays",
    },
    "--last-year": {"type": int, "help": "last year of holidays (default: next year)"},
    "--to": {"required": True, "help": "folder to write to"},
    "--table": {
        "required": True,
        "help": "folder of one table, <warehouse>/<layer>/<name>",
    },
    "--select": {
        "nargs": "+",
        "default": (),
        "help": "layers, groups or tables (default: all)",
    },
    "--hold": {
        "nargs": "+",
        "default": (),
        "help": "versions still needed, as <table>:<number>",
    },
    "--published": {
        "help": "root of a publication, whose tables SQL then finds as layer.name"
    },
    "--interval": {
        "help": "keep running and look for saves this often, such as '5 minutes'"
    },
    "--files-per-batch": {"type": int, "help": "most source files in one batch"},
    "--output": {"help": "write the whole result as Parquet to this new folder"},
    "--rows": {"type": int, "default": 40, "help": "rows to show without --output"},
    "job": {"choices": ["landing", "alerts", *_SUMMARY_STREAMS]},
    "name": {"choices": QUERIES, "metavar": "name", "help": "see the command `list`"},
    "statement": {"help": "Spark SQL; the warehouse's tables go by their names"},
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _read_save_log(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.json:
        return read_draw_folder(spark, args.saves)
    return spark.read.schema(SCHEMAS["draw_files"]).parquet(args.saves)


def _last_holiday_year(args: Arguments) -> int:
    return args.last_year or date.today().year + 1


def _load_dictionaries(spark: SparkSession, args: Arguments) -> LookupTables:
    return read_lookup_tables(spark, args.data, _last_holiday_year(args))


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


@_command("init", "--warehouse", "--landed")
def _init(spark: SparkSession, args: Arguments) -> None:
    """Create the landing table if it does not exist."""
    landing = Warehouse(spark, args.warehouse).landing
    landing.create()
    if args.landed:
        landing.adopt(spark.read.schema(SCHEMAS["landed_draws"]).parquet(args.landed))


@_command("load", "--warehouse", "--saves", "--json")
def _load(spark: SparkSession, args: Arguments) -> None:
    """Merge the download folder into the landing table."""
    landing = Warehouse(spark, args.warehouse).landing
    landing.load(_read_save_log(spark, args))
    landed_count = landing.table.read().count()
    rejected_count = landing.rejected.read().count()
    print(f"{landed_count} contest(s) landed, {rejected_count} file(s) rejected")


@_command("sync", "--warehouse", "--saves", "--json", "--skip-load", "--export")
def _sync(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load contests above the landing table's high-water mark."""
    landing = Warehouse(spark, args.warehouse).landing
    sync_result = landing.sync(
        _read_save_log(spark, args), load=not args.skip_load, export_to=args.export
    )
    print(sync_result)


@_command(
    "backfill",
    "--warehouse",
    "--saves",
    "--json",
    "--start",
    "--end",
    "--output",
    "--rows",
)
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill a range of contests and list those that are still missing."""
    landing = Warehouse(spark, args.warehouse).landing
    end = landing.high_water_mark() if args.end is None else args.end
    _write_or_show(landing.backfill(_read_save_log(spark, args), args.start, end), args)


@_command("export", "--saves", "--json", "--to", "--start", "--end", "--latest")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export all contests, a range or only the latest, as one JSON file per contest."""
    saves = classify_saves(_read_save_log(spark, args)).where(
        f"contest_number >= {args.start}"
    )
    if args.end is not None:
        saves = saves.where(f"contest_number <= {args.end}")
    documents = get_latest_readable(saves)
    if args.latest:
        documents = documents.orderBy("contest_number", ascending=False).limit(1)
    print(f"{write_draw_folder(documents, args.to)} file(s) written")


@_command("holidays", "--data", "--to", "--first-year", "--last-year")
def _holidays(spark: SparkSession, args: Arguments) -> CheckResult:
    """Write the holiday lookup table as CSV."""
    feed = read_table(spark, args.data, "holiday_feed")
    holidays = build_holiday_lookup(feed, args.first_year, _last_holiday_year(args))
    stored_tables = {
        "holidays": write_dictionary(CsvTable(spark, args.to), "holidays", holidays)
    }
    return verify_keys(stored_tables, stored_tables)


@_command("build", "--warehouse", "--data", "--select", "--last-year")
def _build(spark: SparkSession, args: Arguments) -> CheckResult:
    """Build the layers from the landing table and verify their keys."""
    warehouse = Warehouse(spark, args.warehouse)
    table_names = select_tables(args.select)
    documents = warehouse.landing.documents()
    lookups = warehouse.store_dictionaries(_load_dictionaries(spark, args))
    key_check = warehouse.build_verified(documents, lookups, table_names)
    warehouse.row_counts(table_names).show(truncate=False)
    return key_check


@_command("test", "--warehouse", "--data")
def _test(spark: SparkSession, args: Arguments) -> CheckResult:
    """Run all data quality rules and invariant checks on the stored tables."""
    aliases = read_table(spark, args.data, "venue_aliases")
    return run_suite(Warehouse(spark, args.warehouse), aliases)


@_command("rebuild", "--warehouse", "--data", "--saves", "--json", "--last-year")
def _rebuild(spark: SparkSession, args: Arguments) -> CheckResult:
    """Run the full pipeline: load, write the lookup tables, build, then test."""
    warehouse = Warehouse(spark, args.warehouse)
    return rebuild(
        warehouse, _read_save_log(spark, args), _load_dictionaries(spark, args)
    )


@_command("refresh", "--warehouse", "--data", "--saves", "--json", "--last-year")
def _refresh(spark: SparkSession, args: Arguments) -> CheckResult:
    """Load the download folder, refresh every table, and show what changed."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.landing.load(_read_save_log(spark, args))
    changes, key_check = refresh(
        warehouse, warehouse.store_dictionaries(_load_dictionaries(spark, args))
    )
    changes.show(truncate=False)
    return key_check


@_command("merge", "--warehouse", "--data", "--to", "--last-year")
def _merge(spark: SparkSession, args: Arguments) -> None:
    """Incrementally merge changed contests into the cube, pair and quintet marts in a folder."""
    landing = Warehouse(spark, args.warehouse).landing
    merge_marts(landing, args.to, _load_dictionaries(spark, args)).groupBy(
        "change_cd"
    ).count().show()


@_command("publish", "--warehouse", "--to", "--output", "--rows")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish every table as plain Parquet at <to>/<layer>/<name>, and list its columns."""
    _write_or_show(publish(Warehouse(spark, args.warehouse), args.to), args)


@_command("versions", "--warehouse", "--hold", "--output", "--rows")
def _versions(spark: SparkSession, args: Arguments) -> None:
    """List every table version as current, held, expirable or expired."""
    held_versions = defaultdict(list)
    for table_name, _, version in (hold.partition(":") for hold in args.hold):
        held_versions[table_name].append(int(version))
    _write_or_show(
        expire_versions(Warehouse(spark, args.warehouse), held_versions), args
    )


@_command("stream", "job", "--warehouse", "--saves", "--interval", "--files-per-batch")
def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the save log, resuming from its last checkpoint."""
    landing = Warehouse(spark, args.warehouse).landing
    folder = f"{args.warehouse}/streams/{args.job}"
    if args.job == "landing":
        job = LandingStream(spark, landing.folder)
    elif args.job == "alerts":
        landed = landing.table.read().selectExpr(
            "contest_number AS contest_nbr", "payload"
        )
        job = SimilarDrawAlerts(spark, folder, complete_draws(landed))
    else:
        job = _SUMMARY_STREAMS[args.job](spark, folder)
    saves = read_save_stream(spark, args.saves, args.files_per_batch)
    if args.interval:
        job.start(saves, args.interval).awaitTermination()
    else:
        job.catch_up(saves).show(truncate=40)


@_command("query", "name", "--data", "--output", "--rows")
def _query(spark: SparkSession, args: Arguments) -> CheckResult | None:
    """Run one query on a folder of input tables."""
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always", CheckFailed)
        df = QUERIES[args.name](spark, args.data)
    _write_or_show(df, args)
    return next((w.message.result for w in caught if w.category is CheckFailed), None)


@_command("sql", "statement", "--warehouse", "--published", "--output", "--rows")
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement on the stored tables."""
    Warehouse(spark, args.warehouse).register_views()
    if args.published:
        register_published(spark, args.published)
    _write_or_show(spark.sql(args.statement), args)


@_command("unused", "--table")
def _unused(spark: SparkSession, args: Arguments) -> None:
    """List the data folders that a table's current version does not use."""
    for folder in Table(spark, args.table).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="drawhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master (default: that of spark-submit)")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name all queries and what they are for.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:31}{inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("drawhouse").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        result = handler(spark or build_session(args.master), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"drawhouse {args.command}: {error}", file=sys.stderr)
        return 2
    if result is None or result.passed:
        return 0
    print(CheckFailed(result))
    result.failures.show(truncate=60)
    return 1
