"""Command-line interface. Each handler returns whether its command succeeded, and its docstring is the help text."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import pennyproof
from pennyproof import rules
from pennyproof.analysis import queries as analysis
from pennyproof.history import queries as history
from pennyproof.learning import queries as learning
from pennyproof.models import queries as models
from pennyproof.plans import (
    build,
    daily,
    end_to_end,
    incremental,
    load,
    maintenance,
    periods,
    warehouse,
)
from pennyproof.plans.queries import backfill_corrected_deliveries, copy_tables
from pennyproof.quality import checks
from pennyproof.quality import queries as quality
from pennyproof.quality.profile import RAW_REPORT_LINES
from pennyproof.session import build_session
from pennyproof.sources.feeds import BANK, CARD, FEEDS, SETTLEMENTS, Feed
from pennyproof.sources.landing import list_landing_files
from pennyproof.sources.store import TableStore
from pennyproof.sources.tables import RawTables
from pennyproof.streaming import inputs, landing, payments, settlements

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (models, quality, analysis, history, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = (
    "ingest",
    "card-staging",
    "daily-totals",
    "quality-counters",
    "worklist",
    "alerts",
)
_STREAMS_WITH_ACCOUNTS = ("card-staging", "quality-counters")
# Options for the `report` command. Each key matches a parameter name in the report functions that accept it.
_REPORT_OPTIONS = {
    "period_end": date.fromisoformat,
    "top": int,
    "size": int,
    "seed": int,
    "seconds_back": int,
}
_EXIT_STATUS = (
    "A command exits with 1 if its data cannot be trusted, so that a scheduler notices."
)


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.rows, truncate=60)


def _list(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List the files waiting in a landing folder."""
    _show(list_landing_files(spark, args.landing).orderBy("file_name"), args)
    return True


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load landed files into the raw tables and quarantine unreadable records."""
    if args.stop_on_error:
        report = load.load_raw_layer_strict(
            spark, args.landing, args.target, args.ignore
        )
        _show(report, args)
        return report.filter(F.col("status") == load.STOPPED).isEmpty()
    if args.feed:
        feed = next(feed for feed in FEEDS if feed.name == args.feed)
        _show(load.load_feed(spark, args.landing, args.target, feed, args.ignore), args)
    else:
        _show(
            load.load_raw_layer(spark, args.landing, args.target, args.ignore).orderBy(
                "file_name", "feed"
            ),
            args,
        )
    return True


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild and check all models, and optionally give them stable names in a catalog."""
    if args.catalog:
        summary = warehouse.publish_models(
            spark, args.data, args.target, args.catalog, args.period_end
        )
    else:
        summary = build.nightly_build(spark, args.data, args.target, args.period_end)
    _show(summary.orderBy(F.desc("layer"), "model"), args)
    return summary.first().build_ok


def _views(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Point a catalog's staging views at the latest load, without building."""
    warehouse.publish_views(spark, args.data, args.catalog)
    return True


def _check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run all checks without storing the marts."""
    report = quality.check_report(spark, args.data, args.target)
    _show(report.orderBy(F.desc("failures"), "model", "column_name"), args)
    return not checks.has_errors(report)


def _run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load, build, check, and list the accounts to chase."""
    result = end_to_end.run_pipeline(
        spark, args.landing, args.target, args.period_end, args.ignore
    )
    _show(result.worklist.orderBy("chase_order"), args)
    return result.succeeded


def _daily(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load only the new files, merge them into the stored facts, and show each account's money."""
    _show(
        daily.run_daily_pipeline(spark, args.landing, args.target, args.ignore).orderBy(
            F.desc("gbp_stuck")
        ),
        args,
    )
    return True


def _backfill(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Repair the stored payment fact where deliveries came in the wrong unit, and show the totals that changed."""
    totals = backfill_corrected_deliveries(spark, args.data, args.target)
    changed = totals.filter(
        "payments_before != payments_after OR amount_before != amount_after"
    )
    _show(changed.orderBy("source_system", "posted_date", "currency"), args)
    return True


def _close(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Store the calendar and the quality reports for a period, and show what falls inside and after it."""
    _show(
        periods.close_periods(
            spark, args.data, args.target, [args.period_end], dict(args.expected)
        ),
        args,
    )
    return True


def _report_options(args: argparse.Namespace) -> dict:
    options = {name: getattr(args, name) for name in _REPORT_OPTIONS} | {
        "expected": dict(args.expected) or None
    }
    return {name: value for name, value in options.items() if value is not None}


def _report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Compute one model or report from the raw tables."""
    df = REPORTS[args.name](spark, args.data, **_report_options(args))
    if args.save:
        with TableStore(spark, args.save).commit(f"report {args.name}") as commit:
            df = commit.replace(args.name, df)
    _show(df, args)
    return True


def _merge(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Merge the deliveries that are not yet in the stored payments and settlements."""
    raw = RawTables(spark, args.data)
    store = TableStore(spark, args.target)
    print(
        f"Payment deliveries merged: {incremental.merge_payments(raw, store, args.until)}"
    )
    print(
        f"Settlement deliveries merged: {incremental.merge_settlements(raw, store, args.until)}"
    )
    return True


def _stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Keep a table current from the files that appear in a landing folder."""
    store = TableStore(spark, args.target)

    def read_feed(feed: Feed) -> DataFrame:
        return inputs.read_landed_row_stream(store, feed)

    sink_args = (store, args.poll_seconds)
    inputs.enqueue_new_files(args.landing, store, ignore=args.ignore)
    match args.job:
        case "ingest":
            query = landing.ingest_files(
                inputs.read_landed_file_stream(store), *sink_args
            )
        case "card-staging":
            query = payments.stage_card_payments(
                read_feed(CARD), RawTables(spark, args.accounts).accounts, *sink_args
            )
        case "quality-counters":
            accounts = RawTables(spark, args.accounts).accounts
            query = payments.count_card_defects(
                read_feed(CARD), accounts, *sink_args, args.period_end
            )
        case "daily-totals":
            query = payments.aggregate_daily_payments(
                read_feed(CARD), read_feed(BANK), *sink_args
            )
        case "worklist":
            query = settlements.maintain_worklist(read_feed(SETTLEMENTS), *sink_args)
        case _:
            query = settlements.raise_alerts(read_feed(SETTLEMENTS), *sink_args)
    while args.poll_seconds and not query.awaitTermination(args.poll_seconds):
        inputs.enqueue_new_files(args.landing, store, ignore=args.ignore)
    query.awaitTermination()
    return True


def _show_table(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Show a stored table as it is, or as it was."""
    _show(TableStore(spark, args.store).read(args.table, args.version), args)
    return True


def _delete(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Delete the rows of a stored table that meet a SQL condition; the state before stays readable."""
    store = TableStore(spark, args.store)
    print(f"To undo this, restore version {store.latest_version()}.")
    _show(maintenance.delete_rows(store, args.table, F.expr(args.condition)), args)
    return True


def _restore(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Make an earlier version of a stored table current again."""
    _show(
        maintenance.restore_table(
            TableStore(spark, args.store), args.table, args.version
        ),
        args,
    )
    return True


def _copy(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Copy the raw tables to a sandbox."""
    _show(copy_tables(spark, args.data, args.target), args)
    return True


def _expectation(text: str) -> tuple[str, str]:
    line, _, expected_value = text.partition("=")
    if line not in RAW_REPORT_LINES:
        raise argparse.ArgumentTypeError(
            f"the line must be one of: {', '.join(RAW_REPORT_LINES)}"
        )
    return line, expected_value


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pennyproof", description=pennyproof.__doc__, epilog=_EXIT_STATUS
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    arg_specs = {
        "landing": {"help": "folder of landed files"},
        "data": {"help": "folder of raw tables"},
        "target": {"help": "folder to publish to"},
        "store": {"help": "folder that a job has published to"},
        "table": {"help": "name of a table in the store"},
        "condition": {"help": "for example \"region = 'Wales'\""},
        "name": {
            "choices": sorted(REPORTS),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "job": {"choices": STREAMS},
        "--ignore": {
            "metavar": "REGEX",
            "help": "log and skip files with this in their name, such as uploads",
        },
        "--period-end": {
            "type": date.fromisoformat,
            "default": rules.PERIOD_END,
            "help": "default: %(default)s",
        },
        "--expected": {
            "type": _expectation,
            "action": "append",
            "default": [],
            "metavar": "LINE=FIGURE",
            "help": "a figure to show beside a line of the raw report, such as 'card rows=2500'",
        },
    }

    def add_command(
        name: str, handler: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
        subparser.add_argument(
            "--rows",
            type=int,
            default=50,
            help="how many rows to print (default: %(default)s)",
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("list", _list, "landing")
    mode = add_command(
        "load", _load, "landing", "target", "--ignore"
    ).add_mutually_exclusive_group()
    mode.add_argument(
        "--feed", choices=[feed.name for feed in FEEDS], help="load only this feed"
    )
    mode.add_argument(
        "--stop-on-error",
        action="store_true",
        help="load each feed whole or not at all",
    )
    rebuild = add_command("build", _build, "data", "target", "--period-end")
    rebuild.add_argument("--catalog", help=f"for example {warehouse.SESSION_CATALOG}")
    add_command("views", _views, "data").add_argument(
        "--catalog", default=warehouse.SESSION_CATALOG
    )
    add_command("run", _run, "landing", "target", "--period-end", "--ignore")
    add_command("daily", _daily, "landing", "target", "--ignore")
    add_command("check", _check, "data", "target")
    add_command("close", _close, "data", "target", "--period-end", "--expected")
    add_command("backfill", _backfill, "data", "target")
    report = add_command("report", _report, "name", "data", "--expected")
    report.add_argument("--save", metavar="STORE", help="also publish the rows")
    for name, parse in _REPORT_OPTIONS.items():
        report_names = [
            key
            for key, function in REPORTS.items()
            if name in inspect.signature(function).parameters
        ]
        report.add_argument(
            _to_cli_flag(name), type=parse, help=f"for {', '.join(report_names)}"
        )
    merge = add_command("merge", _merge, "data", "target")
    yesterday = datetime.now(UTC).date() - timedelta(days=1)
    merge.add_argument(
        "--until",
        type=date.fromisoformat,
        default=yesterday,
        help="last day (default: yesterday)",
    )
    stream = add_command(
        "stream", _stream, "job", "landing", "target", "--period-end", "--ignore"
    )
    stream.add_argument(
        "--accounts",
        metavar="DATA",
        help="folder of raw tables that holds the account list",
    )
    stream.add_argument(
        "--poll-seconds", type=int, help="keep watching; without this, catch up and end"
    )
    add_command("show", _show_table, "store", "table").add_argument(
        "--version", type=int
    )
    add_command("delete", _delete, "store", "table", "condition")
    add_command("restore", _restore, "store", "table").add_argument("version", type=int)
    add_command("copy", _copy, "data", "target")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.handler is _stream
        and args.job in _STREAMS_WITH_ACCOUNTS
        and not args.accounts
    ):
        parser.error(f"stream {args.job} needs --accounts")
    if args.handler is _report:
        for name in (
            _report_options(args).keys()
            - inspect.signature(REPORTS[args.name]).parameters.keys()
        ):
            parser.error(f"report {args.name} takes no {_to_cli_flag(name)}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return 0 if args.handler(spark or build_session(), args) else 1
