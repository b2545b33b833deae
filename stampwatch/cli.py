"""Detect changes and report data freshness for tables without a change feed."""

import argparse
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stampwatch.functions.times import to_naive_utc, timestamp_ntz_literal, utc_now
from stampwatch.model import ERROR, RUN_LOG, STATE_TABLES
from stampwatch.operators.runs import RUN_ORDER, TASK_KEY
from stampwatch.operators.sequences import last_row_per_group
from stampwatch.plans import maintenance, replica, setup, views
from stampwatch.plans.poll import poll_cycle
from stampwatch.plans.replay import replay_captures
from stampwatch.plans.reports import REPORTS, SOURCE_REPORTS, ReportInputs
from stampwatch.plans.seed import seed
from stampwatch.plans.sweep import snapshot_sweep
from stampwatch.session import build_session
from stampwatch.sources.watch_list import TableSpec, parse_watch_list
from stampwatch.state.folders import Folder
from stampwatch.state.store import StateStore
from stampwatch.streaming import service

MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a check fails, or if a run fails with --strict."""
    args = _build_parser().parse_args(argv)
    state = StateStore(spark or build_session(), args.state)
    try:
        return 1 if args.command(state, args) else 0
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error


def _setup(state: StateStore, args: argparse.Namespace) -> None:
    """Create any missing state tables."""
    state.create()
    if args.load:
        export_folder = Folder(state.spark, args.load)
        exported_dfs = {
            t: (export_folder / f"{t.name}.parquet").read() for t in STATE_TABLES
        }
        for name, count in setup.load_state(state, exported_dfs, args.as_of).items():
            print(f"{name}: {count} rows loaded")


def _verify(state: StateStore, args: argparse.Namespace) -> bool:
    """Check read access to the sources and logs, and write access to the run log."""
    checks_df = setup.verify_access(args.watch_list, state, args.as_of)
    _write_or_show(checks_df, args)
    return not checks_df.where("NOT passed").isEmpty()


def _seed(state: StateStore, args: argparse.Namespace) -> None:
    """Record the initial baseline for the watched tables."""
    seed(args.watch_list, state.create(), args.as_of)


def _poll(state: StateStore, args: argparse.Namespace) -> bool:
    """Run one poll cycle or, with --sweep, one snapshot sweep to detect deleted rows."""
    (snapshot_sweep if args.sweep else poll_cycle)(args.watch_list, state, args.as_of)
    cycle_log_df = state.read(RUN_LOG, args.as_of).where(
        F.col("started_at") == timestamp_ntz_literal(args.as_of)
    )
    latest_runs_df = last_row_per_group(cycle_log_df, TASK_KEY, RUN_ORDER)
    _write_or_show(latest_runs_df.drop("run_id").orderBy(*TASK_KEY), args)
    return args.strict and not latest_runs_df.where(F.col("status") == ERROR).isEmpty()


def _watch(state: StateStore, args: argparse.Namespace) -> None:
    """Poll continuously, running a sweep after every fifth poll."""
    interval = timedelta(seconds=args.every)
    service.watch(
        args.watch_list, state, interval, maintained=args.maintain
    ).awaitTermination()


def _announce(state: StateStore, args: argparse.Namespace) -> None:
    """Notify `serve` of new captures. A capture is considered complete once a later one exists."""
    inbox = _get_inbox_folder(state, args)
    last_announced = service.get_last_announced_time(inbox)
    captures = service.list_finished_captures(
        state.spark, args.captures, last_announced, args.closed
    )
    service.announce(inbox, *captures)
    print(
        f"{len(captures)} captures announced"
        + (f" after that of {last_announced}" if last_announced else "")
    )


def _withdraw(state: StateStore, args: argparse.Namespace) -> None:
    """Withdraw an announced capture that is blocking `serve`."""
    service.announce(_get_inbox_folder(state, args), service.Capture(args.captured_at))


def _replay(state: StateStore, args: argparse.Namespace) -> None:
    """Backfill a table's polls from its archived captures."""
    replay_captures(
        Folder(state.spark, args.captures).read(), _get_table_spec(args), state
    )


def _serve(state: StateStore, args: argparse.Namespace) -> None:
    """Poll and sweep a table's captures as they are announced."""
    inbox = _get_inbox_folder(state, args)
    schema = StructType.fromDDL(args.schema)
    interval = timedelta(seconds=args.every) if args.every else None
    service.stream_poll(
        inbox, _get_table_spec(args), schema, state, interval
    ).awaitTermination()


def _status(state: StateStore, args: argparse.Namespace) -> None:
    """Print freshness, coverage, change volume, run health and recent runs."""
    section = None
    for row in views.status_report(state.read, args.as_of).toLocalIterator():
        if row.section != section:
            section = row.section
            print(f"\n{section}")
        print(f"  {row.line}")


def _report(state: StateStore, args: argparse.Namespace) -> None:
    """Run a report on the state tables or the watched tables."""
    if args.name in SOURCE_REPORTS and not args.watch_list:
        raise SystemExit(f"{args.name} needs --watch-list")
    _write_or_show(
        REPORTS[args.name](ReportInputs(state, args.as_of, args.watch_list)), args
    )


def _sql(state: StateStore, args: argparse.Namespace) -> None:
    """Run Spark SQL against the state tables and the seven built-in views."""
    for table in STATE_TABLES:
        state.read(table).createOrReplaceTempView(table.name)
    views.register_views(state.read, args.as_of)
    _write_or_show(state.spark.sql(args.statement), args)


def _maintain(state: StateStore, args: argparse.Namespace) -> None:
    """Apply retention, compact the logs, prune the seen keys, and list the expired folders."""
    grace_period = timedelta(hours=args.grace_hours)
    print(
        *maintenance.maintain(args.watch_list, state, args.as_of, grace_period),
        sep="\n",
    )


def _swap(state: StateStore, args: argparse.Namespace) -> bool:
    """Rebuild the downstream replicas from their sources and swap each one in atomically."""
    results_df = replica.swap_replicas(args.watch_list, state, args.as_of)
    _write_or_show(results_df, args)
    return not results_df.where(F.isnotnull("error_msg")).isEmpty()


def _repair(state: StateStore, args: argparse.Namespace) -> None:
    """Correct whole-hour time zone skew, or rebuild the watermarks from the heartbeats."""
    if args.what == "marks":
        _write_or_show(
            maintenance.rebuild_marks(state, args.as_of).where("action != 'kept'"), args
        )
    else:
        _write_or_show(maintenance.repair_zone_skew(state), args)


def _get_inbox_folder(state: StateStore, args: argparse.Namespace) -> Folder:
    return (state.folder / "inbox").for_table(args.table)


def _get_table_spec(args: argparse.Namespace) -> TableSpec:
    for spec in args.watch_list:
        if spec.name == args.table:
            return spec
    raise SystemExit(f"the watch list has no table {args.table}")


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _parse_timestamp(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def _load_watch_list(path: str) -> list[TableSpec]:
    try:
        return parse_watch_list(Path(path).read_text())
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stampwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, needs_watch_list=False):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument("--state", required=True, help="the state folder")
        subparser.add_argument(
            "--as-of",
            type=_parse_timestamp,
            default=utc_now(),
            help="ISO time; default: now",
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        if needs_watch_list:
            subparser.add_argument(
                "--watch-list", type=_load_watch_list, required=True, help="a TOML file"
            )
        return subparser.add_argument

    add_argument = add_command("setup", _setup)
    add_argument(
        "--load",
        help="also append the state tables that this folder holds as NAME.parquet",
    )
    add_command("verify", _verify, needs_watch_list=True)
    add_command("seed", _seed, needs_watch_list=True)
    add_argument = add_command("poll", _poll, needs_watch_list=True)
    add_argument("--sweep", action="store_true")
    add_argument("--strict", action="store_true", help="exit with 1 if a table failed")
    add_argument = add_command("watch", _watch, needs_watch_list=True)
    add_argument("--every", type=float, default=60, help="seconds between polls")
    add_argument(
        "--maintain", action="store_true", help="also maintain the state once a day"
    )
    add_argument = add_command("announce", _announce)
    add_argument("table")
    add_argument(
        "captures", help="a Parquet table of whole captures, told apart by captured_at"
    )
    add_argument(
        "--closed",
        action="store_true",
        help="nothing is being written: take the newest too",
    )
    add_argument = add_command("withdraw", _withdraw)
    add_argument("table")
    add_argument("captured_at", type=_parse_timestamp)
    add_argument = add_command("replay", _replay, needs_watch_list=True)
    add_argument("table")
    add_argument(
        "captures", help="a Parquet table of whole captures, told apart by captured_at"
    )
    add_argument = add_command("serve", _serve, needs_watch_list=True)
    add_argument("table")
    add_argument("--schema", required=True, help="the captures' columns, as Spark DDL")
    add_argument(
        "--every",
        type=float,
        default=60,
        help="seconds per batch; 0 catches up and stops",
    )
    add_command("status", _status)
    add_argument = add_command("report", _report)
    add_argument("name", choices=REPORTS, metavar="name", help=", ".join(REPORTS))
    add_argument(
        "--watch-list",
        type=_load_watch_list,
        default=(),
        help="for reports that read the sources",
    )
    add_argument = add_command("sql", _sql)
    add_argument("statement")
    add_argument = add_command("maintain", _maintain, needs_watch_list=True)
    add_argument(
        "--grace-hours",
        type=float,
        default=24,
        help="how long readers may need old versions",
    )
    add_command("swap", _swap, needs_watch_list=True)
    add_argument = add_command("repair", _repair)
    add_argument("what", choices=["zone-skew", "marks"])
    return parser
