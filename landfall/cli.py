"""Command-line interface: ``python -m landfall <command>``. Commands print their results as JSON Lines."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

import landfall
from landfall.config import read_config
from landfall.errors import LoadError
from landfall.reports.index import REPORTS, REPORTS_WITH_CUTOFF
from landfall.session import build_session

Command = Callable[[SparkSession, argparse.Namespace], object]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On ``LoadError``, print a single error message and return exit code 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(landfall.__name__).setLevel(logging.INFO)
    try:
        _write_result(options.command(build_session(), options), options.output)
    except LoadError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landfall", description=landfall.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, help_text: str, command: Command, returns_df: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command, output=None)
        if returns_df:
            subparser.add_argument(
                "--output",
                help="a new Parquet folder for the result, instead of printing it",
            )
        return subparser

    def add_feed_job(
        name: str, help_text: str, job: Callable, *arg_names: str, **kwargs
    ) -> argparse.ArgumentParser:
        def run_job(spark: SparkSession, options: argparse.Namespace) -> object:
            return job(
                spark,
                landfall.read_feed(options.config),
                *(getattr(options, key) for key in arg_names),
            )

        subparser = add_command(name, help_text, run_job, **kwargs)
        subparser.add_argument("config", help="the feed's JSON config")
        return subparser

    add_command("run", "load what is due for one or more feeds", _run).add_argument(
        "configs", nargs="+"
    )
    run_named = add_command(
        "run-named", "find a feed in a tree of configs and load what is due", _run_named
    )
    for name in ("config_root", "system", "database", "table"):
        run_named.add_argument(name)
    add_feed_job(
        "catch-up",
        "run an incremental feed until nothing is due",
        landfall.catch_up_feed,
    )
    stream = add_feed_job(
        "stream",
        "stream all files not yet seen, then stop",
        landfall.stream_feed,
        "progress",
    )
    stream.add_argument("progress", help="the stream's durable progress folder")
    add_feed_job(
        "restart",
        "run a feed after a stop, replacing half-written items",
        landfall.restart_feed,
    )
    add_feed_job(
        "backfill",
        "load the items that the checkpoint has overtaken",
        landfall.backfill_late_items,
    )
    add_feed_job(
        "repair",
        "reload the items whose stored rows are not as landed",
        landfall.repair_items,
    )
    add_feed_job(
        "release",
        "move quarantined rows that now pass to the target",
        landfall.release_quarantined,
    )
    rollback = add_feed_job(
        "rollback",
        "undo the loads since a time",
        landfall.roll_back,
        "to",
        returns_df=True,
    )
    rollback.add_argument(
        "to",
        type=datetime.fromisoformat,
        help="an ISO time; UTC unless it has an offset",
    )
    add_feed_job(
        "compact", "rewrite the target into few large files", landfall.compact_target
    )
    add_feed_job(
        "compact-log",
        "rewrite the feed's load log into few files",
        landfall.compact_log,
    )
    add_feed_job(
        "superseded",
        "list the old folders that rewrites have left",
        landfall.superseded_folders,
    )
    add_feed_job(
        "status",
        "show where each landed item stands",
        landfall.item_status,
        returns_df=True,
    )
    add_feed_job(
        "onboard",
        "load what is due and report drift",
        landfall.load_and_report,
        returns_df=True,
    )
    add_feed_job(
        "history",
        "show the logged counts beside the stored ones",
        landfall.load_history,
        returns_df=True,
    )

    snapshot = add_command(
        "snapshot",
        "describe feeds, landed files, logs and targets as tables",
        _snapshot,
    )
    snapshot.add_argument("data_dir", help="a new folder for the tables")
    snapshot.add_argument("configs", nargs="+")
    report = add_command(
        "report",
        "run a report on a folder of tables, such as a snapshot",
        _report,
        returns_df=True,
    )
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of the reports below"
    )
    report.add_argument("data_dir", help="the folder of tables")
    report.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help=f"for {' and '.join(REPORTS_WITH_CUTOFF)}",
    )
    report.formatter_class = argparse.RawDescriptionHelpFormatter
    report.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in REPORTS.items()
    )
    return parser


def _run(spark: SparkSession, options: argparse.Namespace) -> list[landfall.LoadResult]:
    return landfall.run_feeds(spark, map(landfall.read_feed, options.configs))


def _run_named(spark: SparkSession, options: argparse.Namespace) -> landfall.LoadResult:
    return landfall.run_named_feed(
        spark, options.config_root, options.system, options.database, options.table
    )


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    landfall.take_fleet_snapshot(
        spark, [read_config(path) for path in options.configs], options.data_dir
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    report_fn = REPORTS[options.name]
    if options.name not in REPORTS_WITH_CUTOFF:
        return report_fn(spark, options.data_dir)
    if options.cutoff is None:
        raise LoadError(f"{options.name} needs --cutoff")
    return report_fn(spark, options.data_dir, options.cutoff)


def _write_result(result: object, output_path: str | None) -> None:
    if isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        for row in result.toLocalIterator():
            print(json.dumps(row.asDict(recursive=True), default=str))
    elif isinstance(result, list):
        for element in result:
            _write_result(element, output_path)
    elif isinstance(result, landfall.LoadResult):
        items = [counts._asdict() for counts in result.counts]
        hidden = {"hidden": result.hidden} if result.hidden else {}
        print(
            json.dumps(
                {
                    "outcome": result.outcome.value,
                    "load_id": result.load_id,
                    "items": items,
                    **hidden,
                }
            )
        )
    elif result is not None:
        print(json.dumps(result if isinstance(result, str) else asdict(result)))
