"""The command line: run the warehouse from a landing folder, run one job, or list the jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfline import plans
from shelfline.feeds import DAILY_FEEDS
from shelfline.operators.schemas import SchemaMismatch
from shelfline.plans.late_data import update_versioned_table
from shelfline.plans.refined_layer import UnreadableValues
from shelfline.plans.runs import StageFailed, run_warehouse
from shelfline.plans.scheduled import run_and_alert
from shelfline.session import build_session
from shelfline.sources.landing import read_landed_files
from shelfline.sources.warehouse import Warehouse


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``shelfline.plans`` functions taking ``(spark, source)``, keyed by name."""
    jobs = {}
    for submodule in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(submodule.name)).items():
            is_local = (
                inspect.isfunction(member) and member.__module__ == submodule.name
            )
            if (
                is_local
                and name[0] != "_"
                and _get_parameter_names(member)[:2] == ["spark", "source"]
            ):
                jobs[name] = member
    return jobs


def _get_parameter_names(func: Callable) -> list[str]:
    return list(inspect.signature(func).parameters)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", help="load new files, refine them and publish the views"
    )
    run_parser.add_argument(
        "--landing", required=True, help="folder of FEED/YYYY/MM/DD/NAME.csv files"
    )
    run_parser.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    run_parser.add_argument(
        "--backlog", help="folder of raw tables to copy in on the first run"
    )
    run_parser.add_argument(
        "--schedule", help="Parquet table of the loads due; turns on alerts"
    )
    run_parser.add_argument(
        "--deadline",
        type=datetime.fromisoformat,
        help="the scheduled time that this run is for; calling again with it resumes the run",
    )
    run_parser.add_argument(
        "--facts", action="store_true", help="merge new rows into the fact tables"
    )

    job_parser = subparsers.add_parser("job", help="run one job")
    job_parser.add_argument("job", choices=find_jobs(), metavar="JOB")
    job_parser.add_argument(
        "--source", help="folder of input tables; by default the warehouse's own"
    )
    job_parser.add_argument(
        "--warehouse", help="folder of the warehouse; by default a scratch one"
    )
    job_parser.add_argument(
        "--landing", help="folder of CSV files to archive in the warehouse first"
    )
    job_parser.add_argument(
        "--schedule", help="Parquet table of the loads due, to store there first"
    )
    job_parser.add_argument(
        "--receipts", help="Parquet table of delivery receipts, to store there first"
    )
    job_parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is previewed"
    )
    job_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="the day up to which a model learns"
    )

    for subparser in (run_parser, job_parser):
        subparser.add_argument(
            "--name", default="supply", help="prefix of the catalog schemas"
        )
        subparser.add_argument(
            "--strict", action="store_true", help="fail on unreadable values"
        )
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse, args.name)
    options = {"backlog": args.backlog, "strict": args.strict}
    if args.schedule:
        schedule = spark.read.parquet(args.schedule)
        deadline = args.deadline or datetime.now()
        if not run_and_alert(args.landing, warehouse, schedule, deadline, **options):
            return 1
    else:
        run_id = args.deadline.isoformat() if args.deadline else None
        run_warehouse(args.landing, warehouse, run_id=run_id, **options)
    for feed in DAILY_FEEDS if args.facts else ():
        update_versioned_table(warehouse, warehouse, feed)
    return 0


def _job(spark: SparkSession, args: argparse.Namespace) -> int:
    job = find_jobs()[args.job]
    options = {
        name: value for name in ("strict", "cutoff") if (value := getattr(args, name))
    }
    if unsupported := options.keys() - _get_parameter_names(job):
        raise SystemExit(f"{args.job} has no use for --{unsupported.pop()}.")
    if not (args.source or args.warehouse):
        raise SystemExit("Give --source, --warehouse or both.")
    if args.source and (args.landing or args.schedule or args.receipts):
        raise SystemExit("A --source has its own landed lines, schedule and receipts.")
    warehouse = Warehouse(spark, args.warehouse, args.name) if args.warehouse else None
    if args.landing:
        warehouse.save("raw", "landing_lines", read_landed_files(spark, args.landing))
    if args.schedule:
        warehouse.save("raw", "load_schedule", spark.read.parquet(args.schedule))
    if args.receipts:
        warehouse.save("raw", "delivery_receipts", spark.read.parquet(args.receipts))
    if "warehouse" in _get_parameter_names(job):
        options["warehouse"] = warehouse

    result = job(spark, args.source or warehouse, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in find_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig()
    logging.getLogger("shelfline").setLevel(logging.INFO)
    try:
        return (_run if args.command == "run" else _job)(build_session(), args)
    except (StageFailed, UnreadableValues, SchemaMismatch, FileNotFoundError) as error:
        print(f"shelfline: {error}", file=sys.stderr)
        return 1
