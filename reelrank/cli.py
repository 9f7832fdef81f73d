"""Command-line interface: ``python -m reelrank`` or ``spark-submit reelrank/__main__.py``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from reelrank.literals import create_literal_df
from reelrank.operators.versions import PRODUCTION
from reelrank.plans import (
    cleaning,
    evaluation,
    ingestion,
    recommendation,
    registry,
    reporting,
    serving,
    streams,
    training,
)
from reelrank.session import build_session
from reelrank.sources.tables import Warehouse
from reelrank.workflow import recommend_from_store, run_workflow

_MODULES = (
    ingestion,
    cleaning,
    reporting,
    training,
    registry,
    evaluation,
    recommendation,
    serving,
    streams,
)

JOBS = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", help="new folder for the result; default: print some rows"
    )
    common.add_argument("--master", help="Spark master, such as local[8]")

    parser = argparse.ArgumentParser(
        prog="reelrank", description="Movie recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    workflow = subparsers.add_parser(
        "workflow",
        parents=[common],
        help="Run everything, from CSV files to stored top tens.",
    )
    workflow.add_argument(
        "csv_folder", help="folder with ratings.csv, movies.csv and tags.csv"
    )
    workflow.add_argument("--store", required=True, help="folder for tables and models")
    workflow.add_argument(
        "--database", help="new catalog database to name the tables in"
    )
    recommend = subparsers.add_parser(
        "recommend",
        parents=[common],
        help="Give users their top ten from a stored model.",
    )
    recommend.add_argument(
        "--store", required=True, help="folder with the tables and models"
    )
    recommend.add_argument(
        "--model",
        type=_selector,
        default=PRODUCTION,
        help="an alias or a version number",
    )
    recommend.add_argument(
        "--users", type=int, nargs="+", metavar="ID", help="default: everyone"
    )
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        command.add_argument("data_dir", help="folder with the input tables")
        if "store" in inspect.signature(job).parameters:
            command.add_argument(
                "--store", help="folder for the tables that the job keeps"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.command == "workflow":
        warehouse = Warehouse(spark, args.store, args.database)
        result_df = run_workflow(warehouse, args.csv_folder).recommendations
    elif args.command == "recommend":
        user_rows = [{"user_id": user_id} for user_id in args.users or []]
        users_df = (
            create_literal_df(spark, "user_id bigint", user_rows) if user_rows else None
        )
        result_df = recommend_from_store(
            Warehouse(spark, args.store), args.model, users_df
        )
    else:
        options = {"store": args.store} if "store" in args else {}
        result_df = JOBS[args.command](spark, args.data_dir, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _selector(text: str) -> str | int:
    return int(text) if text.isdecimal() else text
