"""Command-line interface for the corpus reports: ``python -m reelrank.llm REPORT DATA``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from reelrank.llm import queries
from reelrank.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelrank.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if report.__module__ == queries.__name__:
            command = subparsers.add_parser(
                name, help=report.__doc__, description=report.__doc__
            )
            command.add_argument("data_dir", help="folder with documents.parquet")
            command.add_argument(
                "--output", help="new folder for the result; default: print rows"
            )
            command.add_argument("--master", help="Spark master, such as local[8]")
            command.set_defaults(report=report)
    args = parser.parse_args(argv)
    result_df = args.report(build_session(args.master), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
