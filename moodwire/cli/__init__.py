"""Streaming sentiment analytics for short posts, on Apache Spark."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodwire.cli import reports, scorers, streams, upkeep
from moodwire.session import build_session
from moodwire.streaming.runner import StreamGroup

COMMANDS = streams.COMMANDS | upkeep.COMMANDS | scorers.COMMANDS | reports.COMMANDS


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, using each handler's docstring as its subcommand's help text."""
    parser = argparse.ArgumentParser(prog="moodwire", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, options) in COMMANDS.items():
        doc = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=handler)
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then await stream termination or show or save the resulting DataFrame."""
    args = build_parser().parse_args(argv)
    result = args.job(build_session(f"moodwire {args.command}"), args)
    if isinstance(result, StreamingQuery | StreamGroup):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.save:
        result.write.parquet(args.save)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
