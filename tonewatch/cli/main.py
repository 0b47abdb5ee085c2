"""Parses the command line, runs one command and prints its report as JSON."""

import inspect
import json
import logging
from argparse import ArgumentParser
from collections.abc import Sequence

import tonewatch
from tonewatch.cli import batch_commands, options, stream_commands
from tonewatch.model.training import NoTrainingRowsError
from tonewatch.plans.catalog import get_public_functions
from tonewatch.session import get_or_create_session
from tonewatch.sources.model_store import ModelError
from tonewatch.sources.tables import MissingColumnsError


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per public function in the command modules."""
    parser = ArgumentParser(prog="tonewatch", description=tonewatch.__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in get_public_functions(batch_commands, stream_commands).items():
        docstring = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            name.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        options.add_command_options(subparser, command)
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a one-line message and status 1 on user-fixable errors."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(tonewatch.__name__).setLevel(logging.INFO)
    spark = get_or_create_session(f"tonewatch {args.command.__name__}")
    try:
        report = args.command(
            spark, **options.resolve_arguments(spark, args.command, args)
        )
    except (
        ModelError,
        NoTrainingRowsError,
        MissingColumnsError,
        FileExistsError,
    ) as error:
        raise SystemExit(f"tonewatch: {error}") from error
    if report is not None:
        print(json.dumps(report, ensure_ascii=False))
