"""Command-line interface. Commands parse their arguments, call the library and print the result."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

import cabstand
from cabstand.cli import batch, queries, streams, upkeep
from cabstand.cli.arguments import add_key_value_option
from cabstand.errors import JobError
from cabstand.scratch import scratch_space


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or print the error and return 1 on a `JobError`."""
    parser = argparse.ArgumentParser(prog="cabstand", description=cabstand.__doc__)
    add_key_value_option(parser, "--conf", "a Spark property")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (batch, upkeep, streams, queries):
        module.add_commands(subparsers.add_parser)
    arguments = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(cabstand.__name__).setLevel(logging.INFO)
    try:
        with scratch_space():
            arguments.command(arguments)
    except JobError as error:
        print(f"cabstand: {error}", file=sys.stderr)
        return 1
    return 0
