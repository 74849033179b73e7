"""Argument parsing helpers shared by the CLI commands."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from cabstand.session import build_session

AddParser = Callable[..., ArgumentParser]


def add_command(
    add_parser: AddParser, name: str, command: Callable[[Namespace], None]
) -> ArgumentParser:
    """Register a subcommand, using its handler's docstring as the help text."""
    parser = add_parser(name, help=command.__doc__, description=command.__doc__)
    parser.set_defaults(command=command)
    return parser


def add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    """Add an option that takes NAME=VALUE and may be repeated."""
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def create_session(arguments: Namespace, **properties: object) -> SparkSession:
    """Create a Spark session with the given properties. `--conf` values take precedence."""
    return build_session(settings=properties | dict(arguments.conf))


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise ArgumentTypeError(f"expected NAME=VALUE, found {text!r}")
    return name, value
