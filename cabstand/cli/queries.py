"""Commands to list the available queries and run one against a data directory."""

from __future__ import annotations

import inspect
import json
from argparse import Namespace
from typing import Any

from cabstand import catalog
from cabstand.cli.arguments import (
    AddParser,
    add_command,
    add_key_value_option,
    create_session,
)
from cabstand.errors import SettingsError


def add_commands(add_parser: AddParser) -> None:
    add_command(add_parser, "list", list_queries)

    parser = add_command(add_parser, "query", run_query)
    parser.add_argument("name", choices=catalog.get_all_queries(), metavar="NAME")
    parser.add_argument("data_dir", help="the data folder")
    add_key_value_option(
        parser, "--set", "a parameter of the query, such as month=3 or output=FOLDER"
    )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print so many rows"
    )
    output_group.add_argument(
        "--save", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )
    output_group.add_argument(
        "--explain", action="store_true", help="print the plan of the result"
    )


def list_queries(arguments: Namespace) -> None:
    """List all queries with a short description of each."""
    for topic in catalog.TOPICS:
        print(topic)
        for name, query in catalog.get_topic_queries(topic).items():
            print(f"  {name:<31}{inspect.getdoc(query).splitlines()[0]}")


def run_query(arguments: Namespace) -> None:
    """Run a query against a data directory."""
    query = catalog.get_all_queries()[arguments.name]
    parameters = {name: _parse_scalar(text) for name, text in arguments.set}
    _, _, *accepted = inspect.signature(query).parameters
    if unknown := sorted(set(parameters).difference(accepted)):
        expected = ", ".join(accepted) or "no parameters"
        raise SettingsError(
            f"{arguments.name} takes {expected}, not {', '.join(unknown)}"
        )

    result_df = query(create_session(arguments), arguments.data_dir, **parameters)
    if arguments.explain:
        result_df.explain("formatted")
    elif arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.show, truncate=False)


def _parse_scalar(text: str) -> Any:
    """Parse `text` as JSON (such as a number or boolean), falling back to the raw string."""
    try:
        return json.loads(text)
    except ValueError:
        return text
