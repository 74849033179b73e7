"""Run a corpus query over a data folder and write the result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from cabstand.llm import queries, recipe


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m cabstand.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
            recipe.add_folder_arguments(subparser).set_defaults(query=query)
    arguments = parser.parse_args(argv)
    recipe.store(arguments.query, arguments.data, arguments.output)


if __name__ == "__main__":
    main()
