"""Batch job commands. Settings come from a TOML file, command-line options, or both."""

from __future__ import annotations

import json
import tomllib
from argparse import Namespace
from pathlib import Path
from typing import Any

from cabstand.cli.arguments import (
    AddParser,
    add_command,
    add_key_value_option,
    create_session,
)
from cabstand.errors import CheckError, SettingsError
from cabstand.plans.batch import BatchJob, RunStatus
from cabstand.plans.settings import STORES, BatchSettings
from cabstand.scratch import cached


def add_commands(add_parser: AddParser) -> None:
    for command in (run, resume, status, reconcile, refresh):
        parser = add_command(add_parser, command.__name__, command)
        parser.add_argument(
            "--settings", type=Path, help="a TOML file; options win over it"
        )
        parser.add_argument(
            "--trips", action="append", help="a glob pattern of trip files"
        )
        parser.add_argument("--zones", help="the zone lookup, a CSV file")
        parser.add_argument(
            "--output", help="the folder, namespace or dataset of the tables"
        )
        parser.add_argument(
            "--store", choices=STORES, help="what kind of place the output is"
        )
        parser.add_argument("--format", help="the Spark data source of the tables")
        parser.add_argument(
            "--run-log", help="the folder in which runs note their progress"
        )
        add_key_value_option(
            parser, "--table", "another name for one of the five tables"
        )
        add_key_value_option(parser, "--option", "an option of the data source")


def run(arguments: Namespace) -> None:
    """Overwrite the fact table and the four reports."""
    _report_last_run(_create_job(arguments).run())


def resume(arguments: Namespace) -> None:
    """Resume an interrupted run, or start a new one if the inputs have changed."""
    _report_last_run(_create_job(arguments).resume())


def status(arguments: Namespace) -> None:
    """Show the status of the last run, and fail if it did not finish."""
    _report_last_run(_create_job(arguments).status())


def reconcile(arguments: Namespace) -> None:
    """Reconcile the stored reports against the stored fact table, and fail on any mismatch."""
    with cached(_create_job(arguments).warehouse.reconcile()) as reconciliation_df:
        reconciliation_df.show(truncate=False)
        mismatched_reports = [
            row.report for row in reconciliation_df.collect() if not row.balanced
        ]
    if mismatched_reports:
        raise CheckError(f"reports that do not add up: {', '.join(mismatched_reports)}")


def refresh(arguments: Namespace) -> None:
    """Rebuild the four reports from the stored fact table, for example after a backfill."""
    _create_job(arguments).warehouse.publish_reports(
        on_stored=lambda table: print(f"stored {table}")
    )


def _create_job(arguments: Namespace) -> BatchJob:
    config = _load_settings(arguments.settings) if arguments.settings else {}
    spark_conf = config.pop("spark", {})
    for name in ("trips", "zones", "output", "store", "format", "run_log"):
        if override := getattr(arguments, name):
            config[name] = override
    config["tables"] = config.get("tables", {}) | dict(arguments.table)
    config["options"] = config.get("options", {}) | dict(arguments.option)
    settings = BatchSettings.from_mapping(config)
    return BatchJob(create_session(arguments, **spark_conf), settings)


def _load_settings(path: Path) -> dict[str, Any]:
    try:
        return tomllib.loads(path.read_text("utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read the settings in {path}: {error}") from error


def _report_last_run(last_run: RunStatus) -> None:
    print(json.dumps({**last_run._asdict(), "finished": last_run.finished}))
    if not last_run.finished:
        raise CheckError(
            "there is no finished run, so the tables may be missing or mixed"
        )
