"""Commands that keep stored tables current between batch runs."""

from __future__ import annotations

from argparse import Namespace

from cabstand.cli.arguments import AddParser, add_command, create_session
from cabstand.maintenance.fact_table import FactTable
from cabstand.maintenance.report_sync import SyncedReports
from cabstand.plans.ingest import RawTable, ingest
from cabstand.sinks.table import TARGET_FILE_BYTES
from cabstand.sources.dataset import Dataset
from cabstand.sources.deliveries import Delivery
from cabstand.sources.zone_csv import read_zone_file

_LANDING_HELP = "a folder with the tables `deliveries` and `landed_trips`"
_FACT_TABLE_HELP = "the Parquet folder of the fact table"
_ZONES_HELP = "the zone lookup, a CSV file"


def add_commands(add_parser: AddParser) -> None:
    parser = add_command(add_parser, "ingest", load)
    parser.add_argument("landing", help=_LANDING_HELP)
    parser.add_argument("raw_table", help="the folder of the raw table")

    parser = add_command(add_parser, "ingest-files", load_files)
    parser.add_argument("landing", help="a folder of Parquet trip files")
    parser.add_argument("raw_table", help="the folder of the raw table")

    parser = add_command(add_parser, "backfill", backfill)
    parser.add_argument("landing", help=_LANDING_HELP)
    parser.add_argument("fact_table", help=_FACT_TABLE_HELP)
    parser.add_argument("--zones", required=True, help=_ZONES_HELP)

    parser = add_command(add_parser, "relabel", relabel)
    parser.add_argument("fact_table", help=_FACT_TABLE_HELP)
    parser.add_argument("--zones", required=True, help=_ZONES_HELP)
    parser.add_argument(
        "--built-with", required=True, help="the lookup of the batch run"
    )

    parser = add_command(add_parser, "compact", compact)
    parser.add_argument("fact_table", help=_FACT_TABLE_HELP)
    parser.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="the target size"
    )

    parser = add_command(add_parser, "history", history)
    parser.add_argument("fact_table", help=_FACT_TABLE_HELP)

    parser = add_command(add_parser, "rollback", rollback)
    parser.add_argument("fact_table", help=_FACT_TABLE_HELP)
    parser.add_argument(
        "version", type=int, help="the version to restore, as `history` shows it"
    )

    parser = add_command(add_parser, "sync-reports", sync_reports)
    parser.add_argument("fact_table", help=_FACT_TABLE_HELP)
    parser.add_argument("output", help="the folder of the four reports")


def load(arguments: Namespace) -> None:
    """Load each newly delivered trip file into the raw table exactly once."""
    _print_deliveries(
        "loaded",
        ingest(create_session(arguments), arguments.landing, arguments.raw_table),
    )


def load_files(arguments: Namespace) -> None:
    """Load each new, complete trip file in a folder into the raw table exactly once."""
    file_names = RawTable(create_session(arguments), arguments.raw_table).load_files(
        arguments.landing
    )
    print(f"loaded {len(file_names)} files", *file_names, sep="\n  ")


def backfill(arguments: Namespace) -> None:
    """Backfill the fact table with the latest version of every delivered file."""
    spark = create_session(arguments)
    landing = Dataset(spark, arguments.landing)
    zones = read_zone_file(spark, arguments.zones)
    fact_table = FactTable(spark, arguments.fact_table)
    _print_deliveries(
        "applied",
        fact_table.backfill(landing.deliveries(), landing.landed_trips(), zones),
    )


def relabel(arguments: Namespace) -> None:
    """Update the zone names in the fact table from a new lookup."""
    spark = create_session(arguments)
    old_zones, new_zones = (
        read_zone_file(spark, path) for path in (arguments.built_with, arguments.zones)
    )
    print(
        f"rewrote {len(FactTable(spark, arguments.fact_table).relabel(old_zones, new_zones))} dates"
    )


def compact(arguments: Namespace) -> None:
    """Compact the small files in each date partition of the fact table."""
    fact_table = FactTable(create_session(arguments), arguments.fact_table)
    print(f"rewrote {len(fact_table.compact(arguments.file_bytes))} dates")


def history(arguments: Namespace) -> None:
    """List each version of the fact table with its operation and delivery IDs."""
    for version in FactTable(create_session(arguments), arguments.fact_table).history():
        print(version.number, version.made_by, *version.delivery_ids)


def rollback(arguments: Namespace) -> None:
    """Restore an earlier version of the fact table as a new version."""
    fact_table = FactTable(create_session(arguments), arguments.fact_table)
    print(f"rewrote {len(fact_table.roll_back(arguments.version))} dates")


def sync_reports(arguments: Namespace) -> None:
    """Sync the four reports with the fact table, reading only changed date partitions."""
    spark = create_session(arguments)
    reports = SyncedReports(
        spark, FactTable(spark, arguments.fact_table), arguments.output
    )
    print(f"read {len(reports.sync())} dates")


def _print_deliveries(action: str, deliveries: list[Delivery]) -> None:
    print(f"{action} {len(deliveries)} files")
    for delivery in deliveries:
        print(f"  {delivery.source_file} (delivery {delivery.delivery_id})")
