"""Commands that run a streaming job against a landing directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from cabstand.cli.arguments import AddParser, add_command, create_session
from cabstand.errors import SettingsError
from cabstand.schema import DELIVERIES
from cabstand.sources.zone_csv import read_zone_file
from cabstand.streaming.aggregates import (
    LiveBoroughDemand,
    LiveHourlyStats,
    LiveTopRoutes,
)
from cabstand.streaming.job import file_stream, trip_stream
from cabstand.streaming.lateness import LatenessRouter
from cabstand.streaming.records import DistinctRecords, LiveFact, RefundMatches
from cabstand.streaming.spells import ZoneSessionJob

JOBS_WITH_ZONES = {
    "trips_cleaned": LiveFact,
    "hourly_stats": LiveHourlyStats,
    "sliding_demand": LiveBoroughDemand,
}
JOBS = {
    **JOBS_WITH_ZONES,
    "top_routes": LiveTopRoutes,
    "dedup_trips": DistinctRecords,
    "busy_spells": ZoneSessionJob,
    "refund_matches": RefundMatches,
}


def add_commands(add_parser: AddParser) -> None:
    parser = add_command(add_parser, "stream", stream)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("landing", help="the folder in which Parquet trip files land")
    parser.add_argument("--zones", help="the zone lookup, a CSV file")
    _add_job_arguments(parser)

    parser = add_command(add_parser, "route-late", route_late)
    parser.add_argument(
        "notices", help="the folder in which rows of the delivery log land"
    )
    parser.add_argument("landing", help="a folder with the table `landed_trips`")
    _add_job_arguments(parser)


def _add_job_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("output", help="the folder of the job's tables and checkpoint")
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one batch"
    )


def stream(arguments: Namespace) -> None:
    """Update a table incrementally as trip files arrive, resuming from the last checkpoint."""
    needs_zones = arguments.job in JOBS_WITH_ZONES
    if needs_zones and not arguments.zones:
        raise SettingsError(f"{arguments.job} needs --zones")
    spark = create_session(arguments)
    lookup_dfs = [read_zone_file(spark, arguments.zones)] if needs_zones else []
    job = JOBS[arguments.job](spark, arguments.output, *lookup_dfs)
    trips_df = trip_stream(spark, arguments.landing, arguments.files_per_batch)
    job.start(trips_df, arguments.every).awaitTermination()


def route_late(arguments: Namespace) -> None:
    """Route the trips in each logged delivery to the live, late or future-dated table."""
    spark = create_session(arguments)
    router = LatenessRouter(spark, arguments.output, arguments.landing)
    deliveries_df = file_stream(
        spark, arguments.notices, DELIVERIES, arguments.files_per_batch
    )
    router.start(deliveries_df, arguments.every).awaitTermination()
