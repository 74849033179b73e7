from __future__ import annotations

import json
import tomllib
from pathlib import Path

import pytest

from cabstand import catalog
from cabstand.cli import arguments, main
from cabstand.plans.settings import BatchSettings
from cabstand.trips.rules import DEFAULT_LIMITS
from tests.builders import (
    ZONE_ROWS,
    delivery,
    file_name,
    trip,
    write_data_folder,
    write_file,
    write_zone_csv,
)
from tests.comparison import collect_sorted_rows

PROJECT = Path(__file__).parent.parent


@pytest.fixture
def properties(spark, monkeypatch) -> dict:
    """Patch the CLI to use the test SparkSession and capture the Spark properties it requests."""
    captured_conf = {}

    def build_session(conf):
        captured_conf.update(conf)
        return spark

    monkeypatch.setattr(arguments, "build_session", build_session)
    return captured_conf


@pytest.fixture
def cabstand(properties, capsys):
    """Provide a CLI runner that checks the exit status and returns stdout (stderr on failure)."""

    def run_cli(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


def test_batch_run_and_table_maintenance_commands(
    spark, cabstand, properties, tmp_path
):
    deliveries = [delivery(1, file_name("late"), "2023-08-01")]
    data_dir = write_data_folder(
        tmp_path, [trip()], deliveries=deliveries, landed=[trip(delivery_id=1)]
    )
    zones_path = write_zone_csv(tmp_path / "zones.csv")
    (tmp_path / "job.toml").write_text(
        f'trips = "{data_dir}/trips.parquet"\nzones = "{zones_path}"\n[spark]\n"a.b" = 1\n"a.c" = 2'
    )
    job_args = ("--settings", tmp_path / "job.toml", "--output", tmp_path / "out")
    job_args += ("--table", "trips_cleaned=fact")
    fact_path = tmp_path / "out" / "fact"

    assert "no finished run" in cabstand("status", *job_args, status=1)
    run_output = cabstand("--conf", "a.c=3", "run", *job_args)
    assert json.loads(run_output)["row_counts"]["final_rows"] == 1
    assert properties == {"a.b": 1, "a.c": "3"}
    assert cabstand("resume", *job_args) == cabstand("status", *job_args) == run_output

    assert "loaded 1 files" in cabstand("ingest", data_dir, tmp_path / "raw")
    assert "applied 1 files" in cabstand(
        "backfill", data_dir, fact_path, "--zones", zones_path
    )
    new_zones_path = write_zone_csv(
        tmp_path / "new.csv", [(1, "Harbour", "Quays", "Core"), ZONE_ROWS[1]]
    )
    assert "rewrote 1 dates" in cabstand(
        "relabel", fact_path, "--built-with", zones_path, "--zones", new_zones_path
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(fact_path)), "pickup_zone")
        == [("Quays",)] * 2
    )
    assert "do not add up: hourly_stats" in cabstand("reconcile", *job_args, status=1)
    cabstand("refresh", *job_args)
    assert "false" not in cabstand("reconcile", *job_args)

    assert "rewrote 1 dates" in cabstand("rollback", fact_path, 0)
    assert (
        cabstand("history", fact_path)
        == "0 build\n1 backfill 1\n2 relabel\n3 rollback\n"
    )
    assert "rewrote 0 dates" in cabstand("compact", fact_path)
    assert "read 1 dates" in cabstand("sync-reports", fact_path, tmp_path / "out")
    assert "false" not in cabstand("reconcile", *job_args)


def test_reports_missing_or_unreadable_settings(cabstand, tmp_path):
    assert "missing settings: trips, output" in cabstand(
        "run", "--zones", "z.csv", status=1
    )
    missing_path = tmp_path / "absent.toml"
    assert "cannot read the settings" in cabstand(
        "run", "--settings", missing_path, status=1
    )


def test_stream_processes_available_data_and_exits(spark, cabstand, tmp_path):
    write_file(tmp_path / "landing" / file_name("a"), [trip(), trip()])
    folders = tmp_path / "landing", tmp_path / "job"
    assert "needs --zones" in cabstand("stream", "hourly_stats", *folders, status=1)
    cabstand("stream", "dedup_trips", *folders)
    assert spark.read.parquet(f"{tmp_path}/job/distinct_trips").count() == 1


def test_query_supports_show_save_and_explain(spark, cabstand, tmp_path):
    query_args = ("query", "month_hour_counts", write_data_folder(tmp_path, [trip()]))
    assert "|12 " in cabstand(*query_args, "--set", "month=3")
    cabstand(*query_args, "--set", "month=3", "--save", tmp_path / "hours")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/hours")) == [(12, 1)]
    assert "rangepartitioning" in cabstand(
        *query_args, "--set", "regroup=true", "--explain"
    )
    assert "takes month, regroup, not year" in cabstand(
        *query_args, "--set", "year=1", status=1
    )


def test_error_identifies_missing_table(cabstand, tmp_path):
    assert "trips.parquet" in cabstand("query", "clean_trips", tmp_path, status=1)
    zone_args = ("--zones", write_zone_csv(tmp_path / "zones.csv"))
    stderr = cabstand(
        "backfill", write_data_folder(tmp_path), tmp_path / "typo", *zone_args, status=1
    )
    assert "no fact table" in stderr


def test_every_query_is_listed_and_documented(cabstand):
    listing = cabstand("list")
    readme = (PROJECT / "README.md").read_text("utf-8")
    for name in catalog.get_all_queries():
        assert f"  {name} " in listing and f"`{name}`" in readme


def test_example_settings_are_valid():
    config = tomllib.loads((PROJECT / "examples" / "batch.toml").read_text("utf-8"))
    del config["spark"]
    assert BatchSettings.from_mapping(config).limits == DEFAULT_LIMITS
