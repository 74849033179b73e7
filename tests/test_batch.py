from __future__ import annotations

import dataclasses

import pytest

from cabstand.errors import CheckError, InputError, SettingsError
from cabstand.plans.batch import BatchJob
from cabstand.plans.settings import BatchSettings
from cabstand.plans.warehouse import TABLES, Warehouse
from cabstand.schema import METER_RECORD, ZONES
from cabstand.sinks.stores import FolderStore
from tests.builders import (
    ZONE_ROWS,
    data_files,
    file_name,
    trip,
    varied_trips,
    write_file,
    write_zone_csv,
)
from tests.comparison import collect_sorted_rows
from tests.costs import measured
from tests.stops import InjectedFailure, stopping

MARCH = [trip()] * 100 + [trip(fare_amount=0.0), trip(seconds=18_000)]
APRIL = [trip("2023-04-04 12:00")] * 50


@pytest.fixture
def settings(tmp_path) -> BatchSettings:
    write_file(tmp_path / file_name("2023-03"), MARCH, METER_RECORD)
    zones_path = write_zone_csv(tmp_path / "zones.csv")
    return BatchSettings(
        (f"{tmp_path}/{file_name('*')}",), zones_path, str(tmp_path / "tables")
    )


def expected_summary(trips: int, dates: int) -> list[tuple]:
    """Return the expected summary of all five tables for default trips at noon on weekdays."""
    return [
        ("daily_summary", dates, trips, 18.0 * trips),
        ("driver_patterns", 1, trips, 18.0 * trips),
        ("hourly_stats", dates, trips, 18.0 * trips),
        ("trips_cleaned", trips, trips, 18.0 * trips),
        ("zone_revenue", 1, trips, 24.0 * trips),
    ]


def test_run_writes_five_tables_and_is_idempotent(spark, settings, tmp_path):
    custom_settings = dataclasses.replace(
        settings, format="orc", tables={"hourly_stats": "hours"}
    )
    job = BatchJob(spark, custom_settings)
    assert not job.status().finished
    assert job.run().row_counts == {
        "raw_rows": 102,
        "cleaned_rows": 101,
        "removed_rows": 1,
        "capped_rows": 1,
        "valid_rows": 100,
        "lookup_rows": 2,
        "final_rows": 100,
    }
    assert any((tmp_path / "tables" / "hours").glob("*.orc"))
    assert (tmp_path / "tables" / "trips_cleaned" / "pickup_date=2023-03-07").is_dir()
    assert job.run().number == 2
    assert collect_sorted_rows(job.summary()) == expected_summary(trips=100, dates=1)


@pytest.mark.parametrize("stored_before_stop", [0, 3])
def test_interrupted_run_is_reported_and_completes_on_resume(
    spark, settings, tmp_path, stored_before_stop
):
    class FailingStore(FolderStore):
        def _save(self, writer, name):
            if name in TABLES[stored_before_stop:]:
                raise InjectedFailure
            super()._save(writer, name)

    job = BatchJob(spark, settings)
    job.run()
    write_file(tmp_path / file_name("2023-04"), APRIL, METER_RECORD)
    with pytest.raises(InjectedFailure):
        BatchJob(spark, settings, FailingStore(spark, settings.output)).resume()
    assert job.status() == (2, TABLES[:stored_before_stop], None)
    with pytest.raises(CheckError, match="has not finished"):
        job.summary()

    completed_files = [
        data_files(f"{settings.output}/{table}")
        for table in TABLES[:stored_before_stop]
    ]
    status = job.resume()
    assert status.finished and status.number == 2
    assert collect_sorted_rows(job.summary()) == expected_summary(trips=150, dates=2)
    output_files = data_files(settings.output)
    assert all(table_files <= output_files for table_files in completed_files)
    assert job.resume() == status and data_files(settings.output) == output_files


def test_run_without_valid_trips_writes_empty_tables(spark, settings, tmp_path):
    invalid_path = write_file(tmp_path / "invalid.parquet", [trip(fare_amount=0.0)])
    job = BatchJob(spark, dataclasses.replace(settings, trips=(invalid_path,)))
    job.run()
    assert collect_sorted_rows(job.summary()) == [
        (table, 0, 0, 0.0) for table in sorted(TABLES)
    ]


def test_invalid_input_fails_before_any_write(spark, settings, tmp_path):
    with pytest.raises(InputError, match="no zone lookup"):
        BatchJob(
            spark, dataclasses.replace(settings, zones=f"{tmp_path}/absent.csv")
        ).run()
    write_file(tmp_path / file_name("wrong"), ZONE_ROWS, ZONES)
    with pytest.raises(InputError, match="wrong.parquet lacks required columns"):
        BatchJob(spark, settings).run()
    assert not (tmp_path / "tables").exists()


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"zones": None, "output": ""}, "missing settings: zones, output"),
        ({"store": "catalog"}, "missing settings: run_log"),
        ({"store": "drawer"}, "unknown store drawer"),
        ({"ouptut": "typo"}, "unknown setting ouptut"),
        ({"limits": {"tip": 5}}, "unknown limit tip"),
        ({"tables": {"weekly": "w"}}, "unknown table weekly"),
        ({"tables": {"hourly_stats": "daily_summary"}}, "a name of its own"),
        ({"tables": {"hourly_stats": ""}}, "not a table name"),
        ({"tables": {"hourly_stats": "../elsewhere"}}, "not a table name"),
    ],
)
def test_invalid_settings_are_rejected(changes, message):
    with pytest.raises(SettingsError, match=message):
        BatchSettings.from_mapping(
            {"trips": "t", "zones": "z", "output": "o"} | changes
        )


def test_run_shuffles_trips_before_enrichment(spark, settings, tmp_path):
    write_file(tmp_path / file_name("varied"), varied_trips(3000), METER_RECORD)
    job = BatchJob(spark, settings)
    with measured(spark) as run_metrics, stopping(Warehouse, "publish_reports"):
        job.run()
    with measured(spark) as enriched_metrics:
        job.warehouse.store.write(
            job.warehouse.fact(), "copy", partition_by=["pickup_date"]
        )
    assert enriched_metrics.written_rows == 3100
    assert run_metrics.shuffled_bytes < 0.6 * enriched_metrics.shuffled_bytes
