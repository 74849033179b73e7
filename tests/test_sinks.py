from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from cabstand.errors import InputError, SettingsError
from cabstand.files import HadoopFileSystem
from cabstand.plans.settings import BatchSettings
from cabstand.schema import PICKUP, TRIPS
from cabstand.sinks.ledger import Ledger
from cabstand.sinks.open_files import (
    MAX_OPEN_FILES,
    OPEN_FILES_SETTING,
    repartition_for_write,
    unsorted_writes,
)
from cabstand.sinks.stores import CatalogStore, FolderStore
from cabstand.sinks.table import Partitioning, StoredTable
from tests.builders import (
    data_files,
    frame,
    trip,
    varied_trips,
    write_file,
    zones_frame,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.costs import measured
from tests.stops import stopping


@pytest.fixture(params=["orc folder", "catalog"])
def store(request, spark, tmp_path):
    if request.param == "catalog":
        return CatalogStore(spark, "default")
    return FolderStore(spark, str(tmp_path), "orc", {"compression": "zlib"})


def test_save_modes(spark, store):
    old_df, new_df = (
        frame(spark, [trip(fare_amount=fare, vendorid=None)]) for fare in (1.0, 2.0)
    )
    store.write(old_df, "fares")
    store.write(new_df, "fares", "ignore")
    with pytest.raises(AnalysisException):
        store.write(new_df, "fares", "error")
    assert_same_rows(store.read("fares"), old_df)
    store.write(new_df, "fares", "append")
    assert_same_rows(store.read("fares"), old_df.union(new_df))
    assert_same_rows(store.replace(new_df, "fares"), new_df)
    with pytest.raises(SettingsError, match="save mode"):
        store.write(new_df, "fares", "upsert")


def test_overwrite_removes_existing_partitions(spark, store, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    store.write(frame(spark, [trip(vendorid=1)]), "vendors", partition_by=["vendorid"])
    new_df = frame(spark, [trip(vendorid=2)])
    assert_same_rows(store.replace(new_df, "vendors", ["vendorid"]), new_df)


def test_write_splits_only_skewed_partitions_across_tasks(spark, tmp_path, setting):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    df = spark.range(400_000, numPartitions=8).selectExpr(
        "sign(id % 999) AS day", "7 AS fare"
    )
    FolderStore(spark, str(tmp_path)).write(df, "days", partition_by=["day"])
    assert len(data_files(tmp_path / "days" / "day=0.0")) == 1
    assert len(data_files(tmp_path / "days" / "day=1.0")) == 8


def test_connector_receives_table_name_options_and_save_mode(spark, tmp_path):
    options_file = tmp_path / "receipt.json"

    class NoOpWriter(DataSourceWriter):
        def write(self, rows):
            return WriterCommitMessage()

    class MadeUpWarehouse(DataSource):
        def writer(self, schema, overwrite):
            options_file.write_text(
                json.dumps({**self.options, "overwrite": overwrite})
            )
            return NoOpWriter()

    spark.dataSource.register(MadeUpWarehouse)
    settings = BatchSettings(
        ("trips",),
        "zones",
        "city.taxis",
        "connector",
        "MadeUpWarehouse",
        options={"staging": "somewhere", "expiry": "never"},
        table_options={"trips_cleaned": {"expiry": "5y"}},
        partition_option="split",
        tables={"trips_cleaned": "fact"},
        run_log="runs",
    )
    store = settings.open_store(spark)
    common_options = {"staging": "somewhere", "overwrite": True}
    store.write(zones_frame(spark), "fact", partition_by=["borough"])
    expected = {"table": "city.taxis.fact", "expiry": "5y", "split": "borough"}
    assert json.loads(options_file.read_text()) == common_options | expected
    store.write(zones_frame(spark), "zone_revenue")
    expected = {"table": "city.taxis.zone_revenue", "expiry": "never"}
    assert json.loads(options_file.read_text()) == common_options | expected


def test_ledger_accepts_arbitrary_keys_and_rejects_duplicates(spark, tmp_path):
    Ledger(spark, str(tmp_path)).record("../a b:*é", rows=3)
    reopened = Ledger(spark, str(tmp_path))
    assert reopened.keys() == ["../a b:*é"] and reopened.facts("../a b:*é") == {
        "rows": 3
    }
    with pytest.raises(FileExistsError):
        reopened.record("../a b:*é", rows=4)
    assert collect_sorted_rows(reopened.to_frame("rows int")) == [(3,)]


@pytest.fixture
def two_days(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path / "days [a]"), TRIPS, Partitioning.by_date(PICKUP)
    )
    table.overwrite(frame(spark, [trip("2023-03-01"), trip("2023-03-02")]))
    return table


def doubled(rows):
    return rows.union(rows)


def stored_pickup_days(table: StoredTable) -> list[int]:
    return [pickup.day for (pickup,) in collect_sorted_rows(table.read(), PICKUP)]


def test_update_is_idempotent_and_rewrites_only_target_partitions(two_days):
    day1_files, day2_files = (
        data_files(f"{two_days.path}/pickup_date=2023-03-0{n}") for n in (1, 2)
    )
    for _ in range(2):
        two_days.update("double", ["2023-03-01"], doubled)
    assert stored_pickup_days(two_days) == [1, 1, 2]
    assert day2_files and day2_files < data_files(two_days.path)
    assert [file.name for file in data_files(f"{two_days.path}/_changes")] == [
        day1_files.pop().name
    ]


def test_update_publishes_staged_files_without_rewriting(two_days):
    with stopping(StoredTable, "_finish"):
        two_days.update("double", ["2023-03-01"], doubled)
    (staged,) = data_files(f"{two_days.path}/_changes")
    two_days.recover()
    (published,) = data_files(f"{two_days.path}/pickup_date=2023-03-01")
    assert published.name == staged.name


def test_update_drops_emptied_partition(two_days):
    two_days.update(
        "clear", ["2023-03-01"], lambda rows: rows.filter("fare_amount < 0")
    )
    assert stored_pickup_days(two_days) == [2]
    assert not Path(two_days.path, "pickup_date=2023-03-01").exists()


@pytest.mark.parametrize("rename", range(1, 7))
def test_interrupted_update_is_atomic_and_applies_once_on_retry(
    spark, two_days, rename
):
    def update():
        dates = ["2023-03-01", "2023-03-02", "2023-03-03"]
        day3_df = frame(spark, [trip(dates[2])])
        two_days.update(
            "mix",
            dates,
            lambda df: doubled(df.filter(f"day({PICKUP}) = 1")).union(day3_df),
        )

    with stopping(HadoopFileSystem, "rename", at_call=rename):
        update()
    assert stored_pickup_days(two_days) == [1, 2]
    update()
    assert stored_pickup_days(two_days) == [1, 1, 3] and two_days.version == 1


@pytest.mark.parametrize("rename", range(1, 5))
def test_interrupted_append_is_atomic_and_applies_once_on_retry(
    spark, two_days, rename
):
    new_df = frame(spark, [trip("2023-03-02"), trip("2023-03-03")])
    with stopping(HadoopFileSystem, "rename", at_call=rename):
        two_days.append("more", new_df)
    assert stored_pickup_days(two_days) == [1, 2]
    two_days.append("more", new_df)
    assert stored_pickup_days(two_days) == [1, 2, 2, 3]


def test_all_previous_versions_remain_readable(spark, two_days):
    two_days.append("a", frame(spark, [trip("2023-03-02"), trip("2023-03-03")]))
    two_days.update(
        "b", ["2023-03-01", "2023-03-02"], lambda df: df.filter(f"day({PICKUP}) = 2")
    )
    two_days.append("c", frame(spark, [trip("2023-03-01"), trip("2023-03-02")]))
    two_days.compact()
    snapshots = [
        collect_sorted_rows(two_days.read_version(version), PICKUP)
        for version in range(5)
    ]
    days = ["".join(str(pickup.day) for (pickup,) in rows) for rows in snapshots]
    assert days == ["12", "1223", "223", "12223", "12223"]
    with pytest.raises(InputError, match="versions 0 to 4"):
        two_days.read_version(5)


def test_version_range_read_scans_each_file_once(spark, two_days):
    def make_trips(*days, **overrides):
        return frame(spark, [trip(f"2023-03-0{day}", **overrides) for day in days])

    two_days.append("a", make_trips(2, 3, 3, vendorid=None))
    two_days.replace_rows("b", col("vendorid") == 1, make_trips(2, 4, vendorid=2))
    two_days.append("c", make_trips(1, 4, vendorid=3))
    two_days.compact()
    with stopping(HadoopFileSystem, "rename", at_call=4):
        two_days.update("d", ["2023-03-01", "2023-03-02"], doubled)
    snapshot_rows = [
        (version, *row)
        for version in range(5)
        for row in two_days.read_version(version).select(PICKUP, "vendorid").collect()
    ]
    for first, last, expected_rows_read in [(0, 4, 13), (1, 3, 9), (2, 2, 5)]:
        with measured(spark) as metrics:
            versions_df = two_days.read_version(first, until=last)
            rows = versions_df.select("version", PICKUP, "vendorid").collect()
        assert Counter(rows) == Counter(
            row for row in snapshot_rows if first <= row[0] <= last
        )
        assert metrics.read_rows == expected_rows_read
    with pytest.raises(InputError, match="not 3 to 5"):
        two_days.read_version(3, until=5)


def test_update_rejects_rows_outside_target_partitions(spark, two_days):
    other_partition_df = frame(spark, [trip("2023-03-02")] * 2)
    with pytest.raises(ValueError, match="2023-03-02"):
        two_days.update("stray", ["2023-03-01"], lambda rows: other_partition_df)
    two_days.recover()
    assert stored_pickup_days(two_days) == [1, 2]


def test_append_does_not_publish_orphaned_task_output(spark, two_days, tmp_path):
    task_dir = "_temporary/0/task_202301010000_0001_m_000000"
    write_file(
        Path(two_days.path, task_dir, "pickup_date=2023-03-07/left.parquet"), [trip()]
    )
    two_days.append("more", frame(spark, [trip()]))
    assert stored_pickup_days(two_days) == [1, 2, 7]

    write_file(tmp_path / "plain" / task_dir / "left.parquet", [trip()])
    store = FolderStore(spark, str(tmp_path))
    store.write(frame(spark, [trip()]), "plain", "append")
    assert store.read("plain").count() == 1


def test_compaction_rewrites_only_partitions_with_excess_files(spark, two_days):
    day1_files = data_files(f"{two_days.path}/pickup_date=2023-03-01")
    for change_id in "ab":
        two_days.append(change_id, frame(spark, [trip("2023-03-02")]))
    assert two_days.compact(spare_files=2) == two_days.compact(target_bytes=100) == []
    assert two_days.compact() == ["2023-03-02"]
    assert collect_sorted_rows(two_days.file_counts(), "files") == [(1,), (1,)]
    assert stored_pickup_days(two_days) == [1, 2, 2, 2] and day1_files < data_files(
        two_days.path
    )
    assert two_days.compact() == []


def test_compaction_refreshes_file_counts_after_recovery(spark, two_days):
    stale_counts = two_days.file_counts()
    with stopping(StoredTable, "_finish"):
        two_days.append("more", frame(spark, [trip("2023-03-02")]))
    assert two_days.compact(counts=stale_counts) == ["2023-03-02"]
    assert stored_pickup_days(two_days) == [1, 2, 2]


def test_compaction_repeats_until_file_count_converges(spark, two_days):
    for part in range(4):
        two_days.append(
            f"part-{part}", frame(spark, [trip(extra=part + n / 4) for n in range(3)])
        )
    partition_dir = f"{two_days.path}/pickup_date=2023-03-07"
    target_bytes = sum(file.stat().st_size for file in data_files(partition_dir)) - 1
    assert (
        two_days.compact(target_bytes) == ["2023-03-07"]
        and len(data_files(partition_dir)) == 1
    )


@pytest.mark.parametrize(("own", "within"), [(0, MAX_OPEN_FILES), (3, 3)])
def test_unsorted_writes_restores_session_config_on_outermost_exit(
    spark, setting, own, within
):
    setting(OPEN_FILES_SETTING, own)
    with unsorted_writes(spark):
        with unsorted_writes(spark):
            assert int(spark.conf.get(OPEN_FILES_SETTING)) == within
        assert int(spark.conf.get(OPEN_FILES_SETTING)) == within
    assert int(spark.conf.get(OPEN_FILES_SETTING)) == own


@pytest.mark.parametrize("rename", range(1, 7))
def test_interrupted_replace_is_atomic_and_applies_once_on_retry(
    spark, two_days, rename
):
    def replace():
        two_days.replace_rows(
            "swap", col("vendorid") == 2, frame(spark, [trip("2023-03-04")])
        )

    stale_rows = [trip(f"2023-03-0{day}", vendorid=2) for day in (2, 3)]
    two_days.append(
        "more", frame(spark, [*stale_rows, trip("2023-03-02", vendorid=None)])
    )
    with stopping(HadoopFileSystem, "rename", at_call=rename):
        replace()
    assert stored_pickup_days(two_days) == [1, 2, 2, 2, 3]
    replace()
    assert stored_pickup_days(two_days) == [1, 2, 2, 4] and two_days.version == 2
    assert [
        ts.day for (ts,) in collect_sorted_rows(two_days.read_version(1), PICKUP)
    ] == [1, 2, 2, 2, 3]


def test_compaction_uses_one_task_per_output_file_without_sorting(spark, two_days):
    for change_id in "ab":
        two_days.append(
            change_id, frame(spark, [trip(f"2023-04-{day}") for day in range(10, 30)])
        )
    with measured(spark) as metrics:
        assert len(two_days.compact()) == 20
    assert (metrics.written_rows, metrics.writers, metrics.writer_memory) == (40, 20, 0)


def test_compaction_writes_multiple_files_when_partition_exceeds_target_size(
    spark, two_days
):
    rows = varied_trips(9000)[2::3]
    for part in range(4):
        two_days.append(f"part-{part}", frame(spark, rows[part::4]))
    partition_dir = f"{two_days.path}/pickup_date=2023-03-03"
    target_bytes = (
        sum(file.stat().st_size for file in data_files(partition_dir)) * 51 // 100
    )
    assert (
        two_days.compact(target_bytes) == ["2023-03-03"]
        and len(data_files(partition_dir)) == 2
    )
    assert_same_rows(two_days.read(["2023-03-03"]), frame(spark, rows))


@pytest.mark.parametrize(
    ("met", "stays"), [(MAX_OPEN_FILES - 1, True), (MAX_OPEN_FILES, False)]
)
def test_repartitions_only_when_task_reaches_open_file_limit(spark, met, stays):
    df = spark.range(0, 3 * met, numPartitions=3)
    assert (repartition_for_write(df, "id", 3 * met) is df) == stays
