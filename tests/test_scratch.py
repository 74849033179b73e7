from __future__ import annotations

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cabstand import scratch
from cabstand.errors import SettingsError
from cabstand.files import HadoopFileSystem
from cabstand.parallel import run_concurrently
from tests.stops import InjectedFailure


def first_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = scratch.materialize(spark.range(3))
    assert first_file(materialized).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert materialized.count() == 3


def test_scratch_space_cleans_up_only_its_own_files(spark):
    outer_file = first_file(scratch.materialize(spark.range(3)))
    with scratch.scratch_space():
        inner_file = first_file(scratch.materialize(spark.range(3)))
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_discard_folder_rejects_externally_created_directory(spark, tmp_path):
    with pytest.raises(PermissionError):
        HadoopFileSystem(spark).discard_folder(str(tmp_path))
    assert tmp_path.exists()


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    results = run_concurrently(
        spark, [spark.range(2).count, lambda: context.getLocalProperty("owner")]
    )
    assert results == [2, "nightly"]


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    finished = []

    def fail():
        raise InjectedFailure

    def finish_later():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(InjectedFailure):
        run_concurrently(spark, [fail, finish_later])
    assert finished
