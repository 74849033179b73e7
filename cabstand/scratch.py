"""Scratch storage that is shared by all executors and survives executor loss.

All scratch data is stored under the directory configured in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cabstand.errors import SettingsError
from cabstand.files import HadoopFileSystem, literal_pattern

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class _ScratchSpace:
    """Manages one lazily created scratch directory under each shared directory in use."""

    def __init__(self) -> None:
        self._folders: dict[str, tuple[HadoopFileSystem, str]] = {}
        self._lock = threading.Lock()

    def folder(self, spark: SparkSession) -> str:
        with self._lock:
            shared_dir = shared_folder(spark)
            if shared_dir not in self._folders:
                fs = HadoopFileSystem(spark)
                self._folders[shared_dir] = fs, fs.make_folder(shared_dir, "cabstand")
            return self._folders[shared_dir][1]

    def discard(self) -> None:
        for fs, scratch_dir in self._folders.values():
            fs.discard_folder(scratch_dir)


# A stack: the process-wide scratch space, then one per active `scratch_space` context.
_scratch_spaces = [_ScratchSpace()]


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise SettingsError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabstand-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current scratch space."""
    return f"{_scratch_spaces[-1].folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space() -> Iterator[None]:
    """Use a new process-wide scratch space within the context and delete it on exit.

    DataFrames created in the context may read from it, so collect or write results before exiting.
    """
    _scratch_spaces.append(_ScratchSpace())
    try:
        yield
    finally:
        _scratch_spaces.pop().discard()


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to Parquet in the scratch space and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives the
    query planner accurate size statistics for choosing downstream join strategies.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(literal_pattern(path))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` within the context and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
