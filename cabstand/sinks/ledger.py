"""A persistent log of completed work that makes job reruns idempotent."""

from __future__ import annotations

import json
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from cabstand.files import HadoopFileSystem, literal_pattern
from cabstand.schema import empty_frame

_PREFIX, _SUFFIX = "entry-", ".json"


class Ledger:
    """A directory of small, write-once JSON entries, with one file per key."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._files = HadoopFileSystem(spark)

    def _path(self, key: str) -> str:
        return f"{self._folder}/{_PREFIX}{quote(key, safe='')}{_SUFFIX}"

    def __contains__(self, key: str) -> bool:
        return self._files.exists(self._path(key))

    def __len__(self) -> int:
        return self._files.count(self._folder, _PREFIX)

    def keys(self, prefix: str = "") -> list[str]:
        names = self._files.names(self._folder, _PREFIX + quote(prefix, safe=""))
        return sorted(
            unquote(name.removeprefix(_PREFIX).removesuffix(_SUFFIX)) for name in names
        )

    def record(self, key: str, **metadata: Any) -> None:
        self._files.write_text(self._path(key), json.dumps(metadata))

    def facts(self, key: str) -> dict[str, Any]:
        return json.loads(self._files.read_text(self._path(key)))

    def hand_over(self, key: str, target: Ledger) -> None:
        """Move an entry to the `target` ledger with a single rename."""
        self._files.rename(self._path(key), target._path(key))

    def to_frame(self, schema: str) -> DataFrame:
        """Read all entries into a DataFrame using the given DDL schema string."""
        if not self._files.exists(self._folder):
            return empty_frame(self._spark, schema)
        return self._spark.read.schema(schema).json(literal_pattern(self._folder))
