"""Check how a store handles each save mode. Useful before switching a job to a new format."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cabstand.functions.numbers import or_zero
from cabstand.parallel import run_concurrently
from cabstand.sinks.stores import SAVE_MODES, TableStore
from cabstand.sources.deliveries import is_in_newest_file

_ALREADY_EXISTS_ERRORS = ("PATH_ALREADY_EXISTS", "TABLE_OR_VIEW_ALREADY_EXISTS")


def try_save_modes(df: DataFrame, store: TableStore) -> DataFrame:
    """For each save mode, report whether a second write is rejected and summarise the table."""
    is_latest = is_in_newest_file(df)
    try_mode = partial(
        _try_save_mode, store, df.filter(~is_latest), df.filter(is_latest)
    )
    results = run_concurrently(
        store.spark, (partial(try_mode, mode) for mode in SAVE_MODES)
    )
    return reduce(DataFrame.union, results)


def _try_save_mode(
    store: TableStore, earlier: DataFrame, last: DataFrame, mode: str
) -> DataFrame:
    table_name = f"trips_{mode}"
    store.write(earlier, table_name)
    is_rejected = _is_write_rejected(store, last, table_name, mode)
    file_counts_df = (
        store.read(table_name, earlier.schema).groupBy("source_file").count()
    )
    return file_counts_df.agg(
        lit(mode).alias("save_mode"),
        lit(is_rejected).alias("refused"),
        or_zero(F.sum("count")).alias("row_count"),
        count("source_file").alias("source_files"),
        F.max("source_file").alias("newest_file"),
    )


def _is_write_rejected(
    store: TableStore, df: DataFrame, table_name: str, mode: str
) -> bool:
    try:
        store.write(df, table_name, mode)
    except AnalysisException as error:
        if error.getCondition() not in _ALREADY_EXISTS_ERRORS:
            raise
        return True
    return False
