"""Route each delivery's trips by event time: on time, late or future-dated."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when
from pyspark.sql.streaming import DataStreamWriter

from cabstand.files import HadoopFileSystem, literal_pattern
from cabstand.functions.logic import first_matching_label, null_as_false
from cabstand.parallel import run_concurrently
from cabstand.schema import LANDED_TRIPS, PICKUP, empty_frame
from cabstand.sinks.ledger import Ledger
from cabstand.sources.dataset import Dataset
from cabstand.sources.deliveries import ARRIVAL_ORDER, is_complete
from cabstand.streaming.job import StreamJob
from cabstand.trips.rules import is_valid

ALLOWED_LATENESS = timedelta(days=7)
ARRIVAL_STATUSES = ("on_time", "late", "future", "invalid")

# One entry per delivery: the latest on-time pickup before and after it, and row counts by status.
_LEDGER_ENTRY_SCHEMA = ", ".join(
    ["delivery_id bigint", "latest_before timestamp_ntz", "latest_after timestamp_ntz"]
    + [f"{status}_rows bigint" for status in ARRIVAL_STATUSES]
)


class LatenessRouter(StreamJob):
    """Consumes a stream of delivery notifications and routes each delivery's rows by event time.

    The stream carries notifications rather than trips because a large delivery spans many files,
    which a file stream would split arbitrarily across batches. The rows are read from the
    `landed_trips` table in `landing`.

    The cutoff works like a watermark, with two differences: late rows are kept, and pickups after
    the delivery's arrival time, which are caused by clock errors, do not advance it.
    """

    def __init__(self, spark: SparkSession, folder: str, landing: str) -> None:
        super().__init__(spark, folder)
        self._landing = Dataset(spark, landing)
        self._routed = Ledger(spark, f"{folder}/routed_deliveries")
        self._latest: datetime | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self._latest = (
            self._routed.to_frame(_LEDGER_ENTRY_SCHEMA)
            .agg(F.max("latest_after"))
            .first()[0]
        )
        deliveries = stream.filter(is_complete()).select(*ARRIVAL_ORDER)
        return deliveries.writeStream.foreachBatch(self._route_batch)

    def read(self) -> DataFrame:
        """Return the cutoff applied to each delivery and its row counts by arrival status."""
        cutoff = (col("latest_before") - ALLOWED_LATENESS).alias("cutoff")
        count_cols = [f"{status}_rows" for status in ARRIVAL_STATUSES]
        return self._routed.to_frame(_LEDGER_ENTRY_SCHEMA).select(
            "delivery_id", cutoff, *count_cols
        )

    def trips(self, status: str) -> DataFrame:
        """Read the main table ('on_time') or one of the side outputs ('late', 'future')."""
        path = f"{self.folder}/trips/timing={status}"
        if not HadoopFileSystem(self.spark).exists(path):
            return empty_frame(self.spark, LANDED_TRIPS)
        stored_trips = self.spark.read.schema(LANDED_TRIPS).parquet(
            literal_pattern(path)
        )
        return stored_trips.select(*LANDED_TRIPS.names)

    def _route_batch(self, deliveries: DataFrame, batch_id: int) -> None:
        for arrived_at, delivery_id in sorted(deliveries.collect()):
            if str(delivery_id) not in self._routed:
                self._route(delivery_id, arrived_at)

    def _route(self, delivery_id: int, arrived_at: datetime) -> None:
        pickup = col(PICKUP)
        status = col("timing")
        max_pickup = _timestamp_ntz_literal(self._latest)
        status_conditions = {
            "invalid": ~null_as_false(is_valid()),
            "future": pickup > _timestamp_ntz_literal(arrived_at),
            "late": pickup < max_pickup - ALLOWED_LATENESS,
        }
        trips = self._landing.landed_trips().filter(col("delivery_id") == delivery_id)
        classified = trips.withColumn(
            "timing", first_matching_label(status_conditions, "on_time")
        )
        stats_df = classified.agg(
            greatest(max_pickup, F.max(when(status == "on_time", pickup))).alias(
                "latest"
            ),
            *(count_if(status == name).alias(name) for name in ARRIVAL_STATUSES),
        )
        stats, _ = run_concurrently(
            self.spark, [stats_df.first, partial(self._store, classified)]
        )
        self._routed.record(
            str(delivery_id),
            delivery_id=delivery_id,
            latest_before=_to_isoformat(self._latest),
            latest_after=_to_isoformat(stats.latest),
            **{f"{name}_rows": stats[name] for name in ARRIVAL_STATUSES},
        )
        self._latest = stats.latest

    def _store(self, trips: DataFrame) -> None:
        """Write valid trips idempotently by overwriting the delivery's partition in each table."""
        writer = trips.filter(is_valid()).write.partitionBy("timing", "delivery_id")
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self.folder}/trips")


def _to_isoformat(timestamp: datetime | None) -> str | None:
    return timestamp and timestamp.isoformat()


def _timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal; `lit` alone would apply the local time zone."""
    return lit(_to_isoformat(timestamp)).cast("timestamp_ntz")
