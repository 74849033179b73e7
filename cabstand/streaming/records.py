"""Record-level streaming jobs with exactly-once output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, every, isnotnull, lit, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from cabstand.maintenance.dates import is_on_dates
from cabstand.maintenance.fact_table import FactTable
from cabstand.parallel import run_concurrently
from cabstand.schema import METER_RECORD, PICKUP, RIDE_KEY, empty_frame
from cabstand.scratch import cached, materialize
from cabstand.sinks.table import Partitioning, StoredTable
from cabstand.streaming.job import TripJob
from cabstand.trips import rules
from cabstand.trips.fact import FACT_TABLE

BATCHES_PER_COMPACTION = 20
_SPARE_FILES = 7

_BILLING_SCHEMA = StructType(
    [METER_RECORD[name] for name in (*RIDE_KEY, "fare_amount")]
)


class LiveFact(TripJob):
    """Cleans and enriches incoming trips and appends them to a fact table.

    `table` can be relabelled, backfilled, compacted or rolled back whenever the job is idle.
    """

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame) -> None:
        super().__init__(spark, folder)
        self._zones = zones
        self.table = FactTable(spark, f"{folder}/{FACT_TABLE}")

    def take(self, trips: DataFrame, batch_id: int) -> None:
        self.table.append(f"batch-{batch_id}", trips, self._zones)

    def read(self) -> DataFrame:
        return self.table.read()


class RecordSet:
    """An append-only table with hash-based membership lookups.

    Each record is stored with a hash. A lookup scans only that column, pruned to the partitions
    of the input records. Full records are read and compared only where a hash matches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: StructType,
        partitioning: Partitioning,
    ) -> None:
        self._layout = layout
        self._partitioning = partitioning
        self._hash = xxhash64(*layout.names).alias("record_hash")
        partition_df = empty_frame(spark, layout).select(
            partitioning.value.alias(partitioning.name)
        )
        schema = StructType(
            [*layout, StructField("record_hash", LongType()), *partition_df.schema]
        )
        self._table = StoredTable(spark, path, schema, partitioning)

    def read(self) -> DataFrame:
        return self._table.read().select(*self._layout.names)

    def add(self, records: DataFrame, batch_id: int) -> None:
        name, expr, _ = self._partitioning
        self._table.append(
            f"batch-{batch_id}", records.select("*", self._hash, expr.alias(name))
        )

    def tidy(self, batch_id: int) -> None:
        """Complete any interrupted write and periodically compact small files."""
        self._table.recover()
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self._table.compact(spare_files=_SPARE_FILES)

    def resembling(self, records: DataFrame) -> DataFrame:
        """Return stored records whose hash matches a row in `records`. Scans `records` twice."""
        name, expr, _ = self._partitioning
        partitions = set(self._table.partitions())
        overlap = partitions and sorted(
            partitions.intersection(self._table.partitions_of(records))
        )
        if not overlap:
            return empty_frame(records.sparkSession, self._layout)
        input_hashes = records.filter(is_on_dates(expr, overlap)).select(self._hash)
        stored_hashes = self._table.read(overlap).select("record_hash", name)
        # Materialize for accurate size statistics, so a small set of matches is broadcast and the
        # stored records are not shuffled.
        matches = materialize(
            stored_hashes.join(input_hashes, "record_hash", "left_semi")
        )
        matched_partitions = (
            matches.select(col(name).cast("string")).distinct().collect()
        )
        candidates = self._table.read(
            [partition for (partition,) in matched_partitions]
        )
        return candidates.join(matches, "record_hash", "left_semi").select(
            *self._layout.names
        )

    def unseen(self, records: DataFrame) -> DataFrame:
        """Deduplicate `records` and drop those already stored, in a single aggregation."""
        flagged = records.withColumn("_is_new", lit(True)).unionByName(
            self.resembling(records).withColumn("_is_new", lit(False))
        )
        deduplicated = flagged.groupBy(*self._layout.names).agg(
            every("_is_new").alias("_is_new")
        )
        return deduplicated.filter("_is_new").drop("_is_new")


class DistinctRecords(TripJob):
    """Deduplicates valid records across batches, no matter how late the duplicates arrive.

    The output table also serves as the deduplication state.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        by_date = Partitioning.by_date(PICKUP)
        self._seen = RecordSet(spark, f"{folder}/distinct_trips", METER_RECORD, by_date)

    def take(self, trips: DataFrame, batch_id: int) -> None:
        self._seen.tidy(batch_id)
        with cached(rules.filter_valid(trips).select(*METER_RECORD.names)) as records:
            self._seen.add(self._seen.unseen(records), batch_id)

    def read(self) -> DataFrame:
        return self._seen.read()


class RefundMatches(TripJob):
    """Emits a ride once both its charge and a full refund of the fare have arrived.

    Both sides are kept as state, with each refund stored as the charge it reverses. Each side of a
    batch is matched against the other side's new and stored rows; earlier matches are not repeated.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        by_date = Partitioning.by_date(PICKUP)
        by_month = Partitioning.by_month(PICKUP)
        self._charges = RecordSet(spark, f"{folder}/charges", _BILLING_SCHEMA, by_date)
        self._refunds = RecordSet(spark, f"{folder}/refunds", _BILLING_SCHEMA, by_month)
        self._matches = RecordSet(
            spark, f"{folder}/refunded_rides", _BILLING_SCHEMA, by_month
        )

    def take(self, trips: DataFrame, batch_id: int) -> None:
        for record_set in (self._charges, self._refunds, self._matches):
            record_set.tidy(batch_id)
        is_billing = rules.is_valid() | (rules.is_refund() & isnotnull(PICKUP))
        with cached(
            trips.filter(is_billing).select(*_BILLING_SCHEMA.names)
        ) as billings:
            charges, refunds = billings.filter(~rules.is_refund()), billings.filter(
                rules.is_refund()
            )
            refunds = refunds.withColumn("fare_amount", -col("fare_amount"))
            # The match query has already listed its input files, so these writes are independent.
            write_tasks = [
                partial(
                    self._matches.add, self._new_matches(charges, refunds), batch_id
                ),
                partial(self._charges.add, charges.distinct(), batch_id),
                partial(self._refunds.add, refunds.distinct(), batch_id),
            ]
            run_concurrently(self.spark, write_tasks)

    def read(self) -> DataFrame:
        return self._matches.read()

    def _new_matches(self, charges: DataFrame, refunds: DataFrame) -> DataFrame:
        """Return rides with both a charge and a refund, excluding those already matched."""
        stored_refunds = self._refunds.resembling(charges.union(refunds))
        all_refunds = refunds.union(stored_refunds)
        stored_charges = self._charges.resembling(all_refunds)
        matched = all_refunds.distinct().intersect(
            charges.union(stored_charges).distinct()
        )
        return matched.subtract(stored_refunds.intersect(stored_charges))
