"""Quarantine records that fail validation and count failures by rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, when

from cabstand.errors import CheckError
from cabstand.sinks.stores import TableStore
from cabstand.trips import rules
from cabstand.trips.rules import DEFAULT_LIMITS, Limits

QUARANTINE_TABLE = "rejected_trips"


def rejected(trips_df: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return invalid records with a `failed_rules` column listing the rules they fail."""
    names = [
        when(failed, name) for name, failed in rules.rule_failure_flags(limits).items()
    ]
    labelled_df = trips_df.withColumn("failed_rules", concat_ws(",", *names))
    return labelled_df.filter(~rules.is_valid(limits).eqNullSafe(True))


def quarantine(
    df: DataFrame, store: TableStore, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Write rejected trips and check that the valid and rejected counts sum to the input count."""
    quarantined_df = store.replace(rejected(df, limits), QUARANTINE_TABLE)
    total, num_valid = df.agg(count("*"), count_if(rules.is_valid(limits))).first()
    num_failed = quarantined_df.filter(col("failed_rules") != "").count()
    if num_valid + num_failed != total:
        raise CheckError(
            f"{num_valid} kept and {num_failed} rejected rows do not add up to {total}"
        )
    return quarantined_df


def count_failures_by_file(
    trips_df: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count failing rows per file, vendor and rule, along with rows that fail only that rule.

    Rows are pre-aggregated by their combination of failure flags. There are few combinations, so
    the unpivot multiplies only a small number of rows by the number of rules.
    """
    keys = ("source_file", "vendorid")
    failure_flags = rules.rule_failure_flags(limits)
    grouped = trips_df.groupBy(
        *keys, *(flag.alias(name) for name, flag in failure_flags.items())
    )
    num_failed_rules = sum(col(name).cast("int") for name in failure_flags)
    row_count, fails = col("rows"), col("fails")
    return (
        grouped.agg(count("*").alias("rows"))
        .withColumn("alone", num_failed_rules == 1)
        .unpivot([*keys, "rows", "alone"], list(failure_flags), "rule_name", "fails")
        .groupBy(*keys, "rule_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(fails, row_count).otherwise(0)).alias("failed"),
            F.sum(when(fails & col("alone"), row_count).otherwise(0)).alias(
                "failed_alone"
            ),
        )
        .withColumn("fail_rate", col("failed") / col("row_count"))
    )
