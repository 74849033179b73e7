"""Profile raw files: column statistics, out-of-period rows and distribution drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    floor,
    isnotnull,
    lag,
    least,
    lit,
    log,
    map_from_entries,
    month,
    posexplode,
    regexp_extract,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    year,
    zip_with,
)

from cabstand.functions.clock import month_start
from cabstand.functions.numbers import is_finite, or_zero
from cabstand.schema import CHARGES, PICKUP
from cabstand.trips import rules

PROFILED_COLUMNS = ("passenger_count", "trip_distance", *CHARGES, "total_amount")

# Measures monitored for drift, mapped to (source column, bin width).
DRIFT_MEASURES = {
    "fare": ("fare_amount", 5),
    "distance": ("trip_distance", 1),
    "minutes": ("trip_duration_min", 3),
}
DRIFT_BINS = 20

_YEAR_AND_MONTH = "([0-9]{4})-(0[1-9]|1[0-2])"


def profile_columns(
    trips: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Return missing-value counts and exact finite-value statistics per file and numeric column.

    Computing value frequencies first gives distinct counts without a pass per column. It also
    pre-aggregates skewed values, which can account for a third of the rows, before the shuffle.
    """
    numeric_values = array(*(col(name).cast("double") for name in columns))
    frequencies = (
        trips.select(
            "source_file", posexplode(numeric_values).alias("position", "value")
        )
        .groupBy("source_file", "position", "value")
        .agg(count("*").alias("rows"))
    )
    value, frequency = col("value"), col("rows")
    finite_value = when(is_finite(value), value)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    name = lit(list(columns))[col("position")].alias("column_name")
    return frequencies.groupBy("source_file", name).agg(
        F.sum(frequency).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(~is_finite(value)).alias("nonfinite_count"),
        count_rows_where(finite_value < 0).alias("negative_count"),
        count_rows_where(finite_value == 0).alias("zero_count"),
        count(finite_value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        try_divide(
            F.sum(finite_value * frequency), count_rows_where(is_finite(value))
        ).alias("mean_value"),
    )


def count_by_months_late(trips: DataFrame) -> DataFrame:
    """Return the row count, valid trip count and valid fare total per file and `months_late`.

    `months_late` is the month in the file name minus the pickup month. It is negative for
    pickups after the file's month and null if either month is unknown.
    """
    is_valid = rules.is_valid()
    monthly_totals = trips.groupBy(
        "source_file", month_start(PICKUP).alias("month")
    ).agg(
        count("*").alias("row_count"),
        count_if(is_valid).alias("valid_count"),
        F.sum(when(is_valid, col("fare_amount"))).alias("valid_fare"),
    )
    file_year, file_month = (
        regexp_extract("source_file", _YEAR_AND_MONTH, group).try_cast("int")
        for group in (1, 2)
    )
    months_late = (file_year - year("month")) * 12 + file_month - month("month")
    return monthly_totals.groupBy("source_file", months_late.alias("months_late")).agg(
        *(
            or_zero(F.sum(name)).alias(name)
            for name in ("row_count", "valid_count", "valid_fare")
        )
    )


def drift_between_files(valid_trips: DataFrame) -> DataFrame:
    """Compute each measure's population stability index (PSI) between consecutive files.

    Files are ordered by name. Add-one smoothing keeps the logarithm finite for empty bins. As a
    rule of thumb, a PSI above 0.25 indicates significant drift.
    """
    bins = [
        least(floor(col(column) / width), lit(DRIFT_BINS - 1)).alias(measure)
        for measure, (column, width) in DRIFT_MEASURES.items()
    ]
    histograms = (
        valid_trips.groupBy("source_file", *bins)
        .agg(count("*").alias("trips"))
        .unpivot(["source_file", "trips"], list(DRIFT_MEASURES), "measure", "bin")
        .groupBy("source_file", "measure", "bin")
        .agg(F.sum("trips").alias("trips"))
        .groupBy("source_file", "measure")
        .agg(
            F.sum("trips").alias("trip_count"),
            map_from_entries(collect_list(struct("bin", "trips"))).alias(
                "trips_in_bin"
            ),
        )
    )

    def compute_smoothed_share(bin_index: Column) -> Column:
        bin_count = or_zero(try_element_at("trips_in_bin", bin_index))
        return (bin_count + 1) / (col("trip_count") + DRIFT_BINS)

    shares = transform(
        sequence(lit(0), lit(DRIFT_BINS - 1).cast("long")), compute_smoothed_share
    )
    file_window = Window.partitionBy("measure").orderBy("source_file")
    psi_terms = zip_with("shares", "previous_shares", lambda p, q: (p - q) * log(p / q))
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    return (
        histograms.withColumn("shares", shares)
        .withColumn("previous_shares", lag("shares").over(file_window))
        .withColumn("previous_file", lag("source_file").over(file_window))
        .filter(isnotnull("previous_file"))
        .withColumn("stability_index", psi)
        .select(
            "source_file", "measure", "previous_file", "trip_count", "stability_index"
        )
    )
