WITH cells AS (
    SELECT source_file, column_name, value, if(isfinite(value), value + 0.0, NULL) AS finite
    FROM (SELECT * REPLACE (passenger_count::DOUBLE AS passenger_count) FROM trips)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        passenger_count, trip_distance, fare_amount, extra, tip_amount, tolls_amount,
        congestion_surcharge, airport_fee, total_amount
    ))
)
SELECT source_file, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(value) - count(finite) AS nonfinite_count,
       count(*) FILTER (finite < 0) AS negative_count,
       count(*) FILTER (finite = 0) AS zero_count,
       count(DISTINCT finite) AS distinct_count,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value
FROM cells
GROUP BY 1, 2
