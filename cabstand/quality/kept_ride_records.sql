-- The columns of `dedup_trips` that do not depend on which of several equal candidates is kept.
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       fare_amount, source_file, count(*) OVER ride AS record_count
FROM {{trips/valid_trips}}
WINDOW ride AS (
    PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
)
QUALIFY row_number() OVER (ride ORDER BY source_file DESC, fare_amount) = 1
