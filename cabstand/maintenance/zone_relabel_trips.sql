WITH new_lookup AS {{maintenance/zone_lookup_upsert}},
fact AS (WITH zones AS (FROM new_lookup) FROM {{trips/trips_cleaned}})
SELECT pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
       count(*) AS trip_count, sum(fare_amount) AS total_fare
FROM fact
GROUP BY 1, 2, 3, 4
