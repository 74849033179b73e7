WITH flows AS (
    SELECT time_of_day, pickup_borough, dropoff_borough,
           count(*) AS trip_count, sum(fare_amount) AS total_fare,
           count(*) / sum(count(*)) OVER (PARTITION BY time_of_day, pickup_borough) AS origin_share
    FROM {{trips/trips_cleaned}}
    GROUP BY 1, 2, 3
)
SELECT there.*, coalesce(back.trip_count, 0) AS reverse_count
FROM flows AS there
LEFT JOIN flows AS back
       ON back.time_of_day = there.time_of_day
      AND back.pickup_borough IS NOT DISTINCT FROM there.dropoff_borough
      AND back.dropoff_borough IS NOT DISTINCT FROM there.pickup_borough
