SELECT *
FROM (
    SELECT *,
           date_diff('second', date_trunc('second', tpep_pickup_datetime),
                     date_trunc('second', tpep_dropoff_datetime)) / 60 AS trip_duration_min,
           if(trip_duration_min > 0, trip_distance / (trip_duration_min / 60), 0) AS speed_mph,
           if(trip_distance > 0, fare_amount / trip_distance, 0) AS cost_per_mile,
           if(trip_duration_min > 0, fare_amount / trip_duration_min, 0) AS cost_per_minute,
           fare_amount + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
               AS total_amount_with_tip,
           if(fare_amount > 0, tip_amount / fare_amount * 100, 0) AS tip_percentage
    FROM trips
)
WHERE speed_mph < 100 AND trip_duration_min < 300
