SELECT pickup_date, pickup_hour, time_of_day,
       count(*) AS trip_count,
       sum(fare_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance,
       avg(trip_duration_min) AS avg_duration_min,
       avg(tip_percentage) AS avg_tip_pct,
       avg(speed_mph) AS avg_speed_mph,
       sum(passenger_count)::BIGINT AS total_passengers,
       total_revenue / trip_count AS revenue_per_trip
FROM {{trips/trips_cleaned}}
GROUP BY 1, 2, 3
ORDER BY 1, 2
