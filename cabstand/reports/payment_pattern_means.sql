-- The exact columns of `driver_patterns`. Its medians are approximate and are tested by rank.
SELECT pickup_borough, time_of_day, is_weekend, payment_type,
       count(*) AS trip_count,
       avg(fare_amount) AS avg_fare,
       avg(tip_percentage) AS avg_tip_pct,
       avg(trip_distance) AS avg_distance
FROM {{trips/trips_cleaned}}
GROUP BY 1, 2, 3, 4
HAVING trip_count >= 50
ORDER BY 1 NULLS FIRST, 2, 3, 4 NULLS FIRST
