SELECT pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
       count(*) AS trip_count,
       sum(total_amount_with_tip) AS total_revenue,
       avg(trip_distance) AS avg_distance,
       avg(trip_duration_min) AS avg_duration,
       avg(tip_percentage) AS avg_tip_pct
FROM {{trips/trips_cleaned}}
GROUP BY 1, 2, 3, 4
HAVING trip_count >= 100
ORDER BY total_revenue DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST
