WITH days AS (
    SELECT pickup_date, is_weekend,
           count(*) AS trip_count,
           sum(fare_amount) AS total_revenue,
           avg(fare_amount) AS avg_fare,
           avg(trip_distance) AS avg_distance,
           avg(trip_duration_min) AS avg_duration,
           avg(tip_percentage) AS avg_tip_pct,
           count(DISTINCT pulocationid) AS unique_pickup_zones
    FROM {{trips/trips_cleaned}}
    GROUP BY 1, 2
)
SELECT *,
       avg(total_revenue) OVER last_week AS rolling_7d_avg_revenue,
       avg(trip_count) OVER last_week AS rolling_7d_avg_trips
FROM days
WINDOW last_week AS (ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
ORDER BY pickup_date
