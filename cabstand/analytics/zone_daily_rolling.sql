WITH days AS (
    SELECT pulocationid, pickup_date, count(*) AS trip_count, sum(fare_amount) AS total_revenue
    FROM {{trips/valid_trips}}
    GROUP BY 1, 2
)
SELECT today.*,
       avg(today.total_revenue) OVER last_week AS rolling_7d_avg_revenue,
       avg(today.trip_count) OVER last_week AS rolling_7d_avg_trips,
       (count(*) OVER last_week)::INT AS days_in_window,
       coalesce(week_ago.trip_count, 0) AS trips_week_before
FROM days AS today
LEFT JOIN days AS week_ago
       ON week_ago.pulocationid = today.pulocationid
      AND week_ago.pickup_date = today.pickup_date - 7
WINDOW last_week AS (
    PARTITION BY today.pulocationid ORDER BY today.pickup_date
    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
)
