WITH current_rows AS {{maintenance/newest_trips}},
fact AS (WITH trips AS (FROM current_rows) FROM {{trips/trips_cleaned}})
SELECT source_file, pickup_date, count(*) AS trip_count,
       sum(fare_amount) AS total_fare, sum(total_amount_with_tip) AS total_revenue
FROM fact
GROUP BY 1, 2
