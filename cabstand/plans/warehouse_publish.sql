WITH stored AS (
    SELECT 'trips_cleaned' AS table_name, pickup_date AS day, 1 AS n, fare_amount AS amount
    FROM {{trips/trips_cleaned}}
    UNION ALL SELECT 'hourly_stats', NULL, trip_count, total_revenue FROM {{reports/hourly_stats}}
    UNION ALL SELECT 'zone_revenue', NULL, trip_count, total_revenue FROM {{reports/zone_revenue}}
    UNION ALL SELECT 'daily_summary', NULL, trip_count, total_revenue FROM {{reports/daily_summary}}
    UNION ALL
    SELECT 'driver_patterns', NULL, trip_count, avg_fare * trip_count
    FROM {{reports/payment_pattern_means}}
)
SELECT table_name, if(day IS NULL, NULL, 'pickup_date') AS partition_column, day AS partition_date,
       count(*) AS row_count, sum(n)::BIGINT AS trip_count, sum(amount) AS revenue
FROM stored
GROUP BY table_name, day
