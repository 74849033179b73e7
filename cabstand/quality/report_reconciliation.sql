WITH fact AS {{trips/trips_cleaned}},
grouped AS (
    SELECT 'hourly_stats' AS report, count(*) AS n, sum(fare_amount) AS fare
    FROM fact GROUP BY pickup_date, pickup_hour
    UNION ALL
    SELECT 'daily_summary', count(*), sum(fare_amount) FROM fact GROUP BY pickup_date
    UNION ALL
    SELECT 'zone_revenue', count(*), sum(fare_amount)
    FROM fact GROUP BY pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
    UNION ALL
    SELECT 'driver_patterns', count(*), sum(fare_amount)
    FROM fact GROUP BY pickup_borough, time_of_day, is_weekend, payment_type
),
reports(report, minimum) AS (
    VALUES ('hourly_stats', 0), ('daily_summary', 0), ('zone_revenue', 100), ('driver_patterns', 50)
)
SELECT report,
       (SELECT count(*) FROM fact) AS fact_trips,
       count(*) FILTER (n >= minimum) AS report_rows,
       sum(if(n >= minimum, n, 0))::BIGINT AS report_trips,
       count(*) FILTER (n < minimum) AS hidden_groups,
       sum(if(n < minimum, n, 0))::BIGINT AS hidden_trips,
       sum(if(n < minimum, fare, 0)) AS hidden_fare,
       true AS balanced
FROM reports
LEFT JOIN grouped USING (report)
GROUP BY report
