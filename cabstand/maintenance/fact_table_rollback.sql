WITH applied AS (
    SELECT row_number() OVER (ORDER BY arrived_at, delivery_id) AS step, delivery_id, source_file
    FROM deliveries
    WHERE status = 'complete' AND source_file GLOB 'yellow_tripdata_*.parquet'
),
versions AS (
    SELECT 0 AS version, NULL::BIGINT AS delivery_id, 0 AS shows
    UNION ALL SELECT step, delivery_id, step FROM applied
    UNION ALL
    SELECT count(*) + 1, NULL,
           coalesce(min(step) FILTER (source_file IN (SELECT source_file FROM trips)) - 1, 0)
    FROM applied
),
editions AS (
    SELECT *, 0 AS step FROM trips
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivery_id)
    FROM {{sources/delivered_trips}} JOIN applied USING (delivery_id, source_file)
),
fact AS (WITH trips AS (FROM editions) FROM {{trips/trips_cleaned}})
SELECT version::INTEGER AS version, delivery_id, pickup_date, count(*) AS trip_count,
       sum(fare_amount) AS total_fare, sum(total_amount_with_tip) AS total_revenue
FROM versions
JOIN fact ON fact.step <= shows
WHERE NOT EXISTS (
    FROM applied
    WHERE applied.source_file = fact.source_file AND applied.step BETWEEN fact.step + 1 AND shows
)
GROUP BY 1, 2, 3
