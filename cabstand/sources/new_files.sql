-- The first complete delivery of each trip file that `trips` does not hold.
SELECT source_file, delivery_id
FROM deliveries
WHERE status = 'complete'
  AND source_file GLOB 'yellow_tripdata_*.parquet'
  AND source_file NOT IN (SELECT source_file FROM trips)
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY arrived_at, delivery_id) = 1
