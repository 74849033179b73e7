-- The rows of the newest edition of every trip file, in the columns of `trips`.
WITH newest AS (
    SELECT source_file, delivery_id
    FROM deliveries
    WHERE status = 'complete' AND source_file GLOB 'yellow_tripdata_*.parquet'
    QUALIFY row_number() OVER (
        PARTITION BY source_file ORDER BY arrived_at DESC, delivery_id DESC
    ) = 1
)
SELECT * FROM trips ANTI JOIN newest USING (source_file)
UNION ALL BY NAME
SELECT * EXCLUDE (booking_fee, delivery_id, arrived_at)
FROM {{sources/delivered_trips}} SEMI JOIN newest USING (delivery_id)
