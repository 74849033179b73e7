WITH loaded AS (
    SELECT DISTINCT source_file, NULL::BIGINT AS delivery_id FROM trips
    UNION ALL
    SELECT * FROM {{sources/new_files}}
)
SELECT loaded.source_file, delivery_id,
       count(stored.source_file) AS row_count,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup
FROM loaded
LEFT JOIN {{plans/loaded_trips}} AS stored ON stored.source_file = loaded.source_file
GROUP BY 1, 2
