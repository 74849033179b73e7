WITH editions AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_file ORDER BY arrived_at NULLS FIRST, delivery_id
    ) AS edition
    FROM (
        SELECT source_file, delivery_id, arrived_at FROM deliveries WHERE status = 'complete'
        UNION
        SELECT source_file, NULL, NULL FROM trips
    )
),
rides AS (
    SELECT editions.source_file, edition,
           struct_pack(vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                       pulocationid, dolocationid) AS ride,
           list_sort(list(struct_pack(
               passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, payment_type,
               fare_amount, extra, tip_amount, tolls_amount, congestion_surcharge, airport_fee,
               total_amount
           ))) AS records
    FROM (FROM trips UNION ALL BY NAME FROM {{sources/delivered_trips}}) AS record
    JOIN editions ON editions.source_file = record.source_file
                 AND editions.delivery_id IS NOT DISTINCT FROM record.delivery_id
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT source_file, edition, ride, any_value(older) AS older, any_value(newer) AS newer
    FROM (
        SELECT source_file, edition + 1 AS edition, ride, records AS older FROM rides
        UNION ALL BY NAME
        SELECT source_file, edition, ride, records AS newer FROM rides WHERE edition > 1
    )
    GROUP BY 1, 2, 3
)
SELECT delivery_id, source_file, ride.*,
       CASE WHEN older IS NULL THEN 'added' WHEN newer IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       coalesce(len(older), 0) AS old_rows, coalesce(len(newer), 0) AS new_rows
FROM compared
JOIN editions USING (source_file, edition)
WHERE older IS DISTINCT FROM newer
