SELECT * FROM trips
UNION ALL
SELECT * EXCLUDE (booking_fee, delivery_id, arrived_at)
FROM {{sources/delivered_trips}}
WHERE delivery_id IN (SELECT delivery_id FROM {{sources/new_files}})
