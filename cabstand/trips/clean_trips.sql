SELECT *
FROM trips
WHERE pulocationid IS NOT NULL
  AND dolocationid IS NOT NULL
  AND trip_distance > 0 AND trip_distance < 200
  AND fare_amount > 0 AND fare_amount < 1000
  AND passenger_count > 0 AND passenger_count <= 6
  AND date_trunc('second', tpep_dropoff_datetime) > date_trunc('second', tpep_pickup_datetime)
