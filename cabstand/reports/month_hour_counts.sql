SELECT pickup_hour, count(*) AS trip_count
FROM {{trips/trips_cleaned}}
WHERE pickup_month = 1
GROUP BY 1
