SELECT trips.*,
       origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       destination.borough AS dropoff_borough, destination.zone AS dropoff_zone
FROM trips
LEFT JOIN zones AS origin ON origin.locationid = pulocationid
LEFT JOIN zones AS destination ON destination.locationid = dolocationid
