SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       abs(fare_amount) AS fare,
       count(*) FILTER (fare_amount > 0) AS charged,
       count(*) FILTER (fare_amount < 0) AS refunded
FROM (
    SELECT * FROM {{trips/valid_trips}}
    UNION ALL BY NAME
    SELECT * FROM trips WHERE fare_amount < 0
)
GROUP BY 1, 2, 3, 4, 5, 6
