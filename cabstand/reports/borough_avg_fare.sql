SELECT pickup_borough, avg(fare_amount) AS avg_fare
FROM {{trips/trips_cleaned}}
GROUP BY 1
