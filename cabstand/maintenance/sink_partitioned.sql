SELECT pickup_date, count(*) AS trip_count, sum(fare_amount) AS total_fare,
       bool_or(source_file = (SELECT max(source_file) FROM trips)) AS rewritten
FROM {{trips/valid_trips}}
GROUP BY 1
