-- Every record with `broken`, the list of the rules that it fails.
WITH checked AS (
    SELECT *,
           date_diff('second', date_trunc('second', tpep_pickup_datetime),
                     date_trunc('second', tpep_dropoff_datetime)) / 60 AS minutes,
           list_filter([
               if(minutes IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
                  AND NOT isnan(trip_distance) AND NOT isnan(fare_amount), NULL, 'required'),
               if(trip_distance > 0 AND trip_distance < 200, NULL, 'distance'),
               if(fare_amount > 0 AND fare_amount < 1000, NULL, 'fare'),
               if(passenger_count BETWEEN 1 AND 6, NULL, 'passengers'),
               if(minutes > 0, NULL, 'duration')
           ], lambda name: name IS NOT NULL) AS record_rules
    FROM trips
)
SELECT * EXCLUDE (minutes, record_rules),
       if(len(record_rules) > 0, record_rules, list_filter([
           if(trip_distance / (minutes / 60) < 100, NULL, 'speed_cap'),
           if(minutes < 300, NULL, 'duration_cap')
       ], lambda name: name IS NOT NULL)) AS broken
FROM checked
