SELECT locationid, direction, date_trunc('month', pickup_date)::DATE AS month_start, time_of_day,
       count(*) AS trip_count, sum(passenger_count)::BIGINT AS total_passengers,
       avg(fare_amount) AS avg_fare, avg(trip_duration_min) AS avg_duration_min
FROM (
    SELECT *, unnest([pulocationid, dolocationid]) AS locationid,
           unnest(['from', 'to']) AS direction
    FROM {{trips/valid_trips}}
)
WHERE locationid IN (SELECT locationid FROM zones WHERE service_zone = 'Airports')
GROUP BY 1, 2, 3, 4
