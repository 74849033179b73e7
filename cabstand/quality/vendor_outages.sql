WITH pickups AS (
    SELECT vendorid, date_trunc('hour', tpep_pickup_datetime) AS hour_start
    FROM {{trips/valid_trips}}
),
stretches AS (
    SELECT vendorid, hour_start AS last_heard,
           lead(hour_start) OVER (PARTITION BY vendorid ORDER BY hour_start) AS next_heard
    FROM (SELECT DISTINCT * FROM pickups WHERE vendorid IS NOT NULL)
)
SELECT stretches.vendorid, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(DISTINCT hour_start) AS silent_hours, count(*) AS other_trips
FROM stretches
JOIN pickups ON hour_start > last_heard AND hour_start < next_heard
GROUP BY stretches.vendorid, last_heard
HAVING silent_hours >= 6
