-- One row per trip and second under way.
WITH trip_seconds AS (
    SELECT trip, unnest(range(date_trunc('second', tpep_pickup_datetime),
                              date_trunc('second', tpep_dropoff_datetime),
                              INTERVAL 1 SECOND)) AS moment
    FROM (SELECT *, row_number() OVER () AS trip FROM {{trips/valid_trips}})
),
hours AS (
    SELECT date_trunc('hour', moment) AS hour_start,
           count(DISTINCT trip) AS active_trips, count(*) AS occupied_seconds
    FROM trip_seconds
    GROUP BY 1
),
peaks AS (
    SELECT date_trunc('hour', moment) AS hour_start, max(under_way) AS peak_trips,
           arg_min(moment, epoch(moment) - 3600 * under_way) AS peak_at
    FROM (SELECT moment, count(*) AS under_way FROM trip_seconds GROUP BY 1)
    GROUP BY 1
)
SELECT * FROM hours JOIN peaks USING (hour_start)
