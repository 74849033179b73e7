WITH routes AS (
    SELECT pulocationid, dolocationid, time_of_day, count(*) AS trip_count,
           list_sort(list(round(trip_duration_min * 60)::BIGINT)) AS seconds
    FROM {{trips/valid_trips}}
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (seconds),
       seconds[(50 * trip_count + 99) // 100] AS p50_seconds,
       seconds[(90 * trip_count + 99) // 100] AS p90_seconds,
       seconds[(95 * trip_count + 99) // 100] AS p95_seconds,
       p95_seconds / p50_seconds AS buffer_ratio
FROM routes
