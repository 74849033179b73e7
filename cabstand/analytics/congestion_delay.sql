WITH valid AS {{trips/valid_trips}},
paces AS (
    SELECT pulocationid, dolocationid, sum(trip_duration_min) / sum(trip_distance) AS night_pace
    FROM valid
    WHERE pickup_hour >= 22 OR pickup_hour <= 5
    GROUP BY 1, 2
    HAVING count(*) >= 5
)
SELECT is_weekend, pickup_hour, count(*) AS trip_count,
       sum(trip_duration_min) AS actual_minutes,
       sum(trip_distance * night_pace) AS free_minutes,
       actual_minutes / free_minutes AS delay_ratio
FROM valid
JOIN paces USING (pulocationid, dolocationid)
GROUP BY 1, 2
