WITH valid AS (
    SELECT pulocationid, dolocationid,
           date_trunc('second', tpep_pickup_datetime) AS picked_up,
           date_trunc('second', tpep_dropoff_datetime) AS dropped_off
    FROM {{trips/valid_trips}}
),
waits AS (
    SELECT ended.dolocationid, hour(ended.dropped_off)::INT AS dropoff_hour,
           date_diff('second', ended.dropped_off, began.picked_up) AS wait
    FROM valid AS ended
    ASOF LEFT JOIN valid AS began
        ON began.pulocationid = ended.dolocationid AND ended.dropped_off <= began.picked_up
)
SELECT dolocationid, dropoff_hour, count(*) AS dropoffs,
       count(*) FILTER (wait <= 3600) AS matched,
       avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds,
       max(wait) FILTER (wait <= 3600) AS max_wait_seconds
FROM waits
GROUP BY 1, 2
