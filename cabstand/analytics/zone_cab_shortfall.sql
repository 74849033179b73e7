WITH valid AS {{trips/valid_trips}},
events AS (
    SELECT pulocationid AS locationid, date_trunc('second', tpep_pickup_datetime) AS moment,
           1 AS need
    FROM valid
    UNION ALL
    SELECT dolocationid, date_trunc('second', tpep_dropoff_datetime), -1 FROM valid
),
running AS (
    SELECT *, sum(need) OVER (PARTITION BY locationid, moment::DATE ORDER BY moment) AS deficit
    FROM events
)
SELECT locationid, moment::DATE AS service_date,
       count(*) FILTER (need = 1) AS pickups,
       count(*) FILTER (need = -1) AS dropoffs,
       greatest(max(deficit), 0)::BIGINT AS empty_arrivals,
       empty_arrivals + dropoffs - pickups AS cabs_left
FROM running
GROUP BY 1, 2
