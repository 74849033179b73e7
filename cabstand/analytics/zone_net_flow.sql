WITH events AS (
    SELECT unnest([pulocationid, dolocationid]) AS locationid,
           unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS happened,
           unnest([-1, 1]) AS inflow
    FROM {{trips/valid_trips}}
),
hours AS (
    SELECT locationid, (isodow(happened) >= 6)::INT AS is_weekend, hour_of_day,
           count(*) FILTER (inflow < 0 AND hour(happened) = hour_of_day) AS pickups,
           count(*) FILTER (inflow > 0 AND hour(happened) = hour_of_day) AS dropoffs,
           dropoffs - pickups AS net_inflow,
           sum(if(hour(happened) <= hour_of_day, inflow, 0))::BIGINT AS running_inflow
    FROM (SELECT *, unnest(range(24))::INT AS hour_of_day FROM events)
    GROUP BY 1, 2, 3
)
SELECT * FROM hours
