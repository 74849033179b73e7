WITH valid AS (SELECT *, round(fare_amount * 100)::BIGINT AS cents FROM {{trips/valid_trips}}),
routes AS (
    SELECT pulocationid, dolocationid, list(cents) AS fares, (count(*) + 1) // 2 AS middle
    FROM valid
    GROUP BY 1, 2
    HAVING count(*) >= 10
),
medians AS (SELECT *, list_sort(fares)[middle] AS median_cents FROM routes),
usual AS (
    SELECT pulocationid, dolocationid, median_cents,
           list_sort(list_transform(fares, lambda fare: abs(fare - median_cents)))[middle]
               AS spread_cents
    FROM medians
)
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       trip_distance, fare_amount, median_cents, spread_cents,
       if(cents > median_cents, 'high', 'low') AS direction
FROM valid
JOIN usual USING (pulocationid, dolocationid)
WHERE abs(cents - median_cents) > 5 * greatest(spread_cents, 100)
