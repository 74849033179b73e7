WITH valid AS MATERIALIZED (
    SELECT row_number() OVER () AS trip, pulocationid, dolocationid, passenger_count,
           epoch(date_trunc('second', tpep_pickup_datetime)) AS picked_up
    FROM {{trips/valid_trips}}
)
SELECT one.pulocationid, one.dolocationid,
       count(DISTINCT one.trip) AS trip_count,
       count(DISTINCT one.trip) FILTER (partner.trip IS NOT NULL) AS poolable_count,
       count(*) FILTER (one.trip < partner.trip) AS pair_count,
       poolable_count / trip_count AS poolable_share
FROM valid AS one
LEFT JOIN valid AS partner
       ON partner.pulocationid = one.pulocationid
      AND partner.dolocationid = one.dolocationid
      AND partner.trip <> one.trip
      AND abs(partner.picked_up - one.picked_up) <= 300
      AND partner.passenger_count + one.passenger_count <= 6
GROUP BY 1, 2
