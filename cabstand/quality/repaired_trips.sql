WITH usual AS (
    SELECT pulocationid AS origin, dolocationid AS destination,
           grouping(pulocationid, dolocationid) AS width,
           {
               'distance': quantile_disc(round(trip_distance * 100), 0.5) / 100,
               'party': quantile_disc(passenger_count, 0.5),
               'source': CASE width WHEN 0 THEN 'route' WHEN 1 THEN 'zone' ELSE 'city' END
           } AS medians
    FROM {{trips/valid_trips}}
    GROUP BY ROLLUP (pulocationid, dolocationid)
    HAVING count(*) >= 5 OR width = 3
),
judged AS (
    SELECT trips.*, (trip_distance > 0 AND trip_distance < 200) IS NOT TRUE AS bad_distance,
           (passenger_count BETWEEN 1 AND 6) IS NOT TRUE AS bad_party,
           coalesce(route.medians, zone.medians, city.medians) AS best
    FROM trips
    LEFT JOIN usual route ON route.origin = pulocationid AND route.destination = dolocationid
    LEFT JOIN usual zone ON zone.origin = pulocationid AND zone.width = 1
    JOIN usual city ON city.width = 3
),
repaired AS (
    SELECT * EXCLUDE (best, bad_distance, bad_party) REPLACE (
               if(bad_distance, best.distance, trip_distance) AS trip_distance,
               if(bad_party, best.party, passenger_count) AS passenger_count
           ),
           concat_ws(',', if(bad_distance, 'distance', NULL), if(bad_party, 'passengers', NULL))
               AS repaired_rules,
           best.source AS repaired_from
    FROM judged
    WHERE bad_distance OR bad_party
),
clean AS (WITH trips AS (FROM repaired) FROM {{trips/clean_trips}}),
valid AS (WITH trips AS (FROM clean) FROM {{trips/trip_metrics}})
SELECT * EXCLUDE (
    trip_duration_min, speed_mph, cost_per_mile, cost_per_minute, total_amount_with_tip,
    tip_percentage
)
FROM valid
