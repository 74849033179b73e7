WITH RECURSIVE valid AS {{trips/valid_trips}},
main_routes AS (
    SELECT pulocationid AS origin, dolocationid AS destination
    FROM valid
    GROUP BY 1, 2
    QUALIFY 20 * count(*) >= sum(count(*)) OVER (PARTITION BY pulocationid)
),
reachable(origin, destination) AS (
    SELECT id, id FROM (SELECT unnest([pulocationid, dolocationid]) AS id FROM valid)
    UNION
    SELECT reachable.origin, main_routes.destination
    FROM reachable
    JOIN main_routes ON main_routes.origin = reachable.destination
)
SELECT there.origin AS locationid, min(back.origin) AS component_id,
       count(back.origin) AS component_size, count(back.origin) = count(*) AS is_closed
FROM reachable AS there
LEFT JOIN reachable AS back ON back.origin = there.destination AND back.destination = there.origin
GROUP BY 1
