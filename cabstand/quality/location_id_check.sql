WITH counted AS (
    SELECT id AS locationid,
           (SELECT count(*) FROM zones WHERE zones.locationid IS NOT DISTINCT FROM id) AS listings,
           (SELECT count(*) FROM trips WHERE pulocationid IS NOT DISTINCT FROM id) AS pickups,
           (SELECT count(*) FROM trips WHERE dolocationid IS NOT DISTINCT FROM id) AS dropoffs
    FROM (
        SELECT pulocationid AS id FROM trips
        UNION SELECT dolocationid FROM trips
        UNION SELECT locationid FROM zones
    )
)
SELECT *,
       CASE WHEN locationid IS NULL THEN 'missing'
            WHEN listings = 0 THEN 'unlisted'
            WHEN listings > 1 THEN 'repeated'
            WHEN pickups = 0 AND dropoffs = 0 THEN 'unused'
            ELSE 'ok' END AS finding
FROM counted
