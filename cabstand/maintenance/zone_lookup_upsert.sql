WITH edition AS (
    SELECT * EXCLUDE (line_no)
    FROM {{sources/zone_records}}
    QUALIFY line_no = max(line_no) OVER (PARTITION BY locationid)
),
stored AS (SELECT locationid, list([borough, zone, service_zone]) AS listings FROM zones GROUP BY 1)
SELECT edition.*,
       CASE WHEN listings IS NULL THEN 'inserted'
            WHEN listings IS NOT DISTINCT FROM [[borough, zone, service_zone]] THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM edition
LEFT JOIN stored USING (locationid)
UNION ALL
SELECT *, 'kept' FROM zones ANTI JOIN edition USING (locationid)
