WITH RECURSIVE valid AS {{trips/valid_trips}},
newest AS (SELECT * FROM valid WHERE source_file = (SELECT max(source_file) FROM trips)),
fitted AS (
    SELECT 0 AS step, pulocationid, dolocationid, pickups, dropoffs,
           count(*) AS history_trips, count(*)::DOUBLE AS balanced_trips
    FROM valid
    JOIN (SELECT pulocationid, count(*) AS pickups FROM newest GROUP BY 1) USING (pulocationid)
    JOIN (SELECT dolocationid, count(*) AS dropoffs FROM newest GROUP BY 1) USING (dolocationid)
    GROUP BY pulocationid, dolocationid, pickups, dropoffs
    UNION ALL
    SELECT step + 1, pulocationid, dolocationid, pickups, dropoffs, history_trips,
           balanced_trips * if(step % 2 = 0,
                               pickups / sum(balanced_trips) OVER (PARTITION BY pulocationid),
                               dropoffs / sum(balanced_trips) OVER (PARTITION BY dolocationid))
    FROM fitted
    WHERE step < 40
)
SELECT pulocationid, dolocationid, history_trips, balanced_trips FROM fitted WHERE step = 40
