WITH started AS {{reports/zone_revenue}},
loaded AS {{plans/loaded_trips}},
merged AS (WITH trips AS (FROM loaded) FROM {{reports/zone_revenue}})
SELECT merged.*,
       CASE WHEN started.trip_count IS NULL THEN 'inserted'
            WHEN merged.trip_count > started.trip_count THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM merged
LEFT JOIN started
       ON merged.pickup_borough IS NOT DISTINCT FROM started.pickup_borough
      AND merged.pickup_zone IS NOT DISTINCT FROM started.pickup_zone
      AND merged.dropoff_borough IS NOT DISTINCT FROM started.dropoff_borough
      AND merged.dropoff_zone IS NOT DISTINCT FROM started.dropoff_zone
